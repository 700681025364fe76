"""Byte-level BPE encoding and decoding with a transducer built as texts need it.

The merge rules are compiled into a finite-state transducer that reads a piece of text byte
by byte. Byte-pair encoding has a local test: a token sequence is the encoding of its bytes
exactly if every two neighbours are, and every beginning of an encoding is itself an
encoding. While reading, it is therefore enough to keep the places where the next token may
still begin, each with the token that ends there. These places are the transducer's state.
Once only one is left, the tokens before it are settled and emitted. States and transitions
are worked out when a text first needs them and kept for later texts.

Decoding joins the tokens' bytes and turns them into text with an incremental UTF-8 decoder,
so characters split between tokens or between portions of a stream come out whole.
"""

from __future__ import annotations

import base64
import codecs
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, islice
from operator import getitem

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.texts import Kept, map_texts

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# How the vocabulary's texts are split before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Pieces never reach across these: a run without white space with the blank before it.
STRETCH = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_RANK = 1 << 62
PORTION = 256              # bytes read before settled tokens are emitted
MAX_STATES = 250_000       # kept at a time; afterwards the transducer starts afresh
MAX_STRETCHES = 300_000    # encoded stretches kept, and as many older ones


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``<base64 token> <rank>`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """Places where the next token may begin, given what has been read.

    ``live`` has (bytes read since the place, token that ends there) of each, latest last;
    ``token`` ends where reading stands now and has ``size`` bytes. As a dictionary a state
    maps the next byte to the next state, which is worked out when it is first asked for.
    """

    __slots__ = ("advance", "live", "size", "token")

    def __init__(self, live: tuple, token: int | None, size: int, advance: Callable[[State, int], State]):
        super().__init__()
        self.live, self.token, self.size, self.advance = live, token, size, advance

    def __missing__(self, byte: int) -> State:
        self[byte] = state = self.advance(self, byte)
        return state


class Transducer:
    """Encodes pieces of text as repeated merging of the lowest-ranked pair would."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begun = {token[:n] for token in ranks for n in range(1, len(token))}
        self.max_states = max_states
        self._neighbours: dict[tuple[int | None, int], bool] = {}
        self._follow = self._advance       # one object for all states
        self._restart()

    def _restart(self) -> None:
        self.start = State(((b"", None),), None, 0, self._follow)
        self.states = {self.start.live: self.start}

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a short piece by merging step by step; defines what neighbours fit."""
        rank_of, parts = self.ranks.get, [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [rank_of(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == NO_RANK:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, before: int | None, token: int) -> bool:
        """Whether the token stays as it is right after the token before it."""
        pair = before, token
        if pair not in self._neighbours:
            if len(self._neighbours) > 2 * self.max_states:
                self._neighbours.clear()
            own = [token] if before is None else [before, token]
            self._neighbours[pair] = self.merge(b"".join([self.tokens[t] for t in own])) == own
        return self._neighbours[pair]

    def _advance(self, state: State, byte: int) -> State:
        """The state that a byte leads to."""
        live, reached, last = [], None, bytes((byte,))
        for since, before in state.live:
            since += last
            if reached is None and (token := self.ranks.get(since)) is not None and self.fits(before, token):
                reached = token
            if since in self.begun:
                live.append((since, before))
        key = (*live, (b"", reached))
        if key not in self.states:
            if len(self.states) >= self.max_states:
                self._restart()
            self.states[key] = State(key, reached, len(self.tokens[reached]), self._follow)
        return self.states[key]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece, emitted whenever no later byte can change them."""
        if (token := self.ranks.get(piece)) is not None:
            return [token]
        passed = list(accumulate(piece[:PORTION], getitem, initial=self.start))
        out = []
        for first in range(PORTION, len(piece), PORTION):
            settled = next((i for i in range(len(passed) - 1, 0, -1) if len(passed[i].live) == 1), 0)
            out += self._tokens(passed[:settled + 1])
            passed = passed[settled:]
            passed += islice(accumulate(piece[first:first + PORTION], getitem, initial=passed[-1]), 1, None)
        return out + self._tokens(passed)

    @staticmethod
    def _tokens(passed: list[State]) -> list[int]:
        """Tokens between the first and the last state, found backwards by their sizes."""
        tokens, end = [], len(passed) - 1
        while end > 0:
            tokens.append(passed[end].token)
            end -= passed[end].size
        return tokens[::-1]


class Encoder(dict):
    """Token ids of whole texts. As a dictionary it keeps the stretches encoded so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        ids = self.older.get(stretch)
        if ids is not None:
            pass
        elif stretch.lstrip(" ").isalpha() or len(pieces := PIECE.findall(stretch)) == 1:
            ids = tuple(self.transducer.encode(stretch.encode()))
        else:
            ids = tuple(chain.from_iterable(map(self.__getitem__, pieces)))
        if len(stretch) <= 64:
            if len(self) >= MAX_STRETCHES:     # those not used again since the last time go
                self.older = dict(self)
                self.clear()
            self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, STRETCH.findall(text or ""))))


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], portion: int = 4096) -> Iterator[str]:
    """Text of a stream of token ids, portion by portion; invalid bytes become U+FFFD."""
    decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), []
    for token in ids:
        held.append(tokens[token])
        if len(held) == portion:
            yield decoder.decode(b"".join(held))
            held.clear()
    yield decoder.decode(b"".join(held), final=True)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text", decode: bool = False) -> DataFrame:
    """(id, ids): the token ids of every text; a null text has none. Rows stay as they are.

    With ``decode``, ``decoded`` has the text that the ids stand for, for a round trip.
    """
    shared, kept = docs.sparkSession.sparkContext.broadcast(ranks), f"encoder {uuid.uuid4()}"

    def start():
        # One encoder for all tasks of a worker, so that what it has learned stays in use.
        encoder = Kept.get(kept, lambda: Encoder(shared.value))
        tokens = encoder.transducer.tokens

        def encode(texts: pa.Array) -> list[pa.Array]:
            values, ends, decoded = array("i"), [0], []
            for text in texts:
                ids = encoder.encode(text.as_py())
                values.extend(ids)
                ends.append(len(values))
                if decode:
                    decoded.append("".join(decode_stream(ids, tokens)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32)))
            return [lists, pa.array(decoded, pa.string())] if decode else [lists]
        return encode

    added = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(docs, [id_col], text_col, added, start, kept)


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 ids_col: str = "ids") -> DataFrame:
    """(id, text): what token ids stand for. Null ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            texts = ["".join(decode_stream(ids.as_py() or (), tokens)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    return (encoded.select(id_col, F.col(ids_col).alias("_ids"))
            .mapInArrow(decode, StructType([encoded.schema[id_col]]).add("text", "string")))
