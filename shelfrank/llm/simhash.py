"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

A document's fingerprint has 64 bits; documents whose fingerprints differ in few bits are
near duplicates. To find such pairs without comparing all fingerprints, each fingerprint is
cut into three segments of at most 23 bits. Two fingerprints that differ in at most four
bits have two segments that together differ in at most two (pigeonhole). The binary Golay
code turns "differ in at most two bits" into equality: it is perfect, so every 23-bit word
decodes to exactly one codeword, and if two words are two bits apart, the word between them
is one bit from either. Decoding a segment pair together with everything one bit away from
it therefore yields a short list of keys, and similar fingerprints share at least one.
Candidates that share a key are verified by their bit distance.

Equal fingerprints are reduced to one before the search, so copies cost nothing. Fingerprints
that share a key are linked as a spanning tree: each one reached is taken out of the search
and only its link is kept, so a group of many near copies gives as many links as members, not
one for every pair. The keys of a group agree in two decoded segments, which bounds how many
distinct fingerprints it can hold whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.texts import as_bytes, map_texts
from shelfrank.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))   # first bit and width
GOLAY = 0b101011100011                     # generator polynomial of the (23, 12) code
SMALL_GROUP = 16                           # larger groups are searched from member to member


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if most of its word shingles' hashes set it.

    A-Z count as a-z and words end at ASCII white space. A text shorter than a shingle is
    hashed whole; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    shingles = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(0, dtype=np.int64)
                 for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` and ``fingerprint``, a signed 64-bit integer, of every document."""
    def start():
        def hashed(texts: pa.Array) -> list[pa.Array]:
            prints = np.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], np.uint64)
            return [pa.array(prints.view(np.int64))]
        return hashed

    return map_texts(docs, keep, text_col, "fingerprint long", start)


def _remainder(word: int) -> int:
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GOLAY << shift
    return word


@lru_cache(1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a word, and what to flip for each.

    ``flips[r]`` lists, for words with remainder r, the changes that lead to the codeword
    it decodes to and then to those its 23 neighbours decode to; -1 fills short lists.
    """
    low = np.array([_remainder(w) for w in range(1 << 12)])
    high = np.array([_remainder(w << 12) for w in range(1 << 11)])
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            errors[_remainder(error)] = error
    flips = np.full((1 << 11, 6), -1, np.int64)
    for r in range(1 << 11):
        found = dict.fromkeys([int(errors[r])] + [
            int(errors[r ^ _remainder(1 << bit)]) ^ (1 << bit) for bit in range(23)])
        flips[r, :len(found)] = list(found)
    return low, high, flips


def segment_keys(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords that each 23-bit word and its neighbours decode to.

    The first column is the word's own codeword; -1 fills the rest.
    """
    low, high, flips = golay_tables()
    flip = flips[low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(flip < 0, -1, (words[:, None] ^ flip) >> 11)


def pair_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key): the search keys of each fingerprint.

    Fingerprints at most four bits apart share at least one key.
    """
    segments = [segment_keys((prints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1))
                for first, width in SEGMENTS]
    positions, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        a, b = segments[i], segments[j]
        # One neighbour of the pair differs in one segment only; the other decodes as it is.
        for x, y in [(a[:, 0], b[:, n]) for n in range(6)] + [(a[:, n], b[:, 0]) for n in range(1, 6)]:
            known = np.flatnonzero((x >= 0) & (y >= 0))
            positions.append(known)
            keys.append(pair << 24 | x[known] << 12 | y[known])
    return np.concatenate(positions), np.concatenate(keys)


def group_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links (n, 2) that join the fingerprints of each key as closely as all pairs would.

    Rows are sorted by key, and a key's fingerprints differ from each other.
    """
    links = [np.empty((0, 2), np.uint64)]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for lag in range(1, SMALL_GROUP):
        at = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
        links.append(np.column_stack([prints[at], prints[at + lag]]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        rest = prints[start:start + size]
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                member = reached.pop()
                near = np.bitwise_count(rest ^ member) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    links.append(np.column_stack([np.full(len(found), member), found]))
                    reached.extend(found)
    return links


def similar_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``distance`` (0 to 4) bits apart.

    ``prints`` has one column, ``fingerprint``, without repetitions or nulls. Following the
    links leads to everything that all such pairs would lead to.
    """
    if not 0 <= distance <= 4:
        raise ValueError("segment keys find distances from 0 to 4 bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            positions, keys = pair_keys(own.view(np.uint64))
            yield pd.DataFrame({"key": keys.astype(np.int32), "fingerprint": own[positions]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []          # the last key's rows, until another key begins
        for batch in batches:
            last = batch["key"].iloc[-1] if len(batch) else None
            held.append(batch)
            if last is None or held[0]["key"].iloc[0] == last:
                continue
            rows = pd.concat(held)
            done = rows["key"].to_numpy() != last
            held = [rows[~done]]
            yield links_of(rows[done])
        if held:
            yield links_of(pd.concat(held))

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate(group_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy(
            np.int64).view(np.uint64), distance)).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.select("fingerprint").mapInPandas(keyed, "key int, fingerprint long")
            .repartition(partitions, "key").sortWithinPartitions("key")
            .mapInPandas(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, fingerprint, group_print, component_id) of every document, and the columns ``keep``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id that links lead to. ``group_print`` is a fingerprint
    that all documents of the component share as a label, and no others.

    Null texts count as empty; all texts without words are linked to each other. Rows with a
    null id take part but name no component: its id is null only if no row of it has one.
    Repeated rows are returned as often as they occur.
    """
    checkpoint_dir(docs.sparkSession)
    own = fingerprints(docs, [id_col, *keep], text_col, shingle_words).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min(id_col).alias("_first")).checkpoint()
    roots = connected_components(similar_fingerprints(distinct, max_distance))
    grouped = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("group_print")))
    smallest = grouped.groupBy("group_print").agg(F.min("_first").alias("component_id"))
    named = grouped.join(smallest, "group_print").select(
        "fingerprint", "group_print", "component_id").checkpoint()
    # Stored sides are shuffled for this join, so a very common fingerprint can be split.
    return own.join(named, "fingerprint").select(
        id_col, "fingerprint", "group_print", "component_id", *keep)
