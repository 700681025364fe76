"""Secrets in texts, also inside encoded and compressed parts.

A text is scanned as it stands. Then every layer that can be unwrapped from it is scanned in
turn: percent-encoding and Unicode escapes are decoded in place, base64 runs are decoded, and
compressed data in them is unpacked, until no new layer is left. Of binary data, the readable
stretches are scanned. A layer that was seen before
is not scanned again, so data that unpacks to itself comes to an end.

Spans found in a layer are mapped back to every place where the layer occurs in the original
text: character by character for escapes, which are decoded in place, and to the whole encoded
run for base64, which may be wrapped into lines. A run is decoded from each of its first four
characters, as it may follow a path or a name without a break.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import re
import string
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.texts import map_texts

KINDS = ("assign", "access", "hex")
WINDOW = 1 << 22        # bytes unpacked at a time; memory stays at a few windows
OVERLAP = 1 << 12       # repeated between windows, so that a secret on the seam is found
LONGEST_RUN = 1 << 26   # of base64 inside unpacked data; longer ones are decoded in parts

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# One character each: the percent-encoded bytes of a character in UTF-8, or an escape.
_ESCAPE = re.compile(r"%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|%[0-9A-Fa-f]{2}"
                     r"|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
# The shortest secret has 14 bytes, a name of five letters, a sign and eight characters.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{19,}")
BASE64_LETTERS = string.ascii_letters + string.digits + "+/_-"
# How data packed with gzip, bzip2 or zlib begins in base64, right after a path.
_PACKED = re.compile(r"(?<=[/_-])(?:H4sI|Qlpo|e[AFJN])")
_BLANKS = re.compile(r"[\r\n\t\x20]+")
_NEXT_LINE = re.compile(r"\r?\n[\t\x20]*+")
_LAST_LINE = re.compile(r"\r?\n[\t\x20]*+(?!--)([A-Za-z0-9+/_-]++)=*+")
_MORE_WORDS = re.compile(r"[.,:;!?']|[\t\x20]+\S")
_COLOUR = re.compile(r"\x1b\[[0-9;]*+[A-Za-z]")
_WIDE = re.compile(r"(?:[\t\r\n\x20-~]\0){8,}+[\x20-~]?")
LINE_WIDTHS = (64, 76)  # of PEM, and of MIME and the base64 command

Span = tuple[int, int, str]
# Where a layer's spans lie in the text around it: a function of start and end, or one place for all.
Place = Callable[[int, int], tuple[int, int]] | tuple[int, int]


def scan(text: str) -> Iterator[Span]:
    """(start, end, kind) of the secrets in one layer."""
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= 8:
            yield match.start(), match.end(), "assign"
    for match in _ACCESS.finditer(text):
        yield match.start(), match.end(), "access"
    for match in _HEX.finditer(text):
        yield match.start(), match.end(), "hex"


def decode_escapes(text: str) -> tuple[str, Place] | None:
    """The text with its escapes decoded, and where its places lie in the original."""
    parts, starts, origins, done, length = [], [], [], 0, 0
    for match in _ESCAPE.finditer(text):
        code = match[0]
        plain = (bytes.fromhex(code.replace("%", "")).decode("utf-8", "replace") if code[0] == "%"
                 else chr(int(code[2:], 16)))
        for part, start, end in ((text[done:match.start()], done, None), (plain, match.start(), match.end())):
            parts.append(part)
            starts.append(length)
            origins.append((start, end))
            length += len(part)
        done = match.end()
    if not parts:
        return None
    parts.append(text[done:])
    starts.append(length)
    origins.append((done, None))

    def place(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        first = origins[i][0] + (start - starts[i] if origins[i][1] is None else 0)
        return first, origins[j][1] or origins[j][0] + end - starts[j]

    return "".join(parts), place


def unpacker_for(data: bytes):
    """What unpacks data that starts like this; None if it isn't compressed."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
        return zlib.decompressobj(47)
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else None


def unpack_once(parts: Iterator[bytes]) -> Iterator[bytes]:
    """The data with its compressed members unpacked; what can't be unpacked comes as it is."""
    unpacker = None
    for data in parts:
        while data:
            unpacker = unpacker or unpacker_for(data)
            if unpacker is None:
                yield data
                break
            try:
                part = unpacker.decompress(data, WINDOW)
                while part:
                    yield part
                    part = b"" if unpacker.eof else unpacker.decompress(
                        getattr(unpacker, "unconsumed_tail", b""), WINDOW)
            except (zlib.error, OSError):
                yield data
                unpacker = None
                break
            data = unpacker.unused_data
            unpacker = None if unpacker.eof else unpacker


def unpack(data: bytes) -> Iterator[bytes]:
    """Portions of the data, unpacked as often as it is packed."""
    parts, outer = iter((data,)), set()
    while True:
        first = next(parts, b"")
        parts = chain((first,), parts)
        mark = blake2b(first, digest_size=16).digest()
        if mark in outer or unpacker_for(first) is None:      # some data unpacks to itself
            return parts
        outer.add(mark)
        parts = unpack_once(parts)


def wrapped_runs(text: str, runs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of the blocks of base64 that were wrapped into lines of equal length."""
    first = 0
    while first < len(runs):
        width, last = runs[first][1] - runs[first][0], first
        while (last + 1 < len(runs) and runs[last + 1][1] - runs[last + 1][0] == width
               and _NEXT_LINE.fullmatch(text, runs[last][1], runs[last + 1][0])):
            last += 1
        end = runs[last][1]
        rest = _LAST_LINE.match(text, end)
        # After a single line of unusual length, the first word of a sentence is no base64.
        if rest and rest.end(1) - rest.start(1) < width and (
                last > first or width in LINE_WIDTHS or not _MORE_WORDS.match(text, rest.end())):
            end = rest.end(1)
        if end > runs[first][1]:
            yield runs[first][0], end
        first = last + 1


def decode_runs(text: str) -> Iterator[tuple[bytes, int, int]]:
    """(data, start, end) of the base64 runs of a text, line by line and as wrapped blocks."""
    runs = [match.span() for match in _BASE64.finditer(text)]
    for start, end in runs:
        begins = {*range(start, start + 4), *(match.start() for match in _PACKED.finditer(text, start + 4, end))}
        for begin in sorted(begins):
            yield from _decoded(text[begin:end], begin, end)
    for start, end in wrapped_runs(text, runs):
        yield from _decoded(_BLANKS.sub("", text[start:end]), start, end)


def _decoded(run: str, start: int, end: int) -> Iterator[tuple[bytes, int, int]]:
    run = run.replace("-", "+").replace("_", "/")
    run = run[:-1] if len(run) % 4 == 1 else run      # one letter too many to be base64
    try:
        yield base64.b64decode(run + "=" * (-len(run) % 4)), start, end
    except binascii.Error:
        return


def _open_run(text: str) -> int:
    """Characters of the base64 run that a text ends with."""
    size = OVERLAP
    while True:
        part = text[-size:]
        run = len(part) - len(part.rstrip(BASE64_LETTERS))
        if run < len(part) or size >= len(text):
            return run
        size *= 8


def readable(parts: Iterator[bytes]) -> Iterator[str]:
    """The data as overlapping texts. Bytes that are none stay as characters that no secret has.

    Colour codes are left out, and stretches of two-byte characters follow at the end.
    """
    decoder, tail = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for part in parts:
        text = tail + decoder.decode(part)
        # A run of base64 that may go on is taken along from its beginning.
        run = _open_run(text)
        tail = text[-max(OVERLAP, run if run <= LONGEST_RUN else 0):]
        text = _COLOUR.sub("", text)
        yield "\n".join([text, *[wide.replace("\0", "") for wide in _WIDE.findall(text)]])


def layers_in(text: str) -> Iterator[tuple[str, Place]]:
    """The layers directly inside a text and their places."""
    for data, start, end in decode_runs(text):
        for plain in readable(unpack(data)):
            yield plain, (start, end)
    decoded = [decode_escapes(text)]
    del text                  # long chains of layers would hold all their texts
    if decoded[0]:
        yield decoded.pop()


def mark_of(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans found in the text as it stands, and all spans, both by start and kind.

    A null text has none. A span found in several layers is listed once.
    """
    text = text or ""
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    base = sorted(scan(text), key=order)
    # Every distinct layer is read once; ``within`` has all places where it occurs.
    top = mark_of(text)
    found: dict[bytes, set[Span]] = {top: set(base)}
    within: dict[bytes, set[tuple[bytes, Place]]] = defaultdict(set)
    open_layers = [(top, layers_in(text))]
    while open_layers:
        outer, inner = open_layers[-1]
        for layer, place in inner:
            mark = mark_of(layer)
            within[mark].add((outer, place))
            if mark not in found:
                found[mark] = set(scan(layer))
                open_layers.append((mark, layers_in(layer)))
                break
        else:
            open_layers.pop()
    moving = [(mark, span) for mark, spans in found.items() for span in spans]
    while moving:
        mark, (start, end, kind) = moving.pop()
        for outer, place in within[mark]:
            span = (*(place(start, end) if callable(place) else place), kind)
            if span not in found[outer]:
                found[outer].add(span)
                moving.append((outer, span))
    return base, sorted(found[top], key=order)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans): arrays of (start, end, kind) in code points, end exclusive.

    ``base`` has what the text shows as it stands, ``spans`` also what its layers hide.
    Every row gives one row; ids are passed on as they are.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def start():
        def search(texts: pa.Array) -> list[pa.Array]:
            found = [find_secrets(text) for text in texts.to_pylist()]
            return [pa.array([[dict(zip(("start", "end", "kind"), span)) for span in both[which]]
                              for both in found], span) for which in (0, 1)]
        return search

    spans = "array<struct<start:int,end:int,kind:string>>"
    return map_texts(docs, [id_col], text_col, f"base {spans}, spans {spans}", start)
