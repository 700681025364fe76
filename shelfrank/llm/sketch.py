"""Document fingerprints that grow with the document: threshold-scaled sketches.

Every run of ``WINDOW`` bytes of a text is hashed, and a hash is retained if it lies below a
fixed fraction of all hash values. Which hashes are retained does not depend on the rest of
the text, so the sketch of two texts together is the union of theirs, and the share of one
sketch found in another estimates how much of the one text the other contains, however
unequal their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DOUBLINGS = 4                 # windows of 2 ** 4 = 16 bytes, two or three words
WINDOW = 1 << WINDOW_DOUBLINGS
FRACTION_BITS = 3                    # one hash in 2 ** 3 is retained, so that short texts have several
BLOCKS_PER_PARTITION = 4
PIECE = 1 << 20                      # bytes hashed at a time
_ODD = 0x9E3779B97F4A7C15


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """One fixed 64-bit value per byte."""
    return np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 64, 256, np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_ODD)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_ODD)
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(text: bytes) -> np.ndarray:
    """Hashes of all windows of a text; one hash of the whole text if it is shorter."""
    codes = np.frombuffer(text, np.uint8)
    if len(codes) < WINDOW:
        codes = np.pad(codes, (0, WINDOW - len(codes)))
    hashes, factor = _byte_values()[codes], _ODD
    for doubling in range(WINDOW_DOUBLINGS):
        width = 1 << doubling
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor = factor * factor % (1 << 64)
    return _mixed(hashes)


def sketch(text: bytes) -> np.ndarray:
    """Retained hashes of a UTF-8 text, ascending, in 32 bits each.

    A text of which no hash lies below the fraction is represented by its smallest one, so
    only an empty text has an empty sketch.
    """
    if not text:
        return np.empty(0, np.uint32)
    kept, lowest = [], None
    for first in range(0, max(len(text) - WINDOW + 1, 1), PIECE):
        hashes = window_hashes(text[first:first + PIECE + WINDOW - 1])
        kept.append(hashes[hashes < np.uint64(1 << (64 - FRACTION_BITS))])
        lowest = min(hashes.min(), lowest if lowest is not None else hashes.min())
    found = np.concatenate(kept)
    found = found if len(found) else np.array([lowest], np.uint64)
    return np.unique((found >> np.uint64(32 - FRACTION_BITS)).astype(np.uint32))


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the one text that the other contains; an empty text is only in itself."""
    if not len(one):
        return float(not len(other))
    return len(np.intersect1d(one, other, assume_unique=True)) / len(one)


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def edit(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents dealt into blocks of consecutive ids, each followed by its next document.

    Columns: id, ``_text``, ``_block`` and ``_guest``. Within a partition, rows are sorted by
    block and descending id. The next document of the last one in a block belongs to another
    block; a copy of it comes last, marked as a guest. Texts are shuffled once, and the Spark
    driver learns two ids for each block.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = partitions * BLOCKS_PER_PARTITION
    # A null id comes after all others.
    ids = docs.select(F.coalesce(F.col(id_col), F.lit(-1 << 63)).cast("long").alias("_id"))
    limits = np.unique(ids.approxQuantile("_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks))

    @F.pandas_udf("int")
    def block_of(own: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, own.to_numpy(), side="right").astype(np.int32))

    highest = sorted(tuple(r) for r in ids.groupBy(block_of("_id")).agg(F.max("_id")).collect())
    # The highest document of a block follows the lowest one of the block above; the highest
    # of all follows the lowest of all.
    guest_in = {top: highest[(i + 1) % len(highest)][0] for i, (_, top) in enumerate(highest)}

    @F.pandas_udf("array<struct<_block:int,_guest:boolean>>")
    def places(own: pd.Series) -> pd.Series:
        blocks = np.searchsorted(limits, own.to_numpy(), side="right")
        return pd.Series([[{"_block": int(b), "_guest": False}]
                          + ([{"_block": guest_in[i], "_guest": True}] if i in guest_in else [])
                          for i, b in zip(own, blocks)])

    key = F.coalesce(F.col(id_col), F.lit(-1 << 63)).cast("long")
    return (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
                        F.inline(places(key)))
            .repartition(partitions, "_block")
            .sortWithinPartitions("_block", "_guest", F.col(id_col).desc_nulls_last(), F.xxhash64("_text")))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and a version of it that is edited with the next one's text.

    The next document has the next smaller id; the one with the smallest id is followed by
    the one with the largest. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and as ``near_edited`` and ``near_next`` how much of the document
    its edited version and the next document contain.

    A null text counts as empty. Rows with equal ids follow each other in the order of a hash
    of their texts; rows with a null id come last. A single row follows itself.
    """
    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = None, None                   # the document that waits for its next one
        for batch in batches:
            rows = []
            for doc_id, text, to, guest in zip(*(column.to_pylist() for column in batch.columns)):
                hashes = sketch(text.encode())
                if own is not None and to == block:
                    edited = edit(own[1], text).encode()
                    changed = sketch(edited)
                    rows.append((own[0], len(own[1]), sha256(edited).hexdigest(), as_text(own[2]),
                                 as_text(changed), containment(own[2], changed), containment(own[2], hashes)))
                own, block = None if guest else (doc_id, text, hashes), to
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)

    added = {"n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
             "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    names = [id_col, *added]
    arrow_schema = pa.schema([(id_col, pa.int64()), *[(name, kinds[kind]) for name, kind in added.items()]])
    follow = with_following(docs.withColumn(id_col, F.col(id_col).cast("long")), id_col, text_col)
    return follow.mapInArrow(fingerprinted, ", ".join(
        f"`{name}` {kind}" for name, kind in {id_col: "long", **added}.items()))
