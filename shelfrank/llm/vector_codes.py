"""Compressing vectors to one byte per part (product quantisation) in exact integers.

Components become integers and every vector is cut into parts. Each part position has a
codebook of up to 256 entries, found by a few rounds of assigning all parts to their nearest
entries and averaging. A vector's code is the list of its parts' nearest entries.

Nearest entries are looked up in a GNAT, a tree over the entries of a codebook. A node holds a
few split points and deals its other entries to the nearest of them. For every split point and
every such group it knows the range of distances between them. By the triangle inequality, a
query's distance to one split point then rules out whole groups whose entries must all be
farther than the best entry so far. Distances for these ranges are rounded, always in favour of
looking; which entry is nearest is decided by integers alone.

Vectors stay where they are read. Only sums per entry are shuffled, and only the codebooks,
whose size does not depend on the number of vectors, pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.session import job_dir

SCALE = 1024
LARGEST = 1 << 24            # of the integer components, so that squares and sums fit 64 bits
PARTS = 4
ENTRIES = 256
ROUNDS = 4
LEAF = 12                    # entries that are compared one by one
ROWS = 1024                  # vectors compared at a time
BROADCAST_LABELS = 100_000   # larger tables of labels are joined with a shuffle


def _squares(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances of integer rows to some points, one line per point."""
    reach = int(np.abs(points).max(initial=0)) + int(np.abs(rows).max(initial=0))
    if reach ** 2 * rows.shape[1] < 1 << 53:     # all steps are exact in floating point, which is faster
        x, y = points.astype(np.float64), rows.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + np.einsum("ij,ij->i", y, y)).astype(np.int64)
    return np.stack([((rows - point) ** 2).sum(axis=1) for point in points])


@dataclass
class Gnat:
    """A node of the tree: its split points, and below each the group of entries nearest to it.

    ``low`` and ``high`` bound the distances from the entries of group i to split point j.
    """

    points: np.ndarray
    numbers: np.ndarray
    groups: list[Gnat | None] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def over(cls, points: np.ndarray, numbers: np.ndarray) -> Gnat:
        if len(points) <= LEAF:
            return cls(points, numbers)
        # Split points far from each other: each is the entry farthest from those before it.
        chosen, nearest = [0], _squares(points[:1], points)[0]
        while len(chosen) < int(len(points) ** 0.5) and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(points[chosen[-1:]], points)[0])
        if len(chosen) == 1:         # all entries are equal
            return cls(points, numbers)
        squares = _squares(points[chosen], points)
        group = squares.argmin(axis=0)
        group[chosen] = -1
        node = cls(points[chosen], numbers[chosen])
        node.low, node.high = np.zeros((2, len(chosen), len(chosen), 1))
        for i in range(len(chosen)):
            own = group == i
            node.groups.append(cls.over(points[own], numbers[own]) if own.any() else None)
            if own.any():
                distances = np.sqrt(squares[:, own])
                node.low[i, :, 0], node.high[i, :, 0] = distances.min(axis=1), distances.max(axis=1)
        return node

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every row's nearest entry, the lowest of several, and its squared distance."""
        best, number = np.full((2, len(rows)), np.iinfo(np.int64).max)
        self._search(rows, np.arange(len(rows)), best, number)
        return number, best

    def _search(self, rows: np.ndarray, at: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Look for nearer entries for the rows with the numbers ``at``."""
        squares = _squares(self.points, rows[at])
        square = squares.min(axis=0)
        entry = np.where(squares == square, self.numbers[:, None], np.iinfo(np.int64).max).min(axis=0)
        closer = (square < best[at]) | ((square == best[at]) & (entry < number[at]))
        best[at[closer]], number[at[closer]] = square[closer], entry[closer]
        if not self.groups:
            return
        distances = np.sqrt(squares)
        # No entry of a group is nearer than this: the triangle inequality, for every split point.
        least = [np.maximum(distances - high, low - distances).max(axis=0) for low, high in zip(self.low, self.high)]
        slack = 1e-9 * (1 + distances.max(initial=0) + self.high.max())
        # Groups near most rows come first, so that later ones are ruled out more often.
        for i in np.argsort([bound.sum() for bound in least]):
            if self.groups[i] is not None:
                near = at[least[i] <= np.sqrt(best[at]) + slack]
                if len(near):
                    self.groups[i]._search(rows, near, best, number)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(broken, F.lit(True))


def _edges(length: int) -> list[int]:
    return [length * i // PARTS for i in range(PARTS + 1)]


def _integers(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of equal length as integer rows."""
    flat = np.asarray(column.flatten().cast(pa.float64())).reshape(-1, length)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64)


def _parts(codebooks: list[np.ndarray]):
    """A function that gives each part's nearest entries and squared distances for integer rows."""
    edges = _edges(sum(book.shape[1] for book in codebooks))
    trees = [Gnat.over(book, np.arange(len(book))) for book in codebooks]
    return lambda rows: [tree.nearest(rows[:, a:b]) for tree, a, b in zip(trees, edges, edges[1:])]


def _new_entries(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry the rounded-down mean of the parts nearest to it."""
    edges = _edges(sum(book.shape[1] for book in codebooks))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, assign = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks], _parts(codebooks)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = _integers(batch.column(0).slice(first, ROWS), edges[-1])
                for total, (entry, _), a, b in zip(totals, assign(rows), edges, edges[1:]):
                    np.add.at(total, entry, np.hstack([np.ones((len(rows), 1), np.int64), rows[:, a:b]]))
        for part, total in enumerate(totals):
            entry, place = np.nonzero(total[:, :1] * np.ones(total.shape[1], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place),
                                              pa.array(total[entry, place])], ["part", "entry", "place", "value"])

    # One row per component of the codebooks, however many vectors there are.
    found = (vectors.select("_vector").mapInArrow(sums, "part long, entry long, place long, value long")
             .groupBy("part", "entry", "place").agg(F.sum("value").alias("value")).toPandas())
    new = []
    for part, book in enumerate(codebooks):
        total = np.zeros((len(book), book.shape[1] + 1), np.int64)
        own = found[found["part"] == part]
        total[own["entry"], own["place"]] = own["value"]
        used = total[:, 0] > 0
        book = book.copy()
        book[used] = total[used, 1:] // total[used, :1]
        new.append(book)
    return new


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> list[np.ndarray]:
    """One codebook per part position, an integer array with a row per entry.

    The first entries are the parts of the vectors with the smallest ids. All usable vectors as
    long as the first of these take part. Without any, the codebooks are empty. Integers
    beyond ``LARGEST`` are cut to it.
    """
    rows = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"))
    order = [F.col("_id").asc_nulls_last(), F.col("_vector")]
    first = rows.orderBy(*order).first()
    if first is None:
        return [np.zeros((0, 0), np.int64)] * PARTS
    length = len(first["_vector"])
    rows = rows.where(F.size("_vector") == length)
    start = _integers(pa.array([r["_vector"] for r in rows.orderBy(*order).limit(ENTRIES).collect()]), length)
    edges = _edges(length)
    codebooks = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    for _ in range(ROUNDS):
        codebooks = _new_entries(rows, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], keep: tuple[str, ...] = ("vec_id",),
                   vector_col: str = "embedding") -> DataFrame:
    """The columns ``keep``, ``code`` (an entry per part) and ``error`` (the squared distance) of usable vectors.

    Vectors that are null or have null, NaN or infinite components are left out. Those of another
    length than the codebooks have neither code nor error.
    """
    length = sum(book.shape[1] for book in codebooks)
    rows = vectors.where(usable(F.col(vector_col)))
    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    fits = rows.where((F.size(vector_col) == length) & (F.size(vector_col) > 0)).select(*kept, F.col(vector_col).alias("_vector"))
    other = rows.where((F.size(vector_col) != length) | (F.size(vector_col) == 0)).select(
        *kept, F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
    names = other.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = _parts(codebooks)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                found = assign(_integers(part.column(len(keep)), length))
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
                codes = pa.ListArray.from_arrays(np.arange(0, code.size + 1, PARTS, dtype=np.int32), code.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], codes, pa.array(sum(d for _, d in found))], names)

    coded = fits.mapInArrow(encode, other.schema).unionByName(other) if length else other
    return coded.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "code", "error")


def with_label_error(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``, the error of all rows with the same label; null labels count as one."""
    path = job_dir(coded.sparkSession, "vector_codes")
    coded.write.parquet(path)
    coded = coded.sparkSession.read.parquet(path)
    totals = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    few = totals.count() <= BROADCAST_LABELS
    return coded.join(F.broadcast(totals) if few else totals, F.col(label_col).eqNullSafe(F.col("_label"))).drop("_label")
