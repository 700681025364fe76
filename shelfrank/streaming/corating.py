"""Co-rating pair counts kept up to date while ratings arrive as a stream.

Ratings are read with Structured Streaming's file source in file order. Each
micro-batch is reduced to ``(user_id, asin, b)`` and stored under its batch id. For a
user whose earlier counts are ``old`` and whose counts after the batch are
``new = old + b``, the pair count of ``(p1, p2)`` grows by
``new1 * new2 - old1 * old2 = b1 * new2 + old1 * b2``. Only products in the batch
appear on one side of each join, so a batch costs the batch's users' degrees, not
their whole pair sets. The deltas are stored under the batch id too.

Batch outputs are written with ``overwrite`` into a folder named by the batch id,
so a batch that Spark replays after a failure (same id, same files) replaces its own
output and is never counted twice. The counts are the sum of all batch deltas, and
late rows are ordinary rows: no watermark drops anything.

Pairs are counted for the products of a stored list only. Products that join the list
later get the pairs of all earlier ratings once the stream has caught up, which is why
user counts are stored for every product. Products that leave it are left out when the
counts are read, and so are product numbers looked up only then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.pairs import BLOCK_ROWS, group_pair_join
from shelfrank.session import checkpoint_dir
from shelfrank.sources import sinks
from shelfrank.sources.tables import TABLE_COLUMNS

# Batches between snapshots of the accumulated user counts.
COMPACT_EVERY = 16
RATING_SCHEMA = "user_id string, parent_asin string, rating double, timestamp bigint, " \
                "source_file string"


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source needs a folder or a glob; a table stored as one Parquet
    file is streamed through a pattern that matches only that file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def batch_user_counts(batch: DataFrame) -> DataFrame:
    """(user_id, asin, b): rating rows of a batch per user and product."""
    return batch.groupBy("user_id", F.col("parent_asin").alias("asin")).agg(F.count(F.lit(1)).alias("b"))


def pair_deltas(batch_counts: DataFrame, earlier_counts: DataFrame,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(prod1, prod2, delta) for ordered pairs of different products, from one batch.

    ``batch_counts`` is ``(user_id, asin, b)``; ``earlier_counts`` is
    ``(user_id, asin, old)`` over all earlier batches. Users with more than
    ``block_rows`` products on a side are paired block by block.
    """
    checkpoint_dir(batch_counts.sparkSession)
    users = batch_counts.select("user_id").distinct()
    old = earlier_counts.join(users, "user_id", "left_semi")
    after = (old.join(batch_counts, ["user_id", "asin"], "full")
             .select("user_id", "asin", F.coalesce("old", F.lit(0)).alias("old"),
                     (F.coalesce("old", F.lit(0)) + F.coalesce("b", F.lit(0))).alias("new"))
             .checkpoint(eager=True))
    b1 = batch_counts.select("user_id", F.col("asin").alias("prod1"), F.col("b").alias("b1"))
    n2 = after.select("user_id", F.col("asin").alias("prod2"), F.col("new").alias("new2"))
    first = (group_pair_join(b1, n2, "user_id", block_rows)
             .where(F.col("prod1") != F.col("prod2"))
             .select("prod1", "prod2", (F.col("b1") * F.col("new2")).alias("delta")))
    o1 = after.where(F.col("old") > 0).select(
        "user_id", F.col("asin").alias("prod1"), F.col("old").alias("old1"))
    b2 = batch_counts.select("user_id", F.col("asin").alias("prod2"), F.col("b").alias("b2"))
    second = (group_pair_join(o1, b2, "user_id", block_rows)
              .where(F.col("prod1") != F.col("prod2"))
              .select("prod1", "prod2", (F.col("old1") * F.col("b2")).alias("delta")))
    return (first.unionByName(second).groupBy("prod1", "prod2")
            .agg(F.sum("delta").alias("delta")))


def added_deltas(counts: DataFrame, added: DataFrame, products: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(prod1, prod2, delta) of all ordered pairs with a product of ``added`` and another of ``products``.

    ``counts`` is ``(user_id, asin, old)``; ``added`` and ``products``, which includes it, are ``(asin)``.
    """
    checkpoint_dir(counts.sparkSession)
    marked = (counts.join(products.join(added.withColumn("new", F.lit(True)), "asin", "left"), "asin")
              .select("user_id", "asin", "old", F.coalesce("new", F.lit(False)).alias("new")).checkpoint(eager=True))
    new = marked.where("new").select("user_id", F.col("asin").alias("prod1"), F.col("old").alias("old1"))
    other = marked.select("user_id", F.col("asin").alias("prod2"), F.col("old").alias("old2"), "new")
    # A pair of two new products is found from both ends, any other only from its new one.
    ends = F.when(F.col("new"), F.array(F.struct("prod1", "prod2"))).otherwise(F.array(
        F.struct("prod1", "prod2"), F.struct(F.col("prod2").alias("prod1"), F.col("prod1").alias("prod2"))))
    return (group_pair_join(new, other, "user_id", block_rows).where("prod1 <> prod2")
            .groupBy("prod1", "prod2", "new").agg(F.sum(F.col("old1") * F.col("old2")).alias("delta"))
            .select(F.inline(ends), "delta"))


class CoratingState:
    """The stored per-batch user counts and pair deltas of one stream under ``root``.

    Every ``compact_every`` batches the user counts so far are also stored as one
    snapshot, so a batch reads the latest snapshot plus the few batches after it
    instead of every earlier batch. Snapshots are rewritten whole when their batch is
    replayed, so they stay exact.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None        # nothing stored there yet
            raise

    def _snapshot_path(self, upto: int) -> str:
        return f"{self.root}/snapshots/upto={upto}"

    def earlier_counts(self, batch_id: int) -> DataFrame:
        """(user_id, asin, old): rating rows per user and product before ``batch_id``."""
        upto = (batch_id // self.compact_every) * self.compact_every - 1
        parts = []
        snapshot = self._read(self._snapshot_path(upto)) if upto >= 0 else None
        if snapshot is None:
            upto = -1
        else:
            parts.append(snapshot.select("user_id", "asin", "old"))
        stored = self._read(f"{self.root}/user_counts")
        if stored is not None:
            parts.append(stored.where((F.col("batch") > upto) & (F.col("batch") < batch_id))
                         .select("user_id", "asin", F.col("b").alias("old")))
        if not parts:
            return self.spark.createDataFrame([], "user_id string, asin string, old bigint")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy("user_id", "asin").agg(F.sum("old").alias("old"))

    def write_batch(self, batch_id: int, batch_counts: DataFrame, products: DataFrame) -> None:
        """Store a batch's user counts, then the pair deltas of ``products`` against earlier batches."""
        path = f"{self.root}/user_counts/batch={batch_id}"
        sinks.write_parquet(batch_counts, path)
        stored = self.spark.read.parquet(path)
        earlier = self.earlier_counts(batch_id)
        sinks.write_parquet(pair_deltas(stored.join(products, "asin"), earlier.join(products, "asin")),
                            f"{self.root}/pair_deltas/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            through = earlier.unionByName(stored.select("user_id", "asin", F.col("b").alias("old")))
            sinks.write_parquet(through.groupBy("user_id", "asin")
                                .agg(F.sum("old").alias("old")), self._snapshot_path(batch_id))

    def version(self) -> int:
        """Number of the current product list, -1 if there is none yet."""
        versions = self._read(f"{self.root}/versions")
        return -1 if versions is None else versions.agg(F.max("version")).first()[0]

    def products(self, version: int) -> DataFrame:
        return self.spark.read.schema("asin string").parquet(f"{self.root}/products/{version}")

    def add_products(self, screened: DataFrame) -> None:
        """Count the pairs of products that are not on the list yet over all stored ratings, and list them.

        The new list counts once its version is noted, after everything else is stored. A run that
        stops before that leaves the old list in force, and the next one does this step again.
        """
        version, wanted = self.version(), screened.select("asin").distinct()
        if version >= 0:
            known = self.products(version)
            added = wanted.join(known, "asin", "left_anti")
            if added.isEmpty():
                return
            wanted = known.unionByName(added)
            stored = self._read(f"{self.root}/user_counts")
            if stored is not None:
                upto = stored.agg(F.max("batch")).first()[0] + 1
                sinks.write_parquet(added_deltas(self.earlier_counts(upto), added, wanted),
                                    f"{self.root}/added_deltas/version={version + 1}")
        sinks.write_parquet(wanted, f"{self.root}/products/{version + 1}")
        sinks.write_parquet(self.spark.range(1), f"{self.root}/versions/version={version + 1}")

    def counts(self, screened: DataFrame) -> DataFrame:
        """(prod1, prod2, n_corates) of the products of ``screened``, by their numbers there."""
        pairs, added = (self._read(f"{self.root}/{name}_deltas") for name in ("pair", "added"))
        if added is not None:
            added = added.where(F.col("version") <= self.version())
        parts = [p for p in (pairs, added) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], "prod1 bigint, prod2 bigint, n_corates bigint")
        deltas = reduce(DataFrame.unionByName, [p.select("prod1", "prod2", "delta") for p in parts])
        totals = deltas.groupBy("prod1", "prod2").agg(F.sum("delta").alias("n_corates"))
        number = lambda name: screened.select(F.col("asin").alias(name), F.col("prod_id").cast("bigint").alias(f"{name}_id"))
        return totals.join(number("prod1"), "prod1").join(number("prod2"), "prod2").select(
            F.col("prod1_id").alias("prod1"), F.col("prod2_id").alias("prod2"), F.col("n_corates").cast("bigint"))


def run_corating_stream(spark: SparkSession, ratings_path: str, screened: DataFrame,
                        root: str, max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every ratings file not yet seen under ``root`` and return the counts.

    ``root`` holds the stream checkpoint and the batch outputs; running again with the
    same ``root`` resumes after the last committed batch. ``screened`` is a stored table
    ``(prod_id, asin)`` of the products to count; it may differ from run to run.
    """
    state = CoratingState(spark, root, compact_every)
    if state.version() < 0:
        state.add_products(screened)
    products = state.products(state.version())
    reader = spark.readStream.schema(RATING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(ratings_path).select(*TABLE_COLUMNS["item_ratings"])

    def process(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch_id, batch_user_counts(batch), products)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{state.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state.add_products(screened)
    return state.counts(screened)
