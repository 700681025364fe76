"""Readers for the raw files the tables come from.

Each reader returns a DataFrame shaped like the matching table in
``shelfrank.sources.tables``, so every job runs unchanged on files:

- metadata records: JSON lines ``meta_<Category>.jsonl[.zst|.gz]``, one record per line;
- ratings: CSV with header ``<Category>.csv[.gz]``;
- the second product catalog: CSV with header, doubled-quote escapes, multi-line values;
- recommendation topics: tab-separated, with or without a header row;
- qrels and evaluation reports: whitespace-separated lines.

File order matters where later records win, so records are numbered by (file path,
split offset, position in split), which does not depend on how files are packed
into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbering import dense_number
from shelfrank.sources.named_files import file_name, name_of_file, open_folder
from shelfrank.sources.tables import TABLE_COLUMNS
from shelfrank.sources.text_files import parse_qrels_lines, read_lines, run_metric_lines

IMAGE_TYPE = "array<struct<thumb:string,large:string,variant:string,hi_res:string>>"
# A metadata record; details stays raw JSON text so its key order and value types survive.
META_SCHEMA = (f"parent_asin string, title string, categories array<string>, "
               f"description array<string>, features array<string>, rating_number int, "
               f"images {IMAGE_TYPE}, details string")
RATING_SCHEMA = "user_id string, parent_asin string, rating double, timestamp bigint"
RATING_SUFFIX = ".csv.gz"
TOPIC_HEADER = ["Query_id", "Query ASIN", "Description", "Product Title"]
LONGEST_RECORD = 1 << 26     # bytes of a record in compressed CSV, at most
MARKET_SCHEMA = "id string, title string, desc string, brand string, locale string"


def _file_name() -> F.Column:
    """Name of the file a row came from. Spark gives it as part of an URI, where a plus sign is itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_meta_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Metadata records as the ``product_meta`` table, ``line_seq`` in file order."""
    df = spark.read.schema(META_SCHEMA).option("mode", "PERMISSIVE").json(paths)
    tagged = df.select("*", _file_name().alias("source_file"),
                       F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_pos"))
    numbered = dense_number(tagged, ["_file", "_block", "_pos"], "line_seq")
    return numbered.select(*TABLE_COLUMNS["product_meta"])


def _csv(spark: SparkSession, schema: str, sep: str = ",") -> DataFrameReader:
    """A reader of quoted fields that may hold separators, doubled quotation marks and line breaks.

    An empty field is NULL and a quoted empty one is empty text. Spark tells them apart only
    if NULL has a marker of its own, here one that no text holds.
    """
    return (spark.read.schema(schema).format("csv").option("sep", sep).option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n").option("nullValue", "\0null"))


def read_rating_files(spark: SparkSession, paths: str | list[str], categories: list[str] | None = None) -> DataFrame:
    """Ratings CSV files as the ``item_ratings`` table (``source_file`` = file name).

    With ``categories``, only the files ``<category>.csv.gz`` of these are read.
    """
    # Lines may end in a carriage return, which then stands in the last column.
    df = (_csv(spark, RATING_SCHEMA.replace("timestamp bigint", "timestamp string")).option("header", True).load(paths)
          .withColumn("timestamp", F.rtrim("timestamp", F.lit("\r")).try_cast("bigint")))
    if categories is not None:
        df = df.where(_file_name().isin([file_name(f"{c}{RATING_SUFFIX}") for c in categories]))
    return df.select("user_id", "parent_asin", "rating", "timestamp", name_of_file(_file_name()).alias("source_file"))


def read_market_catalog(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The second catalog's CSV, plain or gzip-compressed, as the ``market_catalog`` table."""
    return _csv(spark, MARKET_SCHEMA).option("header", True).load(paths)


def read_zstd_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Text columns of all zstd-compressed CSV files with a header in a folder.

    Spark reads this compression only with a native Hadoop library. Here Arrow unpacks and
    parses each file in a task, portion by portion. Empty fields are NULL, quoted ones empty text.
    """
    filesystem, path = open_folder(folder)
    found = [(f.path,) for f in filesystem.get_file_info(fs.FileSelector(path)) if f.is_file]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_folder(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with filesystem.open_input_stream(file, compression="zstd") as source:
                    yield from csv.open_csv(
                        source, csv.ReadOptions(block_size=LONGEST_RECORD), csv.ParseOptions(newlines_in_values=True),
                        csv.ConvertOptions(include_columns=columns, column_types=dict.fromkeys(columns, pa.string()),
                                           null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))

    files = spark.createDataFrame(found, "path string").repartition(max(1, len(found)))
    return files.mapInArrow(read, ", ".join(f"`{c}` string" for c in columns))


def read_rec_topics(spark: SparkSession, path: str) -> DataFrame:
    """A file of recommendation topics ``(qid, query_asin, description, product_title)``.

    Fields are separated by tabs; those with tabs, quotation marks or line breaks are quoted. A
    first line with exactly the names in ``TOPIC_HEADER`` is skipped, any other is a topic.
    Nothing is NULL: an empty field is empty text.
    """
    first = spark.read.option("lineSep", "\n").text(path).first()
    header = first is not None and first["value"].removesuffix("\r") == "\t".join(TOPIC_HEADER)
    columns = TABLE_COLUMNS["rec_topics"]
    rows = _csv(spark, ", ".join(f"{c} string" for c in columns), "\t").option("header", header).load(path)
    return rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in columns])


def read_qrels(spark: SparkSession, paths: str | list[str], coded: bool = False) -> DataFrame:
    """Judgment files: graded ``(qid, doc_id, rel)`` or coded ``(qid, asin, code)``."""
    return parse_qrels_lines(spark.read.text(paths).withColumnRenamed("value", "line"), coded)


def read_run_metrics(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Evaluation report files as parsed metric lines (see ``run_metric_lines``)."""
    return run_metric_lines(read_lines(spark, paths, number_col="line_id"))
