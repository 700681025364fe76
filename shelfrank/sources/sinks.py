"""Writers and round-trip readers for the jobs' outputs.

Every writer replaces its target (``overwrite``), so a job rerun after a stop never
appends to a half-written result. Files with names of their own are written by
``named_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.named_files import write_lines_by_name

RUN_COLUMNS = ["qid", "iter", "doc_id", "rank", "score", "run_id"]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "zstd") -> None:
    w = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json_lines(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """JSON lines that keep NULL fields as ``null``."""
    (df.write.mode("overwrite").option("compression", compression)
     .option("ignoreNullFields", "false").json(path))


def write_csv(df: DataFrame, path: str, header: bool = True, compression: str | None = None,
              sep: str = ",") -> None:
    """CSV with doubled-quote escaping and values kept exactly (no trimming)."""
    w = (df.write.mode("overwrite").option("header", header).option("sep", sep)
         .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false"))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_tsv_lines(df: DataFrame, path: str, columns: list[str], order_by: list | None = None,
                    compression: str | None = "gzip") -> None:
    """Headerless tab-separated lines in a global order (part files in name order)."""
    rows = df.orderBy(*order_by) if order_by else df
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    w = rows.select(line.alias("value")).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_run_files(run: DataFrame, path: str, compress: bool = False) -> None:
    """One file per run of six tab-separated fields (qid, iter, doc_id, rank, score, run_id), ordered by topic and rank.

    Scores are written with Java's shortest round-trip form; a NULL score is empty. With ``compress``
    the files are gzip files, and their names end in ``.gz``.
    """
    name = F.concat("run_id", F.lit(".gz")) if compress else F.col("run_id")
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RUN_COLUMNS])
    write_lines_by_name(run.select(name.alias("name"), line.alias("value"), "qid", "rank"), path, ("qid", "rank"),
                        compression="gzip" if compress else None)


def read_run_files(spark: SparkSession, path: str) -> DataFrame:
    """Read six-column run TSV files (any folder layout) into run rows."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    f = F.split(F.col("value"), "\t", 6)
    rows = lines.where(F.col("value") != "").select(f.alias("f"))
    def empty_null(c):
        return F.when(c != "", c)

    return rows.select(
        F.col("f")[5].alias("run_id"), F.col("f")[0].alias("qid"), F.col("f")[1].alias("iter"),
        F.col("f")[2].alias("doc_id"), F.col("f")[3].cast("int").alias("rank"),
        empty_null(F.col("f")[4]).cast("double").alias("score"))
