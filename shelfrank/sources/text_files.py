"""Parsers for line-oriented inputs: search topics, evaluation reports and qrels.

Each takes a DataFrame of lines (a line-number column and a ``line`` column), as
``spark.read.text`` yields or as the line tables store them, so the parsing is the same
for files and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbering import dense_number
from shelfrank.functions.text import strip_edges


def read_lines(spark: SparkSession, path: str, number_col: str = "line_no") -> DataFrame:
    """Lines of text files, numbered 1..n in file-name and line order.

    The order key is the file path, the split offset and the position inside the
    split, so numbering does not depend on how files are packed into tasks.
    """
    df = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    numbered = dense_number(df, ["_file", "_block", "_pos"], number_col)
    return numbered.select(number_col, "line")


def search_topics(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``qid<TAB>query`` lines into ``(topics, quarantine)``.

    Lines are stripped at both ends and blank ones skipped. The first tab splits the
    id from the text (later tabs stay in the text); the line with the largest
    ``line_no`` wins a repeated id. Lines without a tab go to the quarantine table
    with their ``line_no``.
    """
    stripped = lines.select("line_no", strip_edges(F.col("line")).alias("s")).where(
        F.col("s") != "")
    has_tab = F.instr(F.col("s"), "\t") > 0
    parts = F.split(F.col("s"), "\t", 2)
    parsed = stripped.where(has_tab).select(
        "line_no", parts.getItem(0).alias("qid"), parts.getItem(1).alias("query"))
    topics = parsed.groupBy("qid").agg(
        F.max_by("query", "line_no").alias("query"))
    quarantine = stripped.where(~has_tab).select("line_no", F.col("s").alias("line"))
    return topics, quarantine


def run_metric_lines(lines: DataFrame) -> DataFrame:
    """Evaluation report lines with exactly five whitespace-separated fields.

    Output: line_id, team, version, query, metric, value (NULL if not a number).
    """
    parsed = (lines.select("line_id", strip_edges(F.col("line")).alias("s"))
              .where(F.col("s") != "")
              .select("line_id", F.split(F.col("s"), r"\s+").alias("f"))
              .where(F.size("f") == 5))
    return parsed.select(
        "line_id",
        F.col("f").getItem(0).alias("team"), F.col("f").getItem(1).alias("version"),
        F.col("f").getItem(2).alias("query"), F.col("f").getItem(3).alias("metric"),
        F.col("f").getItem(4).try_cast("double").alias("value"))


def parse_qrels_lines(lines: DataFrame, coded: bool = False) -> DataFrame:
    """Four whitespace-separated fields per line; the second (iteration) is dropped.

    Graded qrels give ``(qid, doc_id, rel int)``, coded ones ``(qid, asin, code)``.
    """
    f = (lines.select(strip_edges(F.col("line")).alias("s")).where(F.col("s") != "")
         .select(F.split(F.col("s"), r"\s+").alias("f"))
         .where(F.size("f") >= 4))
    if coded:
        return f.select(F.col("f").getItem(0).alias("qid"), F.col("f").getItem(2).alias("asin"),
                        F.col("f").getItem(3).alias("code"))
    return f.select(F.col("f").getItem(0).alias("qid"), F.col("f").getItem(2).alias("doc_id"),
                    F.col("f").getItem(3).try_cast("int").alias("rel"))
