"""Comparison tables over parsed evaluation reports.

The report lines become a long table ``(line_id, team, version, query, metric, value)``.
From it: a wide per-query table, the metric names, the NDCG / Kappa / ILS selections,
NDCG by the reference product's category, and per-group means with bootstrap
intervals.

The intervals come from a seeded percentile bootstrap computed with
aggregations (see ``bootstrap_summary``), so they are reproducible and no group is
ever collected into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.statistics import t_test_p_value
from shelfrank.functions.text import drop_last_char

PIVOT_METRICS = ["PoolNDCG_10", "agreement", "nDCG_10", "diversity"]
NDCG_METRICS = ("PoolNDCG_10", "nDCG_10")
SAME_DIFFERENCE = 1e-9     # differences of two teams this close together are taken for equal
BOOTSTRAP_SAMPLES = 4000
BOOTSTRAP_SEED = 20250
JUDGMENT_CODES = ["C0", "C1", "C2", "S0", "S1", "S2", "NR", "UA"]


def per_query_lines(metric_lines: DataFrame) -> DataFrame:
    return metric_lines.where(F.col("query") != "all")


def pivot_metrics(metric_lines: DataFrame) -> DataFrame:
    """One row per (team, version, query) and a column per metric (largest repeated value)."""
    wide = (per_query_lines(metric_lines).groupBy("team", "version", "query")
            .pivot("metric", PIVOT_METRICS).agg(F.max("value")))
    return wide.select("team", "version", "query",
                       *[F.col(m).cast("double").alias(m) for m in PIVOT_METRICS])


def metric_names(metric_lines: DataFrame) -> DataFrame:
    """Distinct metric names, summary rows included."""
    return metric_lines.select("metric").distinct()


def select_metric(metric_lines: DataFrame) -> DataFrame:
    """Per-query NDCG (pool or list nDCG), Kappa (agreement) and ILS (diversity) rows."""
    measure = (F.when(F.col("metric").isin(*NDCG_METRICS), F.lit("NDCG"))
               .when(F.col("metric") == "agreement", F.lit("Kappa"))
               .when(F.col("metric") == "diversity", F.lit("ILS")))
    ranking = F.when(F.col("version") == "related", F.lit("pool")).otherwise(F.col("version"))
    return (per_query_lines(metric_lines).withColumn("measure", measure)
            .where(F.col("measure").isNotNull())
            .select("line_id", "team", ranking.alias("Ranking"), "query", "measure", "value"))


def ndcg_by_category(selected: DataFrame, topics: DataFrame, products: DataFrame) -> DataFrame:
    """NDCG rows with the category of the topic's reference product."""
    ndcg = selected.where(F.col("measure") == "NDCG").withColumn(
        "topic", drop_last_char(F.col("query")))
    with_asin = ndcg.join(topics.select(F.col("qid").alias("topic"), "query_asin"), "topic")
    return (with_asin.join(products.select(F.col("asin").alias("query_asin"), "category"),
                           "query_asin")
            .where(F.col("category").isNotNull())
            .select("line_id", "category", "team", "Ranking", "query",
                    F.col("value").alias("NDCG")))


def compare_systems(metric_lines: DataFrame) -> DataFrame:
    """Every two teams' values compared query by query, per metric and version.

    Only queries on which both teams have a finite value count. ``p_value`` is that of a
    two-sided paired t-test; it is NULL for a single query and where all differences are equal.
    A version's query has one value per team, so pairing the teams of a query stays small.
    """
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    cells = (per_query_lines(metric_lines).where(F.col("metric").isin(PIVOT_METRICS))
             .groupBy("metric", "version", "query", "team").agg(F.max("value").alias("value")).where(finite))
    on = ["metric", "version", "query"]
    side = lambda name: cells.select(*on, F.col("team").alias(f"team_{name}"), F.col("value").alias(f"value_{name}"))
    diff = F.col("value_a") - F.col("value_b")
    pairs = (side("a").join(side("b"), on).where("team_a < team_b")
             .groupBy("metric", "version", "team_a", "team_b").agg(
                 F.count("*").alias("n"), F.avg(diff).alias("mean_diff"), F.count_if(diff > 0).alias("higher_a"),
                 F.count_if(diff < 0).alias("higher_b"), F.stddev_samp(diff).alias("_sd"),
                 (F.max(diff) - F.min(diff)).alias("_spread")))
    t = F.col("mean_diff") / (F.col("_sd") / F.sqrt("n"))
    p_value = F.when((F.col("n") > 1) & (F.col("_spread") > SAME_DIFFERENCE), t_test_p_value(t, F.col("n") - 1))
    return pairs.select("metric", "version", "team_a", "team_b", "n", "mean_diff", "higher_a", "higher_b",
                        p_value.alias("p_value"))


def poisson_weight(draw: Column) -> Column:
    """Value of a Poisson(1) variable for a uniform draw from 0 to 1."""
    limits = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(16)]
    return sum((F.when(draw > limit, 1).otherwise(0) for limit in limits), F.lit(0))


def bootstrap_summary(values: DataFrame, by: list[str], value_col: str = "value",
                      id_col: str = "line_id", samples: int = BOOTSTRAP_SAMPLES,
                      seed: int = BOOTSTRAP_SEED, level: float = 0.95) -> DataFrame:
    """Per group: n, mean and a percentile bootstrap interval of the mean.

    Every group gets ``samples`` resamples. In each, a value counts as often as a Poisson(1)
    variable says, drawn from a hash of the seed, the value's id and the resample, and the
    resample's mean is the group's mean plus the weighted sum of deviations over n. The sums
    are combined before the shuffle, so only groups times resamples rows move.
    """
    v = values.where(F.col(value_col).isNotNull()).select(
        *by, F.col(value_col).cast("double").alias("_v"), F.col(id_col).alias("_id"),
        F.to_json(F.struct(*[F.col(c) for c in by])).alias("_g"))
    groups = v.groupBy("_g", *by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("_v").alias("mean"))
    drawn = v.select("_g", "_v", "_id", F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("_b"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id", "_b"), 11) / float(1 << 53)
    sums = (drawn.select("_g", "_b", "_v", poisson_weight(draw).alias("_w")).groupBy("_g", "_b")
            .agg(F.sum(F.col("_w") * F.col("_v")).alias("_wv"), F.sum("_w").alias("_w")))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = (sums.join(groups.select("_g", "n", "mean"), "_g")
          .withColumn("_m", F.col("mean") + (F.col("_wv") - F.col("mean") * F.col("_w")) / F.col("n"))
          .groupBy("_g").agg(F.percentile("_m", [lo, hi]).alias("_q")))
    single = F.col("n") == 1
    return groups.join(ci, "_g", "left").select(
        *by, "n", F.col("mean").cast("double"),
        F.when(single, F.col("mean")).otherwise(F.col("_q")[0]).cast("double").alias("ci_low"),
        F.when(single, F.col("mean")).otherwise(F.col("_q")[1]).cast("double").alias("ci_high"))


def metric_summary(selected: DataFrame, extra_by: list[str] | None = None, **kw) -> DataFrame:
    """Bootstrap means: NDCG and ILS by (team, Ranking), Kappa by team over all rankings."""
    extra_by = extra_by or []
    grouped = selected.withColumn(
        "Ranking", F.when(F.col("measure") == "Kappa", F.lit(None).cast("string"))
        .otherwise(F.col("Ranking")))
    return bootstrap_summary(grouped, ["measure", *extra_by, "team", "Ranking"], **kw)


def label_distribution(judgments: DataFrame) -> DataFrame:
    """Count and share of each code among the judgment rows (repeats included)."""
    counts = judgments.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"))
    # One row per distinct code: a bounded table, so the single-task window is cheap.
    total = F.sum("n_pairs").over(Window.partitionBy())
    return counts.select("code", "n_pairs", (F.col("n_pairs") / total).cast("double")
                         .alias("frac_pairs"))
