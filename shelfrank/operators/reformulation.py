"""Query reformulation: append an expansion to each topic's text.

An expander is either a Column function (``query column -> expansion column``), which
stays in the JVM, or generated text from a user-supplied text generator run in batches
with ``mapInPandas`` (one generator per task, built by a factory). Generated replies
keep the line after the first ``expanded_query:`` marker (any case), or an empty
string. Expansions are sampled text, so callers should materialise them once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM_PROMPT = ("You are a search assistant. Rewrite the user's product search query as a "
                 "richer query. Answer with a line 'expanded_query: <terms>'.")
# The marker line; flags: case-insensitive, dot stops at line ends, Unicode-aware.
EXPANSION_PATTERN = r"(?idU)expanded_query:\s*(.*)"

MOST_REFORMULATIONS = 4      # of one topic in a submitted run


def reformulate_queries(topics: DataFrame, expander: Callable[[Column], Column]) -> DataFrame:
    """(qid, query, expansion, reformulated): query, a space, and the expansion."""
    expanded = topics.withColumn("expansion", F.coalesce(expander(F.col("query")), F.lit("")))
    return expanded.select("qid", "query", "expansion",
                           F.concat(F.col("query"), F.lit(" "), F.col("expansion"))
                           .alias("reformulated"))


def chat_messages(query: Column, system_prompt: str = SYSTEM_PROMPT) -> Column:
    """System and user messages as ``array<struct<role, content>>``."""
    return F.array(F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content")),
                   F.struct(F.lit("user").alias("role"), query.alias("content")))


def extract_expansion(reply: Column) -> Column:
    """What follows the first marker on its line, without outer white space."""
    return F.regexp_replace(F.regexp_extract(reply, EXPANSION_PATTERN, 1), r"\s+$", "")


def generate_replies(topics: DataFrame, generator_factory: Callable[[], Callable[[list], str]],
                     system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """(qid, reply): one generated reply per topic.

    ``generator_factory()`` runs once per task and returns ``generate(messages) -> str``
    where ``messages`` is a list of ``{"role", "content"}`` dicts.
    """
    prompts = topics.select("qid", chat_messages(F.col("query"), system_prompt).alias("messages"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = generator_factory()
        for batch in batches:
            replies = [generate([{"role": m["role"], "content": m["content"]} for m in msgs])
                       for msgs in batch["messages"]]
            yield pd.DataFrame({"qid": batch["qid"], "reply": replies})

    return prompts.mapInPandas(run, "qid string, reply string")


def llm_expand_queries(topics: DataFrame, generator_factory, system_prompt: str = SYSTEM_PROMPT
                       ) -> DataFrame:
    """(qid, expansion) from generated replies."""
    replies = generate_replies(topics, generator_factory, system_prompt)
    return replies.select("qid", extract_expansion(F.col("reply")).alias("expansion"))


def reformulate_with_expansions(topics: DataFrame, expansions: DataFrame) -> DataFrame:
    """Join (qid, expansion) to the topics and append it to the query."""
    joined = topics.join(expansions, "qid", "left").withColumn(
        "expansion", F.coalesce(F.col("expansion"), F.lit("")))
    return joined.select("qid", "query", "expansion",
                         F.concat(F.col("query"), F.lit(" "), F.col("expansion"))
                         .alias("reformulated"))


def reformulations_per_topic(runs: DataFrame, topics: DataFrame) -> DataFrame:
    """(run_id, qid, n_reformulations): distinct reformulated texts of each of the ``topics``."""
    return (runs.join(topics.select("qid"), "qid", "left_semi").groupBy("run_id", "qid")
            .agg(F.count_distinct("reformulated_query").alias("n_reformulations")))


def run_variations(per_topic: DataFrame, runs: DataFrame, topics: DataFrame) -> DataFrame:
    """Each run's topics, its most reformulations of one, and the variation that follows from it.

    One reformulation per topic makes a run automatic, up to ``MOST_REFORMULATIONS`` interactive;
    more, or none at all, are invalid.
    """
    counts = per_topic.groupBy("run_id").agg(
        F.count("*").alias("n_topics"), F.max("n_reformulations").alias("most"),
        F.count_if(F.col("n_reformulations") > MOST_REFORMULATIONS).alias("n_over"))
    filled = runs.select("run_id").distinct().join(counts, "run_id", "left").fillna(0, ["n_topics", "most", "n_over"])
    variation = (F.when(F.col("most") == 1, "automatic")
                 .when(F.col("most").between(2, MOST_REFORMULATIONS), "interactive").otherwise("invalid"))
    total = topics.agg(F.count_distinct("qid").alias("_total"))
    # One row, so the cross join adds a column.
    return filled.crossJoin(F.broadcast(total)).select(
        "run_id", "n_topics", (F.col("_total") - F.col("n_topics")).alias("n_missing"), "most", "n_over",
        variation.alias("variation"))
