import math
import os
import re

import duckdb
import pytest

from shelfrank.functions.text import ENGLISH_STOP_WORDS, english_stem
from shelfrank.operators import evaluation as ev
from shelfrank.plans import search as ps
from shelfrank.sources.sinks import read_run_files
from tests.oracle import assert_same_rows

CASES = [
    (ps.read_qrels, ps.READ_QRELS_SQL),
    (ps.search_topics, ps.SEARCH_TOPICS_SQL),
    (ps.build_index, ps.BUILD_INDEX_SQL),
    (ps.document_vectors, ps.DOCUMENT_VECTORS_SQL),
    (ps.bm25_search, ps.BM25_SEARCH_SQL),
    (ps.ndcg_at_k, ps.NDCG_AT_K_SQL),
    (ps.recall_at_k, ps.RECALL_AT_K_SQL),
    (ps.inferred_ap, ps.INFERRED_AP_SQL),
    (ps.average_precision, ps.AVERAGE_PRECISION_SQL),
    (ps.task_completion_ndcg, ps.TASK_COMPLETION_NDCG_SQL),
    (ps.essential_recall, ps.ESSENTIAL_RECALL_SQL),
    (ps.evaluate_run, ps.EVALUATE_RUN_SQL),
    (ps.best_reformulation, ps.BEST_REFORMULATION_SQL),
    (ps.search_baseline, ps.SEARCH_BASELINE_SQL),
    (ps.hard_queries, ps.HARD_QUERIES_SQL),
    (ps.product_coverage, ps.PRODUCT_COVERAGE_SQL),
    (ps.category_diversity, ps.CATEGORY_DIVERSITY_SQL),
    (ps.search_run_scoring, ps.SEARCH_RUN_SCORING_SQL),
    (ps.reformulation_limits, ps.REFORMULATION_LIMITS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def english(text):
    """The text's English terms by plain string handling, joined by blanks."""
    words = re.findall(r"[^\W_]+", re.sub(r"(?<=[^\W_])['\u2019]s(?![^\W_])", "", text.lower()))
    return " ".join(english_stem(w) for w in words if w not in ENGLISH_STOP_WORDS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_english_baseline_equals_plain_one_over_stems(spark, request, which, tmp_out):
    """Searching stemmed texts with the plain analyser is the English search of the original ones."""
    source = request.getfixturevalue(which)
    con = duckdb.connect()
    con.create_function("english", english, [str], str)
    con.execute(f"""COPY (SELECT doc_id, '' AS title, english(coalesce(title, '') || ' ' || contents) AS contents
                          FROM '{source}/collection_docs.parquet') TO '{tmp_out}/collection_docs.parquet'""")
    con.execute(f"""COPY (SELECT qid AS line_no, qid || chr(9) || english(query) || ' .' AS line
                          FROM ({ps.SEARCH_TOPICS_SQL.replace("topic_lines", f"'{source}/topic_lines.parquet'")}))
                    TO '{tmp_out}/topic_lines.parquet'""")
    con.execute(f"COPY (FROM '{source}/search_judgments.parquet') TO '{tmp_out}/search_judgments.parquet'")
    found = ps.analyser_comparison(spark, source)
    assert_same_rows(found.selectExpr("measure", "plain AS value"), source, ps.SEARCH_BASELINE_SQL)
    assert_same_rows(found.selectExpr("measure", "english AS value"), tmp_out, ps.SEARCH_BASELINE_SQL)


def test_values_of_one_hand_worked_list(spark):
    run = spark.createDataFrame([("r", "q", d, s) for d, s in [("a", 9.0), ("b", 8.0), ("c", 7.0), ("d", None), ("b", 1.0)]],
                                "run_id string, qid string, doc_id string, score double")
    judgments = spark.createDataFrame([("q", "a", -1), ("q", "b", 3), ("q", "c", 0), ("q", "d", 1), ("q", "e", 1)],
                                      "qid string, doc_id string, rel int")
    wanted = [ev.ndcg(3), ev.recall(3), ev.average_precision(), ev.essential_recall(), ev.task_completion_ndcg(2)]
    row = ev.list_values(ev.judged_hits(run, judgments), judgments, wanted).first()
    ideal = 3 + 1 / math.log2(3)
    assert row.ndcg_cut_3 == pytest.approx(3 / math.log2(3) / (ideal + 0.5))
    assert (row.recall_3, row.essential_recall_10) == pytest.approx((1 / 3, 1))
    assert row.map == pytest.approx((1 / 2 + 2 / 4) / 3)
    assert row.tc_ndcg_2 == pytest.approx(7 / math.log2(3) / (7 + 1 / math.log2(3)))


def test_hits_are_shuffled_once_to_be_evaluated(spark, tmp_out):
    rows = [("q", "a", 1, 2.0), ("q", "a", 2, 1.0), ("q", "b", 3, None), (None, "a", 1, 1.0), ("r", "a", 1, 1.0)]
    spark.createDataFrame(rows, "qid string, doc_id string, rank int, score double").write.parquet(f"{tmp_out}/hits")
    topics = spark.createDataFrame([("q",), ("s",), (None,)], "qid string")
    (spark.createDataFrame([("q", "b", 1), ("q", "c", 1), ("s", "a", 1), (None, "a", 1)], "qid string, doc_id string, rel int")
     .write.parquet(f"{tmp_out}/judgments"))
    hits, judgments = (spark.read.parquet(f"{tmp_out}/{name}") for name in ("hits", "judgments"))
    values = ps.evaluate_search_run(hits, topics, judgments, measures=[ev.recall(10)])
    assert sorted(values.select("qid", "value").collect()) == [("q", 0.5), ("s", 0.0)]
    lines = values._jdf.queryExecution().executedPlan().toString().splitlines()
    depth, above = [re.search(r"\w|\*", line).start() for line in lines], 0
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "score" in line)
    for i in range(at, -1, -1):
        if depth[i] < depth[at]:
            at, above = i, above + ("Exchange hashpartitioning" in lines[i])
    assert above == 1


def test_run_file_of_a_search_is_compressed_and_whole(spark, data_root, tmp_out):
    ps.search_baseline(spark, os.path.join(data_root, "sf0.001"), tmp_out)
    assert os.listdir(os.path.join(tmp_out, "run")) == ["bm25.gz"]
    columns = ["qid", "doc_id", "rank", "score"]
    hits = spark.read.parquet(os.path.join(tmp_out, "run_table")).select(columns).collect()
    assert hits and sorted(read_run_files(spark, os.path.join(tmp_out, "run")).select(columns).collect()) == sorted(hits)
