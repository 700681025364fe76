import pytest

from shelfrank.operators import recommendation as rec
from shelfrank.plans import recommendation as pr
from tests.oracle import assert_same_rows

CASES = [
    (pr.validate_runs, pr.VALIDATE_RUNS_SQL),
    (pr.pool_runs, pr.POOL_RUNS_SQL),
    (pr.relation_ndcg, pr.RELATION_NDCG_SQL),
    (pr.average_ndcg, pr.AVERAGE_NDCG_SQL),
    (pr.pool_ndcg, pr.POOL_NDCG_SQL),
    (pr.label_agreement, pr.LABEL_AGREEMENT_SQL),
    (pr.list_diversity, pr.LIST_DIVERSITY_SQL),
    (pr.label_distribution, pr.LABEL_DISTRIBUTION_SQL),
    (pr.rec_run_scoring, pr.REC_RUN_SCORING_SQL),
    (pr.run_file_roundtrip, pr.RUN_FILE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql, places=9)


def test_recommendation_lists_shape(spark, sf001):
    run = pr.recommendation_lists(spark, sf001).cache()
    lists = run.groupBy("qid").count().collect()
    assert lists, "no lists built"
    for row in lists:
        limit = rec.R_LIST_SIZE if row.qid.endswith("R") else rec.CS_LIST_SIZE
        assert row["count"] <= limit
    bad = run.where(run.qid.endswith("R") & ~run.iter.isin("C", "S")).count()
    assert bad == 0
    assert run.groupBy("qid", "doc_id").count().where("count > 1").count() == 0


def test_hand_worked_list_scores(spark):
    topics = spark.createDataFrame([("T1",)], "qid string")
    run = spark.createDataFrame(
        [("r", "T1C", "0", "a", 1, 3.0), ("r", "T1C", "0", "b", 2, 2.0),
         ("r", "T1C", "0", "a", 3, 1.0),
         ("r", "T1R", "C", "a", 1, 2.0), ("r", "T1R", "S", "b", 2, 1.0)],
        "run_id string, qid string, iter string, doc_id string, rank int, score double")
    judgments = spark.createDataFrame(
        [("T1", 0, "a", "C2"), ("T1", 0, "a", "C0"), ("T1", 0, "b", "C1"), ("T1", 0, "c", "S2")],
        "qid string, iter int, asin string, code string")
    lists = rec.rec_lists(run, topics)
    judged = rec.coded_judgments(judgments)
    values = {r.qid: r.value for r in rec.relation_ndcg(lists, judged).collect()}
    assert values == {"T1C": pytest.approx(1.0)}
    pool = {r.qid: r.value for r in rec.pool_ndcg(lists, judged).collect()}
    # Gains: a = 3 (right relation), b = 2 * 0.5 (wrong relation); ideal 3, 3, 2.
    import math
    ideal = 3 + 3 / math.log2(3) + 2 / math.log2(4)
    assert pool["T1R"] == pytest.approx((3 + 1 / math.log2(3)) / ideal)


def test_missing_score_does_not_hide_a_rise(spark):
    rows = [("a", "1", r, s) for r, s in [(1, 5.0), (2, None), (3, 6.0)]]
    rows += [("b", "1", r, s) for r, s in [(1, 5.0), (2, None), (3, 4.0)]]
    run = spark.createDataFrame([(q, "Q0", f"d{k}", k, s, n) for n, q, k, s in rows],
                                "qid string, iter string, doc_id string, rank int, score double, run_id string")
    topics = spark.createDataFrame([("1", "t")], "qid string, query string")
    rec_topics = spark.createDataFrame([("z", "A")], "qid string, query_asin string")
    broken = rec.validate_runs(run, rec_topics, topics).collect()
    assert [(r.run_id, r.rule) for r in broken] == [("a", "rank_order")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corating_baseline(spark, request, which, tmp_out):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(pr.corating_baseline(spark, data_dir, tmp_out), data_dir, pr.CORATING_BASELINE_SQL)
    assert_same_rows(spark.read.parquet(f"{tmp_out}/ndcg"), data_dir, pr.CORATING_NDCG_SQL)


def test_corated_products_with_one_very_active_user(spark):
    """Splitting users into blocks changes nothing, and equal scores go by product."""
    rows = [("all", f"P{i:02}") for i in range(40)] + [("u1", "P00"), ("u1", "P07"), ("u2", "P01"), ("u2", "P02")]
    raters = spark.createDataFrame(rows, "user_id string, asin string")
    queries = spark.createDataFrame([("P00",), ("P01",), ("none",)], "query_asin string")
    candidates = raters.select("asin").distinct().where("asin <> 'P03'")
    plain, split = ([tuple(r) for r in rec.corated_products(raters, queries, candidates, 5, n).orderBy("query_asin", "rank").collect()]
                    for n in (1000, 3))
    assert plain == split
    assert plain[:3] == [("P00", 1, "P07", 2, 1.0), ("P00", 2, "P04", 1, 0.5), ("P00", 3, "P05", 1, 0.5)]
    assert len(plain) == 10
