import math

import pytest

from shelfrank.operators import analysis as an
from shelfrank.plans import analysis as pa
from shelfrank.plans import recommendation as pr
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (pa.run_metric_lines, pa.RUN_METRIC_LINES_SQL),
    (pa.pivot_metrics, pa.PIVOT_METRICS_SQL),
    (pa.metric_names, pa.METRIC_NAMES_SQL),
    (pa.select_metric, pa.SELECT_METRIC_SQL),
    (pa.ndcg_by_category, pa.NDCG_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _check_summary(rows, data_dir):
    cols, expected = duckdb_rows(data_dir, pa.METRIC_SUMMARY_MEANS_SQL)
    want = {(r[0], r[1], r[2]): r[3:] for r in expected}
    got = {(r.measure, r.team, r.Ranking): r for r in rows}
    assert set(got) == set(want)
    for key, (n, mean, sd) in want.items():
        r = got[key]
        assert r.n == n and r.mean == pytest.approx(mean, abs=1e-9)
        if n == 1:
            assert r.ci_low == r.mean and r.ci_high == r.mean
            continue
        half, slack = 1.96 * sd / math.sqrt(n), 0.3 * sd / math.sqrt(n) + 1e-12
        assert abs(r.ci_low - (mean - half)) <= slack, (key, r, mean, sd)
        assert abs(r.ci_high - (mean + half)) <= slack, (key, r, mean, sd)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_metric_summary_interval(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _check_summary(pa.metric_summary(spark, data_dir).collect(), data_dir)


def test_run_analysis_outputs(spark, sf001, tmp_out):
    _check_summary(pa.run_analysis(spark, sf001, tmp_out).collect(), sf001)
    assert_same_rows(spark.read.parquet(f"{tmp_out}/label_distribution"), sf001,
                     pr.LABEL_DISTRIBUTION_SQL)
    assert_same_rows(spark.read.parquet(f"{tmp_out}/pivot_metrics"), sf001, pa.PIVOT_METRICS_SQL)
    assert spark.read.parquet(f"{tmp_out}/category_summary").count() > 0


def test_bootstrap_is_reproducible_and_sane(spark):
    rows = [(i, "g", float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10] * 5)]
    df = spark.createDataFrame(rows, "line_id long, grp string, value double")
    a = an.bootstrap_summary(df, ["grp"]).collect()[0]
    b = an.bootstrap_summary(df, ["grp"]).collect()[0]
    assert a == b
    assert a.ci_low < a.mean < a.ci_high


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_compare_systems(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = pa.compare_systems(spark, data_dir)
    assert_same_rows(found.drop("p_value"), data_dir, pa.COMPARE_SYSTEMS_SQL)


def test_compare_made_up_systems(spark):
    values = {"a": [0.5, 0.7, 0.9, 0.4], "b": [0.4, 0.7, 0.6, 0.2], "c": [0.4, 0.6, 0.8, 0.3], "d": [0.1]}
    rows = [(i, team, "related", f"q{i}", "nDCG_10", v) for team, vs in values.items() for i, v in enumerate(vs)]
    rows += [(99, "d", "related", "q1", "nDCG_10", math.nan), (99, "d", "related", "q2", "nDCG_10", None)]
    lines = spark.createDataFrame(rows, "line_id long, team string, version string, query string, metric string, value double")
    got = {r.team_a + r.team_b: r for r in an.compare_systems(lines).collect()}
    assert len(got) == 6
    ab = got["ab"]
    # Differences 0.1, 0, 0.3, 0.2: mean 0.15, t = 0.15 / (0.129099 / 2) = 2.3238 with 3 degrees of freedom.
    assert (ab.n, ab.higher_a, ab.higher_b) == (4, 3, 0)
    assert (ab.mean_diff, ab.p_value) == (pytest.approx(0.15), pytest.approx(0.1027, abs=2e-4))
    assert got["ac"].p_value is None and got["ad"].p_value is None and got["ad"].n == 1
