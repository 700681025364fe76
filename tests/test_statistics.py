import math

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.statistics import log_gamma, t_test_p_value

# Critical values of Student's t from printed tables: degrees of freedom, t, two-sided probability.
TABLE = [(1, 12.706, 0.05), (2, 4.303, 0.05), (5, 2.571, 0.05), (10, 2.228, 0.05), (30, 2.750, 0.01), (120, 1.980, 0.05),
         (10, 4.587, 0.001), (1, 1.0, 0.5)]


def p_value(t, freedom):
    """By the finite series for whole degrees of freedom."""
    angle = math.atan(abs(t) / math.sqrt(freedom))
    cos, term, total = math.cos(angle), 1.0, 0.0
    for i in range(freedom % 2, freedom - 1, 2):
        total += term * cos ** i
        term *= (i + 1) / (i + 2)
    if freedom % 2:
        return 1 - 2 / math.pi * (angle + math.sin(angle) * total)
    return 1 - math.sin(angle) * total


def test_p_values(spark):
    cases = [(t, f) for f in (1, 2, 3, 7, 50, 999, 20_000) for t in (0.0, 1e-9, 0.01, -0.5, 1.0, 1.7, -3.0, 6.0)]
    rows = spark.createDataFrame(cases + [(t, f) for f, t, _ in TABLE], "t double, f long")
    got = {(r.t, r.f): r.p for r in rows.select("t", "f", t_test_p_value(F.col("t"), F.col("f")).alias("p")).collect()}
    for t, f in cases:
        assert got[t, f] == pytest.approx(p_value(t, f), rel=1e-6, abs=1e-11)
    for f, t, p in TABLE:
        assert got[t, f] == pytest.approx(p, rel=2e-3)
    far = rows.limit(1).select(t_test_p_value(F.lit(40.0), F.lit(10)).alias("p")).first().p
    assert far == pytest.approx(2.4e-12, rel=0.1)      # no digits lost in the tail


def test_log_gamma(spark):
    values = [0.5, 1.0, 1.5, 7.0, 500.5, 1e6]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", log_gamma(F.col("x")).alias("y")).collect()
    assert all(r.y == pytest.approx(math.lgamma(r.x), rel=1e-12, abs=1e-13) for r in rows)
