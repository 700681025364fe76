import pytest

from shelfrank.operators import screening as scr


def test_hand_worked_corates(spark):
    screened = spark.createDataFrame([(i + 1, p) for i, p in enumerate("abcdef")],
                                     "prod_id bigint, asin string")
    ratings = spark.createDataFrame(
        [("u1", "a"), ("u1", "b"), ("u1", "c"), ("u2", "a"), ("u2", "b"),
         ("u3", "d"), ("u4", "e"), ("u5", "f")], "user_id string, parent_asin string")
    c = {(r.prod1, r.prod2): r.n_corates for r in scr.corating_counts(ratings, screened).collect()}
    assert c == {(1, 2): 2, (2, 1): 2, (1, 3): 1, (3, 1): 1, (2, 3): 1, (3, 2): 1}
