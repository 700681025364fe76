"""Block-split group pairing against the plain join, on small rows made up for the test."""
from shelfrank.operators.screening import corating_pairs_from_counts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sides(spark):
    # Key "hot" holds most rows on both sides; "lop" is large on the left only,
    # "tail" on the right only; a null key and repeated rows are included.
    left = [("hot", f"p{i}") for i in range(23)] + [("hot", "p1"), ("lop", "a"), ("lop", "b"),
            ("lop", "c"), ("one", "x"), (None, "n"), ("left_only", "z")]
    right = [("hot", f"q{i}", i % 3) for i in range(17)] + [("hot", "q2", 2), ("lop", "r", 0),
             ("one", "y", 1), ("one", "y", 1), ("tail", "t1", 0), ("tail", "t2", 1),
             ("tail", "t3", 2), (None, "m", 0)]
    return (spark.createDataFrame(left, "k string, a string"),
            spark.createDataFrame(right, "k string, b string, v int"))


def test_corating_pairs_unchanged_by_splitting(spark):
    counts = spark.createDataFrame(
        [("u1", p, 1 + p % 2) for p in range(1, 12)]
        + [("u2", 1, 3), ("u2", 5, 1), ("u3", 7, 2), ("u4", 2, 1), ("u4", 3, 4)],
        "user_id string, prod_id bigint, n bigint")
    plain = _rows(corating_pairs_from_counts(counts, block_rows=1_000_000))
    split = _rows(corating_pairs_from_counts(counts, block_rows=2))
    assert plain == split
    by_pair = {(p1, p2): n for p1, p2, n in plain}
    assert by_pair[(1, 5)] == 2 * 2 + 3 * 1
    assert by_pair[(2, 3)] == 1 * 2 + 1 * 4
    assert by_pair[(3, 2)] == by_pair[(2, 3)]
    assert all(p1 != p2 for p1, p2, _ in plain)
    assert len(plain) == 11 * 10



def test_stream_pair_deltas_unchanged_by_splitting(spark):
    from shelfrank.streaming.corating import pair_deltas
    # Made-up counts: user u1 is large in both the batch and the earlier counts.
    batch = spark.createDataFrame(
        [("u1", p, 1) for p in range(1, 8)] + [("u2", 3, 2), ("u3", 9, 1)],
        "user_id string, asin bigint, b bigint")
    earlier = spark.createDataFrame(
        [("u1", p, 2) for p in range(5, 12)] + [("u2", 4, 1), ("u4", 1, 3)],
        "user_id string, asin bigint, old bigint")
    plain = _rows(pair_deltas(batch, earlier, block_rows=1_000_000))
    split = _rows(pair_deltas(batch, earlier, block_rows=2))
    assert plain == split
    deltas = {(p1, p2): d for p1, p2, d in plain}
    # u1 after the batch: products 1-4 -> 1, 5-7 -> 3, 8-11 -> 2; before: 5-11 -> 2.
    assert deltas[(1, 2)] == 1 * 1
    assert deltas[(5, 6)] == 3 * 3 - 2 * 2
    assert deltas[(3, 4)] == 1 * 1 + 2 * 1


def test_mine_relationships_unchanged_by_splitting(spark):
    from shelfrank.operators.training import mine_relationships
    # Made-up labelled examples: query q1 is large, with repeated rows and several
    # exact matches; q2 is small.
    rows = ([("q1", f"P{i}", "E" if i % 3 == 0 else "SCI"[i % 3]) for i in range(12)]
            + [("q1", "P0", "E"), ("q2", "X", "E"), ("q2", "Y", "C"), ("q2", "X", "I")])
    usable = spark.createDataFrame(rows, "query_id string, product_id string, esci_label string")
    plain = _rows(mine_relationships(usable, block_rows=1_000_000))
    split = _rows(mine_relationships(usable, block_rows=2))
    assert plain == split
    assert ("X", "Y", "C") in plain and ("X", "X", "I") not in plain
    assert plain.count(("P3", "P0", "S")) == 2
