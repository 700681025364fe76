from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, tree string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def steps_of(levels, at):
    for level in levels[:-1]:
        first = at // 8 * 8
        yield level[first:at], level[at + 1:first + 8]
        at //= 8


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for group in groups.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
    trees = [levels_of([leaf_of(r) for r in groups[g]]) for g in order]
    top = levels_of([t[-1][0] for t in trees])
    for k, g in enumerate(order):
        for i, row in enumerate(groups[g]):
            steps = [*steps_of(trees[k], i), *steps_of(top, k)]
            yield row[0], leaf_of(row), trees[k][-1][0], top[-1][0], str(steps)


def proven(docs, **options):
    return [(r.doc_id, r.leaf, r.subroot, r.root, str([(s.before, s.after) for s in r.steps]))
            for r in merkle.manifest(docs, COLUMNS, **options).collect()]


# Sizes of the groups: none full, one record, exact powers of the fan-out, and one past them.
@pytest.mark.parametrize("sizes", [[1], [2, 1], [8, 9, 64, 65], [3] * 11, [700]])
def test_matches_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000, None if g == 1 else f"é{g}", "Text\n" * (i % 3)) for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    assert Counter(proven(docs)) == Counter(expected(rows))


def test_odd_rows(spark):
    rows = [(None, "a", None), (None, "a", None), (1, "a", ""), (1, "a", "x"), (1, "a", "x"), (2, None, "y" * 300_000),
            (3, "", "z"), (-4, "a", "-")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert Counter(proven(docs)) == Counter(expected(rows))
    assert proven(docs.limit(0)) == []


def test_an_altered_record_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"Text {i}", None, None) for i in range(100)], SCHEMA)
    now = merkle.record_digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") % 9 == 0, "text ?").otherwise(F.col("text")))
    found = merkle.manifest(docs.withColumn("now", now), COLUMNS, keep=("now",))
    for r in found.select("doc_id", (merkle.fold(F.col("now"), F.col("steps")) == F.col("root")).alias("ok")).collect():
        assert r.ok == (r.doc_id % 9 != 0)
