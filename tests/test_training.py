import glob
import gzip
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import training as tr
from shelfrank.plans import training as pt
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (pt.valid_product_ids, pt.VALID_PRODUCT_IDS_SQL),
    (pt.usable_examples, pt.USABLE_EXAMPLES_SQL),
    (pt.query_label_counts, pt.QUERY_LABEL_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def related(rows):
    """(product, other product, relation) of usable examples, query by query, with repeats."""
    queries, found = defaultdict(list), Counter()
    for row in rows:
        queries[row["query_id"]].append((row["product_id"], row["esci_label"]))
    for members in queries.values():
        for exact in (product for product, label in members if label == "E"):
            found.update((exact, other, "S" if label == "E" else label) for other, label in members if other != exact)
    return found


def chosen(relations, least):
    """Numbered products with at least ``least`` complements and substitutes: (number, product, C, S, I)."""
    sizes = defaultdict(Counter)
    for (product, _, relation), n in relations.items():
        sizes[product][relation] += n
    enough = sorted(p for p, n in sizes.items() if min(n["C"], n["S"]) >= least)
    return [(i + 1, p, sizes[p]["C"], sizes[p]["S"], sizes[p]["I"]) for i, p in enumerate(enough)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("least", [1, 5])
def test_training_data_matches_plain_version(spark, request, which, least):
    data_dir = request.getfixturevalue(which)
    cols, rows = duckdb_rows(data_dir, pt.USABLE_EXAMPLES_SQL)
    relations = related(dict(zip(cols, row)) for row in rows)
    items = chosen(relations, least)
    assert items or (which, least) == ("sf001", 5)
    usable = pt.usable_examples(spark, data_dir).cache()
    found = tr.training_items(tr.relationship_counts(usable), least, least).select("q_id", "ref_asin", "C", "S", "I").cache()
    assert sorted(map(tuple, found.collect())) == items
    queries = [tuple(r) for r in tr.training_queries(found).orderBy("sort_key").select("qno", "ref_asin").collect()]
    assert queries == [(f"{n}{t}", p) for n, p, *_ in items for t in "SC"]
    number = {p: n for n, p, *_ in items}
    judged = Counter()
    for (product, other, relation), times in relations.items():
        for topic in "CS" if product in number else "":
            judged[f"{number[product]}{topic}", 0, other, int(relation == topic)] += times
    qrels = tr.training_qrels(found, usable).select("qno", "iter", "tgt_asin", "rel")
    assert Counter(map(tuple, qrels.collect())) == judged


def test_mined_jobs_match_plain_version(spark, odd):
    cols, rows = duckdb_rows(odd, pt.USABLE_EXAMPLES_SQL)
    relations = related(dict(zip(cols, row)) for row in rows)
    assert Counter(map(tuple, pt.mine_relationships(spark, odd).collect())) == relations
    items = chosen(relations, 5)
    assert [tuple(r) for r in pt.training_items(spark, odd).select("q_id", "ref_asin", "C", "S", "I").collect()] == items
    assert pt.training_queries(spark, odd).count() == 2 * len(items)
    number = {p for _, p, *_ in items}
    assert pt.training_qrels(spark, odd).count() == 2 * sum(n for (p, *_), n in relations.items() if p in number)


def _worked_example(spark):
    rows = [(1, "p1", "E"), (1, "p2", "E"), (1, "p3", "S"), (1, "p4", "C"), (1, "p5", "I"),
            (2, "p1", "E"), (2, "p4", "S")]
    return spark.createDataFrame(
        [(i, q, f"q{q}", p, "us", lab) for i, (q, p, lab) in enumerate(rows)],
        "example_id bigint, query_id bigint, query string, product_id string, "
        "product_locale string, esci_label string")


def test_hand_worked_relationships(spark):
    usable = _worked_example(spark)
    assert tr.mine_relationships(usable).count() == 9
    counts = {r.ref_asin: (r.I, r.S, r.C) for r in tr.relationship_counts(usable).collect()}
    assert counts == {"p1": (1, 3, 1), "p2": (1, 2, 1)}
    items = tr.training_items(tr.relationship_counts(usable), min_c=1, min_s=3)
    assert [(r.q_id, r.ref_asin) for r in items.collect()] == [(1, "p1")]
    assert [r.qno for r in tr.training_queries(items).orderBy("sort_key").collect()] == ["1S", "1C"]
    qrels = tr.training_qrels(items, usable)
    assert qrels.count() == 10
    p4 = {(r.qno, r.rel) for r in qrels.where(F.col("tgt_asin") == "p4").collect()}
    assert p4 == {("1C", 1), ("1C", 0), ("1S", 1), ("1S", 0)}


def test_counts_match_pair_table(spark, sf001):
    usable = pt.usable_examples(spark, sf001)
    brute = (tr.mine_relationships(usable).groupBy("ref_asin")
             .agg(*[F.count_if(F.col("rel_type") == t).alias(t) for t in ["I", "S", "C"]]))
    fast = tr.relationship_counts(usable)
    assert sorted(map(tuple, brute.collect())) == sorted(map(tuple, fast.collect()))


def test_training_data_build_files(spark, sf001, tmp_out):
    items = pt.training_data_build(spark, sf001, tmp_out, min_c=1, min_s=1)
    n_items = items.count()
    assert n_items > 0
    lines = []
    for path in sorted(glob.glob(f"{tmp_out}/queries.tsv.gz/part-*")):
        with gzip.open(path, "rt", encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    qids = [int(line.split("\t")[0][:-1]) for line in lines]
    assert qids == sorted(qids)
    qrels = []
    for path in sorted(glob.glob(f"{tmp_out}/qrels.tsv.gz/part-*")):
        with gzip.open(path, "rt", encoding="utf-8") as fh:
            qrels += fh.read().splitlines()
    suffixes = [line.split("\t")[0][-1] for line in qrels]
    assert suffixes == sorted(suffixes)
    n = spark.read.parquet(f"{tmp_out}/example_count").first()[0]
    assert n == spark.read.parquet(f"{sf001}/query_examples.parquet").count()
