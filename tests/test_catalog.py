import pytest

from shelfrank.plans import catalog as pc
from tests.oracle import assert_same_rows

CASES = [
    (pc.read_product_meta, pc.READ_PRODUCT_META_SQL),
    (pc.validated_meta_records, pc.VALIDATED_META_RECORDS_SQL),
    (pc.build_catalog, pc.BUILD_CATALOG_SQL),
    (pc.check_constraints, pc.CHECK_CONSTRAINTS_SQL),
    (pc.assign_product_ids, pc.ASSIGN_PRODUCT_IDS_SQL),
    (pc.read_source_catalogs, pc.READ_SOURCE_CATALOGS_SQL),
    (pc.align_catalogs, pc.ALIGN_CATALOGS_SQL),
    (pc.merge_catalogs, pc.MERGE_CATALOGS_SQL),
    (pc.filter_corpus, pc.FILTER_CORPUS_SQL),
    (pc.collect_product_ids, pc.COLLECT_PRODUCT_IDS_SQL),
    (pc.category_stats, pc.CATEGORY_STATS_SQL),
    (pc.latest_product_records, pc.LATEST_PRODUCT_RECORDS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_number_queries_dense(spark, sf001):
    rows = pc.number_queries(spark, sf001).orderBy("qid").collect()
    assert [r.qid for r in rows] == list(range(1, len(rows) + 1))
    assert [r.asin for r in rows] == sorted(r.asin for r in rows)


def test_corpus_build_outputs(spark, sf001, tmp_out):
    corpus = pc.corpus_build(spark, sf001, tmp_out)
    assert_same_rows(corpus, sf001, pc.CORPUS_BUILD_SQL)
    ids = spark.read.parquet(f"{tmp_out}/product_ids").collect()
    assert len(ids) > 0
    catalog = spark.read.parquet(f"{tmp_out}/catalog")
    assert "category" in catalog.columns
    # A rerun replaces every output instead of appending.
    pc.corpus_build(spark, sf001, tmp_out)
    assert spark.read.parquet(f"{tmp_out}/product_ids").count() == len(ids)
