import csv
import gzip
import json
import os
from collections import Counter

import duckdb

from shelfrank.plans.catalog import read_source_catalogs
from shelfrank.plans.recommendation import read_rec_queries
from shelfrank.sources import files


def _rows(data_dir, sql):
    con = duckdb.connect()
    for name in ("product_meta", "item_ratings", "market_catalog", "rec_topics",
                 "rec_judgments", "eval_reports"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def test_meta_files_round_trip(spark, sf001, tmp_out):
    rows = _rows(sf001, "SELECT * FROM product_meta ORDER BY line_seq")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"].replace(".zst", ".gz"), []).append(r)
    for name, recs in by_file.items():
        with gzip.open(os.path.join(tmp_out, name), "wt", encoding="utf-8") as fh:
            for r in recs:
                rec = {k: r[k] for k in ("parent_asin", "title", "categories", "description",
                                         "features", "rating_number", "images")}
                rec["details"] = None if r["details"] is None else json.loads(r["details"])
                fh.write(json.dumps(rec, ensure_ascii=False) + "\n")
    got = files.read_meta_files(spark, tmp_out).collect()
    assert len(got) == len(rows)

    def key(asin, title, details, images):
        parsed = None if details is None else json.dumps(json.loads(details))
        return (asin, title, parsed, json.dumps(images, sort_keys=True))

    want = Counter(key(r["parent_asin"], r["title"], r["details"], r["images"]) for r in rows)
    have = Counter(key(r.parent_asin, r.title, r.details,
                       None if r.images is None else [i.asDict() for i in r.images]) for r in got)
    assert have == want
    # Within a file, read order follows the original record order.
    for name, recs in by_file.items():
        read = [r.parent_asin for r in sorted(got, key=lambda r: r.line_seq)
                if r.source_file == name]
        assert read == [r["parent_asin"] for r in recs]


def test_rating_files_round_trip(spark, sf001, tmp_out):
    rows = _rows(sf001, "SELECT * FROM item_ratings")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, recs in by_file.items():
        with gzip.open(os.path.join(tmp_out, name), "wt", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["user_id", "parent_asin", "rating", "timestamp"])
            for r in recs:
                w.writerow([r["user_id"], r["parent_asin"],
                            "" if r["rating"] is None else repr(r["rating"]),
                            "" if r["timestamp"] is None else r["timestamp"]])
    got = Counter(tuple(r) for r in files.read_rating_files(spark, tmp_out).collect())
    want = Counter((r["user_id"], r["parent_asin"], r["rating"], r["timestamp"],
                    r["source_file"]) for r in rows)
    assert got == want


def test_market_catalog_csv_round_trip(spark, sf001, tmp_out):
    rows = _rows(sf001, 'SELECT id, title, "desc", brand, locale FROM market_catalog')
    path = os.path.join(tmp_out, "market.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL)
        w.writerow(["id", "title", "desc", "brand", "locale"])
        for r in rows:
            w.writerow(["" if v is None else v for v in r.values()])

    def blank_null(v):
        return None if v in ("", None) else v

    got = Counter(tuple(blank_null(v) for v in r)
                  for r in files.read_market_catalog(spark, path).collect())
    want = Counter(tuple(blank_null(v) for v in r.values()) for r in rows)
    assert got == want


def test_rec_topics_with_and_without_header(spark, sf001, tmp_out):
    rows = _rows(sf001, "SELECT qid, query_asin, description, product_title FROM rec_topics")
    want = Counter(tuple(r.values()) for r in rows)
    for header in (True, False):
        path = os.path.join(tmp_out, f"topics-{header}.tsv")
        with open(path, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, delimiter="\t", quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
            if header:
                w.writerow(["Query_id", "Query ASIN", "Description", "Product Title"])
            for r in rows:
                w.writerow(r.values())
        got = Counter(tuple(r) for r in files.read_rec_topics(spark, path).collect())
        assert got == want


def test_qrels_and_report_files(spark, sf001, tmp_out):
    judged = _rows(sf001, "SELECT qid, iter, asin, code FROM rec_judgments")
    path = os.path.join(tmp_out, "rec.qrels")
    with open(path, "w") as fh:
        for r in judged:
            fh.write(f"{r['qid']} {r['iter']} {r['asin']} {r['code']}\n")
        fh.write("\n")
    got = Counter(tuple(r) for r in files.read_qrels(spark, path, coded=True).collect())
    assert got == Counter((r["qid"], r["asin"], r["code"]) for r in judged)

    lines = _rows(sf001, "SELECT file_name, line FROM eval_reports ORDER BY line_id")
    folder = os.path.join(tmp_out, "reports")
    os.makedirs(folder)
    for r in lines:
        with open(os.path.join(folder, r["file_name"]), "a", encoding="utf-8") as fh:
            fh.write(r["line"] + "\n")
    from shelfrank.plans.analysis import run_metric_lines
    want = Counter(tuple(r)[1:] for r in run_metric_lines(spark, sf001).collect())
    got = Counter(tuple(r)[1:] for r in files.read_run_metrics(spark, folder).collect())
    assert got == want


# Made-up values that a careless reader or writer changes.
ODD_TEXTS = ["", " a ", 'say "hi"', "a,b\tc", "two\nlines\r\nmore\r", "back\\slash\\", "007", "null", "NaN", "é", '"', "#x"]


def _table(spark, folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_query_files_keep_odd_values(spark, tmp_out):
    header = tuple(files.TOPIC_HEADER)
    rows = [(f"0{i}", a, b, a + b) for i, (a, b) in enumerate(zip(ODD_TEXTS, reversed(ODD_TEXTS)))]
    rows += [header, ("", "", "", "")]
    _table(spark, tmp_out, "rec_topics", rows, "qid string, query_asin string, description string, product_title string")
    assert Counter(map(tuple, read_rec_queries(spark, tmp_out).collect())) == Counter(rows)


def test_source_catalogs_keep_odd_values(spark, tmp_out):
    texts = [None, *ODD_TEXTS, "long " * 500_000]
    market = [(a, b, a, b, "US") for a, b in zip(texts, reversed(texts))]
    _table(spark, tmp_out, "market_catalog", market, "id string, title string, `desc` string, brand string, locale string")
    _table(spark, tmp_out, "labeled_catalog", [], "product_id string, product_title string, product_description string, "
           "product_bullet_point string, product_brand string, product_locale string")
    got = read_source_catalogs(spark, tmp_out, f"{tmp_out}/out").select("id", "title", "desc", "brand", "locale").collect()
    assert Counter(map(tuple, got)) == Counter(market)
    with open(f"{tmp_out}/out/market/market.csv.zst", "rb") as fh:
        assert fh.read(4) == b"\x28\xb5\x2f\xfd"      # how zstd data begins
