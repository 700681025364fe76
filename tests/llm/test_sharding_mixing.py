import math
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from shelfrank.llm import mixing, sharding

ODD = ["a b", None, "", "a b", "é\tü\n", "x" * 5000]


def test_shards_are_dense_and_grow_consistently(spark, texts):
    docs = texts(ODD * 300).withColumn("shard", F.lit("clash"))
    for shards in (1, 3, 100):
        rows = sharding.assign_shards(docs, shards).collect()
        assert len(rows) == len(ODD) * 300
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
            assert r.grown_shard in (r.shard, shards)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert set(slots) <= set(range(shards))
        assert max(map(len, slots.values())) < len(rows) / shards + 6 * math.sqrt(len(rows) / shards) + 1


def test_jump_walks_as_defined(spark):
    """The column expression takes the same jumps as a loop over the same draws."""
    keys = list(range(200))
    draws = {(r.k, r.i): ((r.h % (1 << 64)) >> 11) for r in spark.range(200).crossJoin(
        spark.range(1, 90).withColumnRenamed("id", "i")).select(
            F.col("id").alias("k"), "i", F.xxhash64("id", F.col("i").cast("int")).alias("h")).collect()}
    for shards in (1, 8, 80):
        got = {r.id: r.s for r in spark.range(200).select(
            "id", sharding.jump_shard(F.col("id"), shards).alias("s")).collect()}
        for key in keys:
            here, ahead, step = 0, 0, 0
            while ahead < shards:
                step += 1
                here, ahead = ahead, int((ahead + 1) / ((draws[key, step] + 1) / 2 ** 53))
            assert got[key] == here


def test_equal_ids_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (5, "b"), (5, "c")], "doc_id long, text string")
    rows = sharding.assign_shards(docs, 4).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 4
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if rest * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: rest * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_targets(spark, texts):
    values = [" ".join(["w"] * (1 + i % 37)) for i in range(4000)] + [None, "", " \t\n"]
    docs = texts(values, sources=("b", "a", None, "Z", "é", "a", "a", "a"))
    docs = docs.withColumns({name: F.lit("clash") for name in ("copies", "target", "source_size", "_part", "_id")})
    plan = mixing.mixing_plan(docs)
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix_sources(sized, plan, ["doc_id", "source", "size"]).collect()
    assert len(rows) == len(values)
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len((values[r.doc_id] or "").split())
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    target = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source])
    assert all(abs(taken[s] - target[s]) <= 37 for s in sizes)
    again = mixing.mix_sources(sized, mixing.mixing_plan(docs), ["doc_id", "source", "size"]).collect()
    assert Counter(rows) == Counter(again)


def test_mix_without_words(spark, texts):
    for docs in (texts([]), texts([None, ""])):
        rows = mixing.mix_sources(docs, mixing.mixing_plan(docs), ["doc_id"]).collect()
        assert all(r.copies == 0 and r.target == 0 for r in rows)


def test_xxhash_agrees(spark):
    text = "some words"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % (1 << 64) == xxhash.xxh64_intdigest(text, 42)
