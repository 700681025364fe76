import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shelfrank.llm import components, simhash


def plain_fingerprint(text, width=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    other = [(-5, -7), (-7, -5), (-7, -7), (None, 3), (2000, 2001), (2001, 2002), (2002, 2000)]
    links = spark.createDataFrame(chain + star + other, "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    known = [p for p in chain + star + other if None not in p]
    want = components_of({n for p in known for n in p}, known)
    groups = {}
    for node, root in want.items():
        groups.setdefault(root, set()).add(node)
    assert set(got) == set(want)
    assert all(len({got[n] for n in group}) == 1 and got[min(group)] in group for group in groups.values())
    assert components.connected_components(links.limit(0)).count() == 0


def test_segment_keys_meet_for_all_close_fingerprints():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 64, 3000, np.uint64)
    other = one.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    keys = [{}, {}]
    for side, prints in zip(keys, (one, other)):
        for position, key in zip(*simhash.pair_keys(prints)):
            side.setdefault(position, set()).add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(one)))


def test_components_match_comparing_all_pairs(spark, texts):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    values = []
    for group in range(12):
        base = rng.choices(words, k=150)
        for copy in range(60 if group == 0 else 6):
            changed = list(base)
            for _ in range(copy % 4):
                changed[rng.randrange(150)] = rng.choice(words)
            values.append(" ".join(changed))
    values += [None, "", " \n", "One", "one", "One two", "a\x0bb", "a b", "x " * 20000, values[0]]
    docs = texts(values, first=10).withColumn("fingerprint", F.lit("clash"))
    prints = {10 + i: plain_fingerprint(t) for i, t in enumerate(values)}
    for distance in (4, 1):
        linked = [(a, b) for a in prints for b in prints
                  if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
        want = components_of(prints, linked)
        rows = simhash.near_duplicates(docs, max_distance=distance).collect()
        assert len(rows) == len(values)
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == want


def test_large_groups_are_linked_like_small_ones():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 64, 40, np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 9, np.uint64)) for c in centre]))
    links = np.concatenate(simhash.group_links(np.zeros(len(prints), np.int64), prints, 2))
    near = [(int(a), int(b)) for a in prints for b in prints if a < b and (int(a) ^ int(b)).bit_count() <= 2]
    nodes = [int(p) for p in prints]
    assert len(links) < len(prints)
    assert components_of(nodes, near) == components_of(nodes, [tuple(map(int, p)) for p in links])


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "d e"), (7, "a b c"), (9, None)], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(None, 7), (None, None), (7, 7), (9, 9)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
