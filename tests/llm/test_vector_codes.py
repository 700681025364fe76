import math

import numpy as np
import pytest

from shelfrank.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def nearest(points, rows):
    squares = ((rows[:, None, :] - points[None]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


@pytest.mark.parametrize("spread", [0, 1, 3, 200, 1 << 23])
def test_tree_finds_the_same_entries_as_comparing_all(spread):
    """Small spreads make many equal distances, large ones leave the range of exact floats."""
    draw = np.random.default_rng(spread)
    for n in (1, 2, 13, 256):
        centres = draw.integers(-spread, spread + 1, (8, 5)) * 10 % (1 << 24)
        points = centres[draw.integers(0, 8, n)] + draw.integers(-spread, spread + 1, (n, 5)) // 4
        rows = np.vstack([points, draw.integers(-spread, spread + 1, (300, 5))])
        number, square = vector_codes.Gnat.over(points, np.arange(n)).nearest(rows)
        entry, least = nearest(points, rows)
        assert (number == entry).all() and (square == least).all()


def test_tree_rules_out_groups():
    """Of clustered entries, far fewer than all are compared."""
    draw = np.random.default_rng(5)
    points = np.repeat(draw.integers(-10_000, 10_000, (16, 4)), 16, axis=0) + draw.integers(-9, 10, (256, 4))
    seen, squares = [], vector_codes._squares
    with pytest.MonkeyPatch.context() as patch:
        tree = vector_codes.Gnat.over(points, np.arange(256))
        patch.setattr(vector_codes, "_squares", lambda a, b: seen.append(len(a) * len(b)) or squares(a, b))
        tree.nearest(points)
    assert sum(seen) < 256 * 256 / 4


def expected(rows):
    """(id, code, error) and codebooks by comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    whole = np.array([[math.floor(1024 * x) for x in r[1]] for r in rows])
    codes, errors, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for _ in range(4):
            entry, _ = nearest(book, part)
            for k in set(entry.tolist()):
                book[k] = part[entry == k].sum(axis=0) // (entry == k).sum()
        entry, square = nearest(book, part)
        codes.append(entry)
        errors = errors + square
        books.append(book)
    return {r[0]: (list(c), e) for r, c, e in zip(rows, zip(*codes), errors)}, books


@pytest.mark.parametrize("n", [1, 40, 700])
def test_codes_match_a_plain_version(spark, n):
    draw = np.random.default_rng(n)
    rows = [(i * 3 % 1000, (draw.normal(size=8) * 0.2).round(2).astype(np.float32).tolist(), None if i % 5 == 0 else i % 3)
            for i in range(n)]
    rows += [(2001, None, 1), (2002, [0.1] * 7 + [None], 1), (2003, [math.nan] * 8, 1), (2004, [math.inf] * 8, 2)]
    vectors = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    books = vector_codes.fit_codebooks(vectors)
    codes, expected_books = expected(rows)
    assert all((a == b).all() for a, b in zip(books, expected_books))
    coded = vector_codes.encode_vectors(vectors, books, keep=("vec_id", "label"))
    found = vector_codes.with_label_error(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == n
    for r in found:
        assert r.label_error == sum(o.error for o in found if o.label == r.label)


def test_odd_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).collect() == []
    rows = [(None, [3e38] * 6), (1, [0.5] * 6), (1, [0.5] * 6), (2, []), (3, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    coded = vector_codes.encode_vectors(vectors, vector_codes.fit_codebooks(vectors)).collect()
    assert len(coded) == 5
    assert {r.vec_id for r in coded if r.code is None} == {2, 3}
    assert [r.error for r in coded if r.vec_id == 1] == [0, 0]
