import base64
import os
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfrank.llm import bpe, jobs, sketch

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(jobs.tokenizer_path())


def test_encoding_matches_tiktoken(ranks, monkeypatch):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(bpe, "MAX_STRETCHES", 500)
    encoder, rng = bpe.Encoder(ranks), random.Random(3)
    encoder.transducer.max_states = 2000
    parts = ["a", " ", "  ", "\n", "\t", "'s", "'", "the", "ing", "\x1c", "\x85", "　", "é", "日本", "1", "23", "!!",
             "====", "-", "ababab", "aaaaaaa", "​", "🙂", "Ünï", "<|endoftext|>", "er", "tion"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(8000)]
    texts += ["a" * 20_000, " " * 5000 + "x", "=" * 3001, "ab" * 5000, "", "é" * 3000]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == known.encode_ordinary(text)
        assert "".join(bpe.decode_stream(ids, encoder.transducer.tokens, portion=3)) == text


def test_token_tables(spark, texts, ranks):
    values = ["Hello world", None, "", "Hello world", "né " * 3000]
    docs = texts(values).withColumn("ids", F.lit("clash"))
    coded = bpe.encode_texts(docs, ranks, decode=True)
    assert {r.doc_id: r.decoded for r in coded.collect()} == {i: t or "" for i, t in enumerate(values)}
    back = bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(values)}
    assert bpe.encode_texts(texts([]), ranks).count() == 0


def test_sketches_follow_the_definition():
    rng = random.Random(4)
    one = " ".join(f"w{rng.randrange(10**6)}" for _ in range(4000)).encode()
    two = " ".join(f"v{rng.randrange(10**6)}" for _ in range(4000)).encode()
    both = set(sketch.sketch(one)) | set(sketch.sketch(two))
    joined = set(sketch.sketch(one + two))
    assert both <= joined and len(joined - both) < 12          # only windows across the seam are new
    assert sketch.containment(sketch.sketch(one), sketch.sketch(one + two)) == 1
    assert abs(sketch.containment(sketch.sketch(one + two), sketch.sketch(one)) - 0.5) < 0.06
    assert abs(len(sketch.sketch(one)) / len(one) * 8 - 1) < 0.15


def test_long_texts_are_hashed_whole(monkeypatch):
    text = bytes(random.Random(5).choices(range(97, 123), k=5000))
    whole = sketch.sketch(text)
    monkeypatch.setattr(sketch, "PIECE", 700)
    assert (sketch.sketch(text) == whole).all()


def test_documents_are_edited_with_the_next_one(spark, texts):
    rng = random.Random(6)
    values = [None if i % 50 == 7 else "é" * (i % 3) + " ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(60)))
              for i in range(700)]
    docs = texts(values, first=100).where("doc_id % 11 <> 3").withColumn("fingerprint", F.lit("clash"))
    rows = {r.doc_id: r for r in sketch.edited_fingerprints(docs).collect()}
    ids = sorted((100 + i for i in range(700) if (100 + i) % 11 != 3), reverse=True)
    assert sorted(rows, reverse=True) == ids
    for own, following in zip(ids, ids[1:] + ids[:1]):
        text, other = values[own - 100] or "", values[following - 100] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert rows[own].n_chars == len(text)
        assert rows[own].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert rows[own].edited_fingerprint == sketch.as_text(sketch.sketch(edited.encode()))
        assert 0 <= rows[own].near_edited <= 1


def test_repeated_single_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "aa"), (1, "bb"), (None, "cc"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in sketch.edited_fingerprints(docs).collect()) == ["1", "1", "None", "None"]
    single = sketch.edited_fingerprints(docs.limit(1)).collect()
    assert len(single) == 1 and single[0].near_next == 1
    assert sketch.edited_fingerprints(docs.limit(0)).count() == 0


def test_tokenizer_path():
    assert jobs.tokenizer_path("/models").startswith("/models/")
    assert base64.b64encode(b"!") == b"IQ==" and os.path.exists(jobs.tokenizer_path())


def test_short_texts_show_what_an_edit_keeps():
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20))[:100] for _ in range(500)]
    kept = [sketch.containment(sketch.sketch(a.encode()), sketch.sketch(sketch.edit(a, b).encode()))
            for a, b in zip(texts, texts[1:])]
    assert sum(share == 0 for share in kept) < 0.05 * len(kept)
