"""Scanners against plain-Python versions. All personal data and secrets here are made up."""

import base64
import bz2
import gzip
import io
import random
import re
import tarfile
import urllib.parse
import zlib

from pyspark.sql import functions as F

from shelfrank.llm import pii, secrets


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_matches_plain_search(spark, texts):
    rng = random.Random(2)
    parts = ["a.b", "@", "x-y.zz", ".", "..", " ", "\n", "é", "😀", "_", "%", "1.2.3.4", "255.1.1.256", "007.0.0.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (487) 555-7209", "+", "12", "3", "-", "(", ")", "word"]
    values = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    values += [None, "", "a" * 100_000, "a." * 50_000 + "@b" + ".c" * 50_000, "1 " * 50_000, "+1" + "(" * 50_000]
    docs = texts(values).withColumn("pii_email", F.lit("clash"))
    for r in pii.personal_data(docs, kinds=pii.BASE_KINDS).collect():
        for kind, (pattern, valid) in PLAIN.items():
            want = [m.span() for m in re.finditer(pattern, r.text or "", re.ASCII) if valid(m[0])] \
                if len(r.text or "") < 10_000 else None
            got = [(s.start, s.end) for s in r[f"pii_{kind}"]]
            assert want is None or got == want, (r.text, kind)


def test_checksums_context_and_masks(spark, texts):
    docs = texts(["pay DE89 3704 0044 0532 0130 00 NOW", "pay DE88 3704 0044 0532 0130 00", "GB82WEST12345698765432",
                  "my ssn 123-45-6789", "part 123-45-6789", "ssn 000-12-3456",
                  "a@b.cd, é 4111111111111111 x", None])
    spans = F.concat(*[F.col(f"pii_{k.name}") for k in pii.KINDS])
    rows = pii.personal_data(docs).select("text", pii.span_list(spans).alias("found"),
                                          pii.mask_spans(F.col("text"), spans).alias("masked")).collect()
    assert [r.found for r in rows] == ["iban:4:31", "", "iban:0:22", "ssn:7:18", "", "", "email:0:6,card:10:26", ""]
    assert [r.masked for r in rows] == ["pay [IBAN] NOW", rows[1].text, "[IBAN]", "my ssn [SSN]", rows[4].text,
                                        rows[5].text, "[EMAIL], é [CARD] x", None]


def test_context_on_both_sides_and_in_lists(spark, texts):
    numbers = [f"{n}-45-6789" for n in range(123, 133)]
    listed = ", ".join(numbers[:-1]) + " and " + numbers[-1]
    docs = texts([f"SSN: {listed}", f"{listed} (SSNs)", "number 123-45-6789 (SSN)", f"parts {listed}",
                  f"SSN 123-45-6789{' and some words' * 4} 123-45-6789"])
    rows = pii.personal_data(docs).select("doc_id", F.size("pii_ssn").alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {0: 10, 1: 10, 2: 1, 3: 0, 4: 1}


def test_accounts_beside_each_other_and_of_all_countries(spark, texts):
    def account(country, rest):
        digits = "".join(str(int(c, 36)) for c in f"{rest}{country}00")
        return f"{country}{98 - int(digits) % 97:02}{rest}"

    accounts = [account(country, ("AB" + "1234567890" * 4)[:length - 4])
                for country, length in [("RO", 24), ("HR", 21), ("SK", 24), ("TR", 26), ("LC", 32), ("NO", 15)]]
    spaced = [" ".join(re.findall(".{1,4}", a)) for a in accounts]
    values = [" ".join(accounts), " ".join(spaced), "AB12 " + accounts[0], "BE12 " + spaced[1]]
    rows = pii.personal_data(texts(values)).select("doc_id", "text", "pii_iban").collect()
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.pii_iban] for r in rows}
    assert found == {0: accounts, 1: spaced, 2: accounts[:1], 3: spaced[1:2]}


def test_overlapping_spans_are_masked_once(spark):
    row = spark.sql("select 'abcdefghij' t, array(named_struct('kind','x','start',2,'end',5),"
                    "named_struct('kind','y','start',4,'end',7), named_struct('kind','z','start',8,'end',9)) s")
    assert row.select(pii.mask_spans(F.col("t"), F.col("s"))).first()[0] == "ab[X]h[Z]j"


SECRET = 'token = "abcd1234efgh"'


def test_plain_secrets():
    found = lambda text: secrets.find_secrets(text)[0]
    assert found('é PassWord: "abc12345" api_key=short') == [(2, 21, "assign")]
    assert found("to\u212aen=abc12345") == []      # the Kelvin sign is no letter k
    assert found("AKIA" + "A" * 11 + " AKIA" + "A" * 12) == [(16, 32, "access")]
    assert found("secret=" + "a1" * 16) == [(0, 39, "assign"), (7, 39, "hex")]
    assert found("token=abc secret=abcdefgh") == [(10, 25, "assign")]
    assert found(None) == found("") == []


def test_hidden_secrets():
    layers = [urllib.parse.quote(SECRET), base64.b64encode(SECRET.encode()).decode(),
              base64.b64encode(gzip.compress(SECRET.encode())).decode(),
              urllib.parse.quote(base64.b64encode(base64.b64encode(SECRET.encode())).decode()),
              "".join(f"\\u{ord(c):04x}" for c in SECRET)]
    for layer in layers:
        base, spans = secrets.find_secrets(f"see {layer} there")
        assert base == [] and len(spans) == 1 and spans[0][2] == "assign"
        start, end, _ = spans[0]
        assert start == 4 and 4 + len(layer.rstrip("=")) - 8 <= end <= 4 + len(layer)


def test_repeated_hidden_secrets():
    inner = base64.b64encode(SECRET.encode()).decode().rstrip("=")
    twice = base64.b64encode(f"{inner} {inner}".encode()).decode().rstrip("=")
    text = f"{inner} and {inner}\n{twice} %41 {inner}"
    starts = [m.start() for m in re.finditer(f"{inner}|{twice}", text)]
    assert len(starts) == 4 and [s[0] for s in secrets.find_secrets(text)[1]] == starts


def test_wrapped_base64():
    noise = random.Random(8).randbytes(300).hex(" ")
    packed = base64.encodebytes(gzip.compress(f"{noise} {SECRET}".encode())).decode()
    crossing = base64.encodebytes(b"some words before it, so that " + b"a line ends in " + SECRET.encode()).decode()
    pem = "\r\n".join(re.findall(".{1,64}", packed.replace("\n", "")))
    for block in (packed, crossing, pem, packed.replace("\n", "\n  ")):
        block = block.strip()
        spans = secrets.find_secrets(f"see {block} there")[1]
        assert (4, 4 + len(block.rstrip("=")), "assign") in spans
    run = base64.b64encode(SECRET.encode()).decode().rstrip("=")
    assert secrets.find_secrets(f"{run}\nThen more.")[1] == [(0, len(run), "assign")]


def test_secrets_in_data_that_is_no_clean_text():
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        member = tarfile.TarInfo("settings")
        member.size = len(SECRET)
        tar.addfile(member, io.BytesIO(SECRET.encode()))
    hidden = [archive.getvalue(), f"\x1b[31mtoken\x1b[0m={SECRET[9:]}".encode(), SECRET.encode("utf-16"),
              SECRET.encode("utf-16-be"), f"clé {SECRET}".encode("latin-1"), f"x {SECRET}".encode(),
              gzip.compress(bz2.compress(gzip.compress(SECRET.encode()))),
              gzip.compress(b"first") + gzip.compress(SECRET.encode()), gzip.compress(b"first") + SECRET.encode()]
    for data in hidden:
        run = base64.b64encode(data).decode().rstrip("=")
        assert secrets.find_secrets(run)[1] == [(0, len(run), "assign")], data


def test_large_data_is_scanned_to_its_end():
    large = [b" " * (1 << 28) + SECRET.encode(), b" " * (1 << 22) + SECRET.encode(),
             ("x" + "я" * (secrets.WINDOW // 2) + SECRET).encode(), ("я" * (secrets.WINDOW // 2) + SECRET).encode()]
    runs = [base64.b64encode(gzip.compress(data, 1)).decode().rstrip("=") for data in large]
    runs.append(base64.b64encode(SECRET.encode()).decode().rstrip("="))
    text = " ".join(runs)
    assert secrets.find_secrets(text)[1] == [(text.index(run), text.index(run) + len(run), "assign") for run in runs]


def test_hidden_secrets_keep_their_places():
    """Made-up secrets in random layers between random words: each is found where its layer stands."""
    draw = random.Random(3)
    run = lambda data: base64.b64encode(data).decode().rstrip("=")
    layers = [
        lambda s: run(s), lambda s: run(gzip.compress(s)), lambda s: run(bz2.compress(zlib.compress(s))), lambda s: run(run(s).encode()),
        lambda s: "".join(f"%{b:02X}" for b in s), lambda s: "".join(f"\\u{ord(c):04x}" for c in s.decode()),
    ]
    for _ in range(60):
        text, places = "", []
        for _ in range(draw.randint(1, 6)):
            text += " ".join(draw.choices(["and", "é", "see", "100%", "x/y"], k=draw.randint(1, 5))) + " "
            secret = draw.choice(["token=", "secret: ", "api_key="]) + "".join(draw.choices("abcXYZ789", k=draw.randint(8, 12)))
            text += draw.choice(["", "a/", "x/cb/", "dir/a1/"])
            start = len(text)
            text += draw.choice(layers)(secret.encode()) + " "
            places.append((start, len(text) - 1))
        spans = secrets.find_secrets(text)[1]
        assert len(spans) == len(places), text
        # A run may begin up to three characters before, within a path.
        assert all(end == last and first - 12 <= start <= first for (start, end, _), (first, last) in zip(spans, places)), text


def test_each_escape_has_its_own_place():
    plain = "é token=abcd1234, password=hunter22"
    text = "".join(f"%{b:02X}" for b in plain.encode())
    at = lambda i: 3 * len(plain[:i].encode())
    assert secrets.find_secrets(text)[1] == [(at(2), at(16), "assign"), (at(18), at(35), "assign")]


def test_run_across_portions():
    """Compressed data in base64 that begins in one unpacked portion and ends in the next."""
    noise = random.Random(1).randbytes(30_000)
    inner = base64.b64encode(gzip.compress(noise + SECRET.encode())).decode()
    filler = "a b " * ((secrets.WINDOW - 20_000) // 4)
    run = base64.b64encode(gzip.compress((filler + inner).encode())).decode().rstrip("=")
    assert secrets.find_secrets(run)[1] == [(0, len(run), "assign")]


def test_secret_table(spark, texts):
    rows = secrets.secret_spans(texts([SECRET, None, "", SECRET]).withColumn("base", F.lit("clash"))).collect()
    assert [len(r.base) for r in sorted(rows)] == [1, 0, 0, 1]
    assert secrets.secret_spans(texts([])).count() == 0
