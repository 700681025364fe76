"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression, so the scan stays inside Spark's own operators. A pattern
cuts a text into the pieces between its matches and the matches themselves; their lengths
give the positions. Each kind of data has its own validation: value ranges for IP addresses,
the Luhn checksum for payment cards, mod-97 for bank accounts, digit counts for phone
numbers. Words near a span ("phone", "card") raise its score; kinds that no checksum can
confirm are reported only with such a word.

Patterns are written so that every text takes time in proportion to its length: they start
only where a run of their characters starts, and never give characters back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40          # characters on each side of a span that are searched for context words
BETWEEN = r"^\W*(?:(?:and|or)\W+)?$"      # stands between the members of a list
THRESHOLD = 0.5       # lowest score that is reported
SPAN = "struct<kind:string,start:int,end:int,score:double>"

# Countries that issue account numbers, each with the letters of a number.
ACCOUNT_LENGTHS = {item[:2]: int(item[2:]) for item in """
    AD24 AE23 AL28 AO25 AT20 AZ28 BA20 BE16 BF28 BG22 BH22 BI27 BJ28 BR29 BY28 CF27 CG27 CH21
    CI28 CM27 CR22 CV25 CY28 CZ24 DE22 DJ27 DK18 DO28 DZ26 EE20 EG29 ES24 FI18 FK18 FO18 FR27
    GA27 GB22 GE22 GI23 GL18 GQ27 GR27 GT28 GW25 HN28 HR21 HU28 IE22 IL23 IQ23 IR26 IS26 IT27
    JO30 KM27 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MA28 MC27 MD24 ME22 MG27 MK19 ML28
    MN20 MR27 MT31 MU30 MZ25 NE28 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33
    SA24 SC31 SD18 SE24 SI19 SK24 SM27 SN28 SO23 ST25 SV28 TD27 TG28 TL23 TN24 TR26 UA29 VA22
    VG24 XK20 YE30
""".split()}
ACCOUNT = 2 * max(ACCOUNT_LENGTHS.values())      # characters of the longest, with blanks


@dataclass(frozen=True)
class Kind:
    """What a kind of personal data looks like and what confirms it.

    ``found`` turns a match into the part of it that is the data, or null if it fails. If
    the pattern matches only how the data starts, ``found`` also gets ``ahead`` characters
    after the match, in which other data may start.
    """

    name: str
    pattern: str
    found: Callable[[Column], Column]
    score: float
    context: str
    ahead: int = 0


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _when(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda match: F.when(test(match), match)


def mod97(account: Column) -> Column:
    """Remainder of an account number, its first four characters moved to the end."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def append(rest: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        return (F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97).cast("int")

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, letter: F.when(
        letter == "", rest).otherwise(append(rest, letter)))


def bank_account(match: Column) -> Column:
    """The start of the text that has the country's length, if its checksum holds."""
    lengths = F.create_map(*[F.lit(x) for pair in ACCOUNT_LENGTHS.items() for x in pair])
    length = F.element_at(lengths, F.left(match, F.lit(2)))
    whole = F.regexp_substr(match, F.concat(F.lit("^(?: ?[A-Z0-9]){"), length.cast("string"), F.lit("}")))
    return F.when(length.isNotNull(), F.when(mod97(F.replace(whole, F.lit(" "))) == 1, whole))


_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda match: match, 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _when(lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")), 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         _when(lambda m: F.length(digits(m)).between(13, 19) & F.call_function("luhn_check", digits(m))),
         0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         _when(lambda m: F.length(digits(m)).between(9, 15)), 0.7, "phone|tel|call|mobil|fax"),
)
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{'|'.join(ACCOUNT_LENGTHS)})[0-9]{{2}}(?=\x20?[A-Z0-9])", bank_account, 0.9,
         "iban|account|konto|compte|cuenta", ACCOUNT),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         _when(lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$")), 0.4, r"\bssns?\b|social security"),
)
KINDS = BASE_KINDS + MORE_KINDS


def find_spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in order: their places in code points (end exclusive) and score.

    Context words count on both sides of a span, and for all spans of a list that one of them
    stands in.
    """
    ahead = F.lit(rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT + kind.ahead}}}))")
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, ahead, F.lit(1)).alias("after"))
    parts = F.transform(parts, lambda part: F.struct(
        part["before"].alias("before"), F.coalesce(part["match"], F.lit("")).alias("match"),
        part["after"].alias("after"),
        kind.found(F.concat(part["match"], part["after"]) if kind.ahead else part["match"]).alias("found")))

    def follow(at: Column, part: Column) -> Column:
        start = at["place"] + F.length(part["before"])
        found = part["found"].isNotNull() & (start >= at["end"])
        end = (start + F.length(part["found"])).cast("int")
        after = F.substr(F.concat(part["match"], part["after"]), F.length(part["found"]) + 1, F.lit(CONTEXT))
        around = F.concat_ws("\n", F.substr(F.concat(at["lead"], part["before"]), F.lit(-CONTEXT)),
                             after)
        between = F.substr(part["before"], F.greatest(at["end"] - at["place"], F.lit(0)) + 1)
        listed = at["found"] & between.rlike(BETWEEN)
        span = F.struct(start.cast("int").alias("start"), end.alias("end"),
                        F.lower(around).rlike(kind.context).alias("near"), listed.alias("listed"))
        return F.struct(
            (start + F.length(part["match"])).cast("int").alias("place"),
            F.substr(F.concat(at["lead"], F.substr(part["before"], F.lit(-CONTEXT)), part["match"]),
                     F.lit(-CONTEXT)).alias("lead"),
            found.alias("found"), F.when(found, end).otherwise(at["end"]).alias("end"),
            F.when(found, F.concat(at["spans"], F.array(span)))
            .otherwise(at["spans"]).alias("spans"))

    def pass_on(at: Column, span: Column) -> Column:
        """Give a span the context of the one before it in its list."""
        near = span["near"] | (span["listed"] & at["near"])
        return F.struct(near.alias("near"), F.concat(at["spans"], F.array(F.struct(
            span["start"].alias("start"), span["end"].alias("end"), near.alias("near"),
            span["listed"].alias("listed")))).alias("spans"))

    def pass_back(at: Column, span: Column) -> Column:
        """Give a span the context of the one after it in its list."""
        near = span["near"] | (at["listed"] & at["near"])
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.2).otherwise(0.0))
        return F.struct(near.alias("near"), span["listed"].alias("listed"), F.concat(at["spans"], F.array(F.struct(
            F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            score.alias("score")))).alias("spans"))

    no, none = F.lit(False), F.array().cast("array<struct<start:int,end:int,near:boolean,listed:boolean>>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("place"), F.lit("").alias("lead"), no.alias("found"),
                                        F.lit(0).alias("end"), none.alias("spans")), follow, lambda at: at["spans"])
    found = F.aggregate(found, F.struct(no.alias("near"), none.alias("spans")), pass_on, lambda at: at["spans"])
    found = F.aggregate(F.reverse(found), F.struct(
        no.alias("near"), no.alias("listed"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        pass_back, lambda at: at["spans"])
    return F.filter(F.reverse(found), lambda span: span["score"] >= THRESHOLD)


def personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``pii_<kind>``, an array of spans, to every document, for every kind.

    A null text has no spans. Spans of different kinds may overlap. Existing columns of these
    names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({f"pii_{kind.name}": find_spans(text, kind) for kind in kinds})


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping ones, the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def follow(at: Column, span: Column) -> Column:
        clear = F.substr(text, at["place"] + 1, span["start"] - at["place"])
        later = F.greatest(at["place"], span["end"])
        return F.struct(later.alias("place"), F.when(span["start"] >= at["place"], F.concat(
            at["parts"], F.array(F.concat(clear, F.lit("["), F.upper(span["kind"]), F.lit("]")))))
            .otherwise(at["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("place"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(ordered, start, follow, lambda at: F.concat(
        F.array_join(at["parts"], ""), F.substr(text, at["place"] + 1)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
