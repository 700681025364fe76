"""Column expressions for text: analysis, stripping and file-name parsing."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.stemming import porter_stem

# A token is a maximal run of Unicode letters and digits, taken after lower-casing.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Leading and trailing white space: spaces, tabs, carriage returns and the rest of \s.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
# Metadata files are named meta_<Category>.jsonl.zst; the category may hold underscores.
META_FILE_PREFIX = "meta_"
META_FILE_SUFFIX = ".jsonl.zst"


def analyze(text: Column) -> Column:
    """The ``simple`` analyser: lower-case, then every letter/digit run in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


# Words too frequent in English to tell documents apart.
ENGLISH_STOP_WORDS = """
a an and are as at be but by for if in into is it no not of on or such that the their then there these they this to was
will with
""".split()
POSSESSIVE_PATTERN = r"(?<=[\p{L}\p{N}])['\u2019]s(?![\p{L}\p{N}])"


def english_tokens(text: Column) -> Column:
    """Tokens without possessive endings and stop words, not yet stemmed."""
    tokens = F.regexp_extract_all(F.regexp_replace(F.lower(text), POSSESSIVE_PATTERN, ""), F.lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda token: ~token.isin(ENGLISH_STOP_WORDS))


def english_stem(token: str) -> str:
    """Porter's stem of tokens of three or more letters a to z; others stay as they are."""
    return porter_stem(token) if re.fullmatch("[a-z]{3,}", token) else token


@dataclass(frozen=True)
class Analyser:
    """How texts become terms: a column expression for the tokens, and a function for single tokens.

    ``stem`` is Python code, so it is applied to each distinct token once, not to texts.
    """

    tokens: Callable[[Column], Column]
    stem: Callable[[str], str] | None = None


PLAIN = Analyser(analyze)
ENGLISH = Analyser(english_tokens, english_stem)


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space (``trim`` keeps tabs)."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def category_of_meta_file(source_file: Column) -> Column:
    """Category named by a metadata file: ``meta_<Category>.jsonl.zst`` -> ``<Category>``."""
    return F.regexp_extract(source_file, r"^meta_(.*)\.jsonl\.zst$", 1)


def meta_file_of_category(category: str) -> str:
    return f"{META_FILE_PREFIX}{category}{META_FILE_SUFFIX}"


def drop_last_char(text: Column) -> Column:
    """All but the last character: a list id like ``RCQ_1R`` -> topic ``RCQ_1``."""
    return F.substring(text, F.lit(1), F.char_length(text) - 1)


def last_char(text: Column) -> Column:
    return F.substring(text, -1, 1)
