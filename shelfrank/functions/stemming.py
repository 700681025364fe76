"""Porter's stemmer for English words, by the rules of his paper of 1980.

A word is seen as a sequence of consonants and vowels (y is a vowel after a consonant). The
number of changes from a vowel to a consonant in what stands before a suffix is its measure; most
suffixes are only cut off or replaced if enough is left by that count.
"""

from __future__ import annotations

# Each step replaces the longest of its suffixes that the word ends with, if enough stands before it.
DERIVED = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able", "alli": "al",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
}
FULLER = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
ENDINGS = dict.fromkeys(["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
                         "ism", "ate", "iti", "ous", "ive", "ize"], "")


def _kinds(word: str) -> str:
    """The word with ``v`` for each vowel and ``c`` for each consonant."""
    kinds = ""
    for letter in word:
        kinds += "v" if letter in "aeiou" or letter == "y" and kinds.endswith("c") else "c"
    return kinds


def _measure(word: str) -> int:
    return _kinds(word).count("vc")


def _short_end(word: str) -> bool:
    """Whether the word ends in consonant, vowel, consonant, and not in w, x or y."""
    return _kinds(word).endswith("cvc") and word[-1] not in "wxy"


def _double_end(word: str) -> bool:
    return len(word) > 1 and word[-1] == word[-2] and _kinds(word)[-1] == "c"


def _replace(word: str, suffixes: dict[str, str], least: int) -> str:
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default=None)
    if suffix is None:
        return word
    before = word[:-len(suffix)]
    if _measure(before) < least or suffix == "ion" and not before.endswith(("s", "t")):
        return word
    return before + suffixes[suffix]


def _without_inflection(word: str) -> str:
    """Cut off plural, past and -ing endings, and turn a final y into i."""
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]
    if word.endswith("eed"):
        word = word[:-1] if _measure(word[:-3]) > 0 else word
    else:
        before = next((word[:-len(s)] for s in ("ed", "ing") if word.endswith(s)), "")
        if "v" in _kinds(before):
            word = before
            if word.endswith(("at", "bl", "iz")) or _measure(word) == 1 and _short_end(word):
                word += "e"
            elif _double_end(word) and word[-1] not in "lsz":
                word = word[:-1]
    return word[:-1] + "i" if word.endswith("y") and "v" in _kinds(word[:-1]) else word


def porter_stem(word: str) -> str:
    """The stem of a lower-case word of letters a to z."""
    word = _replace(_replace(_replace(_without_inflection(word), DERIVED, 1), FULLER, 1), ENDINGS, 2)
    if word.endswith("e"):
        before = word[:-1]
        if _measure(before) > 1 or _measure(before) == 1 and not _short_end(before):
            word = before
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
