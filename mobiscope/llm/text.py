"""Column expressions shared by the text operators: words, case folding, word hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of ASCII letters, digits and characters beyond ASCII; all else separates them.
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANK_GAP = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def words(text: Column, gap: str = WORD_GAP) -> Column:
    """The words of ``text`` in order, case as written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def text_key(text: Column) -> Column:
    """A digest that tells texts apart; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and every other character unchanged."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def word_hashes(tokens: Column) -> Column:
    """A 64-bit hash of each lower-cased word.

    Words are folded one by one, which is several times cheaper than folding a
    whole text that has characters beyond ASCII.
    """
    return F.transform(tokens, lambda word: F.xxhash64(ascii_lower(word)))


def run_hash(hashes: Column, start: Column, length: int) -> Column:
    """Hash of the ``length`` consecutive word hashes from ``start`` (0-based)."""
    return F.xxhash64(*[F.get(hashes, start + k) for k in range(length)])
