"""Text column functions: line-end normalisation, stripping, whitelist cleaning, words.

Every function maps Columns to Columns, so it runs inside whole-stage codegen on the
JVM and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that count as whitespace (the set Python's str.strip() uses):
# 9-13, 28-32, 133, 160, 5760, 8192-8202, 8232, 8233, 8239, 8287, 12288.
WHITESPACE_CODE_POINTS = (
    list(range(9, 14))
    + list(range(28, 33))
    + [133, 160, 5760]
    + list(range(8192, 8203))
    + [8232, 8233, 8239, 8287, 12288]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# The same set as a regex character-class body, valid in Java regex and RE2.
WHITESPACE_CLASS = (
    r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The 67 precomposed lower-case Vietnamese letters the cleaning whitelist keeps
# (vowels in all tones, less the plain ASCII ones, plus d with stroke).
VIETNAMESE_LOWER = (
    "àáảãạăắằẳẵặâấầẩẫậèéẻẽẹêếềểễệìíỉĩịòóỏõọôốồổỗộơớờởỡợùúủũụưứừửữựỳýỷỹỵđ"
)

# The same letters as the body of a Java character class. Two thirds of them are the lower-case
# letters from U+1EA0 to U+1EF9; one range is tested much faster than each letter in turn.
VIETNAMESE_CLASS = re.sub("[\u1ea0-\u1ef9]", "", VIETNAMESE_LOWER) + r"[\x{1EA0}-\x{1EF9}&&\p{Ll}]"

# Everything the whitelist deletes: all but ASCII letters, whitespace and the letters above.
DELETED_CLASS = "[^a-zA-Z" + WHITESPACE_CLASS + VIETNAMESE_CLASS + "]"
KEPT_CLASS = "[a-zA-Z" + WHITESPACE_CLASS + VIETNAMESE_CLASS + "]"

# A word character for whole-word matching: a Unicode letter, number or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_newlines(c: Column | str) -> Column:
    """Turn each CRLF and each lone CR into LF."""
    return F.regexp_replace(_col(c), "\r\n?", "\n")


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (WHITESPACE), keeping inner whitespace."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, keep_extra: str = "") -> Column:
    """Delete every code point outside the whitelist.

    The whitelist is ASCII letters, WHITESPACE and VIETNAMESE_LOWER, plus any
    characters in ``keep_extra``. Nothing is replaced by a space and spaces are
    not collapsed, so cleaning is idempotent and its output is a subsequence.
    """
    pattern = DELETED_CLASS
    if keep_extra:
        pattern = "[^" + re.escape(keep_extra) + pattern[2:]
    return F.regexp_replace(_col(c), pattern, "")


def words(c: Column | str) -> Column:
    """Array of maximal runs of non-whitespace code points."""
    parts = F.split(_col(c), "[" + WHITESPACE_CLASS + "]+")
    return F.filter(parts, lambda w: w != F.lit(""))


def contains_word(c: Column | str, word: str) -> Column:
    """True when ``word`` occurs with no letter, number or underscore on either side."""
    pattern = r"(?:\A|" + _NON_WORD_CHAR + ")" + re.escape(word) + r"(?:\z|" + _NON_WORD_CHAR + ")"
    return _col(c).rlike(pattern)


def n_chars(c: Column | str) -> Column:
    """Length in code points (a character above U+FFFF counts once)."""
    return F.length(_col(c))


def count_matches(c: Column | str, char_class: str) -> Column:
    """How many code points of the string fall in a regex character class."""
    col = _col(c)
    return F.length(col) - F.length(F.regexp_replace(col, char_class, ""))
