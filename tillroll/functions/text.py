"""Missing values and whitespace.

A business value is *missing* when it is null or exactly one of the tokens
that spreadsheet and pandas exports write for "no value".  Whitespace follows
Python's ``str.isspace`` (Unicode separators, the ASCII controls ``\\t`` to
``\\r``, ``\\x1c`` to ``\\x1f`` and ``\\x85``), because the exports are judged by
those rules; Spark's own ``trim`` only removes the space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" (pandas' default NA strings plus the empty field).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# One whitespace character, as a Java regex character class.
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for null and for the NA tokens (exact, case-sensitive, untrimmed)."""
    c = col_of(c)
    return c.isNull() | c.isin(NA_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value itself, or null when it is missing."""
    c = col_of(c)
    return F.when(~is_missing(c), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip`` semantics)."""
    return F.regexp_replace(col_of(c), rf"\A{WS}+|{WS}+\z", "")


def folded_text(c: Column | str) -> Column:
    """Lower case, every run of whitespace as one space, and none at the ends."""
    return F.lower(strip_ws(F.regexp_replace(col_of(c), f"{WS}+", " ")))


def has_text(c: Column | str) -> Column:
    """True when the text holds at least one non-whitespace character (null stays null)."""
    return col_of(c).rlike(rf"[^\t-\r\x{{1c}}-\x{{20}}\x{{85}}\p{{Z}}]")


def missing_or_text(c: Column | str) -> Column:
    """The not-blank rule: a missing value passes, otherwise some non-whitespace is needed."""
    c = col_of(c)
    return F.coalesce(is_missing(c) | has_text(c), F.lit(False))
