"""Validation predicates and conversions, one Column expression each.

Every predicate returns a non-null boolean, so a missing input simply fails
the rule.  All of them are regular expressions or casts evaluated in the JVM
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import WS, col_of, null_if_missing

# Allowed values of the enumerated columns, exact and case-sensitive.
CATEGORIES = ["Electronics", "Furniture", "Clothing", "Beauty", "Sports"]
CARRIERS = ["FedEx", "UPS", "DHL", "USPS"]
STATUSES = ["Shipped", "Delivered", "Delayed", "Unknown"]

# Range of dates a nanosecond timestamp can hold; dates outside it are unreadable.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def uuid_hex(c: Column | str) -> Column:
    """The id text reduced the way a UUID parser reads it.

    Every ``urn:`` is deleted, then every ``uuid:``, braces are stripped from
    both ends and every hyphen is deleted.
    """
    c = null_if_missing(c)
    c = F.replace(F.replace(c, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    c = F.btrim(c, F.lit("{}"))
    return F.replace(c, F.lit("-"), F.lit(""))


def is_uuid(c: Column | str) -> Column:
    """A text that reads as a UUID: 32 hex digits once decorations are removed.

    Checked without regular expressions (string replace, trim and decoding),
    as this rule runs on three columns of the largest export.
    """
    h = uuid_hex(c)
    return _false_if_null((F.length(h) == 32) & F.unhex(h).isNotNull())


def is_email(c: Column | str) -> Column:
    """Starts with ``x@y.z`` (one or more non-``@`` in each part); anything may follow."""
    return _false_if_null(null_if_missing(c).rlike(r"\A[^@]+@[^@]+\.[^@]"))


def is_phone(c: Column | str) -> Column:
    """Exactly ten Unicode decimal digits, optionally followed by one line feed."""
    return _false_if_null(null_if_missing(c).rlike(r"\A\p{Nd}{10}\n?\z"))


def to_number(c: Column | str) -> Column:
    """Parse decimal text to DOUBLE; anything else, and non-finite values, give null.

    Accepted: optional sign, digits with at most one point, optional exponent,
    surrounded by optional whitespace.  ``1d``, ``0x1p3``, ``NaN``, ``inf``,
    ``1,200`` and ``$5`` are rejected, unlike a bare cast.
    """
    text = null_if_missing(c)
    bare = F.regexp_replace(text, rf"\A{WS}+|{WS}+\z", "")
    v = F.when(text.rlike(_NUMBER), text.try_cast("double")).when(bare.rlike(_NUMBER), bare.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def to_business_date(c: Column | str) -> Column:
    """The first ``dddd-dd-dd`` substring read as a real calendar date, else null.

    Later substrings are never tried, and dates outside 1677-09-22 to
    2262-04-11 are null.
    """
    raw = F.regexp_extract(col_of(c), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    d = F.try_to_date(F.when(raw != "", raw), "yyyy-MM-dd")
    return F.when(d.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date")), d)


def in_list(c: Column | str, values: list[str]) -> Column:
    """Exact membership; a missing value fails."""
    return _false_if_null(null_if_missing(c).isin(values))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def year_month(d: Column | str) -> Column:
    """A date as ``yyyy-MM`` text."""
    d = col_of(d)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))
