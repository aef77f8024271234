"""Text repair used by the repair job.

Unlike validation, repair rewrites values: it scrubs every business column
down to a small alphabet, maps carrier spellings onto the four carriers,
shortens over-long date text and reads amounts written without separators.
Missing values stay null throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.rules import to_number
from tillroll.functions.text import col_of, null_if_missing, strip_ws

# Lower-case carrier spellings and the carrier each stands for.
CARRIER_NAMES = {"fedex": "FedEx", "ups": "UPS", "dhl": "DHL", "usps": "USPS"}


def _without(c: Column, deleted: str, unless: str) -> Column:
    """``c`` without the characters of ``deleted``; texts that match ``unless`` have none and are not rewritten."""
    return F.when(c.rlike(unless), c).otherwise(F.regexp_replace(c, deleted, ""))


def scrub(c: Column | str) -> Column:
    """Trim whitespace, then delete every character outside ``a-zA-Z0-9:/ -``.

    Dots, commas, ``$``, ``@`` and accented letters are deleted too.  Most
    values need neither, which one cheap match tells.
    """
    c = null_if_missing(c)
    clean = c.rlike(r"\A[a-zA-Z0-9:/\-]++(?: ++[a-zA-Z0-9:/\-]++)*+\z")
    return F.when(clean, c).otherwise(F.regexp_replace(strip_ws(c), r"[^a-zA-Z0-9:/ \-]", ""))


def standardize_carrier(scrubbed: Column | str) -> Column:
    """Map known spellings (any case) to the carrier name, then drop leading hyphens.

    ``-fedex`` is not a known spelling, so it only loses its hyphen.
    """
    c = col_of(scrubbed)
    mapping = F.create_map(*[F.lit(x) for kv in CARRIER_NAMES.items() for x in kv])
    mapped = F.coalesce(F.try_element_at(mapping, F.lower(c)), c)
    return F.ltrim(mapped, F.lit("-"))


def repair_date_text(scrubbed: Column | str) -> Column:
    """Keep ``0-9:/ -``; when more than ten characters remain, drop the last three."""
    kept = _without(col_of(scrubbed), r"[^0-9:/ \-]", unless=r"\A[0-9:/ \-]*+\z")
    return F.when(F.length(kept) > 10, F.left(kept, F.length(kept) - 3)).otherwise(kept)


def repair_amount(scrubbed: Column | str) -> Column:
    """Drop one trailing character that is not a digit or point, then read the number."""
    trimmed = F.regexp_replace(col_of(scrubbed), r"[^0-9.]\z", "")
    return to_number(trimmed)
