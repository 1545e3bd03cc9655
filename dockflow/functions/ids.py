"""Station-id and missing-value expressions.

Exports write the same station id in several spellings: a numeric id may be
saved as a float (``4781.1`` for ``4781.10``), padded with blanks or tabs, or
replaced by a placeholder token.  These helpers turn each spelling into one
canonical text key with native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in the trip exports.  These are the default
# missing-value tokens of the pandas CSV reader, which produced the exports; a
# value is missing only when it equals one of them exactly (no trimming).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters removed from both ends of an id: the white space of Python's
# str.strip() (ASCII blanks and controls, the information separators, and
# Unicode spaces and line separators).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing(c: Column) -> Column:
    """True when the raw text is null or exactly one of MISSING_TOKENS."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """The raw text, or null when it is missing."""
    return F.when(~is_missing(c), c)


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, tabs included (no regular expression)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def canonical_station_id(c: Column) -> Column:
    """Canonical id: trimmed; numeric ids written with exactly two decimals.

    ``4781.1`` -> ``4781.10``, ``007`` -> ``7.00``, ``1e3`` -> ``1000.00``;
    alphanumeric ids keep their trimmed text, case and Unicode unchanged.  The
    decimal cast never goes through a double, so no binary rounding or
    grouping separators appear.  A number too large for the decimal type keeps
    its text.  Idempotent.
    """
    t = strip_space(c)
    formatted = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("decimal(38,2)").cast("string"))
    return F.coalesce(formatted, t)
