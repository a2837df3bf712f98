"""Parsing and classifying coordinate text.

A coordinate arrives as text.  It is *missing* when null or when, trimmed of
white space, it is one of the usual missing-value tokens; it is *numeric* when
it matches a plain decimal pattern and its value is a finite double.  Only
numeric text is parsed; everything else (``abc``, ``1.5d``, ``0x1p3``, ``1_0``,
``inf``, ``51,5072``) is rejected rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens, compared after trimming white space, exact case.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Plain decimal number with optional sign, fraction and exponent, padded by white space.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Trim all white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_missing(c) -> Column:
    """True when the text is null or a missing-value token; never null."""
    c = _col(c)
    return c.isNull() | trim_space(c).isin(*MISSING_TOKENS)


def parse_coordinate(c) -> Column:
    """The double value of numeric text, else null (never NaN or infinite)."""
    c = _col(c)
    value = c.try_cast("double")
    ok = c.rlike(NUMERIC_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def is_numeric(c) -> Column:
    """True when the text is numeric as defined above; never null."""
    return parse_coordinate(c).isNotNull()


def in_range(lat, lon) -> Column:
    """True for a latitude in [-90, 90] and longitude in [-180, 180]; NaN and
    null fail (NaN sorts above every number).  Each coordinate is referenced
    once, so a parsed coordinate pushed into the predicate is parsed once."""
    ok = (F.abs(_col(lat)) <= 90.0) & (F.abs(_col(lon)) <= 180.0)
    return F.coalesce(ok, F.lit(False))


def zero_signless(c) -> Column:
    """Replace -0.0 by 0.0 so equal coordinates print and compare alike
    (IEEE addition of +0.0 turns -0.0 into +0.0 and keeps every other value)."""
    return _col(c) + F.lit(0.0)
