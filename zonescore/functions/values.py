"""Typing rules for the text exports: null tokens, plain numbers, dates, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that CSV exports use for "no value"; matched exactly, untrimmed.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

DEFAULT_CITY = "default"

# Optional sign, ASCII digits with at most one decimal point, optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = float("inf")


def is_missing(col: Column) -> Column:
    """True for null and for the null tokens."""
    return col.isNull() | col.isin(NULL_TOKENS)


def present(col: Column) -> Column:
    """The value, or null when it is null or a null token."""
    return F.when(~is_missing(col), col)


def city_or_default(col: Column) -> Column:
    """A missing city becomes the literal ``default``; others are kept exactly."""
    return F.coalesce(present(col), F.lit(DEFAULT_CITY))


def plain_number(col: Column) -> Column:
    """A double for plain finite numbers; null for everything else.

    Thousands separators, currency signs, units, ranges, dates, ``inf``,
    ``1d`` and non-ASCII digits are all null.
    """
    trimmed = F.trim(present(col))
    value = F.when(trimmed.rlike(_PLAIN_NUMBER), trimmed.try_cast("double"))
    return F.when(F.abs(value) != F.lit(_INFINITY), value)


def is_bad_number(col: Column) -> Column:
    """True when a value is present but is not a plain finite number."""
    return ~is_missing(col) & plain_number(col).isNull()


def day_first_date(col: Column) -> Column:
    """Parse one date per row, day first.

    ``yyyy-MM-dd`` (optionally followed by a space and a time) is year, month,
    day; ``d/M/yyyy``, ``d-M-yyyy``, ``d/M/yy`` and ``d-M-yy`` are day, month,
    year, two-digit years meaning 2000 + yy. Impossible dates give null.
    """
    s = F.trim(present(col))
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?$"
    dmy = r"^([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{2}|[0-9]{4})$"

    def build(y: Column, m: Column, d: Column) -> Column:
        text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        return F.try_to_date(text, "yyyy-MM-dd")

    year2 = F.regexp_extract(s, dmy, 4)
    dmy_year = F.when(F.length(year2) == 2, F.concat(F.lit("20"), year2)).otherwise(year2)
    return (
        F.when(s.rlike(iso), build(F.regexp_extract(s, iso, 1), F.regexp_extract(s, iso, 2), F.regexp_extract(s, iso, 3)))
        .when(s.rlike(dmy), build(dmy_year, F.regexp_extract(s, dmy, 3), F.regexp_extract(s, dmy, 1)))
    )


def round2(col: Column) -> Column:
    """Round to two decimals with halves to even, as ``rint(x * 100) / 100``."""
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)
