"""Text cleaning and loose-number column expressions for scraped cells.

Every function here returns a Spark ``Column`` built from built-in
expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's ``\s`` misses the Unicode spaces (no-break space and friends) and a
# few control separators that Python's ``\s`` matches; this class covers both.
WHITESPACE_RUN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"

# What remains of a cell after dropping everything but ASCII digits, '.' and
# '-' must read as a plain decimal number.
_LOOSE_KEEP = r"[^0-9.\-]"
_LOOSE_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_LOOSE_EMPTY = ["", ".", "-", "-."]


def clean_text(col: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def loose_number(col: Column) -> Column:
    """Read a number out of decorated text such as ``₹9,800`` or ``Rs. 5,000``.

    Keeps only ASCII digits, dots and minus signs; an empty or malformed
    remainder gives null. ``12/09/2022`` reads as 12092022 and ``10-20`` is null.
    """
    kept = F.regexp_replace(col, _LOOSE_KEEP, "")
    return F.when(
        ~kept.isin(_LOOSE_EMPTY) & kept.rlike(_LOOSE_NUMBER),
        kept.try_cast("double"),
    )


def nonblank(col: Column) -> Column:
    """Null for null or empty strings, the value otherwise."""
    return F.when(col != "", col)


def first_group(text: Column, pattern: str, group: int = 1) -> Column:
    """The cleaned group of the first match of ``pattern``; null when absent or empty."""
    return nonblank(clean_text(F.regexp_extract(text, pattern, group)))


def title_case(col: Column) -> Column:
    """Start every run of letters upper-case and lower-case the rest.

    ``12b o'neil`` becomes ``12B O'Neil``, unlike ``initcap``.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")
