"""Column expressions shared by every job: cleaning, typing and rounding rules."""

from zonescore.functions.text import (
    WHITESPACE_RUN,
    clean_text,
    first_group,
    loose_number,
    nonblank,
    title_case,
)
from zonescore.functions.values import (
    DEFAULT_CITY,
    NULL_TOKENS,
    city_or_default,
    day_first_date,
    is_bad_number,
    is_missing,
    plain_number,
    present,
    round2,
)

__all__ = [
    "DEFAULT_CITY",
    "NULL_TOKENS",
    "WHITESPACE_RUN",
    "city_or_default",
    "clean_text",
    "day_first_date",
    "first_group",
    "is_bad_number",
    "is_missing",
    "loose_number",
    "nonblank",
    "plain_number",
    "present",
    "round2",
    "title_case",
]
