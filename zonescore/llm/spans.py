"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescore.llm.tables import once

_SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right: start and end in code points (end exclusive) and the match.

    The lengths of what lies between the matches give their places. ``text``
    is a plain column; ``pattern`` never matches an empty string.
    """

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x))
        pairs = F.zip_with(
            F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))
        )

        def add(done: Column, x: Column) -> Column:
            start = done["at"] + x["gap"]
            end = start + F.char_length(x["match"])
            span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(pairs, none, add, lambda done: done["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return once(found, lambda x: F.when(F.size(x) > 0, place(x)).otherwise(F.array().cast(_SPANS)))


def labelled(kinds: list[str], spans: dict[str, Column], by_kind: bool) -> Column:
    """Spans of all kinds in one array, ordered by kind and start or by start and kind."""

    def label(kind: str) -> Column:
        rank = F.lit(kinds.index(kind))
        order = lambda x: (rank, x["start"]) if by_kind else (x["start"], rank)
        return F.transform(
            spans[kind],
            lambda x: F.struct(
                order(x)[0].alias("first"), order(x)[1].alias("second"), F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")
            ),
        )

    return F.sort_array(F.concat(*[label(kind) for kind in spans]))


def written(spans: Column) -> Column:
    """Labelled spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
