"""What was announced for a place by a given day.

Market rows name their place freely ('Sector 8, Pune'), declarations by zone
('Sector 8'). Names are matched once per distinct pair of names, through words
they share. Rows and declarations are reduced to days before they meet, so a
busy zone brings at most one row per day of the calendar to a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescore.operators.names import folded
from zonescore.operators.pages import utc_date
from zonescore.session import staged

_ALNUM = r"[\p{L}\p{N}]"


def _words(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(f"{_ALNUM}+"), F.lit(0))


def names_within(places: DataFrame, parts: DataFrame) -> DataFrame:
    """(city, place, part) for each part that stands in a place's name of the same city as whole words.

    A part's first two words follow each other in the name too, so the names
    meet by those; a part of one word meets it alone, one without words any name.
    """
    of_part = _words(F.col("part"))
    parts = parts.select("city", "part", F.array_join(F.slice(of_part, 1, 2), " ").alias("key"))
    one = _words(F.col("place"))
    two = F.zip_with(one, F.slice(one, 2, F.size(one)), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    keys = F.array_distinct(F.concat(F.array(F.lit("")), one, F.array_compact(two)))
    met = places.select("city", "place", F.explode(keys).alias("key")).join(parts, ["city", "key"])
    # Quoted, so that no character of a name counts as a pattern.
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("part"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<!{_ALNUM})"), quoted, F.lit(f"(?!{_ALNUM})"))
    return met.filter(F.regexp_like("place", whole)).select("city", "place", "part")


def latest_announced(market: DataFrame, declarations: DataFrame) -> DataFrame:
    """Every market row with the newest declaration of its zone up to the day its page was fetched.

    ``market`` carries ``fetched_at``. On equal days the highest impact counts,
    then the first type; rows without an earlier declaration have nulls.
    """
    market = staged(
        market.select("source_url", "fetched_at", "city", "zone", "price_psf_current").withColumns(
            {"place": folded(F.col("zone")), "day": utc_date(F.col("fetched_at"))}
        )
    )
    asked = staged(market.filter("city IS NOT NULL AND place <> ''").select("city", "place", "day").distinct())
    kind = F.col("declaration_type")
    # The smallest of these comes first on its day.
    first = F.struct((-F.col("infra_impact_score")).alias("impact"), kind.isNull().alias("untyped"), kind.alias("type"))
    announced = staged(
        declarations.filter("announced_date IS NOT NULL")
        .groupBy("city", folded(F.col("zone")).alias("part"), F.col("announced_date").alias("day"))
        .agg(F.min(first).alias("first"))
        .filter("part <> ''")
    )
    within = names_within(asked.select("city", "place").distinct(), announced.select("city", "part").distinct())
    events = within.join(announced, ["city", "part"]).groupBy("city", "place", "day").agg(F.min("first").alias("first"))
    known = F.when(F.col("first").isNotNull(), F.struct(F.col("day").alias("on"), "first"))
    so_far = Window.partitionBy("city", "place").orderBy("day")
    latest = (
        asked.withColumn("asked", F.lit(True))
        .join(events, ["city", "place", "day"], "full")
        .withColumn("latest", F.last(known, ignorenulls=True).over(so_far))
        .filter("asked")
        .select("city", "place", "day", "latest")
    )
    on = F.col("latest.on")
    return market.join(latest, ["city", "place", "day"], "left").select(
        "source_url",
        "fetched_at",
        "city",
        "zone",
        "price_psf_current",
        on.alias("announced_date"),
        F.col("latest.first.type").alias("declaration_type"),
        (-F.col("latest.first.impact")).alias("infra_impact_score"),
        F.date_diff("day", on).alias("days_since"),
    )
