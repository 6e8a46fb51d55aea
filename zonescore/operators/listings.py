"""Link listings that show the same property.

A pair must agree on city, area, price and title words. Instead of comparing
all listings of a city, the shorter title's rarest word, a step of area and a
step of price are the key by which listings meet; each pair that meets is then
checked exactly. Equal listings enter the comparison once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.operators.components import components
from zonescore.operators.names import folded
from zonescore.operators.pages import PORTAL_A, PORTAL_B
from zonescore.session import staged

AREA_TOLERANCE, PRICE_TOLERANCE = 0.01, 0.02


def _step(value: Column, tolerance: float) -> Column:
    """A number whose neighbours hold every value within ``tolerance``."""
    return F.floor(F.ln(value) / (-math.log(1 - tolerance) * 1.000001)).cast("int")


def _close(one: str, other: str, tolerance: float) -> Column:
    return F.abs(F.col(one) - F.col(other)) <= F.lit(tolerance) * F.greatest(one, other)


def same_property_links(kinds: DataFrame) -> DataFrame:
    """Pairs (a, b) of different listings (id, city, words, area, price) that show the same property."""
    word = kinds.select("id", "city", F.explode("words").alias("word"))
    common = word.groupBy("city", "word").agg(F.count(F.lit(1)).alias("n"))
    rarest = word.join(common, ["city", "word"]).groupBy("id").agg(F.min(F.struct("n", "word"))["word"].alias("word"))
    steps = {"area_step": _step(F.col("area"), AREA_TOLERANCE), "price_step": _step(F.col("price"), PRICE_TOLERANCE)}
    kinds = kinds.withColumns(steps)
    inner = kinds.join(rarest, "id")
    for step in steps:
        inner = inner.withColumn(step, F.explode(F.sequence(F.col(step) - 1, F.col(step) + 1)))
    own = {c: f"own_{c}" for c in ("id", "words", "area", "price")}
    outer = kinds.withColumn("word", F.explode("words"))
    met = inner.withColumnsRenamed(own).join(outer, ["city", "word", *steps])
    within = F.size(F.array_except("own_words", "words")) == 0
    close = _close("own_area", "area", AREA_TOLERANCE) & _close("own_price", "price", PRICE_TOLERANCE)
    return met.filter((F.col("own_id") != F.col("id")) & close & within).select(F.col("own_id").alias("a"), F.col("id").alias("b")).distinct()


def unique_properties(listings: DataFrame) -> DataFrame:
    """One row per property, with its listings on each portal and their range of prices.

    ``listings`` carry ``stated_area`` and ``source_kind``. Listings without
    area, price, city or two different title words show a property of their own.
    """
    listings = staged(
        listings.select(
            F.monotonically_increasing_id().alias("row"),
            "city",
            "property_title",
            F.array_sort(F.array_distinct(F.split(folded(F.col("property_title")), " "))).alias("words"),
            F.col("stated_area").alias("area"),
            F.col("price_current").alias("price"),
            (F.col("source_kind") == PORTAL_A).cast("long").alias("a"),
            (F.col("source_kind") == PORTAL_B).cast("long").alias("b"),
        )
    )
    comparable = F.coalesce((F.col("area") > 0) & (F.col("price") > 0) & F.col("city").isNotNull() & (F.size("words") >= 2), F.lit(False))
    alike = ["city", "words", "area", "price"]
    totals = [F.sum("a").alias("a"), F.sum("b").alias("b"), F.min(F.struct(F.char_length("property_title").alias("size"), F.col("property_title").alias("text"))).alias("title")]
    kinds = staged(listings.filter(comparable).groupBy(*alike).agg(F.min("row").alias("id"), *totals))
    groups = components(staged(same_property_links(kinds.select("id", *alike))))
    linked = kinds.join(groups, kinds["id"] == groups["node"], "left").groupBy(F.coalesce("component", "id").alias("id"))
    linked = linked.agg(
        F.first("city").alias("city"),
        F.min("title")["text"].alias("property_title"),
        F.sum("a").alias("portal_a"),
        F.sum("b").alias("portal_b"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    ).drop("id")
    price = F.when(F.col("price") > 0, F.col("price"))
    single = listings.filter(~comparable).select(
        "city", "property_title", F.col("a").alias("portal_a"), F.col("b").alias("portal_b"), price.alias("lowest_price"), price.alias("highest_price")
    )
    return linked.unionByName(single)
