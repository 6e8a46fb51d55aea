"""Asking prices over time: monthly medians per zone, and how prices change around a date.

Both take extracted market rows that carry ``fetched_at``, the time their page
was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescore.operators.pages import utc_date
from zonescore.session import staged

YEAR_DAYS = 365


def asking_prices(market: DataFrame) -> DataFrame:
    """City, zone, day and price per square foot of every market row that has a price."""
    return market.filter(F.col("price_psf_current") > 0).select(
        "city", "zone", utc_date(F.col("fetched_at")).alias("day"), F.col("price_psf_current").alias("psf")
    )


def median_prices(prices: DataFrame) -> DataFrame:
    """Per city, zone and month: listings and the exact median price.

    Equal prices are counted before they meet, so a busy zone brings one row
    per distinct price to the median.
    """
    keys = ["city", "zone", "month"]
    counted = prices.groupBy("city", "zone", F.trunc("day", "month").alias("month"), "psf").agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy(*keys)
    placed = counted.withColumns(
        {"upto": F.sum("n").over(group.orderBy("psf")), "listings": F.sum("n").over(group)}
    )
    # The two middle values; the same one if the count is odd.
    low = F.min(F.when(2 * F.col("upto") >= F.col("listings"), F.col("psf")))
    high = F.min(F.when(2 * F.col("upto") > F.col("listings"), F.col("psf")))
    return placed.groupBy(*keys).agg(F.max("listings").alias("listings"), ((low + high) / 2).alias("median_psf"))


def monthly_medians(prices: DataFrame) -> DataFrame:
    """The median price per city, zone and month, and its change on a year earlier."""
    keys = ["city", "zone", "month"]
    medians = staged(median_prices(prices))
    year_ago = medians.select(
        "city", "zone", F.add_months("month", 12).alias("month"), F.col("median_psf").alias("year_ago_psf")
    )
    return medians.join(year_ago, keys, "left").withColumn(
        "velocity", (F.col("median_psf") - F.col("year_ago_psf")) / F.col("year_ago_psf")
    )


def change_around(prices: DataFrame, dates: DataFrame, keys: list[str]) -> DataFrame:
    """Relative change of the mean price from the year before a date to the year from it on.

    ``dates`` holds keys and a ``day``. Days without prices on either side are
    left out. Prices are summed per day first, so a window holds at most one
    row per day of the calendar.
    """
    daily = prices.groupBy(*keys, "day").agg(F.sum("psf").alias("total"), F.count(F.lit(1)).alias("n"))
    asked = dates.select(*keys, "day").distinct().withColumn("asked", F.lit(True))
    days = daily.join(asked, [*keys, "day"], "full").withColumn("at", F.unix_date("day"))
    order = Window.partitionBy(*keys).orderBy("at")

    def mean(first: int, last: int):
        span = order.rangeBetween(first, last)
        return F.try_divide(F.sum("total").over(span), F.sum("n").over(span))

    before, after = mean(-YEAR_DAYS, -1), mean(0, YEAR_DAYS - 1)
    return (
        days.withColumns({"before": before, "after": after})
        .filter("asked AND before IS NOT NULL AND after IS NOT NULL")
        .select(*keys, "day", (F.col("after") / F.col("before") - 1).alias("change"))
    )


def declaration_effect(prices: DataFrame, declarations: DataFrame) -> DataFrame:
    """Per declaration type, how much more prices rise in its zones than in their cities."""
    prices = staged(prices)
    announced = staged(
        declarations.filter(F.col("announced_date").isNotNull())
        .select("city", "zone", "declaration_type", F.col("announced_date").alias("day"))
        .distinct()
    )
    zones = change_around(prices, announced, ["city", "zone"]).withColumnRenamed("change", "zone_change")
    cities = change_around(prices, announced, ["city"]).withColumnRenamed("change", "city_change")
    return (
        announced.join(zones, ["city", "zone", "day"])
        .join(cities, ["city", "day"])
        .groupBy("declaration_type")
        .agg(
            F.count(F.lit(1)).alias("declarations"),
            F.avg("zone_change").alias("zone_change"),
            F.avg("city_change").alias("city_change"),
            F.avg(F.col("zone_change") - F.col("city_change")).alias("excess"),
        )
    )
