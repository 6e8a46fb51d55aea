"""What was known at the end of each past month, rebuilt from landed pages.

Pages, declarations and weights all carry the time from which they existed. A
month sees only what existed before it ended, so its results never change
when later data arrives. All months are worked out together: rows carry their
month as one more key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescore.operators import fetches, prices, profiles, scoring
from zonescore.operators.pages import utc_date
from zonescore.session import staged
from zonescore.sources import exports
from zonescore.sources.weights import COMPONENTS, weight_entries

#: Months between a price and the later one that gives its return.
RETURN_MONTHS = 24

SIGNALS = ["municipal_lead_raw", "lat", "lon"]


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def known_profiles(asked: DataFrame, declarations: DataFrame, keys: list[str]) -> DataFrame:
    """Per asked keys and month, the mean signal of declarations announced before the month ended.

    Undated declarations count for no month. They are summed per month first,
    so a window holds one row per month however many declarations a zone has.
    """
    dated = declarations.filter(F.col("announced_date").isNotNull()).withColumn("month", month_of(F.col("announced_date")))
    months = asked.select(*keys, "month").distinct().withColumn("asked", F.lit(True))
    upto = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = profiles.profile_sums(dated, [*keys, "month"]).join(months, [*keys, "month"], "full")
    totals = [F.sum(c).over(upto).alias(c) for c in ("declarations", "impact_sum", "lat_sum", "lon_sum")]
    known = sums.select(*keys, "month", "asked", *totals).filter("asked AND declarations > 0")
    return profiles.profile_means(known, [*keys, "month"])


def located_then(rows: DataFrame, declarations: DataFrame) -> DataFrame:
    """Rows of a city, zone and month with the zone's signal at the time, else the city's; others are dropped.

    ``rows`` and ``declarations`` are read several times.
    """
    zones = known_profiles(rows, declarations, ["city", "zone"]).drop("declarations")
    cities = known_profiles(rows, declarations, ["city"]).drop("declarations")
    joined = rows.join(zones, ["city", "zone", "month"], "left").join(
        cities.withColumnsRenamed({c: f"city_{c}" for c in SIGNALS}), ["city", "month"], "left"
    )
    filled = {c: F.coalesce(c, f"city_{c}") for c in SIGNALS}
    return joined.withColumns(filled).drop(*[f"city_{c}" for c in SIGNALS]).filter(F.col("municipal_lead_raw").isNotNull())


def returns_history(market: DataFrame, declarations: DataFrame) -> DataFrame:
    """Each zone's signals per month beside what its prices did in the two years after.

    ``market`` holds extracted rows with ``fetched_at``. Only months with
    prices now and ``RETURN_MONTHS`` later appear. Returns are in percent and
    leave rent out. A null city or zone is no zone.
    """
    priced = market.filter((F.col("price_psf_current") > 0) & F.col("city").isNotNull() & F.col("zone").isNotNull())
    priced = staged(priced.withColumn("month", month_of(utc_date(F.col("fetched_at")))))
    medians = staged(prices.median_prices(prices.asking_prices(priced)).drop("listings"))
    keys = ["city", "zone", "month"]
    later = medians.select("city", "zone", F.add_months("month", -RETURN_MONTHS).alias("month"), F.col("median_psf").alias("later_psf"))
    returns = medians.join(later, keys).withColumn("observed_roi_24m", 100 * (F.col("later_psf") / F.col("median_psf") - 1))
    current, previous = F.col("price_psf_current"), F.col("price_psf_12m_ago")
    means = priced.groupBy(*keys).agg(
        *[F.avg(c).alias(c) for c in ("listing_density", "rental_absorption", "search_volume")],
        F.avg(profiles.pricing_velocity(current, previous)).alias("pricing_velocity"),
        F.avg(profiles.undervaluation(F.col("rental_yield"), current)).alias("undervaluation_raw"),
    )
    months = staged(means.join(returns, keys))
    return located_then(months, staged(declarations)).select(*keys, *exports.HISTORY_MEASURES)


def live_months(landed: DataFrame) -> DataFrame:
    """Per successful fetch that was its URL's latest at the end of some month: those months.

    A fetch stays current until the month of the URL's next successful one, or
    until the last month with any page.
    """
    month = month_of(utc_date(F.col("fetched_at")))
    last = landed.agg(F.max(month).alias("last_month"))
    good = landed.filter(fetches.successful())
    # One row per URL and month, however often it was fetched.
    kept = good.groupBy("url", month.alias("month")).agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    following = F.lead("month").over(Window.partitionBy("url").orderBy("month"))
    until = F.coalesce(F.add_months("next_month", -1), "last_month")
    return (
        kept.withColumn("next_month", following)
        .crossJoin(F.broadcast(last))
        .select("fetch_id", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )


def weights_then(versions: DataFrame, months: DataFrame) -> DataFrame:
    """The weight rows that were stored last before each month ended."""
    stored = F.broadcast(versions.select("written_at", month_of(utc_date(F.col("written_at"))).alias("written")))
    newest = months.join(stored, F.col("written") <= F.col("month")).groupBy("month").agg(F.max("written_at").alias("written_at"))
    return newest.join(weight_entries(versions), "written_at").select("month", "city", *COMPONENTS)


def monthly_scores(market: DataFrame, landed: DataFrame, declarations: DataFrame, weight_versions: DataFrame) -> DataFrame:
    """Mean score and scored rows per month, city and zone, as a run at each month's end would have given.

    ``market`` holds the rows extracted from ``landed``, with their ``fetch_id``.
    Each month has bounds and weights of its own.
    """
    # Stored first, so that cleaning doesn't repeat the expressions that extracted each cell.
    rows = exports.clean_market(staged(market), ["fetch_id"]).join(live_months(landed), "fetch_id").drop("fetch_id")
    located = located_then(staged(rows), staged(declarations))
    features = staged(profiles.features_of(located, ["month"]))
    weights = staged(weights_then(weight_versions, features.select("month").distinct()))
    return scoring.growth_scores(features, weights, run="month").groupBy("month", "city", "zone").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("growth_velocity_score").alias("mean_score")
    )
