"""Municipal signal per zone and per city, and the feature join onto market rows.

Profiles are aggregated before any join, so a zone that holds a large share
of the declarations is combined map-side and never reaches one task whole.
The market side is never aggregated: every cleaned market row keeps its own
feature row. Keys match exactly and case-sensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKET_COLUMNS = [
    "city",
    "zone",
    "listing_density",
    "price_psf_current",
    "price_psf_12m_ago",
    "rental_yield",
    "rental_absorption",
    "search_volume",
]


PROFILE_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("declarations", T.LongType()),
        T.StructField("impact_sum", T.DoubleType()),
        T.StructField("lat_sum", T.DoubleType()),
        T.StructField("lon_sum", T.DoubleType()),
    ]
)


def profile_sums(declarations: DataFrame, keys: list[str]) -> DataFrame:
    """Count and sums of impact, latitude and longitude per key.

    Sums and counts merge exactly across batches, which is what incremental
    profile maintenance stores.
    """
    return declarations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum("infra_impact_score").alias("impact_sum"),
        F.sum("lat").alias("lat_sum"),
        F.sum("lon").alias("lon_sum"),
    )


def profile_means(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Means from a table of profile sums."""
    return sums.select(
        *keys,
        (F.col("impact_sum") / F.col("declarations")).alias("municipal_lead_raw"),
        (F.col("lat_sum") / F.col("declarations")).alias("lat"),
        (F.col("lon_sum") / F.col("declarations")).alias("lon"),
        F.col("declarations").cast("bigint").alias("declarations"),
    )


def zone_profile(declarations: DataFrame) -> DataFrame:
    """Mean impact, latitude and longitude of the declarations of each (city, zone)."""
    return declarations.groupBy("city", "zone").agg(
        F.avg("infra_impact_score").alias("municipal_lead_raw"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("declarations"),
    )


def city_profile(declarations: DataFrame) -> DataFrame:
    """The same means per city, over its declarations (not a mean of zone means)."""
    return declarations.groupBy("city").agg(
        F.avg("infra_impact_score").alias("municipal_lead_raw"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("declarations"),
    )


def rolled_up_profiles(declarations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zone and city profiles from one pass over the declarations.

    The city profile is rolled up from the zone sums and counts, so it is a
    mean over the city's declarations (not a mean of zone means) without a
    second scan of the declarations.
    """
    zone_sums = profile_sums(declarations, ["city", "zone"])
    city_sums = zone_sums.groupBy("city").agg(
        F.sum("declarations").alias("declarations"),
        F.sum("impact_sum").alias("impact_sum"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lon_sum").alias("lon_sum"),
    )
    return profile_means(zone_sums, ["city", "zone"]), profile_means(city_sums, ["city"])


def zone_signal_lookup(market: DataFrame, declarations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every market row with its zone's signal and coordinates, else its city's.

    Each of municipal_lead_raw, lat and lon falls back on its own; ``matched``
    says whether the zone, the city or nothing was found. ``carry`` names
    further market columns to keep.
    """
    zone_means, city_means = rolled_up_profiles(declarations)
    zones = zone_means.select(
        "city",
        "zone",
        F.col("municipal_lead_raw").alias("z_lead"),
        F.col("lat").alias("z_lat"),
        F.col("lon").alias("z_lon"),
        F.lit(True).alias("z_found"),
    )
    cities = city_means.select(
        "city",
        F.col("municipal_lead_raw").alias("c_lead"),
        F.col("lat").alias("c_lat"),
        F.col("lon").alias("c_lon"),
        F.lit(True).alias("c_found"),
    )
    joined = market.select(*MARKET_COLUMNS, *carry).join(zones, ["city", "zone"], "left").join(cities, "city", "left")
    return joined.select(
        *MARKET_COLUMNS,
        F.coalesce("z_lead", "c_lead").alias("municipal_lead_raw"),
        F.coalesce("z_lat", "c_lat").alias("lat"),
        F.coalesce("z_lon", "c_lon").alias("lon"),
        F.when(F.col("z_found"), F.lit("zone")).when(F.col("c_found"), F.lit("city")).alias("matched"),
        *carry,
    )


def pricing_velocity(current, previous):
    """Year-on-year change of the price per square foot; 0 when last year's price is 0."""
    return F.when(previous == 0, F.lit(0.0)).otherwise(F.try_divide(current - previous, previous))


def undervaluation(rental_yield, price):
    """Rental yield per unit of current price; 0 when the price is 0."""
    return F.when(price == 0, F.lit(0.0)).otherwise(F.try_divide(rental_yield, price))


def _located(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("municipal_lead_raw").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def zone_features(market: DataFrame, declarations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Located market rows with signal, coordinates, pricing velocity and undervaluation."""
    return features_of(_located(zone_signal_lookup(market, declarations, carry)), carry)


def features_of(located: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The feature columns of market rows that have a signal and coordinates."""
    return located.select(
        *MARKET_COLUMNS,
        pricing_velocity(F.col("price_psf_current"), F.col("price_psf_12m_ago")).alias("pricing_velocity"),
        undervaluation(F.col("rental_yield"), F.col("price_psf_current")).alias("undervaluation_raw"),
        "municipal_lead_raw",
        "lat",
        "lon",
        *carry,
    )


def drop_unlocated(market: DataFrame, declarations: DataFrame) -> DataFrame:
    """Market rows that scoring drops because nothing locates their zone or city."""
    lookup = zone_signal_lookup(market, declarations)
    unlocated = lookup.filter(
        F.col("municipal_lead_raw").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    )
    return unlocated.select(*MARKET_COLUMNS)


def dropped_market_cities(market: DataFrame, declarations: DataFrame) -> DataFrame:
    """Per market city: cleaned rows, rows that survive location, rows dropped."""
    lookup = zone_signal_lookup(market, declarations)
    located = (
        F.col("municipal_lead_raw").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    per_city = lookup.groupBy("city").agg(
        F.count(F.lit(1)).alias("market_rows"),
        F.count(F.when(located, 1)).alias("located_rows"),
        F.count(F.when(~located, 1)).alias("dropped_rows"),
    )
    cities = city_profile(declarations).select("city", F.lit(True).alias("has_declarations"))
    return per_city.join(cities, "city", "left").select(
        "city",
        "market_rows",
        "located_rows",
        "dropped_rows",
        F.coalesce("has_declarations", F.lit(False)).alias("has_declarations"),
    )
