"""Entry points about places, properties and prices on the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonescore.operators import announcements, distance, fetches, listings, names, pages, price_breaks as breaks, price_model, score_versions
from zonescore.plans import inputs
from zonescore.plans.extraction import extracted_market
from zonescore.plans.monitoring import reconcile_names, zone_price_trend


def _portal_listings(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    parsed = pages.parsed_pages(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir), pages.PORTAL_KINDS)
    return pages.portal_listings(parsed, carry)


def latest_declaration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted market row with the newest declaration of its zone at the time."""
    market = extracted_market(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir), carry=["fetched_at"])
    return announcements.latest_announced(market, inputs.declarations(spark, tables_dir))


def nearby_declarations(spark: SparkSession, tables_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Every market row with the declarations around it and their impact, falling with distance."""
    return distance.nearby_impact(inputs.market(spark, tables_dir), inputs.declarations(spark, tables_dir), radius_km)


def unique_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per property on sale, with its listings on both portals."""
    return listings.unique_properties(_portal_listings(spark, tables_dir, ("stated_area", "source_kind")))


def misspelt_zones(spark: SparkSession, tables_dir: str, most_edits: int = 2) -> DataFrame:
    """Zone names within a few edits of a more common name of the same city."""
    return names.misspelt_names(reconcile_names(spark, tables_dir), most_edits)


def expected_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced listing with the unit price expected of it; the coefficients are logged."""
    return price_model.explained_prices(_portal_listings(spark, tables_dir))[0]


def price_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted coefficients behind ``expected_price``."""
    _, report = price_model.explained_prices(_portal_listings(spark, tables_dir))
    return spark.createDataFrame(report, "term string, value string, coefficient double")


def price_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a zone's price level shifted for good."""
    return breaks.price_breaks(zone_price_trend(spark, tables_dir))


def source_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, every unbroken run of failed fetches."""
    return fetches.outages(inputs.landed_pages(spark, tables_dir))


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's score with the time for which it held."""
    return score_versions.score_spans(inputs.table(spark, tables_dir, "score_versions"))
