"""Entry points over a tables folder: cleaning, features, scores and reports.

Each function takes a Spark session and the folder that holds the input
tables, and returns a DataFrame. Jobs that publish tables write them under
the session's workspace (see ``zonescore.session``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.functions import plain_number
from zonescore.operators import profiles, scoring
from zonescore.operators.ranking import positions
from zonescore.plans import inputs
from zonescore.session import staged, workspace
from zonescore.sources import exports, scores
from zonescore.sources.store import publish, read_latest
from zonescore.sources.weights import weight_entries

# ---------------------------------------------------------------- exports


def scan_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned declaration rows; rows lacking a key or measure are dropped."""
    return inputs.declarations(spark, tables_dir)


def scan_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned market rows; rows lacking a key or any measure are dropped."""
    return inputs.market(spark, tables_dir)


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned history rows; rows lacking a key or any measure are dropped."""
    return inputs.history(spark, tables_dir)


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required columns per export; reads no rows.

    Jobs call ``exports.check_columns``, which raises on any missing column.
    """
    return exports.column_report(
        {
            exports.DECLARATIONS: inputs.raw_declarations(spark, tables_dir),
            exports.MARKET: inputs.raw_market(spark, tables_dir),
            exports.HISTORY: inputs.raw_history(spark, tables_dir),
        }
    )


def default_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows as text with every missing city set to ``default``."""
    raw = inputs.raw_market(spark, tables_dir)
    return exports.with_default_city(raw).select(*exports.RAW_COLUMNS[exports.MARKET])


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows with the six measures as numbers; keys untouched, no row dropped."""
    raw = exports.text_columns(inputs.raw_market(spark, tables_dir), exports.MARKET)
    return raw.select(
        "city", "zone", *[plain_number(F.col(c)).alias(c) for c in exports.MARKET_MEASURES]
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and dropped by cleaning, per export."""
    parts = []
    for name, raw in (
        (exports.DECLARATIONS, inputs.raw_declarations(spark, tables_dir)),
        (exports.MARKET, inputs.raw_market(spark, tables_dir)),
        (exports.HISTORY, inputs.raw_history(spark, tables_dir)),
    ):
        flagged = exports.split_by_validity(raw, name)
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("input_rows"),
                F.count(F.when(F.col("reason").isNull(), 1)).alias("kept_rows"),
            ).select(F.lit(name).alias("table_name"), "input_rows", "kept_rows")
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("dropped_rows", F.col("input_rows") - F.col("kept_rows"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declaration's raw date text and its day-first parsed date."""
    return exports.parsed_dates(inputs.raw_declarations(spark, tables_dir))


def _quarantine(spark: SparkSession, tables_dir: str, table: str, raw: DataFrame) -> DataFrame:
    location = workspace(spark, tables_dir, f"quarantine/{table}")
    rows = exports.quarantine(raw, table)
    publish(rows, location)
    return read_latest(spark, location, rows.schema)


def quarantine_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration rows that cleaning drops, written with their first reason."""
    return _quarantine(spark, tables_dir, exports.DECLARATIONS, inputs.raw_declarations(spark, tables_dir))


def quarantine_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows that cleaning drops, written with their first reason."""
    return _quarantine(spark, tables_dir, exports.MARKET, inputs.raw_market(spark, tables_dir))


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that cleaning drops, written with their first reason."""
    return _quarantine(spark, tables_dir, exports.HISTORY, inputs.raw_history(spark, tables_dir))


# ---------------------------------------------------------------- signals


def zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean impact and coordinates per exact (city, zone)."""
    return profiles.zone_profile(inputs.declarations(spark, tables_dir))


def city_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean impact and coordinates per exact city."""
    return profiles.city_profile(inputs.declarations(spark, tables_dir))


def zone_signal_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned market row with its zone's, else its city's, signal."""
    return profiles.zone_signal_lookup(inputs.market(spark, tables_dir), inputs.declarations(spark, tables_dir))


def join_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned market row with its exact zone's profile (null where the zone has none)."""
    zones, _ = profiles.rolled_up_profiles(inputs.declarations(spark, tables_dir))
    return inputs.market(spark, tables_dir).join(zones.drop("declarations"), ["city", "zone"], "left")


def join_city_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned market row with its city's profile (null where the city has none)."""
    _, cities = profiles.rolled_up_profiles(inputs.declarations(spark, tables_dir))
    renamed = cities.select(
        "city",
        F.col("municipal_lead_raw").alias("city_municipal_lead_raw"),
        F.col("lat").alias("city_lat"),
        F.col("lon").alias("city_lon"),
    )
    return inputs.market(spark, tables_dir).join(renamed, "city", "left")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.zone_features(inputs.market(spark, tables_dir), inputs.declarations(spark, tables_dir))


def _scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features materialised once: normalisation reads them twice (bounds, then rows)."""
    return staged(_features(spark, tables_dir))


def zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located market rows with signal, coordinates, velocity and undervaluation."""
    return _features(spark, tables_dir)


def drop_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned market rows that no declaration locates."""
    return profiles.drop_unlocated(inputs.market(spark, tables_dir), inputs.declarations(spark, tables_dir))


def dropped_market_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market city: rows kept by location and rows dropped."""
    return profiles.dropped_market_cities(
        inputs.market(spark, tables_dir), inputs.declarations(spark, tables_dir)
    )


def pricing_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year price change per cleaned market row."""
    m = inputs.market(spark, tables_dir)
    return m.select(
        "city",
        "zone",
        "price_psf_current",
        "price_psf_12m_ago",
        profiles.pricing_velocity(F.col("price_psf_current"), F.col("price_psf_12m_ago")).alias("pricing_velocity"),
    )


def undervaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental yield per unit of price per cleaned market row."""
    m = inputs.market(spark, tables_dir)
    return m.select(
        "city",
        "zone",
        "rental_yield",
        "price_psf_current",
        profiles.undervaluation(F.col("rental_yield"), F.col("price_psf_current")).alias("undervaluation_raw"),
    )


# ---------------------------------------------------------------- scoring


def min_max_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six scoring signals scaled to [0, 1] over the whole feature table."""
    normed = scoring.normalised(_scoring_features(spark, tables_dir))
    return normed.select("city", "zone", *[f"{s}_norm" for s in scoring.SIGNALS])


def score_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised municipal lead, blended demand and normalised undervaluation."""
    comps = scoring.components(_scoring_features(spark, tables_dir))
    return comps.select("city", "zone", "municipal_lead_norm", "demand_norm", "undervaluation_norm")


def demand_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blended demand component of every feature row, with the four signals it blends."""
    comps = scoring.components(_scoring_features(spark, tables_dir))
    return comps.select(
        "city",
        "zone",
        *[f"{signal}_norm" for signal, _ in scoring.DEMAND_BLEND],
        "demand_norm",
    )


def growth_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every feature row with the built-in default weights."""
    scored = scoring.growth_scores(_scoring_features(spark, tables_dir), None)
    return scored.select("city", "zone", *scoring.WEIGHT_COLUMNS, "growth_velocity_score")


def resolve_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights each feature city uses, with where they came from."""
    cities = _features(spark, tables_dir).select("city").distinct()
    return scoring.resolve_weights(cities, inputs.weights(spark, tables_dir))


def zone_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score table with stored weights, unsorted and unpublished."""
    market_raw = exports.check_columns(inputs.raw_market(spark, tables_dir), exports.MARKET)
    decl_raw = exports.check_columns(inputs.raw_declarations(spark, tables_dir), exports.DECLARATIONS)
    features = profiles.zone_features(exports.clean_market(market_raw), exports.clean_declarations(decl_raw))
    return scoring.score_table(staged(features), inputs.weights(spark, tables_dir))


def publish_scores(spark: SparkSession, location: str, table: DataFrame) -> DataFrame:
    """Publish a score table and return the same rows in score order."""
    return scores.write_and_keep_scores(table, location)


def score_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every located market row with stored weights and publish the table.

    Returns the published table in city order, best score first.
    """
    location = workspace(spark, tables_dir, "score_zones/scores")
    return publish_scores(spark, location, zone_scores(spark, tables_dir))


def sink_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the score table (CSV with a header) and read it back."""
    location = workspace(spark, tables_dir, "sink_scores/scores")
    scores.write_scores(zone_scores(spark, tables_dir), location)
    return scores.read_scores(spark, location)


def _scan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = workspace(spark, tables_dir, "published/scores")
    return scores.scan_scores(spark, location, lambda: zone_scores(spark, tables_dir))


def scan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published score table, computed and published first when absent."""
    return _scan_scores(spark, tables_dir)


def _distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_scores(spark, tables_dir).select(F.col("growth_velocity_score").alias("score")).distinct()


def hotspot_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier of every distinct rounded score."""
    return _distinct_scores(spark, tables_dir).withColumn("tier", scoring.hotspot_tier(F.col("score")))


def projections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projections at 24 to 60 months of every distinct rounded score."""
    return _distinct_scores(spark, tables_dir).withColumns(scoring.projections(F.col("score")))


# ---------------------------------------------------------------- reports


def rank_within_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows ranked within their city, best first, without a per-city window."""
    order = scoring.score_order()[1:]
    ranked = positions(zone_scores(spark, tables_dir), order, group=["city"], name="city_rank", keep_order=True)
    return ranked.select(
        "city", "zone", "growth_velocity_score", "hotspot_tier", F.col("city_rank").cast("int").alias("city_rank")
    )


def tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean and best score per city and tier."""
    return (
        zone_scores(spark, tables_dir)
        .groupBy("city", "hotspot_tier")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("growth_velocity_score").alias("mean_score"),
            F.max("growth_velocity_score").alias("max_score"),
        )
    )


def zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: listings, score spread, high-growth count and rank within its city.

    Means come from whole hundredths, so zones with equal means tie exactly.
    """
    hundredths = F.sum(F.round(F.col("growth_velocity_score") * 100).cast("long"))
    per_zone = (
        zone_scores(spark, tables_dir)
        .groupBy("city", "zone")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.try_divide(hundredths, 100 * F.count("growth_velocity_score")).alias("mean_score"),
            F.min("growth_velocity_score").alias("min_score"),
            F.max("growth_velocity_score").alias("max_score"),
            F.count(F.when(F.col("hotspot_tier") == "High-Growth", 1)).alias("high_growth"),
        )
    )
    ranked = positions(staged(per_zone), [F.desc("mean_score"), F.asc("zone")], group=["city"], name="zone_rank")
    return ranked.withColumn("zone_rank", F.col("zone_rank").cast("int"))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations read, market rows read and rows scored in one scoring run."""
    decl = inputs.declarations(spark, tables_dir).agg(F.count(F.lit(1)).alias("value"))
    mkt = inputs.market(spark, tables_dir).agg(F.count(F.lit(1)).alias("value"))
    scored = zone_scores(spark, tables_dir).agg(F.count(F.lit(1)).alias("value"))
    return (
        decl.select(F.lit("declarations").alias("metric"), "value")
        .unionByName(mkt.select(F.lit("market").alias("metric"), "value"))
        .unionByName(scored.select(F.lit("scored").alias("metric"), "value"))
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per city."""
    q = F.percentile_approx("growth_velocity_score", [0.5, 0.9], 10000)
    per_city = zone_scores(spark, tables_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return per_city.select("city", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_zones_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct zones per city among cleaned market rows."""
    return (
        inputs.market(spark, tables_dir)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("zone", 0.01).cast("bigint").alias("zones_estimate"),
        )
    )


def top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best published score rows: city, zone, score and tier."""
    order = [F.desc("growth_velocity_score"), F.asc("city"), F.asc("zone")] + [
        F.asc(c) for c in scoring.SCORE_COLUMNS if c not in ("city", "zone", "growth_velocity_score")
    ]
    top = _scan_scores(spark, tables_dir).orderBy(*order).limit(5)
    return top.select("city", "zone", "growth_velocity_score", "hotspot_tier")


def rank_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published score row with its overall position, best first."""
    order = [F.desc("growth_velocity_score"), F.asc("city"), F.asc("zone")] + [
        F.asc(c) for c in scoring.SCORE_COLUMNS if c not in ("city", "zone", "growth_velocity_score")
    ]
    ranked = positions(_scan_scores(spark, tables_dir), order, name="position", keep_order=True)
    return ranked.select(*scoring.SCORE_COLUMNS, "position")


def markers(scored: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Marker radius and colour per score row, with ``more`` of its columns."""
    score = F.col("growth_velocity_score")
    return scored.select(
        "city",
        "zone",
        "lat",
        "lon",
        "growth_velocity_score",
        "hotspot_tier",
        (score * F.lit(65.0)).alias("radius"),
        (F.lit(255.0) * (score / F.lit(100.0))).cast("int").alias("red"),
        (F.lit(180.0) * (F.lit(1.0) - score / F.lit(100.0))).cast("int").alias("green"),
        F.lit(70).alias("blue"),
        *more,
    )


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker radius and colour per published score row."""
    return markers(_scan_scores(spark, tables_dir))


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latitude and longitude of the published score rows."""
    return _scan_scores(spark, tables_dir).agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- weights


def scan_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised weight rows of the newest stored weights version."""
    return inputs.weights(spark, tables_dir)


def normalize_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised weight rows of every stored weights version."""
    return weight_entries(inputs.weight_files(spark, tables_dir))

