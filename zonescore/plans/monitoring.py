"""Entry points that watch the data and the model: prices, sources, names, weights and scores over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators import boilerplate, documents, fetches, names, pages, prices, profiles, scoring, tuning
from zonescore.plans import inputs
from zonescore.plans.extraction import extracted_market, market_from
from zonescore.session import staged


def asking_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted market row that has a price, by the day of its fetch."""
    market = extracted_market(
        inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir), carry=["fetched_at"]
    )
    return prices.asking_prices(market)


def zone_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price per zone and month, and its real change on a year earlier."""
    return prices.monthly_medians(asking_price_rows(spark, tables_dir))


def declaration_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether prices in a zone rise more than in its city after a declaration, by declaration type."""
    return prices.declaration_effect(asking_price_rows(spark, tables_dir), inputs.declarations(spark, tables_dir))


def source_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each listed source's latest fetch produced, flagging sources that stopped producing."""
    manifest = inputs.manifest(spark, tables_dir)
    landed = inputs.landed_pages(spark, tables_dir)
    # A page listed for several cities counts once.
    once = manifest.groupBy("source_kind", "url").agg(F.min("default_city").alias("default_city"))
    origin = ["source_kind", "fetch_id"]
    parsed = staged(pages.parsed_pages(once, landed, [pages.MUNICIPAL_TABLES, *pages.MARKET_KINDS]))
    extracted = (
        market_from(parsed, carry=origin)
        .select(*origin, F.lit(True).alias("is_market"))
        .unionByName(pages.table_declarations(pages.table_rows(parsed), carry=origin).select(*origin, F.lit(False).alias("is_market")))
    )
    document_pages = inputs.document_pages(spark, tables_dir)
    declared = documents.document_declarations(documents.assemble_documents(once, document_pages))
    per_document = (
        document_pages.groupBy("url")
        .agg(F.max("fetched_at").alias("latest_at"))
        .join(declared.select(F.col("source_url").alias("url"), F.lit(1).alias("declarations")).distinct(), "url", "left")
    )
    return fetches.source_yield(manifest, landed, extracted, per_document)


def reconcile_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common city and zone name of every spelling in the three exports."""
    return names.common_names(
        {
            "declarations": inputs.declarations(spark, tables_dir),
            "market": inputs.market(spark, tables_dir),
            "history": inputs.history(spark, tables_dir),
        }
    )


def scores_by_common_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score table under common names, marking rows that find a declaration only through them."""
    common = staged(reconcile_names(spark, tables_dir))
    matched = staged(names.matched_names(common))
    added = ["exact_city", "exact_zone", "matched_before", "matched"]
    market = names.renamed(inputs.market(spark, tables_dir), matched)
    declarations = names.renamed(inputs.declarations(spark, tables_dir), matched)
    features = profiles.zone_features(market.withColumnRenamed("matched", "matched_after"), declarations, [*added[:3], "matched_after"])
    weights = names.common_weights(inputs.weights(spark, tables_dir), common)
    table = scoring.score_table(staged(features.withColumnRenamed("matched_after", "matched")), weights, carry=added)
    return table.orderBy(*scoring.score_order(), *added[:2])


def host_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the lines that most of its documents share, with the words that they take."""
    return boilerplate.shared_lines(
        boilerplate.document_lines(inputs.landed_pages(spark, tables_dir), inputs.document_pages(spark, tables_dir))
    )


def tuning_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tuned and default weights predict the returns of zones left out of tuning, per city."""
    return tuning.backtest(staged(inputs.history(spark, tables_dir)))


def city_weight_drift(spark: SparkSession, tables_dir: str, limit: float = 0.10) -> DataFrame:
    """How far newly tuned weights move from the stored ones, per city."""
    tuned = tuning.tune_weights(staged(inputs.history(spark, tables_dir)))
    return tuning.weight_drift(staged(inputs.weights(spark, tables_dir)), staged(tuned), limit)


def zone_momentum(
    spark: SparkSession, tables_dir: str, versions: tuple[dt.datetime, dt.datetime] | None = None
) -> DataFrame:
    """Change of every zone's mean score between two stored versions, by default the latest two."""
    stored = inputs.table(spark, tables_dir, "score_versions")
    published = stored.select("published_at").distinct()
    if versions is not None:
        published = published.filter(F.col("published_at").isin(*versions))
    pair = published.orderBy(F.desc("published_at")).limit(2).agg(
        F.max("published_at").alias("latest"), F.min("published_at").alias("previous")
    )
    score = F.col("growth_velocity_score")
    scored = stored.filter(score.isNotNull() & ~F.isnan(score)).join(
        F.broadcast(pair), F.col("published_at").isin(F.col("latest"), F.col("previous"))
    )
    is_latest = F.col("published_at") == F.col("latest")
    zones = scored.groupBy("city", "zone").agg(
        F.avg(F.when(~is_latest, score)).alias("previous_score"),
        F.avg(F.when(is_latest, score)).alias("latest_score"),
        F.count(F.when(~is_latest, 1)).alias("previous_rows"),
        F.count(F.when(is_latest, 1)).alias("latest_rows"),
    )
    change = F.round(F.col("latest_score") - F.col("previous_score"), 9)
    return zones.select(
        "city", "zone", "previous_score", "latest_score", change.alias("change"), "previous_rows", "latest_rows"
    )
