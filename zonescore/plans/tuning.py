"""Entry points for weight tuning against past returns, and scoring with tuned weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators import profiles, scoring, tuning
from zonescore.plans import inputs
from zonescore.plans.scoring import publish_scores
from zonescore.session import staged, workspace
from zonescore.sources import exports
from zonescore.sources.store import latest_version, publish
from zonescore.sources.weights import stored_weights, weights_json


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned history materialised once: normalisation reads it twice (bounds, then rows)."""
    return staged(inputs.history(spark, tables_dir))


def history_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised score components of every cleaned history row."""
    return tuning.history_components(_history(spark, tables_dir))


def eligible_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with enough history rows to be tuned."""
    return tuning.eligible_cities(inputs.history(spark, tables_dir))


def candidate_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every grid candidate with the observed return, per eligible city."""
    return tuning.candidate_correlation(_history(spark, tables_dir)).drop("rows")


def tune_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best grid weights per eligible city, plus the default row."""
    return tuning.tune_weights(_history(spark, tables_dir))


def best_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible city, the winning grid candidate and its correlation (null index if none wins)."""
    report = tuning.tuning_report(_history(spark, tables_dir))
    return report.select(
        "city",
        F.col("best_index").alias("grid_index"),
        F.col("best_r").alias("r"),
        "municipal",
        "demand",
        "undervaluation",
    )


def tuning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuned city, the margin of the chosen candidate over the runner-up."""
    return tuning.tuning_report(_history(spark, tables_dir))


def write_weights(weights: DataFrame, location: str) -> str:
    """Publish weight rows as one JSON object keyed by city, replacing the stored file."""
    return publish(weights_json(weights).coalesce(1), location, fmt="text")


def read_weights(spark: SparkSession, location: str) -> DataFrame | None:
    """The stored weights file at ``location`` read as stored weights are read."""
    path = latest_version(spark, location)
    if path is None:
        return None
    body = spark.read.text(path, wholetext=True).select(
        F.current_timestamp().alias("written_at"), F.col("value").alias("body")
    )
    return stored_weights(body)


def sink_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune, write the weights JSON and read it back as stored weights."""
    location = workspace(spark, tables_dir, "sink_weights/weights")
    write_weights(tuning.tune_weights(_history(spark, tables_dir)), location)
    return read_weights(spark, location)


def tuned_scores(
    spark: SparkSession,
    declarations_raw: DataFrame,
    market_raw: DataFrame,
    history_raw: DataFrame,
    weights_location: str,
    min_rows: int = tuning.MIN_ROWS_PER_CITY,
    horizons: Sequence[int] = scoring.HORIZONS,
) -> DataFrame:
    """Tune on history, store the weights, and score with the tuned rows (not rescaled).

    Cities with fewer than ``min_rows`` history rows keep the default weights.
    """
    exports.check_columns(market_raw, exports.MARKET)
    exports.check_columns(declarations_raw, exports.DECLARATIONS)
    tuned = staged(tuning.tune_weights(staged(exports.clean_history(history_raw)), min_rows=min_rows))
    write_weights(tuned, weights_location)
    features = profiles.zone_features(exports.clean_market(market_raw), exports.clean_declarations(declarations_raw))
    return scoring.score_table(staged(features), tuned, horizons)


def score_zones_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune weights, store them, then score and publish with the tuned weights."""
    base = workspace(spark, tables_dir, "score_zones_tuned")
    table = tuned_scores(
        spark,
        inputs.raw_declarations(spark, tables_dir),
        inputs.raw_market(spark, tables_dir),
        inputs.raw_history(spark, tables_dir),
        f"{base}/weights",
    )
    return publish_scores(spark, f"{base}/scores", table)
