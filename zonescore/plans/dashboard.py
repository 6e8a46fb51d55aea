"""The monthly job from plain files, and the dashboard's rows from the scores it published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonescore.operators import scoring, tuning
from zonescore.operators.pages import PORTAL_B
from zonescore.plans.ingestion import Sources, monthly_run
from zonescore.plans.scoring import markers
from zonescore.sources import exports, scores
from zonescore.sources.configuration import read_configuration


def dashboard_from_files(
    spark: SparkSession,
    configuration: str,
    history_csv: str,
    landed: DataFrame,
    document_pages: DataFrame,
    base: str,
    portal_b_host: str | None = None,
    min_rows: int = tuning.MIN_ROWS_PER_CITY,
    horizons: Sequence[int] = scoring.HORIZONS,
) -> DataFrame:
    """Ingest the sources that a JSON file lists, tune on a CSV history, score, and return the dashboard's rows.

    Every table is written under ``base``. The rows come from the scores that
    this run published: marker columns and one projection per horizon in months.
    """
    hosts = {PORTAL_B: portal_b_host} if portal_b_host else None
    sources = Sources(read_configuration(spark, configuration), landed, document_pages, hosts)
    monthly_run(spark, sources, exports.read_csv(spark, history_csv), base, min_rows, horizons)
    published = scores.read_scores(spark, f"{base}/scores", horizons)
    return markers(published, [f"projection_{m}m" for m in horizons])
