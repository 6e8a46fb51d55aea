"""The published score table, written as CSV with a header."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonescore.operators.scoring import HORIZONS, score_columns, score_order
from zonescore.session import sorted_once
from zonescore.sources.store import publish, read_latest

_TEXT_COLUMNS = {"city", "zone", "hotspot_tier"}


def score_schema(horizons: Sequence[int] = HORIZONS) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType() if c in _TEXT_COLUMNS else T.DoubleType()) for c in score_columns(horizons)]
    )


def write_scores(scores: DataFrame, location: str) -> None:
    """Publish a new version of the score table in score order.

    Rows go from the sort straight into the table, with no other copy on storage.
    """
    publish(scores.orderBy(*score_order()), location, fmt="csv")


def write_and_keep_scores(scores: DataFrame, location: str) -> DataFrame:
    """The same for callers that go on with the sorted rows, which are returned."""
    ordered = sorted_once(scores, score_order())
    publish(ordered, location, fmt="csv")
    return ordered


def read_scores(spark: SparkSession, location: str, horizons: Sequence[int] = HORIZONS) -> DataFrame | None:
    """The newest committed score table at ``location``, with its declared types."""
    return read_latest(spark, location, score_schema(horizons), fmt="csv")


def scan_scores(
    spark: SparkSession,
    location: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the published scores; compute and publish them first when none exist."""
    existing = read_scores(spark, location)
    if existing is not None:
        return existing
    write_scores(compute(), location)
    return read_scores(spark, location)
