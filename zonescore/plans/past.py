"""Entry points that rebuild the past: returns for tuning, and the scores of earlier months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators import past_months
from zonescore.operators.pages import utc_date
from zonescore.plans import inputs
from zonescore.plans.extraction import extracted_market
from zonescore.session import staged, workspace
from zonescore.sources.store import publish

BACKFILL_SCHEMA = "city string, zone string, rows bigint, mean_score double, month date"


def build_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the returns history that tuning reads, built from landed pages, and return it."""
    market = extracted_market(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir), carry=["fetched_at"])
    history = past_months.returns_history(market, inputs.declarations(spark, tables_dir))
    path = publish(history, workspace(spark, tables_dir, "build_history"))
    return spark.read.schema(history.schema).parquet(path)


def write_months(scores: DataFrame, months: DataFrame, location: str) -> None:
    """Write each month's scores in place of what an earlier run wrote for that month; others stay.

    A month without scores leaves one row without a city, which replaces the old ones all the same.
    """
    marked = scores.unionByName(months.select("month").distinct(), allowMissingColumns=True)
    # One file or a few per month.
    dealt = marked.repartition("month")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(location)


def read_months(spark: SparkSession, location: str) -> DataFrame:
    """All months written at ``location``."""
    found = spark.read.schema(BACKFILL_SCHEMA).parquet(location)
    return found.filter("rows IS NOT NULL").select("month", "city", "zone", "rows", "mean_score")


def backfill(spark: SparkSession, tables_dir: str, location: str, only: Sequence[date] | None = None) -> None:
    """Score past months as runs at their ends would have, and write them; ``only`` names their first days."""
    landed = inputs.landed_pages(spark, tables_dir)
    market = extracted_market(inputs.manifest(spark, tables_dir), landed, carry=["fetch_id"])
    scores = past_months.monthly_scores(market, landed, inputs.declarations(spark, tables_dir), inputs.weight_files(spark, tables_dir))
    month = past_months.month_of(utc_date(F.col("fetched_at")))
    months = landed.agg(F.min(month).alias("first"), F.max(month).alias("last")).filter("first IS NOT NULL")
    months = months.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    if only is not None:
        scores, months = (df.filter(F.col("month").isin(*only)) for df in (scores, months))
    write_months(staged(scores), months, location)


def score_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean score of every zone in every past month, as it would have been known then."""
    location = workspace(spark, tables_dir, "score_backfill/months")
    backfill(spark, tables_dir, location)
    return read_months(spark, location)
