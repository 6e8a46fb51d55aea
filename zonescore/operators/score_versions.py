"""Stored score versions as spans of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescore.session import staged


def score_spans(versions: DataFrame) -> DataFrame:
    """Each zone's mean score with the time for which it held, merged over versions that agree.

    Rows are added up per version first, so a zone brings one row per version
    to a window however many listings it has.
    """
    score = F.col("growth_velocity_score")
    zones = versions.filter(score.isNotNull() & ~F.isnan(score)).groupBy("city", "zone", "published_at").agg(F.round(F.avg(score), 9).alias("score"))
    # One row per scoring run.
    runs = Window.orderBy("published_at")
    published = versions.select("published_at").distinct()
    published = staged(
        published.select("published_at", F.row_number().over(runs).alias("version"), F.lead("published_at").over(runs).alias("next_at"))
    )
    zone = Window.partitionBy("city", "zone").orderBy("version")
    follows = (F.lag("version").over(zone) == F.col("version") - 1) & (F.lag("score").over(zone) == F.col("score"))
    marked = zones.join(published, "published_at").withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
    return (
        marked.withColumn("span", F.sum("starts").over(zone))
        .groupBy("city", "zone", "span")
        .agg(
            F.min("published_at").alias("valid_from"),
            F.max(F.struct("version", "next_at"))["next_at"].alias("valid_to"),
            F.first("score").alias("score"),
            F.count(F.lit(1)).alias("versions"),
        )
        .drop("span")
    )
