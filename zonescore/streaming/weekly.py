"""Weekly asking prices per city, kept up to date while pages arrive.

Each micro-batch writes its own sums per city and week, so nothing stored is
ever rewritten. A week closes once pages fetched long enough after its end have
arrived; rows for a closed week are set aside in a table of their own and
still count in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators import prices
from zonescore.plans.extraction import extracted_market
from zonescore.plans.incremental import finished_batches, read_record
from zonescore.session import staged
from zonescore.streaming.jobs import read_batches, run, write_batch

WEEK_SUMS_SCHEMA = "city string, week date, listings bigint, psf_sum double"
LATE_ROWS_SCHEMA = "city string, zone string, day date, psf double, week date"
NEWEST_SCHEMA = "newest_us bigint"

#: Days after a week's end for which its pages are still on time.
DELAY_DAYS = 30


def _newest_before(spark: SparkSession, record: str, batch_id: int) -> int | None:
    """The latest fetch time, in microseconds, that the batches before ``batch_id`` have seen."""
    earlier = [b for b in finished_batches(spark, record) if b < batch_id]
    return read_record(spark, record, earlier[-1:], NEWEST_SCHEMA).agg(F.max("newest_us")).first()[0]


def maintain_weekly_prices(stream: DataFrame, manifest: DataFrame, base: str, delay_days: int = DELAY_DAYS) -> None:
    """Add the pages of ``stream`` to the weekly sums under ``base``, late rows to ``{base}/late``.

    What a batch calls late depends only on the batches before it, and a
    repeated batch replaces its own output, so a restart neither loses nor
    repeats a page. Pages of any status show how far time has moved.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = F.lit(_newest_before(spark, f"{base}/newest", batch_id)).cast("bigint")
        closes = (F.unix_date("week") + 7 + delay_days).cast("bigint") * 86_400_000_000
        priced = prices.asking_prices(extracted_market(manifest, batch, carry=["fetched_at"]))
        judged = priced.withColumn("week", F.trunc("day", "week"))
        judged = staged(judged.withColumn("is_late", F.coalesce(newest > closes, F.lit(False))))
        write_batch(judged.filter("is_late").drop("is_late"), f"{base}/late", batch_id)
        write_batch(_week_sums(judged.filter("NOT is_late")), f"{base}/weeks", batch_id)
        # Last, since it marks the batch as seen.
        seen = batch.agg(F.greatest(F.max(F.unix_micros("fetched_at")), newest).alias("newest_us"))
        write_batch(seen, f"{base}/newest", batch_id)

    run(stream.writeStream.foreachBatch(sink), f"{base}/checkpoint")


def _week_sums(priced: DataFrame) -> DataFrame:
    return priced.groupBy("city", "week").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("psf").alias("psf_sum")
    )


def weekly_prices(spark: SparkSession, base: str) -> DataFrame:
    """Per city and week: on-time and late listings, and the mean price of all of them."""
    on_time = read_batches(spark, f"{base}/weeks", WEEK_SUMS_SCHEMA).withColumn("late", F.lit(False))
    late = _week_sums(read_batches(spark, f"{base}/late", LATE_ROWS_SCHEMA)).withColumn("late", F.lit(True))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("listings"))), F.lit(0))
    return (
        on_time.unionByName(late)
        .groupBy("city", "week")
        .agg(
            count(~F.col("late")).alias("on_time"),
            count(F.col("late")).alias("late"),
            F.sum("listings").alias("listings"),
            (F.sum("psf_sum") / F.sum("listings")).alias("mean_psf"),
        )
    )
