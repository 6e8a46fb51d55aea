"""Structured Streaming versions of the cleaning, profiling and extraction jobs.

Every stream runs with a checkpoint location, so a restarted query resumes
from its last committed micro-batch. Sinks written from ``foreachBatch``
are keyed by the batch id: a replayed batch rewrites exactly its own output,
so no row is lost or repeated across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from zonescore.operators import documents, profiles
from zonescore.sources import exports
from zonescore.sources.store import VERSION_PREFIX, filesystem, publish, read_latest
from zonescore.streaming.state import PAGE_SET_SCHEMA, PAGE_STATE_SCHEMA, merge_page_sets

BATCH_DIR = "batch_id"


def read_table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000):
    """A stream over the parquet files at ``path`` as they land.

    ``path`` may name single files, or folders of part files, with wildcards.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def batch_version(batch_id: int) -> str:
    return f"{VERSION_PREFIX}{batch_id:020d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_DIR}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All micro-batch folders under ``root``, without the batch column."""
    path, fs = filesystem(spark, root)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{BATCH_DIR}=*")


def run(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- market validation


def validate_market(stream: DataFrame, valid_root: str, quarantine_root: str, checkpoint: str) -> None:
    """Send each market row to the cleaned output or to quarantine with its reason."""
    flagged = exports.split_by_validity(stream, exports.MARKET)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(exports.clean_market(batch.filter(F.col("reason").isNull()).drop("reason")), valid_root, batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()), quarantine_root, batch_id)
        batch.unpersist()

    run(flagged.writeStream.foreachBatch(sink), checkpoint)


# ---------------------------------------------------------------- zone profile


def maintain_zone_profile(stream: DataFrame, profile_location: str, checkpoint: str) -> None:
    """Keep count and sums per (city, zone) in streaming state and merge updates into the table."""
    sums = profiles.profile_sums(exports.clean_declarations(stream), ["city", "zone"])
    spark = stream.sparkSession

    def merge(updates: DataFrame, batch_id: int) -> None:
        stored = read_latest(spark, profile_location, updates.schema, before=batch_version(batch_id))
        merged = updates if stored is None else stored.join(
            updates.select("city", "zone"), ["city", "zone"], "left_anti"
        ).unionByName(updates)
        publish(merged, profile_location, version=batch_version(batch_id))

    run(sums.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


# ---------------------------------------------------------------- documents


def page_sets(stream: DataFrame) -> DataFrame:
    """Per touched document, its set of distinct pages, kept in streaming state keyed by URL."""
    pages = stream.select("url", "page_no", "text", F.unix_micros("fetched_at").alias("fetched_us"))
    return pages.groupBy("url").applyInPandasWithState(
        merge_page_sets, PAGE_SET_SCHEMA, PAGE_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def _as_pages(sets: DataFrame) -> DataFrame:
    zipped = F.arrays_zip("page_nos", "texts", "fetched")
    pages = F.transform(
        zipped,
        lambda p: F.struct(
            p["page_nos"].alias("page_no"), p["texts"].alias("text"), p["fetched"].alias("fetched_us")
        ),
    )
    return sets.select("url", pages.alias("pages"))


def maintain_document_declarations(
    stream: DataFrame,
    manifest: DataFrame,
    declarations_location: str,
    checkpoint: str,
) -> None:
    """Keep one declaration per listed document while its pages arrive in any order.

    Each micro-batch emits, for every document it touched, all pages seen so
    far (from the state store); those documents are re-derived and replace
    their earlier rows in the declarations table.
    """
    spark = stream.sparkSession
    sets = page_sets(documents.listed_pages(manifest, stream))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        texts = documents.texts_from_page_sets(_as_pages(batch))
        assembled = texts.join(documents.listed_documents(manifest), "url").select(
            "url", "default_city", "pages", "text"
        )
        fresh = documents.document_declarations(assembled)
        current = read_latest(spark, declarations_location, documents.DECLARATION_SCHEMA, before=version)
        touched = batch.select(F.col("url").alias("source_url"))
        kept = fresh if current is None else current.join(touched, "source_url", "left_anti").unionByName(fresh)
        publish(kept, declarations_location, version=version)

    run(sets.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


# ---------------------------------------------------------------- landed pages


def extract_page_stream(stream: DataFrame, manifest: DataFrame, market_root: str, checkpoint: str) -> None:
    """Extract market rows from each micro-batch of landed pages, parsing every page once."""
    from zonescore.plans.extraction import extracted_market

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(extracted_market(manifest, batch), market_root, batch_id)

    run(stream.writeStream.foreachBatch(sink), checkpoint)
