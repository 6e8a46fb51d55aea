"""From raw documents to sharded training data.

Each stage takes all that the one before kept: quality rules, near-duplicate
removal, benchmark decontamination, mixing of sources, sharding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.decontamination import without_leaks
from zonescore.llm.mixing import mixed_documents
from zonescore.llm.near_dedup import near_duplicates
from zonescore.llm.quality import clean_documents
from zonescore.llm.sharding import hilbert_shards
from zonescore.llm.tables import documents, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return clean_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates.

    Rows are told apart by a number of their own, since ids may be missing or shared.
    """
    # Stored, so that each row has the same number wherever it is read.
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_duplicates(numbered, id_col="__row").select("__row", "component_id")
    first = F.min(F.struct("doc_id", "__row"))["__row"].alias("__row")
    kept = numbered.select("__row", "doc_id").join(groups.hint("merge"), "__row").groupBy("component_id").agg(first).select("__row")
    # As many rows as documents, nearly: merged, never broadcast.
    return numbered.join(kept.hint("merge"), "__row", "left_semi").drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of the sources at their target weights; a document may occur up to three times."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and slot, for pruning by source, language and length."""
    return hilbert_shards(docs, ["source", "lang", "n_chars"], ties=["doc_id"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``, each stored before the next."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
