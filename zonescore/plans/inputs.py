"""Readers for the input tables of a tables folder, one parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonescore.session import INPUT_PARTITIONS_CONF
from zonescore.sources import exports
from zonescore.sources.weights import stored_weights


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to as many partitions as the session setting names; unset, leave them as read.

    For exports that arrive as one file that cannot be split, whose cleaning or
    parsing would otherwise run in a single task.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def raw_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, exports.DECLARATIONS))


def raw_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, exports.MARKET))


def raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, exports.HISTORY))


def declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.clean_declarations(raw_declarations(spark, tables_dir))


def market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.clean_market(raw_market(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.clean_history(raw_history(spark, tables_dir))


def weight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "weight_files")


def weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_weights(weight_files(spark, tables_dir))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "source_manifest")


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "landed_pages"))


def document_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "document_pages"))
