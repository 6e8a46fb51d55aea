"""Stored per-city score weights: JSON objects from city to three components.

The weights table holds one JSON text per written version. Parsing uses
Spark's variant type, so mixed and malformed member values are handled per
member instead of failing the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.functions import plain_number
from zonescore.operators.scoring import DEFAULT_WEIGHTS

COMPONENTS = ["municipal", "demand", "undervaluation"]

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("municipal", T.DoubleType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("undervaluation", T.DoubleType()),
    ]
)

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def allow_repeated_members(spark) -> None:
    """Let JSON parsing keep the last of repeated member names instead of rejecting the text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _component(entry: Column, name: str) -> Column:
    """A JSON number, or a string holding a plain number; anything else takes the default."""
    value = F.try_variant_get(entry, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    number = (
        F.when(kind.rlike(_NUMERIC_VARIANT), F.try_variant_get(value, "$", "double"))
        .when(kind == "STRING", plain_number(F.try_variant_get(value, "$", "string")))
    )
    return F.coalesce(number, F.lit(DEFAULT_WEIGHTS[name]))


def weight_entries(versions: DataFrame) -> DataFrame:
    """One row per object member of every valid JSON-object body, normalised to sum to 1.

    Input columns: written_at, body. Output: written_at, city, municipal,
    demand, undervaluation. Entries whose components total 0 or less are dropped.
    """
    allow_repeated_members(versions.sparkSession)
    members = versions.select(
        "written_at",
        F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>").alias("members"),
    )
    entries = members.select("written_at", F.explode("members").alias("city", "entry")).filter(
        F.schema_of_variant("entry").startswith("OBJECT")
    )
    parts = entries.select(
        "written_at", "city", *[_component(F.col("entry"), c).alias(c) for c in COMPONENTS]
    ).withColumn("total", F.col("municipal") + F.col("demand") + F.col("undervaluation"))
    return parts.filter(F.col("total") > 0).select(
        "written_at", "city", *[(F.col(c) / F.col("total")).alias(c) for c in COMPONENTS]
    )


def latest_body(versions: DataFrame) -> DataFrame:
    """The version with the greatest written_at (written_at is unique per version)."""
    return versions.agg(
        F.max("written_at").alias("written_at"),
        F.max_by("body", "written_at").alias("body"),
    ).filter(F.col("written_at").isNotNull())


def stored_weights(versions: DataFrame) -> DataFrame:
    """Normalised weight rows of the newest stored version: city and three components."""
    return weight_entries(latest_body(versions)).select("city", *COMPONENTS)


def weights_json(weights: DataFrame) -> DataFrame:
    """One row holding a JSON object keyed by city, from weight rows."""
    entry = F.struct(*[F.col(c).cast("double").alias(c) for c in COMPONENTS])
    return weights.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("city"), entry)))).alias("value")
    )
