"""The three text exports: declarations, market observations and past returns.

Every cell of an export is text. These functions check required columns,
type the cells by the shared rules, drop incomplete rows and, for auditing,
set aside the dropped rows with the first reason that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.functions import (
    city_or_default,
    day_first_date,
    is_bad_number,
    is_missing,
    plain_number,
    present,
)
from zonescore.sources.store import CSV_OPTIONS

DECLARATIONS = "declaration_rows"
MARKET = "market_rows"
HISTORY = "roi_history"

DECLARATION_MEASURES = ["lat", "lon", "infra_impact_score"]
MARKET_MEASURES = [
    "listing_density",
    "price_psf_current",
    "price_psf_12m_ago",
    "rental_yield",
    "rental_absorption",
    "search_volume",
]
HISTORY_MEASURES = [
    "municipal_lead_raw",
    "listing_density",
    "rental_absorption",
    "search_volume",
    "pricing_velocity",
    "undervaluation_raw",
    "observed_roi_24m",
]

# Columns each export must carry; city is optional where it is not listed.
REQUIRED_COLUMNS = {
    DECLARATIONS: ["zone", "lat", "lon", "declaration_type", "announced_date", "infra_impact_score"],
    MARKET: ["zone", *MARKET_MEASURES],
    HISTORY: ["city", "zone", *HISTORY_MEASURES],
}

RAW_COLUMNS = {
    DECLARATIONS: ["city", "zone", "lat", "lon", "declaration_type", "announced_date", "infra_impact_score"],
    MARKET: ["city", "zone", *MARKET_MEASURES],
    HISTORY: ["city", "zone", *HISTORY_MEASURES],
}

DECLARATION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("zone", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("declaration_type", T.StringType()),
        T.StructField("announced_date", T.DateType()),
        T.StructField("infra_impact_score", T.DoubleType()),
    ]
)
MARKET_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), False), T.StructField("zone", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in MARKET_MEASURES]
)
HISTORY_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), False), T.StructField("zone", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_MEASURES]
)


def text_schema(table: str) -> T.StructType:
    """All-text schema of an export, as its CSV form is read."""
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]])


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns absent from ``df``, sorted; reads no rows."""
    return sorted(set(REQUIRED_COLUMNS[table]) - set(df.columns))


def check_columns(df: DataFrame, table: str, name: str | None = None) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the table and its missing columns."""
    missing = missing_columns(df, table)
    if missing:
        raise ValueError(f"Missing required columns in {name or table}: {', '.join(missing)}")
    return df


def column_report(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per export: table_name, the sorted missing names and ok."""
    spark = next(iter(exports.values())).sparkSession
    rows = [(name, missing_columns(df, name)) for name, df in exports.items()]
    schema = "table_name string, missing array<string>"
    return spark.createDataFrame(rows, schema).withColumn("ok", F.size("missing") == 0)


def with_default_city(df: DataFrame) -> DataFrame:
    """Give every row a city: absent, null or null-token cities become ``default``."""
    if "city" not in df.columns:
        return df.withColumn("city", F.lit("default"))
    return df.withColumn("city", city_or_default(F.col("city").cast("string")))


def text_columns(df: DataFrame, table: str, carry: Sequence[str] = ()) -> DataFrame:
    """Required columns checked; an absent optional city becomes null text. ``carry`` columns stay as they are."""
    check_columns(df, table)
    if "city" not in df.columns:
        df = df.withColumn("city", F.lit(None).cast("string"))
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]], *carry)


def typed_market(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Market rows typed cell by cell; no row dropped."""
    raw = text_columns(df, MARKET, carry)
    return raw.select(
        city_or_default(F.col("city")).alias("city"),
        present(F.col("zone")).alias("zone"),
        *[plain_number(F.col(c)).alias(c) for c in MARKET_MEASURES],
        *carry,
    )


def _complete(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_declarations(df: DataFrame) -> DataFrame:
    """Typed declaration rows that have a zone, coordinates and an impact score."""
    raw = text_columns(df, DECLARATIONS)
    typed = raw.select(
        city_or_default(F.col("city")).alias("city"),
        present(F.col("zone")).alias("zone"),
        plain_number(F.col("lat")).alias("lat"),
        plain_number(F.col("lon")).alias("lon"),
        present(F.col("declaration_type")).alias("declaration_type"),
        day_first_date(F.col("announced_date")).alias("announced_date"),
        plain_number(F.col("infra_impact_score")).alias("infra_impact_score"),
    )
    return typed.filter(_complete(["zone", *DECLARATION_MEASURES]))


def clean_market(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed market rows that have a zone and all six measures."""
    return typed_market(df, carry).filter(_complete(["zone", *MARKET_MEASURES]))


def clean_history(df: DataFrame) -> DataFrame:
    """Typed history rows that have a zone and all seven measures."""
    raw = text_columns(df, HISTORY)
    typed = raw.select(
        city_or_default(F.col("city")).alias("city"),
        present(F.col("zone")).alias("zone"),
        *[plain_number(F.col(c)).alias(c) for c in HISTORY_MEASURES],
    )
    return typed.filter(_complete(["zone", *HISTORY_MEASURES]))


MEASURES = {
    DECLARATIONS: DECLARATION_MEASURES,
    MARKET: MARKET_MEASURES,
    HISTORY: HISTORY_MEASURES,
}


def drop_reason(table: str) -> Column:
    """The first reason a row of ``table`` is dropped by cleaning, or null if it is kept."""
    reason = F.when(is_missing(F.col("zone")), F.lit("missing_zone"))
    for c in MEASURES[table]:
        reason = reason.when(is_missing(F.col(c)), F.lit(f"missing_{c}"))
        reason = reason.when(is_bad_number(F.col(c)), F.lit(f"bad_{c}"))
    return reason


def quarantine(df: DataFrame, table: str) -> DataFrame:
    """Rows that cleaning drops, as raw text, each with its first reason."""
    raw = text_columns(df, table)
    return raw.withColumn("reason", drop_reason(table)).filter(F.col("reason").isNotNull())


def split_by_validity(df: DataFrame, table: str) -> DataFrame:
    """Raw rows with their drop reason (null for rows that cleaning keeps)."""
    return text_columns(df, table).withColumn("reason", drop_reason(table))


def parsed_dates(df: DataFrame) -> DataFrame:
    """Every declaration row's raw date text beside the parsed date."""
    raw = text_columns(df, DECLARATIONS)
    return raw.select(
        F.col("announced_date").alias("raw"),
        day_first_date(F.col("announced_date")).alias("announced_date"),
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV table with a header, every column as text."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", False).csv(path)
