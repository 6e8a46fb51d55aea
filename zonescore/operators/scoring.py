"""Growth velocity score, hotspot tier and multi-year projections.

Bounds for normalisation span the whole feature table. They come from one
global aggregate (a single row), which is broadcast back onto the rows, so
no window ever gathers the table into one partition. Where a table holds the
rows of several scoring runs, ``run`` names the column that tells them apart,
and bounds and weights are those of each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions import round2

SIGNALS = [
    "municipal_lead_raw",
    "listing_density",
    "rental_absorption",
    "search_volume",
    "pricing_velocity",
    "undervaluation_raw",
]

# Built-in weights for the municipal, demand and undervaluation components.
DEFAULT_WEIGHTS = {"municipal": 0.45, "demand": 0.35, "undervaluation": 0.20}

# Blend of the four normalised demand signals.
DEMAND_BLEND = [
    ("listing_density", 0.30),
    ("rental_absorption", 0.30),
    ("search_volume", 0.25),
    ("pricing_velocity", 0.15),
]

# Projection horizons in months, and the growth added over 60 months.
HORIZONS = (24, 36, 48, 60)
GROWTH_OVER_60_MONTHS = 0.40

_SCORED = [
    "city",
    "zone",
    "lat",
    "lon",
    "municipal_lead_raw",
    "listing_density",
    "rental_absorption",
    "search_volume",
    "pricing_velocity",
    "undervaluation_raw",
    "w_municipal",
    "w_demand",
    "w_undervaluation",
    "growth_velocity_score",
    "hotspot_tier",
]


def score_columns(horizons: Sequence[int] = HORIZONS) -> list[str]:
    """The score table's columns, with one projection per horizon in months."""
    return [*_SCORED, *[f"projection_{m}m" for m in horizons]]


SCORE_COLUMNS = score_columns()

WEIGHT_COLUMNS = ["w_municipal", "w_demand", "w_undervaluation"]


def signal_bounds(df: DataFrame, signals: list[str] = SIGNALS, run: str | None = None) -> DataFrame:
    """One row (per run) with the minimum and maximum of every signal, nulls ignored."""
    aggs = []
    for s in signals:
        aggs += [F.min(s).alias(f"{s}__min"), F.max(s).alias(f"{s}__max")]
    return df.groupBy(*[run] if run else []).agg(*aggs)


def normalised(df: DataFrame, signals: list[str] = SIGNALS, run: str | None = None) -> DataFrame:
    """Adds ``<signal>_norm`` = (x - min) / (max - min) over the whole table.

    A constant or all-null column gives 0 on every row.
    """
    bounds = F.broadcast(signal_bounds(df, signals, run))
    joined = df.join(bounds, run) if run else df.crossJoin(bounds)
    norms = {}
    for s in signals:
        lo, hi = F.col(f"{s}__min"), F.col(f"{s}__max")
        constant = lo.isNull() | hi.isNull() | (hi == lo)
        norms[f"{s}_norm"] = F.when(constant, F.lit(0.0)).otherwise((F.col(s) - lo) / (hi - lo))
    return joined.withColumns(norms).drop(*[c for s in signals for c in (f"{s}__min", f"{s}__max")])


def demand_norm() -> Column:
    """Fixed blend of the four normalised demand signals; not normalised again."""
    total = None
    for signal, weight in DEMAND_BLEND:
        term = F.lit(weight) * F.col(f"{signal}_norm")
        total = term if total is None else total + term
    return total


def components(df: DataFrame, run: str | None = None) -> DataFrame:
    """Adds municipal_lead_norm, demand_norm and undervaluation_norm."""
    return normalised(df, run=run).withColumns(
        {
            "municipal_lead_norm": F.col("municipal_lead_raw_norm"),
            "demand_norm": demand_norm(),
            "undervaluation_norm": F.col("undervaluation_raw_norm"),
        }
    )


def weighted_score(wm: Column, wd: Column, wu: Column) -> Column:
    """100 times the weighted sum of the three components, unrounded."""
    return F.lit(100.0) * (
        wm * F.col("municipal_lead_norm") + wd * F.col("demand_norm") + wu * F.col("undervaluation_norm")
    )


def hotspot_tier(score: Column) -> Column:
    """Monitor for (-1, 33], Emerging for (33, 66], High-Growth for (66, 100], else null."""
    return (
        F.when((score > -1) & (score <= 33), F.lit("Monitor"))
        .when((score > 33) & (score <= 66), F.lit("Emerging"))
        .when((score > 66) & (score <= 100), F.lit("High-Growth"))
    )


def projection(score: Column, months: int) -> Column:
    """The rounded score grown linearly to ``months``, rounded again; may pass 100."""
    factor = 1.0 + (months / 60.0) * GROWTH_OVER_60_MONTHS
    return round2(score * F.lit(factor))


def projections(score: Column, horizons: Sequence[int] = HORIZONS) -> dict[str, Column]:
    return {f"projection_{m}m": projection(score, m) for m in horizons}


def resolve_weights(cities: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Weights per city: its own row, else the ``default`` row, else built-in constants.

    ``weights`` has columns city, municipal, demand, undervaluation. A null
    component in the chosen row takes its constant. Returns city,
    w_municipal, w_demand, w_undervaluation and source.
    """
    picked = _attach_weights(cities.select("city"), weights)
    return picked.select("city", *WEIGHT_COLUMNS, "source")


def _attach_weights(rows: DataFrame, weights: DataFrame | None, run: str | None = None) -> DataFrame:
    runs = [run] if run else []
    d_m, d_d, d_u = (F.lit(DEFAULT_WEIGHTS[k]) for k in ("municipal", "demand", "undervaluation"))
    if weights is None:
        return rows.withColumns(
            {"w_municipal": d_m, "w_demand": d_d, "w_undervaluation": d_u, "source": F.lit("constant")}
        )
    own = weights.select(
        *runs,
        "city",
        F.col("municipal").alias("_own_m"),
        F.col("demand").alias("_own_d"),
        F.col("undervaluation").alias("_own_u"),
        F.lit(True).alias("_own"),
    )
    # At most one row per run: the weights table has one row per city.
    fallback = weights.filter(F.col("city") == "default").select(
        *runs,
        F.col("municipal").alias("_def_m"),
        F.col("demand").alias("_def_d"),
        F.col("undervaluation").alias("_def_u"),
        F.lit(True).alias("_def"),
    )
    joined = rows.join(own, [*runs, "city"], "left").join(F.broadcast(fallback), run or F.lit(True), "left")

    def pick(own_c: str, def_c: str, constant: Column) -> Column:
        return (
            F.when(F.col("_own"), F.coalesce(F.col(own_c), constant))
            .when(F.col("_def"), F.coalesce(F.col(def_c), constant))
            .otherwise(constant)
        )

    return joined.withColumns(
        {
            "w_municipal": pick("_own_m", "_def_m", d_m),
            "w_demand": pick("_own_d", "_def_d", d_d),
            "w_undervaluation": pick("_own_u", "_def_u", d_u),
            "source": F.when(F.col("_own"), F.lit("city")).when(F.col("_def"), F.lit("default")).otherwise(
                F.lit("constant")
            ),
        }
    ).drop("_own_m", "_own_d", "_own_u", "_own", "_def_m", "_def_d", "_def_u", "_def")


def growth_scores(features: DataFrame, weights: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Components, weights used and the rounded growth velocity score per feature row."""
    scored = _attach_weights(components(features, run), weights, run)
    return scored.withColumn(
        "growth_velocity_score",
        round2(weighted_score(F.col("w_municipal"), F.col("w_demand"), F.col("w_undervaluation"))),
    )


def score_table(
    features: DataFrame, weights: DataFrame | None = None, horizons: Sequence[int] = HORIZONS, carry: Sequence[str] = ()
) -> DataFrame:
    """The score table: score, tier and one projection per horizon for every feature row.

    ``carry`` names further feature columns to append.
    """
    scored = growth_scores(features, weights)
    score = F.col("growth_velocity_score")
    tiered = scored.withColumn("hotspot_tier", hotspot_tier(score))
    return tiered.withColumns(projections(score, horizons)).select(*score_columns(horizons), *carry)


def score_order(score_col: str = "growth_velocity_score") -> list[Column]:
    """City ascending, score descending, then every other column ascending.

    Projections follow from the score, so they break no tie.
    """
    rest = [c for c in _SCORED if c not in ("city", "zone", score_col)]
    return [F.asc("city"), F.desc(score_col), F.asc("zone"), *[F.asc(c) for c in rest]]
