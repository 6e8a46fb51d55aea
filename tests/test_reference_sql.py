"""Spark queries against their DuckDB reference statements, on the shared tables."""

from __future__ import annotations

import duckdb
import pytest

from zonescore.plans import extraction, market, reference_sql, scoring, tuning
from tests.conftest import assert_same_rows, data_dir

TABLES = ["declaration_rows", "market_rows", "roi_history", "landed_pages", "source_manifest", "weight_files", "score_versions"]

CASES = [
    ("scan_declarations", scoring.scan_declarations, reference_sql.CLEANED_DECLARATIONS),
    ("scan_market", scoring.scan_market, reference_sql.CLEANED_MARKET),
    ("scan_history", scoring.scan_history, reference_sql.CLEANED_HISTORY),
    ("zone_profile", scoring.zone_profile, reference_sql.ZONE_PROFILE),
    ("city_profile", scoring.city_profile, reference_sql.CITY_PROFILE),
    ("zone_features", scoring.zone_features, reference_sql.ZONE_FEATURES),
    ("drop_unlocated", scoring.drop_unlocated, reference_sql.UNLOCATED_MARKET_ROWS),
    ("min_max_norm", scoring.min_max_norm, reference_sql.FEATURE_NORMS),
    ("score_components", scoring.score_components, reference_sql.SCORE_COMPONENTS),
    ("growth_score", scoring.growth_score, reference_sql.DEFAULT_WEIGHT_SCORES),
    ("history_components", tuning.history_components, reference_sql.HISTORY_COMPONENTS),
    ("eligible_cities", tuning.eligible_cities, reference_sql.ELIGIBLE_CITIES),
    ("candidate_correlation", tuning.candidate_correlation, reference_sql.CANDIDATE_CORRELATIONS),
    ("tune_weights", tuning.tune_weights, reference_sql.TUNED_WEIGHTS),
    ("latest_fetches", extraction.latest_fetches, reference_sql.LATEST_FETCHES),
    ("parse_dates", scoring.parse_dates, reference_sql.PARSED_ANNOUNCEMENT_DATES),
    ("coerce_numeric", scoring.coerce_numeric, reference_sql.MARKET_NUMBERS),
    ("dropped_market_cities", scoring.dropped_market_cities, reference_sql.MARKET_CITY_COVERAGE),
    ("drop_incomplete", scoring.drop_incomplete, reference_sql.DROP_COUNTS),
    ("nearby_declarations", market.nearby_declarations, reference_sql.NEARBY_DECLARATIONS),
    ("source_outages", market.source_outages, reference_sql.FETCH_OUTAGES),
    ("score_history", market.score_history, reference_sql.SCORE_SPANS),
]


def normalise(value):
    if isinstance(value, float):
        return value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def duck(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    df = query(spark, folder)
    got = [tuple(normalise(v) for v in r) for r in df.collect()]
    expected = [tuple(normalise(v) for v in r) for r in duck(folder, sql, df.columns)]
    assert_same_rows(got, expected)
