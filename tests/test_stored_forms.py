"""Tables stored as folders of part files, scores with unusual text, and exact ties."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir
from zonescore.operators.scoring import SCORE_COLUMNS
from zonescore.plans import scoring
from zonescore.sources.scores import read_scores, score_schema, write_scores
from zonescore.streaming import queries as streams


def test_streams_read_tables_in_part_files(spark, scratch):
    for table in ("market_rows", "declaration_rows"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    cleaned = scoring.scan_market(spark, scratch)
    assert streams.stream_validate_market(spark, scratch).count() == cleaned.count() > 0
    profile = scoring.zone_profile(spark, scratch)
    assert streams.stream_zone_profile(spark, scratch).count() == profile.count() > 0


def test_scores_keep_line_breaks_quotes_and_backslashes(spark, scratch):
    names = ['a\nb', 'say "x"', "back\\", '\\"', " padded ", "a,b", "c\r\nd"]
    values = [tuple(n if c in ("city", "zone") else "Monitor" if c == "hotspot_tier" else 1.5 for c in SCORE_COLUMNS) for n in names]
    write_scores(spark.createDataFrame(values, score_schema()), scratch)
    assert sorted(map(tuple, read_scores(spark, scratch).collect())) == sorted(values)


def test_scores_take_less_room_than_their_text(spark, scratch):
    row = tuple("Ward" if c in ("city", "zone") else "Monitor" if c == "hotspot_tier" else 1 / 3 for c in SCORE_COLUMNS)
    write_scores(spark.createDataFrame([row] * 2000, score_schema()), scratch)
    stored = sum(f.stat().st_size for f in Path(scratch).rglob("part-*"))
    assert read_scores(spark, scratch).count() == 2000 and stored < 2000 * len(",".join(map(str, row))) / 2


def test_zones_with_equal_means_rank_by_name(spark, monkeypatch):
    scores = [("C", "b", s) for s in (70.1, 20.2, 33.3)] + [("C", "a", s) for s in (33.3, 70.1, 20.2)] + [("C", "c", 41.2)] * 7
    table = spark.createDataFrame(scores, "city string, zone string, growth_velocity_score double").withColumn("hotspot_tier", F.lit("Emerging"))
    monkeypatch.setattr(scoring, "zone_scores", lambda *_: table)
    got = {r["zone"]: (r["zone_rank"], r["mean_score"]) for r in scoring.zone_summary(spark, "").collect()}
    assert got == {"a": (1, 41.2), "b": (2, 41.2), "c": (3, 41.2)}
