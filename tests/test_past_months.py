"""Rebuilt past months, common names and shared lines against plain versions. Pages and names here are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from zonescore.operators import boilerplate, names, profiles, scoring
from zonescore.plans import inputs, monitoring, past
from zonescore.plans.extraction import extracted_market
from zonescore.plans.scoring import zone_scores
from zonescore.session import staged
from zonescore.sources import exports
from zonescore.sources.weights import stored_weights

WHEN = dt.datetime(2025, 1, 1)


def month_of(day):
    return dt.date(day.year, day.month, 1)


def test_backfilled_months_equal_runs_on_what_existed(spark):
    tables = data_dir("sf0.001")
    got = staged(past.score_backfill(spark, tables))
    manifest, landed = inputs.manifest(spark, tables), inputs.landed_pages(spark, tables)
    declarations, versions = inputs.declarations(spark, tables), inputs.weight_files(spark, tables)
    assert got.select("month").distinct().count() > 12
    fetches = landed.select("fetch_id", "url", "fetched_at", ((F.col("status") < 400) & (F.col("html") != "")).alias("ok")).collect()
    for end in (dt.datetime(2024, 6, 1), dt.datetime(2025, 12, 1), dt.datetime(2026, 7, 1)):
        latest = {}
        for r in sorted(fetches, key=lambda r: (r["fetched_at"], r["fetch_id"])):
            if r["ok"] and r["fetched_at"] < end:
                latest[r["url"]] = r["fetch_id"]
        market = extracted_market(manifest, landed.filter(F.col("fetch_id").isin(*latest.values())))
        then = declarations.filter(F.col("announced_date") < end.date())
        features = profiles.zone_features(exports.clean_market(staged(market)), then)
        weights = stored_weights(versions.filter(F.col("written_at") < end))
        table = scoring.score_table(staged(features), weights)
        expected = table.groupBy("city", "zone").agg(F.count(F.lit(1)), F.avg("growth_velocity_score")).collect()
        month = month_of(end - dt.timedelta(days=1))
        assert expected
        assert_same_rows(got.filter(F.col("month") == month).drop("month").collect(), expected)


def test_a_month_run_again_replaces_only_itself(spark, scratch):
    ddl, location = "month date, city string, zone string, rows bigint, mean_score double", f"{scratch}/months"
    one, two, three = (dt.date(2025, m, 1) for m in (1, 2, 3))
    months = lambda *m: spark.createDataFrame([(x,) for x in m], "month date")
    past.write_months(spark.createDataFrame([(one, "A", "x", 1, 5.0), (two, "A", "x", 2, 6.0), (three, "A", "y", 1, 7.0)], ddl), months(one, two, three), location)
    past.write_months(spark.createDataFrame([(two, "B", "z", 4, 8.0)], ddl), months(two, three), location)
    assert_same_rows(past.read_months(spark, location).collect(), [(one, "A", "x", 1, 5.0), (two, "B", "z", 4, 8.0)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_by_common_name(spark, scale):
    tables = data_dir(scale)
    got = monitoring.scores_by_common_name(spark, tables).collect()
    exact = Counter(
        (r["city"], r["zone"], r["matched"])
        for r in profiles.zone_signal_lookup(inputs.market(spark, tables), inputs.declarations(spark, tables)).collect()
        if r["matched"]
    )
    assert Counter((r["exact_city"], r["exact_zone"], r["matched_before"]) for r in got if r["matched_before"]) == exact
    assert exact.total() == zone_scores(spark, tables).count()
    common = {(r["city"], r["zone"]): (r["common_city"], r["common_zone"]) for r in monitoring.reconcile_names(spark, tables).collect()}
    assert all((r["city"], r["zone"]) == common[r["exact_city"], r["exact_zone"]] and r["matched"] for r in got)
    assert [(r["city"], -r["growth_velocity_score"]) for r in got] == sorted((r["city"], -r["growth_velocity_score"]) for r in got)


def test_weights_of_common_names(spark):
    common = spark.createDataFrame([("Bengaluru", "Bangalore"), ("old town", "Old Town"), ("OLD TOWN", "Old Town")], "city string, common_city string")
    rows = [("Bengaluru", 1.0), ("bangalore", 2.0), ("OLD  TOWN", 3.0), ("Old Town", 4.0), ("default", 5.0), ("Elsewhere", 6.0), ("Gurugram", 7.0)]
    got = names.common_weights(spark.createDataFrame(rows, "city string, municipal double"), common)
    assert {tuple(r) for r in got.collect()} == {("Bangalore", 1.0), ("Old Town", 4.0), ("default", 5.0), ("Elsewhere", 6.0), ("Gurgaon", 7.0)}


def test_lines_that_a_host_repeats(spark):
    menu = "<ul><li>Home &amp;\n  away</li><!-- note --><li>Contact</li></ul><script>var a = '<b>Home</b>';</script><style>p {}</style>"
    landed = [
        (1, "https://me@Shop.example:8080/a", 200, WHEN, f"{menu}<p>One</p><p>Contact</p>"),
        (2, "https://shop.example/b", 200, WHEN, f"{menu}<p>Two words</p>"),
        (3, "https://shop.example/b", 500, WHEN + dt.timedelta(days=1), "Failure"),
        (4, "https://shop.example/b", 200, WHEN - dt.timedelta(days=1), "Earlier"),
        (5, "https://shop.example/c", 200, WHEN, "<br>"),
        (6, "no host", 200, WHEN, menu),
        (7, "https://single.example/", 200, WHEN, menu),
    ]
    documents = [("https://shop.example/a file.pdf", 1, "Contact\r\nOther", WHEN)] * 2 + [("https://shop.example/a file.pdf", 2, None, WHEN)]
    lines = boilerplate.document_lines(
        spark.createDataFrame(landed, "fetch_id bigint, url string, status int, fetched_at timestamp, html string"),
        spark.createDataFrame(documents, "url string, page_no int, text string, fetched_at timestamp"),
    )
    # Words of the three documents: 3 + 1 + 1 + 1, 3 + 1 + 2, and 1 + 1.
    expected = [("shop.example", "Home & away", 3, 2, 6, 6 / 14), ("shop.example", "Contact", 3, 3, 4, 4 / 14)]
    assert_same_rows(boilerplate.shared_lines(lines).collect(), expected)


def test_a_document_is_one_row_however_many_lines_and_pages_it_has(spark):
    # Made-up pages: the second repeats a line of the first, and one page row comes twice.
    landed = spark.createDataFrame([(1, "http://h.test/a", WHEN, 200, "<p>x y</p><p>x y</p><p>z</p>")], "fetch_id long, url string, fetched_at timestamp, status int, html string")
    texts = [("http://h.test/b", 1, "x y\n\nlast  one", WHEN), ("http://h.test/b", 2, "x y", WHEN), ("http://h.test/b", 2, "x y", WHEN)]
    documents = boilerplate.document_lines(landed, spark.createDataFrame(texts, "url string, page_no int, text string, fetched_at timestamp"))
    assert {r["url"]: sorted(r["lines"]) for r in documents.collect()} == {
        "http://h.test/a": ["x y", "x y", "z"], "http://h.test/b": ["last one", "x y", "x y"]
    }
    assert documents.count() == 2
    assert_same_rows(boilerplate.shared_lines(documents).collect(), [("h.test", "x y", 2, 2, 8, 8 / 11)])
