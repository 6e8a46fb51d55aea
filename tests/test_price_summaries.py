"""Weekly prices from a stream and price quantiles from daily summaries. Built pages are invented."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from zonescore.operators import pages
from zonescore.plans import monitoring, price_periods
from zonescore.session import workspace
from zonescore.streaming import queries as streams, weekly
from tests.conftest import data_dir, rows

PAGES_DDL = "fetch_id long, url string, status int, fetched_at timestamp, html string"
TABLE = "<table><tr><th>Locality</th><th>Price psf</th><th>Yield</th></tr><tr><td>Hill</td><td>{}</td><td>3</td></tr></table>"


@pytest.fixture()
def land(spark, scratch):
    """Adds fetches (id, date, price) of one listed source as a new file."""
    listed = [(pages.LISTING_TABLES, "u", "Pune")]
    spark.createDataFrame(listed, "source_kind string, url string, default_city string").write.parquet(f"{scratch}/source_manifest.parquet")

    def add(*fetches):
        landed = [(i, "u", 200, dt.datetime.combine(day, dt.time(23, 30)), TABLE.format(price)) for i, day, price in fetches]
        spark.createDataFrame(landed, PAGES_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/landed_pages.parquet")

    return add


def test_late_pages_count_but_are_set_aside(spark, scratch, land):
    def found():
        return {(r["week"], r["on_time"], r["late"], r["listings"], r["mean_psf"]) for r in rows(streams.weekly_prices(spark, scratch))}

    first, later = dt.date(2025, 1, 6), dt.date(2025, 3, 3)
    land((1, dt.date(2025, 1, 12), 100), (2, dt.date(2025, 1, 6), 300))
    assert found() == {(first, 2, 0, 2, 200.0)}
    # The same batch moves time on and brings a page of the old week, which is still open then.
    land((3, later, 50), (4, dt.date(2025, 1, 8), 200))
    assert found() == {(first, 3, 0, 3, 200.0), (later, 1, 0, 1, 50.0)}
    land((5, dt.date(2025, 1, 7), 600), (6, dt.date(2025, 2, 1), 70))
    expected = {(first, 3, 1, 4, 300.0), (later, 1, 0, 1, 50.0), (dt.date(2025, 1, 27), 1, 0, 1, 70.0)}
    assert found() == expected
    assert found() == expected
    late = weekly.read_batches(spark, f"{workspace(spark, scratch, 'weekly_prices')}/late", weekly.LATE_ROWS_SCHEMA)
    assert [(r["zone"], r["psf"]) for r in late.collect()] == [("Hill", 600.0)]


def test_weeks_add_up_to_all_priced_rows(spark):
    odd = data_dir("odd")
    expected = defaultdict(list)
    for r in monitoring.asking_price_rows(spark, odd).collect():
        expected[r["city"], r["day"] - dt.timedelta(days=r["day"].weekday())].append(r["psf"])
    got = {(r["city"], r["week"]): r for r in streams.weekly_prices(spark, odd).collect()}
    assert {k: r["listings"] for k, r in got.items()} == {k: len(v) for k, v in expected.items()}
    for key, prices in expected.items():
        assert got[key]["mean_psf"] == pytest.approx(sum(prices) / len(prices))
        assert got[key]["on_time"] + got[key]["late"] == len(prices)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("period", [(None, None), (dt.date(2025, 2, 1), dt.date(2025, 4, 30))])
def test_quantiles_are_prices_near_their_rank(spark, scale, period):
    first, last = period
    expected = defaultdict(list)
    for r in monitoring.asking_price_rows(spark, data_dir(scale)).collect():
        if r["day"] is not None and (first or r["day"]) <= r["day"] <= (last or r["day"]):
            expected[r["city"]].append(r["psf"])
    got = {r["city"]: r for r in price_periods.period_price_quantiles(spark, data_dir(scale), first, last).collect()}
    assert {c: r["listings"] for c, r in got.items()} == {c: len(p) for c, p in expected.items()}
    for city, prices in expected.items():
        prices.sort()
        for q, value in ((0.5, got[city]["p50"]), (0.9, got[city]["p90"])):
            ranks = [i + 1 for i, price in enumerate(prices) if price == value]
            assert min(abs(rank - q * len(prices)) for rank in ranks) <= max(1, 0.02 * len(prices))


def test_new_pages_change_only_their_days(spark, scratch, land):
    base = workspace(spark, scratch, "period_price_quantiles")

    def days():
        return {r["day"].day: (r["fetches"], r["update_name"]) for r in price_periods._current_days(spark, base).collect()}

    def found(*period):
        return [tuple(r) for r in price_periods.period_price_quantiles(spark, scratch, *period).collect()]

    land((1, dt.date(2025, 1, 1), 100), (2, dt.date(2025, 1, 2), 200))
    assert found() == [("Pune", 2, 100.0, 200.0)]
    before = days()
    assert found() == [("Pune", 2, 100.0, 200.0)] and days() == before
    land((3, dt.date(2025, 1, 2), 400), (4, dt.date(2025, 1, 3), 500))
    assert found(dt.date(2025, 1, 2), dt.date(2025, 1, 2)) == [("Pune", 2, 200.0, 400.0)]
    assert found() == [("Pune", 4, 200.0, 500.0)]
    after = days()
    assert after[1] == before[1] and after[2][0] == 2 and after[2][1] == after[3][1] != before[2][1]
    assert found(dt.date(2026, 1, 1), None) == []
