"""Places, properties and prices against plain versions that compare everything. All names are invented."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from zonescore.operators import announcements, distance, fetches, listings, names, price_breaks, price_model, score_versions
from tests.conftest import rows

UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2025, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


def test_latest_announcement_equals_a_lookup(spark):
    rng = random.Random(1)
    zones = ["Sector 8", "sector  8", "Sector 81", "8", "Hill", "Hill-Top", "Hill.*", "", "-", None, "Old Hill Top Road", r"A\E b"]
    places = zones + ["Sector 8, Pune", "New Sector 8-B", "Uphill", "the Hill.* of 8", "x - y", r"in A\E b, Pune", "HILL"]
    declared = [
        (rng.choice(["Pune", "Noida"]), rng.choice(zones[:-3] + zones[-2:]), (at(rng.randrange(40))).date() if rng.random() < 0.9 else None,
         rng.choice(["Metro", "Road", None]), float(rng.choice([40, 60])))
        for _ in range(150)
    ]
    market = [(f"u{i}", at(rng.randrange(-2, 45), 23), rng.choice(["Pune", "Noida", None]), rng.choice(places), 1.0 * i) for i in range(200)]
    market += market[:20]
    clean = lambda s: re.sub(r"\s+", " ", s or "").strip().lower()

    def expected(row):
        url, fetched, city, zone, price = row
        day = fetched.date()
        found = []
        for c, z, on, kind, impact in declared:
            if c == city and on and on <= day and clean(z) and re.search(rf"(?<![^\W_]){re.escape(clean(z))}(?![^\W_])", clean(zone)):
                found.append((-on.toordinal(), -impact, kind is None, kind or "", on, kind, impact))
        on, kind, impact = min(found)[4:] if found else (None, None, None)
        return (url, city, zone, price, on, kind, impact, (day - on).days if on else None)

    got = announcements.latest_announced(
        spark.createDataFrame(market, "source_url string, fetched_at timestamp, city string, zone string, price_psf_current double"),
        spark.createDataFrame(declared, "city string, zone string, announced_date date, declaration_type string, infra_impact_score double"),
    )
    keys = ["source_url", "city", "zone", "price_psf_current", "announced_date", "declaration_type", "infra_impact_score", "days_since"]
    assert Counter(tuple(r[k] for k in keys) for r in rows(got)) == Counter(map(expected, market))


def test_impact_near_the_date_line_and_the_pole(spark):
    declared = [("A", "east", 0.0, 179.99, 50.0), ("A", "west", 0.0, -179.99, 80.0), ("B", "pole", 89.99, 0.0, 10.0), ("B", "over", 89.99, 180.0, 30.0)]
    declared += [("C", "stray", 91.0, 0.0, 99.0)]
    market = [("A", "east", 1.0), ("A", "east", 1.0), ("B", "pole", 2.0), ("C", "stray", 3.0), ("A", "elsewhere", 4.0)]
    found = distance.nearby_impact(
        spark.createDataFrame(market, "city string, zone string, price_psf_current double"),
        spark.createDataFrame(declared, "city string, zone string, lat double, lon double, infra_impact_score double"),
    )
    # Both pairs lie 0.02 degrees of a great circle apart.
    weight = 1 - np.radians(0.02) * 6371 / 5
    by_zone = defaultdict(list)
    for r in rows(found):
        by_zone[r["zone"]].append((r["nearby"], r["nearby_impact"]))
    assert by_zone["east"] == [(2, pytest.approx((50 + 80 * weight) / (1 + weight)))] * 2
    assert by_zone["pole"] == [(2, pytest.approx((10 + 30 * weight) / (1 + weight)))]
    # The middle of a city with points on both sides of the date line has none nearby.
    assert by_zone["elsewhere"] == [(0, None)] and "stray" not in by_zone
    with pytest.raises(ValueError):
        distance.nearby_impact(found, found, 0.0)


def test_properties_equal_a_comparison_of_all_listings(spark):
    rng = random.Random(2)
    titles = ["Hill View Flat", "hill  view", "Hill View Flat 2", "Lake House", "House", "Lake Lake", "House Lake big", "", None]
    some = [
        (rng.choice(["Pune", "Noida", None]), rng.choice(titles), rng.choice([0.0, 1000.0, 1009.0, 1010.2, 1500.0]),
         rng.choice([0.0, 5e6, 5.09e6, 5.11e6]), rng.choice(["portal_a", "portal_b"]))
        for _ in range(300)
    ]
    words = lambda t: set((t or "").lower().split())
    near = lambda a, b, by: a > 0 and b > 0 and abs(a - b) <= by * max(a, b)

    def same(x, y):
        small, large = sorted((words(x[1]), words(y[1])), key=len)
        return x[0] == y[0] and x[0] and near(x[2], y[2], 0.01) and near(x[3], y[3], 0.02) and len(small) >= 2 and small <= large

    group = list(range(len(some)))
    for i, j in itertools.combinations(range(len(some)), 2):
        if same(some[i], some[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    expected = Counter()
    for g in set(group):
        own = [x for x, of in zip(some, group) if of == g]
        prices = [x[3] for x in own if x[3] > 0]
        title = min((x[1] for x in own if x[1] is not None), key=lambda t: (len(t), t), default=None)
        portals = Counter(x[4] for x in own)
        expected[own[0][0], title, portals["portal_a"], portals["portal_b"], min(prices, default=None), max(prices, default=None)] += 1
    df = spark.createDataFrame(some, "city string, property_title string, stated_area double, price_current double, source_kind string")
    found = listings.unique_properties(df)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert any(n[2] and n[3] for n in expected)


def edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_misspelt_names_equal_all_distances(spark):
    rng = random.Random(3)
    base = ["Harshi Nagar", "Mira Meadows", "Sector 12", "Sector 13", "Zone-A", "Zone-B", "Lakes", "Belya Heights 4", "Weiß Straße"]
    found = set(base)
    for _ in range(160):
        name = list(rng.choice(base))
        for _ in range(rng.randint(1, 3)):
            place = rng.randrange(len(name))
            name[place : place + rng.randint(0, 1)] = rng.choice(["", "x", "a", "é"])
        found.add("".join(name))
    # One name per folded spelling, as common names have it.
    by_fold = {re.sub(r"\s+", " ", n).strip().lower(): n for n in sorted(found)}
    common = [("Pune", n, rng.randint(0, 3), rng.randint(0, 3), 1) for n in by_fold.values()] + [("Noida", "Mira Meadow", 1, 1, 1)]
    codes = lambda s: [w for w in re.findall(r"[^\W_]+", s) if len(w) == 1 or re.search(r"\d", w)]
    size = {n: d + m + h for c, n, d, m, h in common if c == "Pune"}
    expected = set()
    for (a, one), (b, other) in itertools.combinations(by_fold.items(), 2):
        d = edits(a, b)
        if d <= 2 and 5 * d <= min(len(a), len(b)) and codes(a) == codes(b):
            wrong, right = sorted((one, other), key=lambda n: (size[n], [-ord(c) for c in n] + [1]))
            expected.add(("Pune", wrong, right, d, size[wrong], size[right]))
    got = names.misspelt_names(spark.createDataFrame(common, "common_city string, common_zone string, declarations long, market long, history long"))
    found = [tuple(r) for r in got.collect()]
    assert sorted(found) == sorted(expected) and len(found) > 30


def test_price_model_equals_a_direct_solution(spark):
    rng = random.Random(4)
    some = []
    for i in range(400):
        zone, status, kind = rng.choice(["Hill", "Lake", "Park", None]), rng.choice(["Ready", "New", None]), rng.choice(["Resale", "New"])
        area = float(rng.randint(400, 4000))
        price = 9000 * area**-0.2 * (1.3 if zone == "Hill" else 1) * (1.1 if status == "Ready" else 1) * rng.uniform(0.9, 1.1)
        some.append((f"u{i}", "Pune", zone, area, status, kind, price))
    some += [("alone", "Pune", "Only", 900.0, "Ready", "Resale", 12345.0), ("free", "Pune", "Hill", 900.0, "Ready", "Resale", 0.0)]
    ddl = "source_url string, city string, zone string, area_sqft double, property_status string, transaction_type string, price_psf_current double"
    found, report = price_model.explained_prices(spark.createDataFrame(some, ddl))
    got = {r["source_url"]: r for r in rows(found)}
    priced = [r for r in some if r[6] > 0]
    dummies = [np.array([[r[c] == v for v in {x[c] for x in priced}] for r in priced], float) for c in (2, 4, 5)]
    design = np.column_stack([np.log([r[3] for r in priced]), *dummies])
    y = np.log([r[6] for r in priced])
    by = np.linalg.lstsq(design, y, rcond=None)[0]
    assert set(got) == {r[0] for r in priced}
    for r, fitted in zip(priced, design @ by):
        assert got[r[0]]["expected_psf"] == pytest.approx(np.exp(fitted), rel=1e-9)
        assert got[r[0]]["premium"] == pytest.approx(r[6] / np.exp(fitted) - 1, abs=2e-9)
    assert got["alone"]["premium"] == 0
    assert report[0] == ("log_area", None, pytest.approx(by[0])) and by[0] == pytest.approx(-0.2, abs=0.05)


def test_no_listing_has_a_price(spark):
    ddl = "source_url string, city string, zone string, area_sqft double, property_status string, transaction_type string, price_psf_current double"
    found, report = price_model.explained_prices(spark.createDataFrame([("u", "Pune", "Hill", 1.0, "a", "b", 0.0)], ddl))
    assert found.collect() == [] and report == []


def test_outages_open_closed_and_split_by_a_late_page(spark):
    pages = [(1, "a", 500, at(1), None), (2, "a", 200, at(2), ""), (3, "a", 200, at(3), "x"), (4, "a", 404, at(4), "x"), (6, "a", 503, at(6), "x")]
    pages += [(7, "b", 200, at(1), "x"), (8, "c", 200, at(1), None)]
    ddl = "fetch_id long, url string, status int, fetched_at timestamp, html string"
    spans = lambda p: {(r["first_fetch"], r["failed"], r["last_status"], r["hours"]) for r in rows(fetches.outages(spark.createDataFrame(p, ddl)))}
    assert spans(pages) == {(1, 2, 200, 48.0), (4, 2, 503, None), (8, 1, 200, None)}
    late = pages + [(5, "a", 200, at(5), "x")]
    assert spans(late) == {(1, 2, 200, 48.0), (4, 1, 404, 24.0), (6, 1, 503, None), (8, 1, 200, None)}


def test_any_version_can_be_rebuilt_from_the_spans(spark):
    rng = random.Random(5)
    some = [(at(30 * v), "Pune", z, rng.choice([1.0, 1.0, 2.0, None, float("nan")])) for v in range(7) for z in "abcdef" if rng.random() < 0.8 for _ in range(rng.randint(1, 2))]
    some.append((at(300), "Pune", "gone", None))
    spans = rows(score_versions.score_spans(spark.createDataFrame(some, "published_at timestamp, city string, zone string, growth_velocity_score double")))
    # The session's time zone is UTC, so naive results compare with naive days.
    for t in sorted({r[0] for r in some}):
        scores = defaultdict(list)
        for when, _, zone, score in some:
            if when == t and score is not None and score == score:
                scores[zone].append(score)
        local = t.astimezone().replace(tzinfo=None)
        held = {r["zone"]: r["score"] for r in spans if r["valid_from"] <= local and (r["valid_to"] is None or r["valid_to"] > local)}
        assert held == {z: pytest.approx(sum(s) / len(s)) for z, s in scores.items()}
    keys = [(r["zone"], r["valid_from"]) for r in spans]
    assert len(keys) == len(set(keys)) < sum(r["versions"] for r in spans)


def test_price_breaks_equal_a_search_of_all_cuts(spark):
    rng = np.random.default_rng(6)

    def cost(y, cuts):
        spread = sum(np.square(p - p.mean()).sum() for p in np.split(y, cuts))
        return spread + len(cuts) * 3 * np.mean(np.diff(y) ** 2) / 2 * np.log(len(y))

    some, expected = [], set()
    for zone in range(40):
        n = int(rng.integers(4, 13))
        y = np.round(rng.normal(9, 0.05, n) + 0.3 * (np.arange(n) >= rng.integers(0, 13)), 3) if zone else np.full(n, 9.0)
        months = [dt.date(2024 + i // 12, i % 12 + 1, 1) for i in range(n)]
        some += [("Pune", f"z{zone}", m, float(np.exp(v))) for m, v in zip(months, y)]
        places = [c for k in range(4) for c in itertools.combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip(c, c[1:]))]
        if n >= 6 and y.min() < y.max():
            cuts = min(places, key=lambda c: (round(cost(y, list(c)), 10), len(c), c))
            means = [p.mean() for p in np.split(y, list(cuts))]
            expected |= {(f"z{zone}", months[c], round(np.exp(b - a) - 1, 8)) for c, a, b in zip(cuts, means, means[1:])}
    found = price_breaks.price_breaks(spark.createDataFrame(some, "city string, zone string, month date, median_psf double").repartition(3))
    assert {(r["zone"], r["month"], round(r["shift"], 8)) for r in rows(found)} == expected and len(expected) > 10
