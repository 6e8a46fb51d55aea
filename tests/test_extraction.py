"""HTML tables, listing cards and documents extracted from built pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonescore.operators import documents, fetches, pages
from zonescore.plans.extraction import extracted_market
from tests.conftest import rows

PAGES_DDL = "fetch_id bigint, url string, status int, fetched_at timestamp, html string"
MANIFEST_DDL = "source_kind string, url string, default_city string"
WHEN = dt.datetime(2025, 1, 1)

# The pages, cards and documents below are invented for these tests.
CARD_A = """<li><h3>Lakeview Heights</h3><a href="/homes/lakeview-pdpid-77">See photos</a>
  <p>CARPET AREA 1,000 sqft &#8377;50 Lac &#8377;5,000 per sqft</p><p>Properties (640) TRANSACTION Resale</p></li>"""
CARD_B = """<section><a href="/listing/5501">Corner apartment by the lake</a>
  <span>Ready to Move ₹80 Lac ₹8,000 per sqft</span> <em>412+ Apartments for Sale in Green Valley.</em></section>"""


def parsed(spark, page_rows, manifest_rows, kinds=None):
    landed = spark.createDataFrame(page_rows, PAGES_DDL)
    manifest = spark.createDataFrame(manifest_rows, MANIFEST_DDL)
    return pages.parsed_pages(manifest, landed, kinds or pages.TABLE_KINDS + pages.PORTAL_KINDS)


def cards_of(spark, html, kind):
    p = parsed(spark, [(1, "u1", 200, WHEN, html)], [(kind, "u1", "Delhi NCR")])
    return rows(pages.card_fields(pages.cards_with_page_counts(p)))


def test_portal_a_card(spark):
    (card,) = cards_of(spark, CARD_A, pages.PORTAL_A)
    assert (card["price_current"], card["price_psf_current"], card["area_sqft"]) == (5_000_000.0, 5000.0, 1000.0)
    assert card["imputed"] is False and card["price_psf_12m_ago"] == pytest.approx(4600.0)
    # 35 a month for each square foot, as a yearly share of the price.
    assert card["rental_yield"] == 8.4 and card["rental_absorption"] == 68.0
    assert (card["property_title"], card["transaction_type"]) == ("Lakeview Heights", "Resale")
    (listing,) = rows(pages.portal_listings(parsed(spark, [(1, "u1", 200, WHEN, CARD_A)], [(pages.PORTAL_A, "u1", "Pune")])))
    assert listing["listing_density"] == 640.0 and listing["city"] == "Pune"


def test_portal_b_card(spark):
    (card,) = cards_of(spark, CARD_B, pages.PORTAL_B)
    assert (card["price_current"], card["price_psf_current"]) == (8_000_000.0, 8000.0)
    assert card["imputed"] is True and card["area_sqft"] == 1300.0 and card["price_psf_12m_ago"] == pytest.approx(7280.0)
    assert card["rental_yield"] == 6.24 and card["rental_absorption"] == 82.0
    assert (card["property_title"], card["locality"]) == ("Corner apartment by the lake", "Green Valley")
    (count,) = rows(pages.page_result_count(parsed(spark, [(1, "u1", 200, WHEN, CARD_B)], [(pages.PORTAL_B, "u1", "Pune")])))
    assert count["listing_density"] == 412.0


def test_links_to_a_portals_own_host(spark):
    page = [(1, "u1", 200, WHEN, CARD_B.replace("/listing", "https://homes.example/listing"))]
    tables = spark.createDataFrame([(pages.PORTAL_B, "u1", "Pune")], MANIFEST_DDL), spark.createDataFrame(page, PAGES_DDL)
    count = lambda **hosts: len(pages.parsed_pages(*tables, pages.PORTAL_KINDS, **hosts).first()["cards"])
    assert count() == 0 and count(hosts={pages.PORTAL_B: "homes.example"}) == 1


def test_card_discovery_rules(spark):
    html = """<html><body><p>1,234 results</p>
    <nav><a href="/help">Help</a></nav>
    <li><a href="/x-pdpid-1">Two</a><a href="/project/y">links</a><div>₹85 Lac CARPET AREA 100 sqyrd Flat for sale in Green Park. Read more</div></li>
    <li><a href="/x-pdpid-2">Two</a><a href="/project/y">links</a><div>₹85 Lac CARPET AREA 100 sqyrd Flat for sale in Green Park. Read more</div></li>
    <section><h2></h2><h3>Shop One</h3><a href="/project/z">z</a> Pune shop ₹2 Cr</section>
    <div><a href="/nothing">plain</a><!-- pdpid --><script>var a = "pdpid";</script></div>
    </body></html>"""
    cards = sorted(cards_of(spark, html, pages.PORTAL_A), key=lambda c: c["card_no"])
    assert [c["card_no"] for c in cards] == [0, 1]
    first, second = cards
    assert first["price_current"] == pytest.approx(8_500_000.0) and first["stated_area"] == 900.0
    assert first["price_psf_current"] == pytest.approx(8_500_000.0 / 900.0)
    assert first["locality"] == "Green Park" and first["zone"] == "Green Park"
    assert second["headings"] == ["Shop One"] and second["city"] == "Pune" and second["area_sqft"] == 1200.0


def test_table_rows_nested_reordered_and_short(spark):
    html = """<table><tr><th>Impact Score</th><th>Ward</th><th>Lat</th></tr>
      <tr><td>91</td><td>Ward 7</td><td>28.7</td></tr>
      <tr><td>x</td></tr>
      <tr><td><table><tr><td>inner</td><td>zone q</td></tr></table></td><td>Zone-Q</td></tr>
    </table>
    <table><tr><th>Zone</th><th>Work</th></tr><tr><td>Sector 5</td><td>Road</td><td>12/09/2022</td></tr></table>"""
    p = parsed(spark, [(7, "t1", 200, WHEN, html)], [(pages.MUNICIPAL_TABLES, "t1", "Pune")])
    table_rows = rows(pages.table_rows(p))
    shapes = sorted((r["table_no"], r["row_no"], len(r["cells"])) for r in table_rows)
    assert shapes == [(0, 0, 0), (0, 1, 3), (0, 2, 1), (0, 3, 4), (0, 4, 2), (1, 0, 2), (2, 0, 0), (2, 1, 3)]
    decl = sorted(rows(pages.table_declarations(pages.table_rows(p), F.lit("2026-01-02").cast("date"))), key=lambda r: r["zone"])
    by_zone = {r["zone"]: r for r in decl}
    assert by_zone["Ward 7"]["infra_impact_score"] == 91.0 and by_zone["Ward 7"]["lat"] == 28.7
    assert by_zone["Sector 5"]["infra_impact_score"] == 12092022.0
    assert by_zone["Sector 5"]["declaration_type"] == "Road" and by_zone["Sector 5"]["announced_date"] == "2026-01-02"
    assert by_zone["Sector 5"]["city"] == "Pune" and by_zone["Sector 5"]["lon"] == 77.20


def test_table_market_keyword_clash(spark):
    html = """<table><tr><th>Locality</th><th>Rental absorption</th><th>Yield</th><th>Price psf</th></tr>
      <tr><td>Green Park</td><td>81</td><td>3.5</td><td>₹9,800</td></tr>
      <tr><td></td><td>1</td><td>2</td><td>3</td></tr></table>"""
    p = parsed(spark, [(9, "m1", 200, WHEN, html)], [(pages.LISTING_TABLES, "m1", "Delhi NCR")])
    (row,) = rows(pages.table_market(pages.table_rows(p)))
    assert row["rental_yield"] == 81.0 and row["rental_absorption"] == 81.0
    assert row["price_psf_current"] == 9800.0 and row["price_psf_12m_ago"] == 9800.0
    assert row["listing_density"] == 0.0 and row["city"] == "Delhi NCR"


def test_failed_and_unlisted_pages_are_skipped(spark):
    page_rows = [(1, "u1", 500, WHEN, CARD_A), (2, "u2", 200, WHEN, CARD_A), (3, "u1", 200, WHEN, None)]
    listed = [(pages.PORTAL_A, "u1", "Delhi NCR"), (pages.PORTAL_A, "u1", "Pune"), (pages.PORTAL_A, "u1", "Pune")]
    manifest = spark.createDataFrame(listed, MANIFEST_DDL)
    market = lambda landed: extracted_market(manifest, spark.createDataFrame(landed, PAGES_DDL))
    assert market(page_rows).count() == 0
    assert sorted(r["city"] for r in rows(market([(4, "u1", 200, WHEN, CARD_A)]))) == ["Delhi NCR", "Pune"]


def test_undated_declarations_take_the_day_of_their_fetch(spark):
    html = "<table><tr><th>Ward</th><th>Work</th></tr><tr><td>Ward 3</td><td>Bridge</td></tr></table>"
    late = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    p = parsed(spark, [(1, "t1", 200, late, html)], [(pages.MUNICIPAL_TABLES, "t1", "Pune")])
    assert [r["announced_date"] for r in rows(pages.table_declarations(pages.table_rows(p)))] == ["2025-06-30"]


def test_a_page_with_no_results_has_density_one(spark):
    page = [(1, "u1", 200, WHEN, "<p>0 results</p>")]
    (count,) = rows(pages.page_result_count(parsed(spark, page, [(pages.PORTAL_A, "u1", "Pune")])))
    assert (count["result_count"], count["listing_density"], count["search_volume"]) == (0.0, 1.0, 0.0)


def test_fetch_health_counts_unlisted_urls_apart(spark):
    manifest = spark.createDataFrame(
        [(pages.PORTAL_A, "u1", "Pune"), (pages.PORTAL_A, "u2", "Pune"), (pages.DOCUMENTS, "d1", "Pune")], MANIFEST_DDL
    )
    landed = spark.createDataFrame(
        [(1, "u1", 200, WHEN, ""), (2, "u1", 404, WHEN, None), (3, "d1", 200, WHEN, "x"), (4, "else", 500, WHEN, None)],
        PAGES_DDL,
    )
    health = {r["source_kind"]: list(r.values())[1:] for r in rows(fetches.fetch_health(manifest, landed))}
    assert health == {pages.PORTAL_A: [2, 1, 1, 2, 1, 1], None: [0, 1, 0, 1, 1, 0]}


DOC_TEXT = "Works bulletin of 3/11/2024\nThe metro reaches its new depot (latitude: 18.52, longitude: 73.85)."
DOC_URL = "https://works.example.test/files/works_bulletin-north.pdf"


def documents_of(spark, page_rows, manifest_rows):
    doc_pages = spark.createDataFrame(page_rows, "url string, page_no int, text string, fetched_at timestamp")
    manifest = spark.createDataFrame(manifest_rows, MANIFEST_DDL)
    return documents.assemble_documents(manifest, doc_pages)


def test_document_declaration(spark):
    docs = documents_of(spark, [(DOC_URL, 1, DOC_TEXT, WHEN)], [(pages.DOCUMENTS, DOC_URL, "Pune")])
    (row,) = rows(documents.document_declarations(docs))
    assert (row["city"], row["declaration_type"], row["infra_impact_score"]) == ("Pune", "Metro", 95.0)
    assert (row["announced_date"], row["lat"], row["lon"]) == ("3/11/2024", 18.52, 73.85)
    assert row["zone"] == "Works Bulletin North"


def test_document_assembly_order_repeats_and_defaults(spark):
    url = "https://docs.example.test/download?id=9"
    page_rows = [
        (url, 2, "second  page", WHEN),
        (url, 1, "first page", WHEN),
        (url, 1, "first page", WHEN),
        (url, 3, None, WHEN),
        (url, 4, "", WHEN),
        ("https://docs.example.test/empty", 1, "   ", WHEN),
        ("https://docs.example.test/unlisted", 1, "text", WHEN),
    ]
    manifest_rows = [(pages.DOCUMENTS, url, "Pune"), (pages.DOCUMENTS, url, "Delhi NCR"), (pages.DOCUMENTS, "https://docs.example.test/empty", "Pune")]
    docs = rows(documents_of(spark, page_rows, manifest_rows))
    assert sorted((d["default_city"], d["pages"], d["text"]) for d in docs) == [
        ("Delhi NCR", 2, "first page second page"),
        ("Pune", 2, "first page second page"),
    ]
    decl = {r["city"]: r for r in rows(documents.document_declarations(documents_of(spark, page_rows, manifest_rows)))}
    pune = decl["Pune"]
    assert (pune["zone"], pune["declaration_type"], pune["infra_impact_score"]) == ("Download", "Municipal Declaration", 60.0)
    assert (pune["announced_date"], pune["lat"], pune["lon"]) == ("2026-04-20", 28.6139, 77.2090)


def test_document_zone_cues(spark):
    df = spark.createDataFrame(
        [("see ward no. 14b here", "https://h.test/a.pdf"), ("zones apply", "https://h.test/a"), ("sector 21 works", "x"),
         ("locality: Green Park & Co", "x"), ("nothing", "https://h.test/dir/my-file_name.pdf?x=1"), ("nothing", "https://h.test")],
        "text string, url string",
    )
    got = [r[0] for r in df.select(documents.document_zone(F.col("text"), F.col("url"))).collect()]
    assert got == ["Ward 14b", "s", "21", "Green Park & Co", "My File Name", "Municipal Zone"]
