"""Landed web pages: manifest tagging, table rows, header mapping and listing cards.

Pages are joined to the manifest, parsed once per (fetch, source kind) in
Python workers (``zonescore.operators.html``), and every field after that is
a Spark expression: header-keyword lookup with higher-order array functions,
regular expressions for prices, areas, statuses and localities.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.functions import clean_text, first_group, loose_number, nonblank, round2
from zonescore.operators.html import PARSED_DDL, parse_batches

MUNICIPAL_TABLES = "municipal_tables"
LISTING_TABLES = "listing_tables"
PORTAL_A = "portal_a"
PORTAL_B = "portal_b"
DOCUMENTS = "municipal_documents"
TABLE_KINDS = [MUNICIPAL_TABLES, LISTING_TABLES]
PORTAL_KINDS = [PORTAL_A, PORTAL_B]
MARKET_KINDS = [LISTING_TABLES, *PORTAL_KINDS]

# How each portal's pages are read and its cards valued.
PORTAL_PROFILES = {
    PORTAL_A: {
        "profile": "A",
        "label": "MagicBricks",
        "prefix": 300,
        "headings": ["h1", "h2", "h3", "h4"],
        "host": "portal-a.test",
        "min_link_title": 8,
        "price_factor": 0.92,
        "absorption_ready": 85.0,
        "absorption_other": 68.0,
        "rent_floor": 25000.0,
        "rent_per_sqft": 35.0,
        "area_shop": 1200.0,
        "area_house": 1800.0,
        "area_flat": 1500.0,
        "area_other": 1000.0,
        "title_pattern": r"(?i)^(.*?)\s+(?:SUPER AREA|CARPET AREA|STATUS|TRANSACTION|FURNISHING)",
        "locality_pattern": r"(?i)for sale in ([^\.]+?)(?:\. |$)",
        "area_pattern": r"(?i)(?:SUPER AREA|CARPET AREA|BUILT UP AREA)\s+([\d,]+(?:\.\d+)?)\s*(sqft|sqyrd)",
        "transaction_pattern": r"(?i)TRANSACTION\s+([A-Za-z ]+?)(?:\s{2,}|$)",
        "count_patterns": [r"Properties\s*\((\d[\d,]*)\)", r"(?i)(\d[\d,]*)\+?\s*results?"],
    },
    PORTAL_B: {
        "profile": "B",
        "label": "99acres",
        "prefix": 320,
        "headings": ["h1", "h2", "h3", "h4", "h5"],
        "host": "portal-b.test",
        "min_link_title": 6,
        "price_factor": 0.91,
        "absorption_ready": 82.0,
        "absorption_other": 67.0,
        "rent_floor": 20000.0,
        "rent_per_sqft": 32.0,
        "area_shop": 900.0,
        "area_house": 1600.0,
        "area_flat": 1300.0,
        "area_other": 1000.0,
        "title_pattern": r"(?i)^(.*?)\s+(?:Price|₹|Transaction|Carpet|Super Area)",
        "locality_pattern": r"(?i)in\s+([A-Za-z0-9 &\-]+?)(?:,\s*Delhi|\s+Delhi|\.|$)",
        "area_pattern": r"(?i)(?:SUPER AREA|CARPET AREA|BUILT UP AREA)\s*([\d,]+(?:\.\d+)?)\s*(sqft|sqyrd)",
        "transaction_pattern": r"(?i)\b(Resale|New Property|Ready to Move|Under Construction)\b",
        "count_patterns": [r"(?i)(\d[\d,]*)\+?\s*(?:Apartments|Flats|Houses|Properties|Listings?)"],
    },
}

# Patterns shared by both portals.
PRICE_PATTERN = r"₹\s*([\d.,]+)\s*(Cr|Lac)?"
UNIT_PRICE_PATTERN = r"(?i)₹\s*([\d,]+)\s*per sqft"
COVERED_AREA_PATTERN = r"(?i)Covered area is\s+([\d,]+(?:\.\d+)?)\s*Sq-ft"
STATUS_PATTERN = r"(?i)\b(Ready to Move|Under Construction|New Property|Resale)\b"
PRICE_UNITS = {"Cr": 10_000_000.0, "Lac": 100_000.0}
SQYRD_IN_SQFT = 9.0

# Card city by keyword, first rule that holds; otherwise the source's default city.
CARD_CITY_RULES = [
    (["pune"], "Pune"),
    (["mumbai"], "Mumbai"),
    (["bangalore", "bengaluru"], "Bangalore"),
    (["gurgaon", "gurugram"], "Gurgaon"),
    (["noida"], "Noida"),
]

# Header keywords per named field, for tables of any layout.
FIELD_KEYWORDS = {
    "zone": ["zone", "locality", "sector", "ward"],
    "type": ["project", "work", "declaration", "type"],
    "date": ["date", "announced", "published"],
    "impact": ["impact", "priority", "score"],
    "lat": ["lat"],
    "lon": ["lon", "lng", "long"],
    "city": ["city", "district"],
    "density": ["listing", "inventory"],
    "price": ["current", "price", "psf"],
    "previous": ["12m", "last year", "previous"],
    "yield": ["yield", "rental"],
    "absorption": ["absorption", "occupancy"],
    "search": ["search", "demand"],
}
# Declarations use only these zone keywords.
DECLARATION_ZONE_KEYWORDS = ["zone", "sector", "ward"]

# Defaults for table declarations.
TABLE_DECLARATION_TYPE = "Public Works"
TABLE_IMPACT = 60.0
TABLE_LAT = 28.61
TABLE_LON = 77.20

CARD_KEY = ["fetch_id", "source_kind", "default_city", "card_no"]


def _parse_profiles(hosts: dict[str, str]) -> dict[str, dict]:
    specs: dict[str, dict] = {kind: {"tables": True} for kind in TABLE_KINDS}
    for kind, p in PORTAL_PROFILES.items():
        specs[kind] = {k: p[k] for k in ("profile", "prefix", "headings")} | {"host": hosts.get(kind, p["host"])}
    return specs


def _fetched(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("status") < 400) & F.col("html").isNotNull())


def tag_sources(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Successfully landed pages with their extractor kind and default city.

    A URL listed several times gives one row per distinct (kind, default
    city); unlisted pages are dropped.
    """
    listings = manifest.select("url", "source_kind", "default_city").distinct()
    return _fetched(pages).join(listings, "url").select(
        "fetch_id", "url", "fetched_at", "source_kind", "default_city", "html"
    )


def parsed_pages(
    manifest: DataFrame, pages: DataFrame, kinds: list[str], hosts: dict[str, str] | None = None
) -> DataFrame:
    """One parse per (fetch, kind): page text, tables and cards, with the listing's cities.

    The manifest is reduced to one row per (url, kind) carrying its distinct
    default cities, so a page listed for two cities is parsed once and
    fanned out after parsing. ``hosts`` names a portal kind's own host, whose
    absolute links count as listings.
    """
    listings = (
        manifest.filter(F.col("source_kind").isin(kinds))
        .groupBy("url", "source_kind")
        .agg(F.array_sort(F.collect_set("default_city")).alias("default_cities"))
    )
    tagged = _fetched(pages).select("fetch_id", "url", "fetched_at", "html").join(listings, "url")
    schema = T._parse_datatype_string(
        "fetch_id bigint, url string, fetched_at timestamp, source_kind string, default_cities array<string>, "
        + PARSED_DDL
    )
    return tagged.select("fetch_id", "url", "fetched_at", "source_kind", "default_cities", "html").mapInArrow(
        parse_batches(_parse_profiles(hosts or {})), schema
    )


# ---------------------------------------------------------------- tables


def table_rows(parsed: DataFrame) -> DataFrame:
    """Table pages exploded into (table_no, row_no, headers, cells) rows, with their page's fetch time."""
    pages = parsed.filter(F.col("source_kind").isin(TABLE_KINDS)).select(
        "fetch_id", "url", "fetched_at", "source_kind", F.explode("default_cities").alias("default_city"), "tables"
    )
    tables = pages.select(
        "fetch_id", "url", "fetched_at", "source_kind", "default_city", F.explode("tables").alias("t")
    )
    rows = tables.select(
        "fetch_id",
        "source_kind",
        "default_city",
        "url",
        "fetched_at",
        F.col("t.table_no").alias("table_no"),
        F.col("t.headers").alias("headers"),
        F.posexplode("t.rows").alias("row_no", "cells"),
    )
    return rows.select(
        "fetch_id", "source_kind", "default_city", "url", "table_no",
        F.col("row_no").cast("int").alias("row_no"), "headers", "cells", "fetched_at",
    )


def header_position(keywords: list[str]) -> Column:
    """0-based index of the leftmost header containing a keyword and within the row's cells."""
    cells = F.size(F.col("cells"))

    def hit(h: Column, i: Column) -> Column:
        return reduce(lambda a, b: a | b, [h.contains(k) for k in keywords]) & (i < cells)

    pos = F.array_position(F.transform(F.col("headers"), hit), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def header_value(keywords: list[str]) -> Column:
    """The cell under the matched header; null when no header matches."""
    return F.get(F.col("cells"), header_position(keywords))


def map_headers(rows: DataFrame) -> DataFrame:
    """One row per table row and named field: the matched position and cell."""
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("field"), header_position(kw).alias("position"))
            for name, kw in FIELD_KEYWORDS.items()
        ]
    )
    exploded = rows.select(
        "fetch_id", "source_kind", "default_city", "table_no", "row_no", "cells", F.explode(fields).alias("f")
    )
    return exploded.select(
        "fetch_id",
        "source_kind",
        "default_city",
        "table_no",
        "row_no",
        F.col("f.field").alias("field"),
        F.col("f.position").alias("position"),
        F.get(F.col("cells"), F.col("f.position")).alias("value"),
    )


def cell_values(rows: DataFrame) -> DataFrame:
    """Every cell of every table row with its cleaned text and loose number."""
    cells = rows.select(
        "fetch_id", "source_kind", "default_city", "table_no", "row_no",
        F.posexplode("cells").alias("cell_no", "text"),
    )
    return cells.select(
        "fetch_id", "source_kind", "default_city", "table_no", "row_no",
        F.col("cell_no").cast("int").alias("cell_no"),
        clean_text(F.col("text")).alias("text"),
        loose_number(F.col("text")).alias("number"),
    )


def _city(rows_default: Column) -> Column:
    return F.coalesce(nonblank(header_value(FIELD_KEYWORDS["city"])), rows_default)


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def table_declarations(rows: DataFrame, as_of: Column | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Declarations from municipal works tables.

    Undated rows take ``as_of``, by default the UTC date their page was
    fetched. ``carry`` names columns of ``rows`` to append.
    """
    as_of = as_of if as_of is not None else utc_date(F.col("fetched_at"))
    joined = F.lower(F.array_join(F.col("cells"), " "))
    mentions = reduce(lambda a, b: a | b, [joined.contains(k) for k in DECLARATION_ZONE_KEYWORDS])
    rows = rows.filter((F.col("source_kind") == MUNICIPAL_TABLES) & (F.size("cells") >= 2) & mentions)
    last_cell = F.get(F.col("cells"), F.size("cells") - 1)
    return rows.select(
        _city(F.col("default_city")).alias("city"),
        F.coalesce(nonblank(header_value(DECLARATION_ZONE_KEYWORDS)), F.get(F.col("cells"), 0)).alias("zone"),
        F.coalesce(loose_number(header_value(FIELD_KEYWORDS["lat"])), F.lit(TABLE_LAT)).alias("lat"),
        F.coalesce(loose_number(header_value(FIELD_KEYWORDS["lon"])), F.lit(TABLE_LON)).alias("lon"),
        F.coalesce(nonblank(header_value(FIELD_KEYWORDS["type"])), F.lit(TABLE_DECLARATION_TYPE)).alias(
            "declaration_type"
        ),
        F.coalesce(nonblank(header_value(FIELD_KEYWORDS["date"])), F.date_format(as_of, "yyyy-MM-dd")).alias(
            "announced_date"
        ),
        F.coalesce(
            loose_number(header_value(FIELD_KEYWORDS["impact"])), loose_number(last_cell), F.lit(TABLE_IMPACT)
        ).alias("infra_impact_score"),
        F.col("url").alias("source_url"),
        *carry,
    )


def table_market(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Market rows from locality market tables; ``carry`` names columns of ``rows`` to append."""
    rows = rows.filter((F.col("source_kind") == LISTING_TABLES) & (F.size("cells") >= 3))
    zone = F.coalesce(nonblank(header_value(FIELD_KEYWORDS["zone"])), F.get(F.col("cells"), 0))
    price = F.coalesce(loose_number(header_value(FIELD_KEYWORDS["price"])), F.lit(0.0))

    def number(field: str, fallback: Column) -> Column:
        return F.coalesce(loose_number(header_value(FIELD_KEYWORDS[field])), fallback)

    out = rows.select(
        _city(F.col("default_city")).alias("city"),
        zone.alias("zone"),
        number("density", F.lit(0.0)).alias("listing_density"),
        price.alias("price_psf_current"),
        number("previous", price).alias("price_psf_12m_ago"),
        number("yield", F.lit(0.0)).alias("rental_yield"),
        number("absorption", F.lit(0.0)).alias("rental_absorption"),
        number("search", F.lit(0.0)).alias("search_volume"),
        F.col("url").alias("source_url"),
        *carry,
    )
    return out.filter(F.col("zone").isNotNull() & (F.col("zone") != ""))


# ---------------------------------------------------------------- cards


def _by_profile(kind: Column, build) -> Column:
    """``build(profile)`` for portal A rows, else for portal B rows."""
    return F.when(kind == PORTAL_A, build(PORTAL_PROFILES[PORTAL_A])).otherwise(build(PORTAL_PROFILES[PORTAL_B]))


def _count(text: Column, patterns: list[str]) -> Column:
    found = F.coalesce(*[nonblank(F.regexp_extract(text, p, 1)) for p in patterns])
    return F.regexp_replace(found, ",", "").try_cast("double")


def _portal_pages(parsed: DataFrame) -> DataFrame:
    """Portal pages, one row per listing city, with the page's result count.

    The count is read from the page text before cards are exploded, so cards
    carry it without a join back to their page.
    """
    pages = parsed.filter(F.col("source_kind").isin(PORTAL_KINDS)).select(
        "fetch_id", "source_kind", F.explode("default_cities").alias("default_city"), "url", "fetched_at",
        "page_text", "cards",
    )
    count = _by_profile(F.col("source_kind"), lambda p: _count(F.col("page_text"), p["count_patterns"]))
    return pages.withColumn("result_count", count).withColumns(
        {
            "listing_density": F.when(F.col("result_count") > 0, F.col("result_count")).otherwise(F.lit(1.0)),
            "search_volume": F.coalesce(F.col("result_count"), F.lit(0.0)),
        }
    )


def page_result_count(parsed: DataFrame) -> DataFrame:
    """Each portal page's advertised result count, and the density and volume it sets."""
    return _portal_pages(parsed).select(
        "fetch_id", "source_kind", "default_city", "result_count", "listing_density", "search_volume"
    )


def cards_with_page_counts(parsed: DataFrame) -> DataFrame:
    """Cards of portal pages, each carrying its page's listing density and search volume."""
    pages = _portal_pages(parsed)
    cards = pages.select(
        "fetch_id", "source_kind", "default_city", "url", "fetched_at", "listing_density", "search_volume",
        F.explode("cards").alias("c"),
    )
    return cards.select(
        "fetch_id", "source_kind", "default_city", "url", "fetched_at", "listing_density", "search_volume",
        F.col("c.card_no").alias("card_no"),
        F.col("c.text").alias("text"),
        F.col("c.headings").alias("headings"),
        F.col("c.link_texts").alias("link_texts"),
    )


def listing_cards(parsed: DataFrame) -> DataFrame:
    """Portal pages exploded into de-duplicated cards with text, headings and link texts."""
    return cards_with_page_counts(parsed).select(
        "fetch_id", "source_kind", "default_city", "url", "card_no", "text", "headings", "link_texts"
    )


def _decimal(text: Column) -> Column:
    """A plain decimal number (digits with at most one point), else null."""
    return F.when(text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def _contains_any(text: Column, words: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def card_fields(cards: DataFrame) -> DataFrame:
    """All derived fields of every card, by its portal's profile."""
    kind = F.col("source_kind")
    text = F.col("text")
    lowered = F.lower(text)

    heading = F.get(F.col("headings"), 0)
    link_title = _by_profile(
        kind, lambda p: F.get(F.filter(F.col("link_texts"), lambda t: F.length(t) > p["min_link_title"]), 0)
    )
    pattern_title = _by_profile(kind, lambda p: first_group(text, p["title_pattern"]))
    title = F.coalesce(heading, link_title, pattern_title)
    locality = _by_profile(kind, lambda p: first_group(text, p["locality_pattern"]))

    amount = _decimal(F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 1), ",", ""))
    unit = F.regexp_extract(text, PRICE_PATTERN, 2)
    scaled = F.when(unit == "Cr", amount * F.lit(PRICE_UNITS["Cr"])).when(
        unit == "Lac", amount * F.lit(PRICE_UNITS["Lac"])
    ).otherwise(amount)
    price_current = F.coalesce(scaled, F.lit(0.0))
    stated_psf = F.coalesce(
        _decimal(F.regexp_replace(F.regexp_extract(text, UNIT_PRICE_PATTERN, 1), ",", "")), F.lit(0.0)
    )

    def labelled_area(p: dict) -> Column:
        value = _decimal(F.regexp_replace(F.regexp_extract(text, p["area_pattern"], 1), ",", ""))
        sqyrd = F.lower(F.regexp_extract(text, p["area_pattern"], 2)) == "sqyrd"
        return F.when(sqyrd, value * F.lit(SQYRD_IN_SQFT)).otherwise(value)

    covered = _decimal(F.regexp_replace(F.regexp_extract(text, COVERED_AREA_PATTERN, 1), ",", ""))
    stated_area = F.coalesce(_by_profile(kind, labelled_area), covered, F.lit(0.0))

    return cards.withColumns(
        {
            "title": title,
            "locality": locality,
            "price_current": price_current,
            "stated_psf": stated_psf,
            "stated_area": stated_area,
        }
    ).withColumns(_valuation(kind, lowered))


def _valuation(kind: Column, lowered: Column) -> dict[str, Column]:
    context = F.lower(F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.col("text")))

    def imputed_area(p: dict) -> Column:
        return (
            F.when(_contains_any(context, ["shop", "showroom"]), F.lit(p["area_shop"]))
            .when(_contains_any(context, ["builder floor", "independent house"]), F.lit(p["area_house"]))
            .when(_contains_any(context, ["apartment", "flat"]), F.lit(p["area_flat"]))
            .otherwise(F.lit(p["area_other"]))
        )

    area = F.when(F.col("stated_area") > 0, F.col("stated_area")).otherwise(_by_profile(kind, imputed_area))
    price = F.col("price_current")
    psf = F.when(F.col("stated_psf") > 0, F.col("stated_psf")).when(
        (price > 0) & (area > 0), price / area
    ).otherwise(F.lit(0.0))

    def previous(p: dict) -> Column:
        return F.when(psf > 0, psf * F.lit(p["price_factor"])).otherwise(F.lit(0.0))

    def rental_yield(p: dict) -> Column:
        rent = F.greatest(F.lit(p["rent_floor"]), area * F.lit(p["rent_per_sqft"]))
        return F.when((price > 0) & (area > 0), round2(rent * F.lit(12.0) / price * F.lit(100.0))).otherwise(
            F.lit(0.0)
        )

    def absorption(p: dict) -> Column:
        return F.when(lowered.contains("ready to move"), F.lit(p["absorption_ready"])).otherwise(
            F.lit(p["absorption_other"])
        )

    status = F.coalesce(nonblank(F.regexp_extract(F.col("text"), STATUS_PATTERN, 1)), F.lit("Unknown"))
    transaction = F.coalesce(
        _by_profile(kind, lambda p: first_group(F.col("text"), p["transaction_pattern"])), F.lit("New Property")
    )
    label = _by_profile(kind, lambda p: F.lit(p["label"]))

    city = F.col("default_city")
    for words, name in reversed(CARD_CITY_RULES):
        city = F.when(_contains_any(lowered, words), F.lit(name)).otherwise(city)

    zone = F.coalesce(F.col("locality"), F.col("title"))
    return {
        "area_sqft": area,
        "imputed": F.col("stated_area") == 0,
        "price_psf_current": psf,
        "price_psf_12m_ago": _by_profile(kind, previous),
        "rental_yield": _by_profile(kind, rental_yield),
        "rental_absorption": _by_profile(kind, absorption),
        "property_status": status,
        "transaction_type": transaction,
        "declaration_type": F.concat(label, F.lit(" "), transaction),
        "city": city,
        "zone": zone,
        "property_title": F.coalesce(F.col("title"), zone),
        "kept": F.col("title").isNotNull() | F.col("locality").isNotNull(),
    }


LISTING_TEXT_COLUMNS = {
    "city", "zone", "property_title", "property_status", "transaction_type", "declaration_type", "source_url",
}

LISTING_COLUMNS = [
    "city",
    "zone",
    "listing_density",
    "price_psf_current",
    "price_psf_12m_ago",
    "rental_yield",
    "rental_absorption",
    "search_volume",
    "property_title",
    "property_status",
    "transaction_type",
    "area_sqft",
    "price_current",
    "declaration_type",
    "source_url",
]


LISTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in LISTING_TEXT_COLUMNS else T.DoubleType()) for c in LISTING_COLUMNS]
)


def portal_listings(parsed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Listing rows of kept cards, with their page's result count; ``carry`` names card columns to append."""
    fields = card_fields(cards_with_page_counts(parsed)).filter(F.col("kept"))
    return fields.select(
        *[F.col("url").alias(c) if c == "source_url" else F.col(c) for c in LISTING_COLUMNS], *carry
    )
