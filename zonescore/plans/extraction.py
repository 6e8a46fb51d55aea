"""Entry points for extraction from landed pages and municipal documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators import documents, fetches, pages
from zonescore.operators.pages import CARD_KEY
from zonescore.plans import inputs
from zonescore.session import staged


def _parsed(spark: SparkSession, tables_dir: str, kinds: list[str]) -> DataFrame:
    return pages.parsed_pages(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir), kinds)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.table_rows(_parsed(spark, tables_dir, pages.TABLE_KINDS))


def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.card_fields(pages.cards_with_page_counts(_parsed(spark, tables_dir, pages.PORTAL_KINDS)))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.assemble_documents(inputs.manifest(spark, tables_dir), inputs.document_pages(spark, tables_dir))


# ---------------------------------------------------------------- sources


def scan_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successfully landed pages tagged with extractor kind and default city."""
    return pages.tag_sources(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir))


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, fetched and failed counts per page source kind."""
    return fetches.fetch_health(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir))


def latest_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful fetch and fetch counts per fetched URL."""
    return fetches.latest_fetches(inputs.landed_pages(spark, tables_dir))


# ---------------------------------------------------------------- tables


def table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table pages exploded into rows with header and cell texts."""
    return _rows(spark, tables_dir).drop("fetched_at")


def map_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each table row and named field, the cell chosen by header keyword."""
    return pages.map_headers(_rows(spark, tables_dir))


def clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table cell's cleaned text and loose number."""
    return pages.cell_values(_rows(spark, tables_dir))


def table_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations from municipal works tables."""
    return pages.table_declarations(pages.table_rows(_parsed(spark, tables_dir, [pages.MUNICIPAL_TABLES])))


def table_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows from locality market tables."""
    return pages.table_market(pages.table_rows(_parsed(spark, tables_dir, [pages.LISTING_TABLES])))


# ---------------------------------------------------------------- cards


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated listing cards of portal pages."""
    return pages.listing_cards(_parsed(spark, tables_dir, pages.PORTAL_KINDS))


def page_result_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertised result count of every portal page."""
    return pages.page_result_count(_parsed(spark, tables_dir, pages.PORTAL_KINDS))


def card_title_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, locality and zone of kept cards."""
    cards = _cards(spark, tables_dir).filter(F.col("kept"))
    return cards.select(*CARD_KEY, "property_title", "locality", "zone")


def card_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total price and stated unit price of every card."""
    return _cards(spark, tables_dir).select(*CARD_KEY, "price_current", "stated_psf")


def card_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated or imputed area of every card."""
    return _cards(spark, tables_dir).select(*CARD_KEY, "stated_area", "area_sqft", "imputed")


def impute_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit price, filled from price and area when not stated, and last year's back-cast."""
    return _cards(spark, tables_dir).select(*CARD_KEY, "price_psf_current", "price_psf_12m_ago")


def rental_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated rental yield and absorption of every card."""
    return _cards(spark, tables_dir).select(*CARD_KEY, "rental_yield", "rental_absorption")


def card_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, transaction type and source label of every card."""
    return _cards(spark, tables_dir).select(*CARD_KEY, "property_status", "transaction_type", "declaration_type")


def card_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of every card by keyword priority, else the source's default city."""
    return _cards(spark, tables_dir).select(*CARD_KEY, "city")


def portal_a_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of every landed portal A page."""
    return pages.portal_listings(_parsed(spark, tables_dir, [pages.PORTAL_A]))


def portal_b_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of every landed portal B page."""
    return pages.portal_listings(_parsed(spark, tables_dir, [pages.PORTAL_B]))


# ---------------------------------------------------------------- documents


def assemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed document's page texts joined in order and cleaned."""
    return _documents(spark, tables_dir)


def _document_field(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return documents.document_fields(_documents(spark, tables_dir)).select("url", "default_city", *columns)


def document_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration type of each document by its first infrastructure keyword."""
    return _document_field(spark, tables_dir, "declaration_type")


def document_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact score of each document by its highest-valued keyword."""
    return _document_field(spark, tables_dir, "infra_impact_score")


def document_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone of each document from its text, else its URL."""
    return _document_field(spark, tables_dir, "zone")


def document_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of each document from its text and URL."""
    return _document_field(spark, tables_dir, "city")


def document_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day/month/year token of each document, as text."""
    return _document_field(spark, tables_dir, "announced_date")


def document_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of each document, each with its own default."""
    return _document_field(spark, tables_dir, "lat", "lon")


def document_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One declaration per non-empty municipal document."""
    return documents.document_declarations(_documents(spark, tables_dir))


# ---------------------------------------------------------------- unions


def declarations_from(parsed: DataFrame, assembled: DataFrame) -> DataFrame:
    """Declarations from the municipal tables among parsed pages and from documents, repeats kept."""
    return pages.table_declarations(pages.table_rows(parsed)).unionByName(
        documents.document_declarations(assembled)
    )


def market_from(parsed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Market rows from the listing tables and portals among parsed pages; absent columns null."""
    return pages.table_market(pages.table_rows(parsed), carry).unionByName(
        pages.portal_listings(parsed, carry), allowMissingColumns=True
    ).select(*pages.LISTING_COLUMNS, *carry)


def extracted_market(manifest: DataFrame, landed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Table market rows and both portals' listing rows by column name.

    Pages are read and parsed in one pass, which is stored for both kinds of
    rows. ``carry`` names page columns (fetch_id, source_kind, fetched_at) to append.
    """
    return market_from(staged(pages.parsed_pages(manifest, landed, pages.MARKET_KINDS)), carry)


def union_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations from HTML tables and from documents in one table."""
    return declarations_from(_parsed(spark, tables_dir, [pages.MUNICIPAL_TABLES]), _documents(spark, tables_dir))


def union_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows from tables and listing rows from both portals in one table."""
    return extracted_market(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir))
