"""Municipal documents: page texts assembled per document, then one declaration each.

Pages of a document are grouped by URL (exact repeated page rows collapse
in the set aggregate, map-side), ordered by page number and joined; every
field is then read from the assembled text with built-in string functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.functions import clean_text, first_group, loose_number, nonblank, title_case
from zonescore.operators.pages import DOCUMENTS

PAGE_SEPARATOR = " \n"

# Declaration type: the first keyword found, in this order, and its label.
TYPE_KEYWORDS = [
    ("metro", "Metro"),
    ("road", "Road"),
    ("sewage", "Sewage"),
    ("drainage", "Drainage"),
    ("policy", "Policy"),
    ("zoning", "Land Use Change"),
    ("tender", "Tender"),
    ("notification", "Notification"),
    ("notice", "Notice"),
]
DEFAULT_TYPE = "Municipal Declaration"

# Impact: the greatest value among the keywords found, and at least the base.
IMPACT_KEYWORDS = [
    ("tender", 92.0),
    ("road", 90.0),
    ("metro", 95.0),
    ("sewer", 84.0),
    ("sewage", 84.0),
    ("drain", 78.0),
    ("drainage", 78.0),
    ("water", 80.0),
    ("zoning", 88.0),
    ("land use", 89.0),
    ("policy", 85.0),
    ("notice", 76.0),
    ("notification", 76.0),
    ("ward", 70.0),
]
BASE_IMPACT = 60.0

# City from text and URL: capital-region cues first, then Pune.
CAPITAL_CUES = ["delhi", "mcd", "ndmc", "ncr"]
CAPITAL_CITY = "Delhi NCR"
PUNE_CUE, PUNE_CITY = "pune", "Pune"

# Zone cues in the text, tried in order.
WARD_PATTERN = r"(?i)ward\s*no\.?\s*(\d+[a-z]?)"
ZONE_PATTERN = r"(?i)zone\s*([a-z])"
SECTOR_PATTERN = r"(?i)sector\s*(\d+[a-z]?)"
LOCALITY_PATTERN = r"(?i)locality\s*[:\-]\s*([A-Za-z0-9 &\-]+)"
DEFAULT_ZONE = "Municipal Zone"

DATE_PATTERN = r"\b(\d{1,2}[/-]\d{1,2}[/-]\d{2,4})\b"
DEFAULT_DATE = "2026-04-20"
LAT_PATTERN = r"(?i)lat(?:itude)?\s*[:=]\s*([\d.]+)"
LON_PATTERN = r"(?i)lon(?:gitude)?\s*[:=]\s*([\d.]+)"
DEFAULT_LAT = 28.6139
DEFAULT_LON = 77.2090

# Path part of a URL: after scheme and host, before query and fragment.
URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"

DECLARATION_COLUMNS = [
    "city",
    "zone",
    "lat",
    "lon",
    "declaration_type",
    "announced_date",
    "infra_impact_score",
    "source_url",
]

_TEXT_COLUMNS = {"city", "zone", "declaration_type", "announced_date", "source_url"}
DECLARATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in _TEXT_COLUMNS else T.DoubleType()) for c in DECLARATION_COLUMNS]
)


def listed_documents(manifest: DataFrame) -> DataFrame:
    """Distinct (url, default_city) listings of municipal documents."""
    return manifest.filter(F.col("source_kind") == DOCUMENTS).select("url", "default_city").distinct()


def texts_from_page_sets(grouped: DataFrame) -> DataFrame:
    """Per URL, from its set of distinct pages (structs led by page_no and text): the joined text.

    Pages with null or empty text are skipped; the rest are joined in page
    order (then by text) and cleaned. Documents whose text is empty are dropped.
    """
    kept = F.array_sort(F.filter("pages", lambda p: p["text"].isNotNull() & (p["text"] != "")))
    texts = grouped.select(
        "url",
        F.size(kept).cast("int").alias("pages"),
        clean_text(F.array_join(F.transform(kept, lambda p: p["text"]), PAGE_SEPARATOR)).alias("text"),
    )
    return texts.filter(F.col("text") != "")


def document_texts(pages: DataFrame) -> DataFrame:
    """Per URL: pages joined in page order (then by text) and cleaned; empty texts dropped.

    Exact repeated page rows collapse in the set aggregate, map-side.
    """
    grouped = pages.groupBy("url").agg(
        F.collect_set(F.struct("page_no", "text", "fetched_at")).alias("pages")
    )
    return texts_from_page_sets(grouped)


def listed_pages(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Document pages whose URL the manifest lists as a municipal document."""
    return pages.join(listed_documents(manifest).select("url").distinct(), "url", "left_semi")


def assemble_documents(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """One cleaned text per listed (url, default_city); documents without text are absent."""
    texts = document_texts(listed_pages(manifest, pages))
    return texts.join(listed_documents(manifest), "url").select("url", "default_city", "pages", "text")


def declaration_type(lowered: Column) -> Column:
    out = F.lit(DEFAULT_TYPE)
    for keyword, label in reversed(TYPE_KEYWORDS):
        out = F.when(lowered.contains(keyword), F.lit(label)).otherwise(out)
    return out


def impact_score(lowered: Column) -> Column:
    values = [F.when(lowered.contains(k), F.lit(v)) for k, v in IMPACT_KEYWORDS]
    return F.greatest(F.lit(BASE_IMPACT), *values)


def document_city(text: Column, url: Column, default_city: Column) -> Column:
    combined = F.concat(F.lower(text), F.lit(" "), F.lower(url))
    capital = reduce(lambda a, b: a | b, [combined.contains(c) for c in CAPITAL_CUES])
    return F.when(capital, F.lit(CAPITAL_CITY)).when(combined.contains(PUNE_CUE), F.lit(PUNE_CITY)).otherwise(
        default_city
    )


def zone_from_url(url: Column) -> Column:
    """Last path segment without '.pdf', dashes and underscores as spaces, title-cased."""
    path = F.regexp_extract(url, URL_PATH, 1)
    segment = F.substring_index(path, "/", -1)
    slug = clean_text(F.regexp_replace(F.replace(segment, F.lit(".pdf"), F.lit("")), r"[-_]", " "))
    return F.when((path != "") & (slug != ""), title_case(slug))


def document_zone(text: Column, url: Column) -> Column:
    ward = first_group(text, WARD_PATTERN)
    return F.coalesce(
        F.when(ward.isNotNull(), F.concat(F.lit("Ward "), ward)),
        first_group(text, ZONE_PATTERN),
        first_group(text, SECTOR_PATTERN),
        first_group(text, LOCALITY_PATTERN),
        zone_from_url(url),
        F.lit(DEFAULT_ZONE),
    )


def document_date(text: Column) -> Column:
    return F.coalesce(nonblank(F.regexp_extract(text, DATE_PATTERN, 1)), F.lit(DEFAULT_DATE))


def document_coordinates(text: Column) -> tuple[Column, Column]:
    lat = F.coalesce(loose_number(nonblank(F.regexp_extract(text, LAT_PATTERN, 1))), F.lit(DEFAULT_LAT))
    lon = F.coalesce(loose_number(nonblank(F.regexp_extract(text, LON_PATTERN, 1))), F.lit(DEFAULT_LON))
    return lat, lon


def document_fields(documents: DataFrame) -> DataFrame:
    """All declaration fields of assembled documents, keyed by (url, default_city)."""
    text, url = F.col("text"), F.col("url")
    lowered = F.lower(text)
    lat, lon = document_coordinates(text)
    return documents.select(
        "url",
        "default_city",
        document_city(text, url, F.col("default_city")).alias("city"),
        document_zone(text, url).alias("zone"),
        lat.alias("lat"),
        lon.alias("lon"),
        declaration_type(lowered).alias("declaration_type"),
        document_date(text).alias("announced_date"),
        impact_score(lowered).alias("infra_impact_score"),
    )


def document_declarations(documents: DataFrame) -> DataFrame:
    """One declaration row per assembled document."""
    return document_fields(documents).withColumn("source_url", F.col("url")).select(*DECLARATION_COLUMNS)
