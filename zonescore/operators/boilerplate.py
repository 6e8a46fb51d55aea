"""Lines that most documents of a host share: templates to clean at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions import clean_text
from zonescore.operators.fetches import latest_fetches
from zonescore.operators.html import text_run_batches
from zonescore.session import staged

#: After an optional scheme and user: the name, or an address in brackets.
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"


def host_of(url: Column) -> Column:
    """A URL's host name in lower case, without user and port; null if it has none."""
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    return F.when(host != "", host)


def document_lines(landed: DataFrame, document_pages: DataFrame) -> DataFrame:
    """The cleaned lines of each URL's latest page, and of each document with its repeated pages once.

    A document stays one row: its lines take many times their size once each has a host and URL beside it.
    """
    latest = latest_fetches(landed).select("fetch_id")
    html = landed.join(latest, "fetch_id").select("url", "html").mapInArrow(text_run_batches, "url string, lines array<string>")
    texts = document_pages.distinct().select("url", F.split("text", r"\r\n|\r|\n").alias("lines"))
    both = html.withColumn("is_document", F.lit(False)).unionByName(texts.withColumn("is_document", F.lit(True)))
    cleaned = F.filter(F.transform("lines", clean_text), lambda line: line != "")
    pages = both.select(host_of(F.col("url")).alias("host"), "url", "is_document", cleaned.alias("lines"))
    pages = pages.filter("host IS NOT NULL AND size(lines) > 0")
    return pages.groupBy("host", "url", "is_document").agg(F.flatten(F.collect_list("lines")).alias("lines"))


def _words(line: Column) -> Column:
    return F.size(F.split(line, " ")).cast("long")


def shared_lines(documents: DataFrame, least_documents: int = 2, least_share: float = 0.5) -> DataFrame:
    """Lines in more than ``least_share`` of a host's documents, with the words that they take.

    ``documents`` has a row per document with its host and lines. Equal lines
    of a host are counted before they meet, so one that every document of a
    large host repeats is no large group.
    """
    documents = staged(documents.select("host", "lines"))
    in_document = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + _words(line))
    hosts = documents.groupBy("host").agg(F.count(F.lit(1)).alias("documents"), F.sum(in_document).alias("all_words"))

    def counted(lines: Column | str, sharing: int, found: int) -> Column:
        return F.transform(lines, lambda line: F.struct(line.alias("line"), F.lit(sharing).alias("sharing"), F.lit(found).alias("found")))

    # Each line once for its document, and once for every time it is found there.
    lines = F.concat(counted(F.array_distinct("lines"), 1, 0), counted("lines", 0, 1))
    shared = documents.select("host", F.inline(lines)).groupBy("host", "line").agg(
        F.sum("sharing").alias("sharing"), F.sum("found").alias("found")
    )
    most = (F.col("sharing") >= least_documents) & (F.col("sharing") > least_share * F.col("documents"))
    words = F.col("found") * _words(F.col("line"))
    return shared.join(hosts, "host").filter(most).select(
        "host", "line", "documents", "sharing", words.alias("words"), (words / F.col("all_words")).alias("word_share")
    )
