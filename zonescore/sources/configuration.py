"""The source configuration: a JSON object with a default city and one list of URLs per kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.functions import DEFAULT_CITY
from zonescore.operators import pages

URL_LISTS = {
    pages.MUNICIPAL_TABLES: "municipal_urls",
    pages.DOCUMENTS: "municipal_pdf_urls",
    pages.LISTING_TABLES: "listing_urls",
    pages.PORTAL_A: "portal_a_urls",
    pages.PORTAL_B: "portal_b_urls",
}


def read_configuration(spark: SparkSession, path: str) -> DataFrame:
    """The listed sources (source_kind, url, default_city) of the configuration at ``path``.

    An absent list is empty and an absent city is ``default``. Raises if the
    file is missing or does not hold a JSON object.
    """
    body = spark.read.text(path, wholetext=True).select(F.try_parse_json("value").alias("body"))
    if body.filter(F.schema_of_variant("body").startswith("OBJECT")).isEmpty():
        raise ValueError(f"{path} does not hold a JSON object")
    city = F.coalesce(F.try_variant_get("body", "$.default_city", "string"), F.lit(DEFAULT_CITY))
    lists = F.array(
        *[
            F.struct(F.lit(kind).alias("source_kind"), F.try_variant_get("body", f"$.{name}", "array<string>").alias("urls"))
            for kind, name in URL_LISTS.items()
        ]
    )
    listed = body.select(city.alias("default_city"), F.explode(lists).alias("listed"))
    return listed.select("listed.source_kind", F.explode("listed.urls").alias("url"), "default_city").filter(
        F.col("url").isNotNull()
    )
