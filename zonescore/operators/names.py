"""One common name for every spelling of a city and zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions import clean_text
from zonescore.session import staged

# City names by the words that tell them, first match first.
CITY_WORDS = {
    "Delhi NCR": ["delhi", "mcd", "ndmc", "ncr"],
    "Pune": ["pune"],
    "Mumbai": ["mumbai"],
    "Bangalore": ["bangalore", "bengaluru"],
    "Gurgaon": ["gurgaon", "gurugram"],
    "Noida": ["noida"],
}


def folded(name: Column) -> Column:
    """A name without differences of case and white space."""
    return F.lower(clean_text(name))


def _known_city(folded_city: Column) -> Column:
    hits = [
        F.when(reduce(lambda a, b: a | b, [folded_city.contains(w) for w in words]), F.lit(name))
        for name, words in CITY_WORDS.items()
    ]
    return F.coalesce(*hits)


def _usual_spelling(counted: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key, the value of ``name`` with most rows; the first in code point order on ties."""
    spellings = counted.groupBy(*keys, name).agg(F.sum("rows").alias("rows"))
    usual = F.min(F.struct((-F.col("rows")).alias("most"), F.col(name).alias("name")))
    return spellings.groupBy(*keys).agg(usual["name"].alias(f"usual_{name}"))


def common_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Per exact (city, zone) of any table: its common city and zone, and its rows in each table."""
    marked = reduce(DataFrame.unionByName, [t.select("city", "zone", F.lit(n).alias("t")) for n, t in tables.items()])
    counts = [F.count(F.when(F.col("t") == name, 1)).alias(name) for name in tables]
    counted = staged(
        marked.groupBy("city", "zone")
        .agg(*counts, F.count(F.lit(1)).alias("rows"))
        .withColumns({"city_fold": folded(F.col("city")), "zone_fold": folded(F.col("zone"))})
    )
    cities = _usual_spelling(counted, ["city_fold"], "city")
    named = counted.join(cities, "city_fold").withColumn(
        "common_city", F.coalesce(_known_city(F.col("city_fold")), F.col("usual_city"))
    )
    zones = _usual_spelling(named, ["common_city", "zone_fold"], "zone")
    return named.join(zones, ["common_city", "zone_fold"]).select(
        "city", "zone", "common_city", F.col("usual_zone").alias("common_zone"), *tables
    )


def matched_names(common: DataFrame) -> DataFrame:
    """The common names with what declares each name, before and after: its zone, its city or nothing."""
    declared = F.col("declarations") > 0

    def found(columns: list[str]) -> DataFrame:
        return common.filter(declared).select(*columns).distinct()

    cities = found(["city"]).withColumn("by_city", F.lit("city"))
    common_zones = found(["common_city", "common_zone"]).withColumn("by_common_zone", F.lit("zone"))
    common_cities = found(["common_city"]).withColumn("by_common_city", F.lit("city"))
    joined = common.join(cities, "city", "left").join(common_zones, ["common_city", "common_zone"], "left").join(common_cities, "common_city", "left")
    return joined.select(
        "city", "zone", "common_city", "common_zone",
        F.when(declared, "zone").otherwise(F.col("by_city")).alias("matched_before"),
        F.coalesce("by_common_zone", "by_common_city").alias("matched"),
    )


def renamed(rows: DataFrame, matched: DataFrame) -> DataFrame:
    """Rows under their common names, with ``exact_city`` and ``exact_zone`` as they were and what ``matched`` adds."""
    exact = rows.withColumnsRenamed({"city": "exact_city", "zone": "exact_zone"})
    common = matched.withColumnsRenamed({"city": "exact_city", "zone": "exact_zone", "common_city": "city", "common_zone": "zone"})
    return exact.join(common, ["exact_city", "exact_zone"])


def common_weights(weights: DataFrame, common: DataFrame) -> DataFrame:
    """One weight row per common city name; the row already spelled so wins, else the first spelling.

    The row ``default`` keeps its name, since it stands for all other cities.
    """
    usual = common.select(folded(F.col("city")).alias("fold"), "common_city").distinct()
    named = weights.withColumn("fold", folded(F.col("city"))).join(usual, "fold", "left")
    name = F.when(F.col("city") == "default", F.col("city")).otherwise(F.coalesce("common_city", _known_city(F.col("fold")), "city"))
    first = F.min(F.struct((F.col("city") != F.col("name")).alias("other"), *weights.columns)).alias("first")
    return named.withColumn("name", name).groupBy("name").agg(first).select(
        F.col("name").alias("city"), *[F.col(f"first.{c}").alias(c) for c in weights.columns if c != "city"]
    )


def _codes(name: Column) -> Column:
    """The words that tell numbered or lettered zones apart: those with a digit, or of a single letter."""
    found = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_join(F.filter(found, lambda w: w.rlike(r"\p{N}") | (F.char_length(w) == 1)), " ")


def misspelt_names(common: DataFrame, most_edits: int = 2, characters_per_edit: int = 5) -> DataFrame:
    """Pairs of zone names of one city that are within a few edits of each other.

    ``common`` comes from ``common_names``. The name with fewer rows counts as
    misspelt. Names whose numbers or single letters differ are different zones.

    Cut into one piece more than there are edits, the shorter name keeps one
    piece unchanged, and this stands in the longer name at nearly the same
    place. So names meet by length, piece and place, never all with all.
    """
    rows = F.sum(F.col("declarations") + F.col("market") + F.col("history"))
    names = common.groupBy(F.col("common_city").alias("city"), F.col("common_zone").alias("name")).agg(rows.alias("rows"))
    fold = folded(F.col("name"))
    names = names.withColumns({"fold": fold, "codes": _codes(fold), "size": F.char_length(fold)})
    names = staged(names.filter(F.col("size") >= characters_per_edit))
    pieces = most_edits + 1
    start, end = (F.floor(F.col("length") * (F.col("piece") + i) / pieces).cast("int") for i in (0, 1))

    def pieces_of(df: DataFrame, shift: Column) -> DataFrame:
        df = df.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(most_edits)))).withColumn("shift", shift)
        df = df.withColumns({"at": start + F.col("shift"), "width": end - start})
        df = df.filter((F.col("at") >= 0) & (F.col("at") + F.col("width") <= F.col("size")))
        return df.withColumn("text", F.substring("fold", F.col("at") + 1, F.col("width"))).drop("shift", "at", "width", "size")

    short = pieces_of(names.withColumn("length", F.col("size")), F.lit(0))
    lengths = F.sequence(F.col("size") - most_edits, F.col("size"))
    long = pieces_of(names.withColumn("length", F.explode(lengths)), F.explode(F.sequence(F.lit(-most_edits), F.lit(most_edits))))
    long = long.withColumnsRenamed({"name": "other", "fold": "other_fold", "rows": "other_rows"})
    pairs = short.join(long, ["city", "codes", "length", "piece", "text"]).filter(F.col("name") != F.col("other"))
    # The same two names may share several pieces, and names of one length meet both ways.
    one, other = F.struct("rows", F.col("name"), "fold"), F.struct(F.col("other_rows").alias("rows"), F.col("other").alias("name"), F.col("other_fold").alias("fold"))
    fewer = (F.col("rows") < F.col("other_rows")) | ((F.col("rows") == F.col("other_rows")) & (F.col("name") > F.col("other")))
    pairs = pairs.select("city", F.when(fewer, one).otherwise(other).alias("a"), F.when(fewer, other).otherwise(one).alias("b")).distinct()
    shorter = F.least(F.char_length("a.fold"), F.char_length("b.fold"))
    return (
        pairs.withColumn("distance", F.levenshtein("a.fold", "b.fold", most_edits))
        .filter((F.col("distance") >= 0) & (F.col("distance") * characters_per_edit <= shorter))
        .select(
            "city",
            F.col("a.name").alias("misspelt"),
            F.col("b.name").alias("likely"),
            "distance",
            F.col("a.rows").alias("misspelt_rows"),
            F.col("b.rows").alias("likely_rows"),
        )
    )
