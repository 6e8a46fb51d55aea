"""Drop lines that follow a template which many documents share.

A log-template tree sorts lines into leaves by token count and leading tokens,
where a token with a digit counts as a variable field. A leaf has many templates:
each line's own, which keeps the tokens that recur at their place in the leaf, and
one with the tokens that most lines of the leaf have. All other places are
variable fields. A template is one only if it keeps most of the tokens after the
leading ones: these are equal in all lines of a leaf and prove nothing. Lines that agree with a template are counted by document; where
they recur, they go from all but the first document.

Leaves are never gathered: templates come from counts per leaf, place and token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.tables import documents, once, stored, words

#: Leading tokens that choose a leaf, besides the token count.
LEADING = 3
#: Documents in which a template recurs.
LEAST_DOCUMENTS = 10
#: Lines with fewer tokens are too plain for variable fields: only exact repeats count.
LEAST_TOKENS = 4


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    fields = lambda tokens: F.transform(F.slice(tokens, 1, LEADING), lambda t: F.when(t.rlike("[0-9]"), "").otherwise(t))
    leaf = once(words(F.col("line")), lambda t: F.when(F.size(t) >= LEAST_TOKENS, F.xxhash64(F.size(t), fields(t))).when(F.size(t) > 0, F.xxhash64(F.size(t), t)))
    return lines.select("id", "text_hash", "at", "line", leaf.alias("leaf")).filter("leaf is not null")


def _recurring(lines: DataFrame, least: int, *keys: str) -> DataFrame:
    """Keys whose lines are in at least so many documents, and the first of these."""
    holders = lines.select(*keys, "id", "text_hash").distinct()
    return holders.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).filter(F.col("n") >= least).select(*keys, "first")


def _templates(shared: DataFrame, least: int) -> DataFrame:
    """The templates that each wording of a leaf agrees with: its own recurring tokens, and those of most lines."""
    wordings = stored(shared.groupBy("leaf", "wording").agg(F.count(F.lit(1)).alias("n"), F.first("tokens").alias("tokens")))
    placed = wordings.select("leaf", "wording", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "token"))
    counts = placed.groupBy("leaf", "place", "token").agg(F.sum("n").alias("count"))
    lines = wordings.groupBy("leaf").agg(F.sum("n").alias("all"))
    usual = 2 * F.col("count") > F.col("all")
    common = stored(counts.join(lines, "leaf").select("leaf", "place", "token", "count", usual.alias("usual")).filter(F.col("usual") | (F.col("count") >= least)))
    free = F.col("place") >= LEADING
    constant = common.filter("usual").groupBy("leaf").agg(F.count(F.lit(1)).alias("constant"), F.count_if(free).alias("constant_free"))
    kept = placed.join(common, ["leaf", "place", "token"]).groupBy("leaf", "wording").agg(
        F.first("size").alias("size"),
        F.sort_array(F.collect_list(F.struct("place", "token"))).alias("own"),
        F.count_if(free).alias("own_free"),
        F.count_if("usual").alias("agreeing"),
    )
    open_places = F.col("size") - LEADING
    own = F.when(2 * F.col("own_free") > open_places, F.xxhash64("own"))
    most = F.when((F.col("agreeing") == F.col("constant")) & (2 * F.col("constant_free") > open_places), F.lit(0).cast("long"))
    # Lines below the least number of tokens share a leaf only if they are equal.
    exact = F.when(F.col("size") < LEAST_TOKENS, F.lit(0).cast("long"))
    own, most = F.coalesce(exact, own), F.when(exact.isNull(), most)
    return kept.join(constant, "leaf", "left").select("leaf", "wording", F.array_compact(F.array(own, most)).alias("templates"))


def without_recurring_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the lines whose template recurs in ``least_documents`` documents.

    Returns ``id_col``, ``n_lines``, ``n_removed`` and ``kept_text``. The
    document with the smallest id keeps its lines, so no template vanishes
    from the corpus. Lines of fewer than four tokens go
    only where they recur exactly, and blank lines stay. A null text has no
    lines and stays null; an empty one has one. Repeated rows count as one
    document. Other columns aren't read.
    """
    lines = _lines(docs, id_col, text_col)
    shared = lines.join(_recurring(lines, least_documents, "leaf").select("leaf"), "leaf")
    shared = stored(shared.select("leaf", "id", "text_hash", "at", words(F.col("line")).alias("tokens")).withColumn("wording", F.xxhash64("tokens")))
    templates = _templates(shared, least_documents)
    matching = stored(
        shared.select("leaf", "wording", "id", "text_hash", "at")
        .join(templates, ["leaf", "wording"])
        .select("leaf", F.explode("templates").alias("template"), "id", "text_hash", "at")
    )
    gone = (
        matching.join(_recurring(matching, least_documents, "leaf", "template"), ["leaf", "template"])
        .filter(~F.col("id").eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
        .agg(F.collect_set("at").alias("gone"))
    )
    own_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    # As many rows as documents with such lines: merged, never broadcast.
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), own_hash.alias("text_hash")).join(
        gone.hint("merge"), F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left"
    )
    split = F.split("text", "\n")
    left = F.filter(split, lambda x, i: ~F.array_contains("gone", i))
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("kept_text"),
    )


def recurring_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and a digest of its text once recurring lines are gone."""
    kept = without_recurring_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
