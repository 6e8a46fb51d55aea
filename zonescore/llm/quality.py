"""Quality rules for documents: repetition inside a text, and boilerplate across a host.

Lines that many documents of one host share are navigation, notices or
templates. Normalised lines are hashed, the documents that hold each are
counted per host, and lines above the limit are removed from all but one of
those documents, which is kept. A document with little left is rejected.

All of it runs as column expressions and SQL operators inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.tables import BLANK_RUN, BLANKS, documents, once, stored, words

#: Words whose repetition inside a text counts.
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: A line that more documents of one host hold is boilerplate.
MOST_DOCUMENTS = 100
#: A document needs so many words, also once boilerplate lines are gone, ...
LEAST_WORDS = 20
#: ... and may lose or repeat no more than these percentages of them.
MOST_REMOVED, MOST_REPEATED = 70, 30

#: A document without its common lines: good, good only with them, or bad anyway.
_STANDS, _DEPENDS, _FAILS = 0, 1, 2


def _repeated_words(own: Column) -> Column:
    """Words in ``WINDOW``-word runs that the array ``own`` holds twice or more."""
    starts = F.sequence(F.lit(1), F.size(own) - WINDOW + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, WINDOW)))

    def count(hashed: Column) -> Column:
        placed = F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def repeated(ordered: Column) -> Column:
            alike = lambda x, i, step: F.coalesce(F.get(ordered, i + step)["h"] == x["h"], F.lit(False))
            twice = F.filter(ordered, lambda x, i: alike(x, i, -1) | alike(x, i, 1))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        # Each run adds the words up to the next repeated one, WINDOW at most.
        gaps = lambda at: F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        covered = once(once(F.sort_array(placed), repeated), gaps)
        total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(hashed)) < F.size(hashed), total).otherwise(0)

    return F.when(F.size(own) >= WINDOW, once(hashes, count)).otherwise(0)


def normalised(line: Column) -> Column:
    """A line as it is compared across documents: small letters, single blanks, digits alike."""
    return F.lower(F.regexp_replace(F.translate(F.btrim(line, F.lit(BLANKS)), "123456789", "0" * 9), BLANK_RUN, " "))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")


def text_statistics(text: Column) -> Column:
    """Word, symbol and repetition counts of a text as one struct; zeros for null."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
    repeated_lines = once(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return once(
        words(text),
        lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.char_length(F.array_join(own, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            _repeated_words(own).cast("long").alias("n_repeat_words"),
        ),
    )


def judged_documents(
    docs: DataFrame,
    most_documents: int = MOST_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Counts and the verdict for every document.

    Returns ``id_col``, ``text_hash``, the counts of ``text_statistics``,
    ``base_failed`` (too short or repetitive by itself), ``boilerplate`` (hashes
    of its lines to remove), ``n_boilerplate_words`` and ``kept``. Null and
    empty texts have no words and fail. A null host is a host. Repeated rows get
    equal verdicts; each counts as a document that holds its lines.

    Each boilerplate line stays in one document that is kept: the one with the
    smallest id among those with enough words of their own. If no holder has
    enough, as with copies of one text, the first that passes by itself keeps all
    its lines. Only lines that rejected documents alone hold are lost.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line = lambda x: F.struct(F.xxhash64(normalised(x)).alias("line"), F.size(words(x)).alias("n"))
    counted = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.col(host_col).alias("host"),
            text_statistics(F.col(text_col)).alias("own"),
            F.transform(_lines(text), line).alias("lines"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    words_of, repeated = F.col("own.n_words"), F.col("own.n_repeat_words")
    failed = (words_of < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words_of)
    depleted = lambda gone: (F.col("n_words") - gone < LEAST_WORDS) | (100 * gone > MOST_REMOVED * F.col("n_words"))
    found = counted.select("row", "id", "text_hash", "own.*", failed.alias("base_failed"))
    lines = counted.select("row", F.xxhash64("host").alias("host"), F.explode("lines").alias("x"))
    common = (
        counted.select(F.xxhash64("host").alias("host"), F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("holders"))
        .filter(F.col("holders") > most_documents)
    )
    held = stored(lines.select("row", "host", "x.line", "x.n").join(common, ["host", "line"]).groupBy("row", "host", "line").agg(F.sum("n").alias("n")))
    # How documents would fare without any common line decides which of them should keep one.
    fare = found.join(held.groupBy("row").agg(F.sum("n").alias("common")), "row")
    rank = F.when(F.col("base_failed"), _FAILS).when(depleted(F.col("common")), _DEPENDS).otherwise(_STANDS)
    holder = F.struct(rank.alias("rank"), F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    held = stored(held.join(fare.select("row", holder.alias("holder")), "row"))
    first = held.groupBy("host", "line").agg(F.min("holder").alias("first"))
    own = F.col("holder") == F.col("first")
    removed = (
        held.join(first, ["host", "line"])
        .groupBy("row")
        .agg(
            F.max(own & (F.col("first.rank") == _DEPENDS)).alias("whole"),
            F.sum(F.when(~own, F.col("n"))).alias("gone"),
            F.collect_set(F.when(~own, F.col("line"))).alias("boilerplate"),
        )
        .filter("NOT whole")
    )
    found = found.join(removed, "row", "left")
    gone = F.coalesce("gone", F.lit(0))
    return found.select(
        F.col("id").alias(id_col),
        "text_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"),
        gone.alias("n_boilerplate_words"),
        (~F.col("base_failed") & ~depleted(gone)).alias("kept"),
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that pass, without their boilerplate lines and with all their columns."""
    verdicts = judged_documents(docs, id_col=id_col, text_col=text_col, **options).filter("kept")
    verdicts = verdicts.select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"), F.col("boilerplate").alias("__gone")).dropDuplicates(["__id", "__hash"])
    text = F.col(text_col)
    joined = docs.join(verdicts, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("__hash")))
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("__gone", F.xxhash64(normalised(x))))
    cleaned = F.when(F.size("__gone") > 0, F.array_join(left, "\n")).otherwise(text)
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    return judged_documents(documents(spark, tables_dir)).drop("text_hash", "boilerplate")
