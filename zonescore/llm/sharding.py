"""Put documents into shards that can be skipped by several metadata columns at once.

Each metadata column is cut into equally full ranges; the cells that these
form are visited along a Hilbert curve, on which neighbours stay close in
every column. Documents are sorted by their place on the curve and the sorted
run is cut into shards with equal row counts, so each shard covers a narrow
range of every column and readers can prune files by any of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.llm.tables import documents, stored

#: Each column has 2 ** BITS ranges.
BITS = 4


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """Place of a cell on the Hilbert curve (Skilling 2004)."""
    x, top = list(cell), 1 << bits - 1
    bit = top
    while bit > 1:
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & bit - 1
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = 0, top
    while bit > 1:
        if x[-1] & bit:
            flip ^= bit - 1
        bit >>= 1
    x = [v ^ flip for v in x]
    return sum((v >> b & 1) << b * len(x) + len(x) - 1 - i for i, v in enumerate(x) for b in range(bits))


def _numbers(docs: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a number that keeps its order: of strings, the bytes after their common start."""
    strings = [c for c in columns if dict(docs.dtypes)[c] == "string"]
    ends = docs.agg(*[f(c).alias(f"{name} {c}") for c in strings for name, f in (("min", F.min), ("max", F.max))]).first() if strings else None
    out = []
    for c in columns:
        if c in strings:
            common = len(os.path.commonprefix([ends[f"min {c}"] or "", ends[f"max {c}"] or ""]).encode())
            start = F.substring(F.rpad(F.col(c).cast("binary"), common + 6, F.lit(b"\0")), common + 1, 6)
            out.append(F.conv(F.hex(start), 16, 10).cast("double"))
        else:
            out.append(F.col(c).cast("double"))
    return out


def hilbert_shards(docs: DataFrame, columns: Sequence[str], shards: int = 8, ties: Sequence[str] = ()) -> DataFrame:
    """All documents with ``shard`` and ``slot``, their gapless place in it.

    Shards' row counts differ by one at most. ``columns`` are the metadata to
    prune by, numbers or strings; nulls count as smallest. ``ties`` orders
    documents within a cell of the curve. Repeated rows get slots of their
    own; with fewer rows than shards some shards stay empty. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    numbers = _numbers(docs, columns)
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = docs.agg(*[F.percentile_approx(n, steps, 10_000).alias(str(i)) for i, n in enumerate(numbers)]).first()
    cells = [
        sum((F.coalesce(n > cut, F.lit(False)).cast("int") for cut in cuts[i] or []), F.lit(0)) for i, n in enumerate(numbers)
    ]
    cell = sum((c * (1 << BITS * i) for i, c in enumerate(cells)), F.lit(0))
    # One row per cell: 4096 for three columns, however large the corpus.
    curve = spark.createDataFrame(
        [(n, hilbert_index([n >> BITS * i & (1 << BITS) - 1 for i in range(len(columns))], BITS)) for n in range(1 << BITS * len(columns))],
        "__cell int, __curve int",
    )
    placed = docs.select(*kept, cell.alias("__cell")).join(F.broadcast(curve), "__cell")
    # The number of a row holds its partition and its place there.
    ordered = stored(placed.orderBy("__curve", *ties).select(*kept, F.monotonically_increasing_id().alias("__row")))
    part = F.shiftright("__row", 33)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"), F.sum("n").over(Window.partitionBy()).alias("__all"))
    place = F.col("__before") + F.col("__row") - F.shiftleft("__part", 33)
    located = ordered.withColumn("__part", part).join(F.broadcast(counts), "__part").withColumn("__place", place)
    shard = F.expr(f"__place * {shards} div __all")
    first = F.expr(f"((__place * {shards} div __all) * __all + {shards - 1}) div {shards}")
    return located.select(*kept, shard.cast("int").alias("shard"), (F.col("__place") - first).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, for pruning by source, language and length."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return hilbert_shards(docs, ["source", "lang", "size"], ties=["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
