"""Compress vectors to a few bytes each, in whole numbers throughout.

Components become integers and vectors are cut into equal parts. Each part
position has a codebook, and a vector's code names the nearest entry of each.

Distances are compared after an integer Walsh-Hadamard transform of the parts,
padded with zeros to a power of two. It keeps squared distances up to a known
factor, and its first coefficients, in order of sign changes, hold most of a
smooth part. Squared differences are added up in that order, and an entry
leaves as soon as its sum exceeds the distance to an entry already known. So
most entries cost a few coefficients, and codes are exact and equal everywhere.

The codebooks are the only thing that reaches Spark's driver: at most 256
entries a part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.tables import stored

#: Beyond this, sums of squares over the widest parts would no longer fit a long.
LARGEST_COMPONENT = 1 << 24
#: Coefficients that are added between two rounds of leaving.
STEP = 4
#: Parts compared at a time.
ROWS = 2048


def finite(vector: Column) -> Column:
    """True if a vector has components and all of them are finite numbers."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & number, F.lit(False))


def _butterflies(x: np.ndarray) -> np.ndarray:
    n, half = x.shape[-1], 1
    while half < n:
        x = x.reshape(-1, n // (2 * half), 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        half *= 2
    return x.reshape(-1, n)


def walsh(parts: np.ndarray) -> np.ndarray:
    """The integer Walsh-Hadamard transform of each row, coefficients by their number of sign changes.

    Rows are padded with zeros to a power of two, n. Squared distances between
    transformed rows are n times those between the rows.
    """
    n = 1 << max(0, parts.shape[1] - 1).bit_length()
    changes = np.count_nonzero(np.diff(_butterflies(np.eye(n, dtype=np.int64)), axis=0), axis=0)
    return _butterflies(np.pad(parts, ((0, 0), (0, n - parts.shape[1]))))[:, np.argsort(changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower one on ties, and its squared distance."""
    codes, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    y = walsh(entries)
    n = y.shape[1]
    for low in range(0, len(parts), ROWS):
        x = walsh(parts[low : low + ROWS])
        part = np.zeros((len(x), len(y)), np.int64)
        for c in range(min(STEP, n)):
            part += np.square(x[:, None, c] - y[None, :, c])
        known = np.square(x - y[np.argmin(part, axis=1)]).sum(axis=1)
        row, entry = np.nonzero(part <= known[:, None])
        total = part[row, entry]
        for c in range(STEP, n, STEP):
            total = total + np.square(x[row, c : c + STEP] - y[entry, c : c + STEP]).sum(axis=1)
            stay = total <= known[row]
            row, entry, total = row[stay], entry[stay], total[stay]
        order = np.lexsort((entry, total, row))
        first = order[np.searchsorted(row[order], np.arange(len(x)))]
        codes[low : low + ROWS], distances[low : low + ROWS] = entry[first], total[first] // n
    return codes, distances


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (vector, part, component)."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), parts, -1)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), parts)
            for p in range(parts):
                codes, _ = nearest(values[:, p], books[p])
                np.add.at(total[p], codes, values[:, p])
                count[p] += np.bincount(codes, minlength=entries)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "n", *names])

    names = [f"s{i}" for i in range(width)]
    found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{c} long" for c in ("part", "entry", "n", *names)))
    found = found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
    out = books.copy()
    # One row per used entry.
    for part, entry, n, *total in found.collect():
        out[part, entry] = np.array(total, np.int64) // n
    return out


def vector_codes(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's code and squared error, and the codebooks as an array (part, entry, component).

    Components become floor(``scale`` * x). A codebook starts as that part of
    the vectors with the smallest ids and is refined in ``rounds`` rounds.
    The table has ``id_col``, ``label_col``, ``code`` (a byte per part) and
    ``error`` (in squared integer components).

    Vectors that are null, empty, or hold null or non-finite components are
    left out. Shorter vectors, and the last part, are filled up with zeros.
    Null ids come last, and equal ids are ordered by their vectors. Repeated
    rows get equal codes. An empty table gives an empty one. Scaled components
    beyond ``LARGEST_COMPONENT`` raise an error. Other columns aren't read.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    read = vectors.filter(finite(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector")
    )
    largest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    size, most = read.agg(F.max(F.size("vector")), F.max(largest)).first()
    if most is not None and most > LARGEST_COMPONENT:
        raise ValueError(f"a scaled component is {most}; at most {LARGEST_COMPONENT} can be coded")
    width = -(-(size or 1) // parts)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("vector"))
    read = stored(read.withColumn("vector", F.concat("vector", zeros)))
    # As many rows as a codebook has entries.
    seeds = [r["vector"] for r in read.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    books = np.array(seeds, np.int64).reshape(len(seeds), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if seeds else 0):
        books = _refined(read, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column("vector"), parts)
            found = [nearest(values[:, p], books[p]) for p in range(parts)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            error = pa.array(sum(d for _, d in found))
            columns = [batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), error]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    types = dict(read.dtypes)
    coded = read.mapInArrow(code, f"id {types['id']}, label {types['label']}, code binary, error long")
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"), books


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code with its error, its label's total error, and a digest of the codebooks."""
    coded, books = vector_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    coded = stored(coded)
    # Summed apart, so that a label with very many vectors is not one task.
    of_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
