"""Hashed text windows meet across a corpus, packed many to a row.

A corpus has about as many windows as words or bytes, so one row per window
would take far more room than the texts. Here each block of texts sends one
row per part, with that part's window hashes and places as packed arrays. A
hash that a block holds many times travels once, so a passage shared by a
third of all documents doesn't fill one part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.llm.hashing import Block, planes, spread, unplaned
from zonescore.llm.tables import shuffle_partitions

NO_ID = np.iinfo(np.int64).min


def part_count(docs: DataFrame) -> int:
    """A prime no smaller than the shuffle partitions, so that evenly spaced ids don't share parts.

    Each part may answer each other part with one row, so there are no more parts than that.
    """
    n = max(7, shuffle_partitions(docs.sparkSession))
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def part_of(doc_id: Column, parts: int) -> Column:
    """The part in which a document meets what was found about it."""
    return F.pmod(F.coalesce(doc_id.cast("long"), F.lit(int(NO_ID))), F.lit(parts)).cast("int")


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts as the two columns that workers read, the text as UTF-8 bytes."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))


def schema(fields: dict[str, tuple]) -> str:
    return "part int, " + ", ".join(f"{name} binary" for name in fields)


def packed(part: np.ndarray, values: dict[str, np.ndarray], fields: dict[str, tuple]) -> pa.RecordBatch:
    """One row per part with the packed values that belong to it."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(part))
    columns = [pa.array(part[first].astype(np.int32), pa.int32())]
    for name, (dtype, width) in fields.items():
        own = values[name].astype(dtype, copy=False)[order]
        columns.append(pa.array([planes(own[a:b], width) for a, b in zip(first, last)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["part", *fields])


def unpacked(rows: pa.Table, fields: dict[str, tuple]) -> dict[str, np.ndarray]:
    """All values of a group of packed rows."""
    out = {}
    for name, (dtype, width) in fields.items():
        got = [unplaned(x, dtype, width) for x in rows.column(name).to_pylist() if x]
        out[name] = np.concatenate(got) if got else np.zeros(0, dtype)
    return out


def local_copies(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it is the first of its kind here, and how many there are of it."""
    order = np.argsort(key, kind="stable")
    start = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1]))) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(key)))
    first = np.zeros(len(key), bool)
    first[order[start]] = True
    count = np.empty(len(key), np.int64)
    count[order] = np.repeat(size, size)
    return first, count


def found_in(block: Block, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``ids`` belong to the block's texts: their indexes, and the text of each."""
    low, high = np.searchsorted(ids, block.ids, "left"), np.searchsorted(ids, block.ids, "right")
    return spread(low, high - low), np.repeat(np.arange(len(block.ids)), high - low)


def sorted_by_id(values: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    order = np.argsort(values["id"], kind="stable")
    return {name: v[order] for name, v in values.items()}


def cogrouped(docs: DataFrame, found: DataFrame, parts: int, use, result: str) -> DataFrame:
    """Give ``use`` the texts of each part together with what was found about them.

    ``docs`` begins with the columns of ``texts``; ``found`` has packed rows with a part.
    """
    left = docs.withColumn("part", part_of(F.col("id"), parts)).groupBy("part")
    return left.cogroup(found.groupBy("part")).applyInArrow(use, result)
