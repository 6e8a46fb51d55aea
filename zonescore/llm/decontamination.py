"""Find benchmark items in a corpus, also where a copy was slightly changed.

Pigeonhole edit matching: an item that may hold up to ``e`` edits is split
into ``e`` + 1 pieces, so a copy within that budget has at least one piece
unchanged. Exact piece hits are looked up for every position of every text,
and the text around each hit is verified with Myers' bit-parallel edit
distance. Case of A-Z and the kind of white space don't count as edits.

Short items leave no room for edits. An Aho-Corasick automaton finds them all
in one pass, and they count where no letter or digit touches them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.exchange import NO_ID, texts
from zonescore.llm.hashing import BYTE_CODES, IS_BLANK, LOWER, Block, blocks, mixed, rolling
from zonescore.llm.tables import documents

#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 20
#: Items of fewer bytes must occur exactly, as whole words.
LEAST_EDITED = 40
#: Benchmark bytes searched for in one pass over the documents; a larger benchmark takes several.
PASS_BYTES = 16 << 20

_PLAIN = LOWER.copy()
_PLAIN[IS_BLANK] = 32
#: Bytes of letters and digits; those of all characters beyond ASCII are taken for such.
_IN_WORD = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


@dataclass
class Pieces:
    """Items of one pass with their pieces, ordered by the hash of each piece's first bytes."""

    items: list[tuple[int, bytes]]
    size: int
    codes: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    short: ahocorasick.Automaton | None


def plain(text: bytes) -> bytes:
    return _PLAIN[np.frombuffer(text, np.uint8)].tobytes()


def pieces_of(items: list[tuple[int, bytes]], bytes_per_edit: int) -> Pieces:
    found = []
    short = ahocorasick.Automaton()
    for number, (_, text) in enumerate(items):
        if len(text) < LEAST_EDITED:
            # Items that differ only in their id share a text.
            short.add_word(text.decode("latin-1"), [*short.get(text.decode("latin-1"), []), number])
            continue
        count = len(text) // bytes_per_edit + 1
        cuts = [len(text) * i // count for i in range(count + 1)]
        found += [(number, a, b - a) for a, b in zip(cuts, cuts[1:])]
    item, offset, length = np.array(found, np.int64).reshape(-1, 3).T
    size = int(length.min()) if len(length) else 1
    heads = b"".join(items[i][1][a : a + size] for i, a in zip(item, offset))
    codes = mixed(rolling(BYTE_CODES[np.frombuffer(heads, np.uint8)], size)[::size]) if len(item) else np.zeros(0, np.uint64)
    order = np.argsort(codes, kind="stable")
    short.make_automaton()
    return Pieces(items, size, codes[order], item[order], offset[order], length[order], short if len(short) else None)


def _exact(block: Block, whole: bytes, pieces: Pieces) -> Iterator[tuple[int, int, int]]:
    """(text, item, start) of each short item that stands in a text as whole words."""
    inside = _IN_WORD[block.data]
    for last, numbers in pieces.short.iter(whole.decode("latin-1")):
        start, end = last + 1 - len(pieces.items[numbers[0]][1]), last + 1
        text = int(block.text_of(last))
        begin, stop = int(block.bounds[text]), int(block.bounds[text + 1])
        if start >= begin and not (start > begin and inside[start - 1]) and not (end < stop and inside[end]):
            yield from ((text, number, start - begin) for number in numbers)


def edit_distance(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into any part of ``text`` (Myers 1999, one word per column)."""
    size = len(item)
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, distance, best = full, 0, size, size
    for byte in text:
        equal = masks.get(byte, 0)
        across = ((equal & up) + up ^ up) | equal
        plus = down | ~(across | up) & full
        minus = up & across
        distance += bool(plus & top) - bool(minus & top)
        best = min(best, distance)
        plus, minus = plus << 1 & full, minus << 1 & full
        vertical = equal | down
        up = (minus | ~(vertical | plus)) & full
        down = plus & vertical
    return best


def leaks(block: Block, pieces: Pieces, bytes_per_edit: int) -> dict[tuple[int, int], tuple[int, int]]:
    """For (text, item) pairs within the item's budget, the fewest edits and about where the copy starts."""
    data = _PLAIN[block.data]
    codes = mixed(rolling(BYTE_CODES[data], pieces.size))
    # A coarse table rules out nearly all positions before the exact lookup.
    coarse = np.zeros(1 << 20, bool)
    coarse[pieces.codes >> np.uint64(44)] = True
    at = np.flatnonzero(coarse[codes >> np.uint64(44)])
    low, high = np.searchsorted(pieces.codes, codes[at], "left"), np.searchsorted(pieces.codes, codes[at], "right")
    at, low, high = at[high > low], low[high > low], high[high > low]
    whole, out, tried = data.tobytes(), {}, set()
    if pieces.short:
        for text, number, start in _exact(block, whole, pieces):
            out.setdefault((text, number), (0, start))
    for place, text, first, last in zip(at.tolist(), block.text_of(at).tolist(), low.tolist(), high.tolist()):
        begin, end = int(block.bounds[text]), int(block.bounds[text + 1])
        for piece in range(first, last):
            number, offset, length = int(pieces.item[piece]), int(pieces.offset[piece]), int(pieces.length[piece])
            item = pieces.items[number][1]
            start, budget = place - offset, len(item) // bytes_per_edit
            best = out.get((text, number), (budget + 1, 0))[0]
            if best == 0 or (text, number, start) in tried or place + length > end or whole[place : place + length] != item[offset : offset + length]:
                continue
            tried.add((text, number, start))
            if start >= begin and whole[start : min(end, start + len(item))] == item:
                edits = 0
            else:
                edits = edit_distance(item, whole[max(begin, start - budget) : min(end, start + len(item) + budget)])
            if edits < best:
                out[text, number] = (edits, max(start, begin) - begin)
    return out


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's distinct items, a bounded number of bytes at a time."""
    items = texts(benchmark, item_col, text_col).filter(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // PASS_BYTES + 1
    for number in range(count):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(count)) == number).distinct().collect()
        if own:
            rows = sorted((NO_ID if r.id is None else r.id, plain(bytes(r.text))) for r in own)
            # A short item's blanks at the ends are no part of its words.
            rows = [(int(i), text if len(text) >= LEAST_EDITED else text.strip()) for i, text in rows]
            yield [row for row in rows if row[1]]


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    bytes_per_edit: int = BYTES_PER_EDIT,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that the document holds.

    Returns ``id_col``, ``item_col``, ``edits`` (fewest edits of any copy) and
    ``at`` (the byte where it starts, within the budget). Null and empty texts
    hold nothing, and such items match nothing. Items under 40 bytes match
    exactly, as whole words. Null ids stay null. Repeated documents are each
    reported, repeated rows of the benchmark once. Other columns aren't read.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "id long, item long, edits long, at long")
    for items in _passes(benchmark, item_col, text_col):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces = pieces_of(shared.value, bytes_per_edit)
            for batch in batches:
                for block in blocks(batch):
                    own = leaks(block, pieces, bytes_per_edit)
                    rows = [(int(block.ids[text]), pieces.items[item][0], *hit) for (text, item), hit in own.items()]
                    columns = np.array(rows, np.int64).reshape(-1, 4).T
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "item", "edits", "at"])

        found = found.union(texts(docs, id_col, text_col).mapInArrow(search, found.schema))
    ids = [F.when(F.col(c) != int(NO_ID), F.col(c)).alias(name) for c, name in (("id", id_col), ("item", item_col))]
    return found.select(*ids, "edits", "at")


def without_leaks(docs: DataFrame, benchmark: DataFrame, bytes_per_edit: int = BYTES_PER_EDIT, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    spark = docs.sparkSession
    for items in _passes(benchmark, "item_id", "text"):
        shared = spark.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces = pieces_of(shared.value, bytes_per_edit)
            for batch in batches:
                text = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary())
                numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(len(text))), text], names=["id", "text"])
                keep = np.ones(len(text), bool)
                for block in blocks(numbered):
                    keep[[int(block.ids[row]) for row, _ in leaks(block, pieces, bytes_per_edit)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return benchmark_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
