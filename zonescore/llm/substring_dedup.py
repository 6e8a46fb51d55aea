"""Remove passages that occur more than once in a corpus.

Fixed-block anchors find exact repeats of at least ``window`` words:

1. Each document is cut into non-overlapping blocks of just over half a
   window, so every window of a repeat holds a whole block of its own
   document. The blocks are the index.
2. Every rolling run of that many words, in every document, probes the index.
3. Windows around a hit are extended word by word: all ``window``-word runs
   that hold a hit are compared in full, and neighbouring repeated runs join
   to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.exchange import (
    cogrouped,
    found_in,
    local_copies,
    packed,
    part_count,
    schema,
    sorted_by_id,
    texts,
    unpacked,
)
from zonescore.llm.hashing import Block, blocks, covered, mixed, rolling, spread, word_spans
from zonescore.llm.tables import documents, stored

#: Of a probe's hash, 40 bits are kept beside the part that it fell into: a few false hits cost little.
_PROBE = {"hash": (np.uint64, 5), "flags": (np.uint8, None), "id": (np.int64, None), "at": (np.uint32, None)}
_WINDOW = {"hash": (np.uint64, None), "flags": (np.uint8, None), "id": (np.int64, None), "at": (np.uint32, None)}
_PLACE = {"id": (np.int64, None), "at": (np.uint32, None)}
_INDEXED, _REPEATED = 1, 2


class _Words:
    """The words of a block of texts: spans, hashes, and places within their text."""

    def __init__(self, block: Block):
        self.start, self.end, self.text, self.codes = word_spans(block)
        self.first = np.searchsorted(self.text, np.arange(len(block.ids) + 1))
        self.at = np.arange(len(self.text)) - self.first[self.text]

    def whole(self, n: int) -> np.ndarray:
        """For each start, whether ``n`` words from there lie in one text."""
        size = max(0, len(self.text) - n + 1)
        return self.text[:size] == self.text[n - 1 : n - 1 + size]


def _rows(block, words, at, codes, flags, parts, fields) -> pa.RecordBatch:
    """Pack windows by hash. Of equal ones in the block one is sent; the others are known to repeat."""
    first, count = local_copies(codes)
    indexed = np.zeros(len(codes), bool)
    if flags is not None and len(codes):
        # One block hit suffices for all equal windows, so the one that is sent speaks for them.
        indexed = flags | (count > 1)
    ids, places = block.ids[words.text[at]], words.at[at]
    values = {"hash": codes, "flags": indexed * _INDEXED + (count > 1) * _REPEATED, "id": ids, "at": places}
    sent = packed((codes[first] >> np.uint64(40)).astype(np.int64) % parts, {k: v[first] for k, v in values.items()}, fields)
    known = {k: v[~first] for k, v in values.items()}
    settled = packed(known["id"] % parts, known, fields)
    # A row without hashes holds places that need no further comparison.
    settled = settled.set_column(1, "hash", pa.array([b""] * settled.num_rows, pa.binary()))
    return pa.concat_batches([sent, settled])


def _meeting(fields: dict, parts: int, indexed: bool):
    """A function that finds, in one part, the places of windows that occur more than once."""

    def meet(rows: pa.Table) -> pa.Table:
        bare = pa.compute.equal(pa.compute.binary_length(rows.column("hash")), 0)
        known = unpacked(rows.filter(bare), _PLACE)
        new = unpacked(rows.filter(pa.compute.invert(bare)), fields)
        order = np.argsort(new["hash"], kind="stable")
        keys, flags = new["hash"][order], new["flags"][order]
        hit = np.zeros(len(keys), bool)
        if len(keys):
            start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            size = np.diff(np.append(start, len(keys)))
            every = np.bitwise_or.reduceat(flags, start)
            again = (size > 1) | (every & _REPEATED > 0)
            if indexed:
                again &= every & _INDEXED > 0
            hit = np.repeat(again, size)
        found = {k: np.concatenate((known[k], new[k][order[hit]])) for k in _PLACE}
        return pa.Table.from_batches([packed(found["id"] % parts, found, _PLACE)])

    return meet


def repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the words of any ``window``-word run that also occurs elsewhere.

    Returns ``id_col``, ``n_words``, ``n_removed``, ``kept_text`` (kept words
    joined by one space) and ``removed`` (start and end word of each removed
    stretch). Elsewhere includes the same document. All occurrences go, the
    first one too. A null or empty text has no words; a text shorter than the
    window loses nothing; an exactly repeated row counts as a copy of its
    twin. Other columns aren't read.
    """
    parts, anchor = part_count(docs), (window + 1) // 2
    # Rows are told apart by a number of their own, since ids may be missing or shared. Stored, so that it stays the same.
    numbered = docs.select(F.col(id_col).cast("long").alias("name"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    numbered = stored(numbered)
    read = texts(numbered, "row", "text")

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = _Words(block)
                at = np.flatnonzero(words.whole(anchor))
                codes = mixed(rolling(words.codes, anchor)[at])
                yield _rows(block, words, at, codes, words.at[at] % anchor == 0, parts, _PROBE)

    def windows(own: pa.Table, found: pa.Table) -> pa.Table:
        hits = sorted_by_id(unpacked(found, _PLACE))
        out = []
        for block in blocks(own):
            words = _Words(block)
            mine, text = found_in(block, hits["id"])
            at = words.first[text] + hits["at"][mine].astype(np.int64)
            at, text = at[inside := at < words.first[text + 1]], text[inside]
            near = covered(np.maximum(at - (window - anchor), words.first[text]), at + 1, len(words.text))
            whole = words.whole(window)
            at = np.flatnonzero(whole & near[: len(whole)])
            codes = mixed(rolling(words.codes, window)[at])
            out.append(_rows(block, words, at, codes, None, parts, _WINDOW))
        return pa.Table.from_batches(out, schema=_arrow(_WINDOW))

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        repeats = sorted_by_id(unpacked(found, _PLACE))
        kept = pa.Table.from_batches([_cut(b, repeats, window) for b in blocks(own)], schema=_KEPT)
        return kept.set_column(0, "id", own.column("name"))

    probed = read.mapInArrow(probes, schema(_PROBE))
    hits = stored(probed.groupBy("part").applyInArrow(_meeting(_PROBE, parts, True), schema(_PLACE)))
    near = cogrouped(read, hits, parts, windows, schema(_WINDOW))
    repeats = stored(near.groupBy("part").applyInArrow(_meeting(_WINDOW, parts, False), schema(_PLACE)))
    named = numbered.select(F.col("row").alias("id"), F.col("text").cast("string").cast("binary").alias("text"), "name")
    return cogrouped(named, repeats, parts, cut, _KEPT_SQL).withColumnRenamed("id", id_col)


def _arrow(fields: dict) -> pa.Schema:
    return pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in fields)])


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_KEPT = pa.schema(
    [("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("removed", pa.list_(_SPAN))]
)
_KEPT_SQL = "id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, end: long>>"


def _cut(block: Block, repeats: dict[str, np.ndarray], window: int) -> pa.RecordBatch:
    words = _Words(block)
    mine, text = found_in(block, repeats["id"])
    at = words.first[text] + repeats["at"][mine].astype(np.int64)
    at = at[at + window <= words.first[text + 1]]
    gone = covered(at, at + window, len(words.text))
    size = np.diff(words.first)
    total = np.concatenate(([0], np.cumsum(gone)))
    removed = total[words.first[1:]] - total[words.first[:-1]]

    # Every kept word with the byte after it, which then becomes the space between words.
    length = (words.end - words.start + 1)[~gone]
    data = np.append(block.data, np.uint8(32))[spread(words.start[~gone], length)]
    ends = np.cumsum(length)
    data[ends - 1] = 32
    word_ends = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(size - removed)))]
    kept = [data[a : max(a, b - 1)].tobytes() for a, b in zip(word_ends[:-1], word_ends[1:])]

    # Stretches end where a text does.
    edge = np.concatenate(([True], words.text[1:] != words.text[:-1])) if len(gone) else np.zeros(0, bool)
    before = np.concatenate(([False], gone[:-1])) if len(gone) else gone
    start = np.flatnonzero(gone & (edge | ~before))
    after = np.concatenate((gone[1:] & ~edge[1:], [False])) if len(gone) else gone
    end = np.flatnonzero(gone & ~after) + 1
    spans = pa.StructArray.from_arrays([pa.array(words.at[start]), pa.array(words.at[end - 1] + 1)], fields=list(_SPAN))
    bounds = np.searchsorted(words.text[start], np.arange(len(block.ids) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(block.ids), pa.array(size), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds), spans)],
        schema=_KEPT,
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and a digest of its text once repeated passages are gone."""
    kept = repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
