"""Remove byte strings that already occurred earlier in a corpus.

The repeated strings are those that a suffix array of the whole corpus would
put side by side. Prefix doubling finds them: positions are ranked by a short
prefix, then, round by round, by the pair of their own rank and the rank one
prefix length further on, which doubles the length that the ranks stand for.
A position whose rank is unique drops out; the others go on until the ranks
stand for the whole threshold. A rank is the earliest position that has it,
so in the end a string is a repeat exactly if its rank isn't its own position.

Ranking every byte of a corpus would take many times its size. A first pass
therefore ranks whole stretches. Neighbouring strings that share the same
smallest 32-byte hash form a stretch, so equal strings lie in stretches with
an equal smallest hash. A stretch whose hash is unique has no repeats; one that
equals an earlier stretch from end to end is a repeat throughout. Only strings
of the remaining ones, near the ends of repeats or in periodic text, are doubled
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.exchange import (
    NO_ID,
    cogrouped,
    found_in,
    packed,
    part_count,
    schema,
    sorted_by_id,
    texts,
    unpacked,
)
from zonescore.llm.hashing import BYTE_CODES, Block, blocks, covered, mixed, rolling, runs, spread, stretches
from zonescore.llm.tables import documents, stored

#: Bytes of the hashes whose smallest one names a stretch.
SAMPLE = 32

_STRETCH = {"key": (np.uint64, None), "whole": (np.uint64, None), "id": (np.int64, None), "at": (np.uint32, None), "n": (np.uint32, None), "periodic": (np.uint8, None)}
_FOUND = {"id": (np.int64, None), "at": (np.uint32, None), "n": (np.uint32, None)}
_PAIR = {"pair": (np.uint64, None), "id": (np.int64, None), "at": (np.uint32, None), "starts": (np.uint8, None)}
_RANK = {"id": (np.int64, None), "at": (np.uint32, None), "rank": (np.uint64, None), "starts": (np.uint8, None)}
_DONE, _OPEN = 1, 2


def _table(fields: dict, *batches: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches(list(batches), schema=pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in fields)]))


def _first_of(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index (in the sorted order) of the first equal one."""
    if not len(order):
        return np.zeros(0, np.int64)
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    start = np.flatnonzero(new)
    return np.repeat(start, np.diff(np.append(start, len(order))))


def _smallest(codes: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every run of ``n`` codes."""
    length = 1
    out = codes
    while 2 * length <= n:
        out = np.minimum(out[:-length], out[length:])
        length *= 2
    rest = n - length
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _string_starts(block: Block, length: int) -> np.ndarray:
    """For each byte, whether a string of ``length`` bytes from there lies in one text."""
    size = np.diff(block.bounds)
    ok = np.zeros(max(0, len(block.data) - length + 1), bool)
    ok[spread(block.bounds[:-1], np.maximum(size - length + 1, 0))] = True
    return ok


def _stretches(block: Block, length: int) -> dict[str, np.ndarray]:
    """Neighbouring strings with the same smallest sample hash, as stretches."""
    whole = _string_starts(block, length)
    if not len(whole):
        return {name: np.zeros(0, dtype) for name, (dtype, _) in _STRETCH.items()}
    codes = BYTE_CODES[block.data]
    samples, n = mixed(rolling(codes, SAMPLE)), length - SAMPLE + 1
    least = _smallest(samples, n)
    change = np.concatenate(([True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])))
    # Strings across two texts part the texts, so no stretch holds two of them.
    start = np.flatnonzero(change)
    end = np.append(start[1:], len(whole))
    start, end = start[whole[start]], end[whole[start]]
    own = block.text_of(start)
    # A stretch that holds its smallest hash twice may repeat itself.
    edge = np.zeros(n - 1, np.uint64)
    smallest = np.flatnonzero(~_smallest(~np.concatenate((edge, least, edge)), n) == samples)
    low, high = np.searchsorted(smallest, start), np.searchsorted(smallest, end + n - 1)
    same = samples[smallest[spread(low, high - low)]] == np.repeat(least[start], high - low)
    times = np.bincount(np.repeat(np.arange(len(start)), high - low), same, len(start))
    return {
        "key": least[start],
        "whole": stretches(codes, start, end + length - 1),
        "id": block.ids[own],
        "at": start - block.bounds[own],
        "n": end - start,
        "periodic": times > 1,
    }


def _settled(found: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    """Repeats that need no further comparison, as rows without keys."""
    rows = packed(found["id"] % parts, found, _STRETCH)
    return rows.set_column(1, "key", pa.array([b""] * rows.num_rows, pa.binary()))


def _split(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Rows without keys, and the others."""
    bare = pa.compute.equal(pa.compute.binary_length(rows.column("key")), 0)
    return rows.filter(bare), rows.filter(pa.compute.invert(bare))


def earlier_strings_removed(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts earlier.

    Earlier is in a document with a smaller id, or further up in the same one.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``kept`` (the remaining
    bytes; a cut may fall inside a character) and ``removed`` (start and end
    byte of each removed stretch). ``length`` is at least 64. A null text
    counts as empty; a null id as the smallest. Ids should be unique: rows that
    share one aren't earlier than each other where they start alike, and are
    cut alike. Other columns aren't read.
    """
    if length < 2 * SAMPLE:
        raise ValueError(f"length must be at least {2 * SAMPLE} bytes")
    parts, read = part_count(docs), texts(docs, id_col, text_col)
    # Hashes of just under half the threshold double to nearly all of it; the last offset covers the rest.
    short = (length - 1) // 2 - 1
    long = 2 * short

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = _stretches(block, length)
                order = np.lexsort((found["at"], found["id"], found["whole"], found["key"]))
                first = order[_first_of(order, found["key"], found["whole"])]
                later = (found["id"][first] != found["id"][order]) | (found["at"][first] != found["at"][order])
                yield packed((found["key"][order[~later]] >> np.uint64(20)).astype(np.int64) % parts, {k: v[order[~later]] for k, v in found.items()}, _STRETCH)
                yield _settled({k: v[order[later]] for k, v in found.items()}, parts)

    def compare(rows: pa.Table) -> pa.Table:
        bare, keyed = _split(rows)
        known, new = unpacked(bare, _FOUND), unpacked(keyed, _STRETCH)
        order = np.lexsort((new["at"], new["id"], new["whole"], new["key"]))
        first = order[_first_of(order, new["key"], new["whole"])]
        later = (new["id"][first] != new["id"][order]) | (new["at"][first] != new["at"][order])
        # Where stretches share a key but differ, strings of the first ones may still be equal.
        group = _first_of(order, new["key"])
        differ = np.zeros(len(order), np.int64)
        np.add.at(differ, group, first != order[group] if len(order) else 0)
        unclear = order[((differ[group] > 0) | (new["periodic"][order] > 0)) & ~later]
        found = {k: np.concatenate((known[k], new[k][order[later]], new[k][unclear])) for k in _FOUND}
        found["state"] = np.repeat(np.array([_DONE, _OPEN], np.uint8), [len(found["id"]) - len(unclear), len(unclear)])
        fields = _FOUND | {"state": (np.uint8, None)}
        return _table(fields, packed(found["id"] % parts, found, fields))

    def first_ranks(own: pa.Table, rows: pa.Table) -> pa.Table:
        """Pairs of short hashes at the open strings, and at the last offset from them."""
        found = sorted_by_id(unpacked(rows, _FOUND | {"state": (np.uint8, None)}))
        found = {k: v[found["state"] == _OPEN] for k, v in found.items()}
        out = []
        for block in blocks(own):
            mine, text = found_in(block, found["id"])
            start = block.bounds[text] + found["at"][mine].astype(np.int64)
            n = found["n"][mine].astype(np.int64)
            inside = start + n + length - 1 <= block.bounds[text + 1]
            size = max(0, len(block.data) - long + 1)
            begins, needed = (covered(start[inside] + by, start[inside] + n[inside] + by, size + length)[:size] for by in (0, length - long))
            at = np.flatnonzero(begins | needed)
            codes = mixed(rolling(BYTE_CODES[block.data], short))
            text = block.text_of(at)
            places = {"id": block.ids[text], "at": at - block.bounds[text], "starts": begins[at]}
            out.append(_paired(codes[at], codes[at + short], places, parts))
        return _table(_PAIR, *out)

    def rerank(rows: pa.Table) -> pa.Table:
        """Sort position and rank pairs; equal pairs get their earliest position as new rank."""
        pair = unpacked(rows, _PAIR)
        order = np.lexsort((pair["at"], pair["id"], pair["pair"]))
        group = _first_of(order, pair["pair"])
        size = np.bincount(group, minlength=len(order) + 1)[group]
        order, first = order[size > 1], order[group][size > 1]
        place = mixed(pair["id"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + pair["at"])
        out = {"id": pair["id"][order], "at": pair["at"][order], "rank": place[first], "starts": pair["starts"][order]}
        return _table(_RANK, packed(out["id"] % parts, out, _RANK))

    def doubled(rows: pa.Table) -> pa.Table:
        """Pair each string's rank with the rank further on; without one it is unique."""
        rank = unpacked(rows, _RANK)
        order = np.lexsort((rank["at"], rank["id"]))
        rank = {k: v[order] for k, v in rank.items()}
        # Places on one line: each id gets a range of its own.
        _, which = np.unique(rank["id"], return_inverse=True)
        line = which.astype(np.int64) * (1 << 33) + rank["at"]
        begins = np.flatnonzero(rank["starts"] > 0)
        beyond = np.searchsorted(line, line[begins] + length - long)
        there = beyond < len(line)
        there[there] = line[beyond[there]] == line[begins[there]] + length - long
        begins, beyond = begins[there], beyond[there]
        places = {"id": rank["id"][begins], "at": rank["at"][begins], "starts": np.ones(len(begins))}
        return _table(_PAIR, _paired(rank["rank"][begins], rank["rank"][beyond], places, parts))

    def repeats(rows: pa.Table) -> pa.Table:
        """Strings of full length whose rank is an earlier position."""
        pair = unpacked(rows, _PAIR)
        order = np.lexsort((pair["at"], pair["id"], pair["pair"]))
        first = order[_first_of(order, pair["pair"])]
        later = order[(pair["id"][first] != pair["id"][order]) | (pair["at"][first] != pair["at"][order])]
        found = {"id": pair["id"][later], "at": pair["at"][later], "n": np.ones(len(later))}
        return _table(_FOUND, packed(found["id"] % parts, found, _FOUND))

    def cut(own: pa.Table, rows: pa.Table) -> pa.Table:
        found = sorted_by_id(unpacked(rows, _FOUND))
        return pa.Table.from_batches([_cut(b, found, length) for b in blocks(own)], schema=_KEPT)

    state = schema(_FOUND | {"state": (np.uint8, None)})
    compared = stored(read.mapInArrow(scan, schema(_STRETCH)).groupBy("part").applyInArrow(compare, state))
    halves = cogrouped(read, compared, parts, first_ranks, schema(_PAIR))
    ranked = halves.groupBy("part").applyInArrow(rerank, schema(_RANK))
    wholes = stored(ranked.groupBy("part").applyInArrow(doubled, schema(_PAIR)))
    late = wholes.groupBy("part").applyInArrow(repeats, schema(_FOUND))
    # The open stretches are answered string by string, the others as a whole.
    done = compared.groupBy("part").applyInArrow(_only_done(parts), schema(_FOUND))
    return cogrouped(read, done.unionByName(late), parts, cut, _KEPT_SQL).select(
        F.when(F.col("id") != int(NO_ID), F.col("id")).alias(id_col), "n_bytes", "n_removed", "kept", "removed"
    )


def _paired(rank: np.ndarray, further: np.ndarray, places: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    """Pairs of ranks, packed into one number each; the part holds more of their bits."""
    part = (mixed(further + rank * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20)).astype(np.int64) % parts
    return packed(part, {"pair": mixed(rank + further * np.uint64(0x9E3779B97F4A7C15)), **places}, _PAIR)


def _only_done(parts: int):
    def done(rows: pa.Table) -> pa.Table:
        fields = _FOUND | {"state": (np.uint8, None)}
        found = unpacked(rows, fields)
        found = {k: v[found["state"] == _DONE] for k, v in found.items()}
        return _table(_FOUND, packed(found["id"] % parts, found, _FOUND))

    return done


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_KEPT = pa.schema(
    [("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(_SPAN))]
)
_KEPT_SQL = "id long, n_bytes long, n_removed long, kept binary, removed array<struct<start: long, end: long>>"


def _cut(block: Block, found: dict[str, np.ndarray], length: int) -> pa.RecordBatch:
    mine, text = found_in(block, found["id"])
    start = block.bounds[text] + found["at"][mine].astype(np.int64)
    end = np.minimum(start + found["n"][mine].astype(np.int64) + length - 1, block.bounds[text + 1])
    gone = covered(start[start < end], end[start < end], len(block.data))
    total = np.concatenate(([0], np.cumsum(gone)))
    removed = np.diff(total[block.bounds])
    data = block.data[~gone]
    bounds = block.bounds - total[block.bounds]
    kept = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    # A removed stretch that goes on into the next text counts in each.
    start, end = runs(gone)
    cuts = block.bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(gone))])
    cuts = cuts[gone[cuts] & gone[cuts - 1]]
    start, end = np.sort(np.concatenate((start, cuts))), np.sort(np.concatenate((end, cuts)))
    own = block.text_of(start)
    spans = pa.StructArray.from_arrays([pa.array(start - block.bounds[own]), pa.array(end - block.bounds[own])], fields=list(_SPAN))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(len(block.ids) + 1)).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(np.diff(block.bounds)), pa.array(removed), pa.array(kept, pa.binary()), lists], schema=_KEPT)


def earlier_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte counts and a digest of its bytes once earlier strings are gone."""
    kept = earlier_strings_removed(documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
