"""Align the tokens that two tokenizers make of the same texts.

A byte-level and a piece vocabulary cut a text differently. Places where both
end a token cut it into groups; tokens of both that overlap are linked.

Groups come from pointer jumping: every token points to the token that reaches
farthest to the right among those it overlaps. Replacing each pointer by its
target's pointer doubles the reach, so after a few rounds every token points to
the last token of its group, which names the group.

Both tokenizers work on stretches that start at a blank after a visible
character: neither ever joins tokens across such a place. A block of texts
holds most stretches many times, and each distinct one is tokenized and
aligned once.

How many documents link a pair of ids is counted block by block, then over the
corpus, and each block gets back the counts of the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.hashing import planes, spread, unplaned
from zonescore.llm.tables import documents, stored

#: Text bytes whose stretches share one table, and text bytes handled at a time.
BLOCK_BYTES, SLICE_BYTES = 16 << 20, 2 << 20
#: Where byte-level tokenizers of this kind split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CUT = re.compile(r"(?<=\S)(?= )")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = (
    "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, stretches binary, "
    "pair_at binary, pairs_of binary, a array<int>, b array<int>, docs array<int>"
)


def _in_folder(path: str) -> str:
    """A relative path counts from the folder that TOKENIZER_DIR names on the machine that reads it."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)


class Tokenizers:
    """Both vocabularies, with the bytes that each id stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(_in_folder(byte_file), encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # Byte-level entries show printable bytes as themselves and number the others from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items()}
        # Ids follow the order of merges, so they serve as ranks.
        self.encode_a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.pieces = pieces = sentencepiece.SentencePieceProcessor(model_file=_in_folder(piece_file))
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))

    def encode_b(self, stretches: list[str]) -> list[list[int]]:
        # The tokenizer puts the first blank there itself, but not for a text's last, single one.
        found = self.pieces.encode([s[1:] for s in stretches], num_threads=1)
        return [ids if s != " " else [self.pieces.piece_to_id("▁")] for s, ids in zip(stretches, found)]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(size.sum())), size


def group_ends(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token (of b) of the group that each token of a and of b belongs to, from the tokens' end bytes."""
    n = len(end_a)
    to_b = np.searchsorted(end_b, end_a, "left") + n
    to_a = np.searchsorted(end_a, end_b, "left")
    # Where both end, the token of b ends the group.
    to_a = np.where(end_a[to_a] > end_b, to_a, np.arange(len(end_b)) + n)
    target = np.concatenate((to_b, to_a))
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target[:n] - n, target[n:] - n
        target = further


class _Stretches:
    """The distinct stretches of a block of texts, each aligned once."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = [np.zeros((0, len(_COUNTS)), np.int64)]
        self.sound = [np.zeros(0, bool)]
        self.pairs = [np.zeros(0, np.int64)]

    def add(self, stretches: list[str]) -> None:
        """Align those stretches that are new."""
        t = self.tokenizers
        new = [s for s in dict.fromkeys(stretches) if s not in self.number]
        if not new:
            return
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        lists_a, lists_b = list(map(t.encode_a, new)), t.encode_b(new)
        sound = [s.encode() == b"".join(map(t.bytes_b.__getitem__, ids)) for s, ids in zip(new, lists_b)]
        if not all(sound):
            lists_a = [ids if good else [] for ids, good in zip(lists_a, sound)]
            lists_b = [ids if good else [] for ids, good in zip(lists_b, sound)]
        (a, n_a), (b, n_b) = _flat(lists_a), _flat(lists_b)
        end_a, end_b = np.cumsum(t.size_a[a]), np.cumsum(t.size_b[b])
        of_a, of_b = np.repeat(np.arange(len(new)), n_a), np.repeat(np.arange(len(new)), n_b)
        group_a, group_b = group_ends(end_a, end_b)
        first = np.searchsorted(end_b, end_a - t.size_a[a], "right")
        links = np.searchsorted(end_b, end_a, "left") - first + 1
        self.pairs.append(np.repeat(a, links) << 32 | b[spread(first, links)])
        closing = group_b == np.arange(len(b))
        n_groups = np.bincount(of_b[closing], minlength=len(new))
        n_links = np.bincount(of_a, weights=links, minlength=len(new)).astype(np.int64)
        self.counts.append(np.stack((n_a, n_b, n_groups, n_links), axis=1))
        self.sound.append(np.array(sound))
        self.groups += self._written(a, b, group_a, group_b, n_a + n_b)

    @staticmethod
    def _written(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, size: np.ndarray) -> list[str]:
        """Each stretch's groups: ids of a, a bar, ids of b, a semicolon."""
        ids, group = np.concatenate((a, b)), np.concatenate((group_a, group_b))
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        ids, group, side = ids[order], group[order], side[order]
        last = np.concatenate(((group[1:] != group[:-1]) | (side[1:] != side[:-1]), [True]))[: len(ids)]
        marks = np.array([",", "|", ";"], object)[np.where(last, side + 1, 0)]
        text = [f"{i}{m}" for i, m in zip(ids.tolist(), marks.tolist())]
        bounds = np.concatenate(([0], np.cumsum(size))).tolist()
        return ["".join(text[i:j]) for i, j in zip(bounds, bounds[1:])]


def _documents_with(pairs: int, pair_at: np.ndarray, pairs_of: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """In how many texts each pair occurs; a text is given by its stretches."""
    found = np.zeros(pairs, np.int64)
    for low in range(0, len(texts), 256):
        some = texts[low : low + 256]
        of = np.repeat(np.arange(len(some)), list(map(len, some)))
        key = np.unique(of * len(pairs_of) + np.concatenate(some).astype(np.int64))
        of, stretch = key // len(pairs_of), key % len(pairs_of)
        size = pairs_of[stretch]
        links = pair_at[spread((np.cumsum(pairs_of) - pairs_of)[stretch], size)]
        found += np.bincount(np.unique(np.repeat(of, size) * pairs + links) % pairs, minlength=pairs)
    return found


class _Block:
    """Aligned texts that share one table of stretches and pairs."""

    def __init__(self, name: int, tokenizers: Tokenizers, hashed: bool):
        self.name, self.hashed, self.stretches, self.bytes = name, hashed, _Stretches(tokenizers), 0
        self.rows: list[tuple] = []
        self.texts: list[np.ndarray] = []

    def add(self, ids: list, texts: list[str | None]) -> None:
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        own = self.stretches
        own.add(list(chain.from_iterable(cut)))
        counts, sound = np.concatenate(own.counts), np.concatenate(own.sound)
        own.counts, own.sound = [counts], [sound]
        for doc_id, parts in zip(ids, cut):
            at = np.fromiter(map(own.number.__getitem__, parts), np.uint32, len(parts))
            if not sound[at].all():
                at = at[:0]
            groups = "".join(map(own.groups.__getitem__, at.tolist()))[:-1]
            if self.hashed and len(at):
                groups = hashlib.sha256(groups.encode()).hexdigest()
            self.rows.append((doc_id, *counts[at].sum(axis=0).tolist(), groups, planes(at, 3)))
            self.texts.append(at)

    def tables(self) -> Iterator[pa.RecordBatch]:
        """A row per text, and one that holds what the block's texts share."""
        schema = pa.schema(
            [("block", pa.int64()), ("id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("groups", pa.string())]
            + [(c, pa.binary()) for c in ("stretches", "pair_at", "pairs_of")]
            + [(c, pa.list_(pa.int32())) for c in ("a", "b", "docs")]
        )
        keys, pair_at = np.unique(np.concatenate(self.stretches.pairs), return_inverse=True)
        pairs_of = self.stretches.counts[0][:, 3]
        docs = _documents_with(len(keys), pair_at, pairs_of, self.texts) if len(keys) else keys
        shared = [planes(x.astype(np.uint32)) for x in (pair_at, pairs_of)] + [x.astype(np.int32) for x in (keys >> 32, keys & 0xFFFFFFFF, docs)]
        shared = [self.name, *[None] * 7, *shared]
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(shared, schema)], schema=schema)
        for low in range(0, len(self.rows), 4096):
            some = self.rows[low : low + 4096]
            columns = [[self.name] * len(some), *zip(*some), *[[None] * len(some)] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)


def _aligned(byte_file: str, piece_file: str, hashed: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = block = None
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(batch.column("n_bytes").to_numpy())
            low = 0
            while low < batch.num_rows:
                tokenizers = tokenizers or Tokenizers(byte_file, piece_file)
                block = block or _Block(name, tokenizers, hashed)
                before = size[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
                some = batch.slice(low, high - low)
                block.add(some.column("id").to_pylist(), some.column("text").to_pylist())
                block.bytes += int(size[high - 1] - before)
                low = high
                if block.bytes >= BLOCK_BYTES:
                    yield from block.tables()
                    block, name = None, name + 1
        if block:
            yield from block.tables()

    return align


def _summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's links with their corpus-wide counts; ``counts`` has the pairs of the texts' block."""
    shared = texts.filter(pc.is_valid(texts.column("pairs_of")))
    texts = texts.filter(pc.is_valid(texts.column("stretches")))
    pair_at, pairs_of = (unplaned(shared.column(c)[0].as_py(), np.uint32).astype(np.int64) for c in ("pair_at", "pairs_of"))
    value = np.zeros((2, counts.num_rows), np.int64)
    value[:, counts.column("pair").to_numpy()] = [counts.column("count").to_numpy(), counts.column("best").to_numpy()]
    upto = np.concatenate(([0], np.cumsum(pairs_of)))
    total = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(value[:, pair_at], axis=1)), axis=1)
    of_stretch = total[:, upto[1:]] - total[:, upto[:-1]]
    sums = [of_stretch[:, unplaned(x, np.uint32, 3)].sum(axis=1) for x in texts.column("stretches").to_pylist()]
    sums = np.array(sums, np.int64).reshape(-1, 2)
    columns = {c: texts.column(c) for c in ("id", *_COUNTS)}
    return pa.table(columns | {"n_best": sums[:, 1], "count_sum": sums[:, 0], "groups": texts.column("groups")})


def aligned_tokens(
    docs: DataFrame,
    byte_file: str = "byte_bpe_50k.json",
    piece_file: str = "piece_bpe_32k.model",
    hashed: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each text's tokens by two vocabularies, aligned, with how common its links are in the corpus.

    Texts are read with a blank before them. ``byte_file`` (a) is the JSON file
    of a byte-level tokenizer, ``piece_file`` (b) a piece model that puts that
    blank there itself; relative paths count from TOKENIZER_DIR on each
    machine. Special tokens inside texts are plain text.

    Returns ``id_col``; the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of links ``n_links``; ``n_best``, the links whose pair of
    ids is the most frequent one of its id in a; ``count_sum``, the documents
    that hold each link's pair, summed over links; and ``groups``, as in
    ``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``hashed`` (the plain form takes
    several times the room of the texts).

    Null and empty texts, and those that b can't restore byte by byte, have no
    tokens: zeros and an empty string. Repeated rows count as documents of
    their own. Null ids stay null. Other columns aren't read.
    """
    text = F.col(text_col).cast("string")
    read = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    aligned = stored(read.mapInArrow(_aligned(byte_file, piece_file, hashed), _ALIGNED))
    held = aligned.filter("docs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("pair", "of"))
    held = held.select("block", "pair", "of.a", "of.b", "of.docs")
    counts = stored(held.groupBy("a", "b").agg(F.sum("docs").alias("count")))
    # An id has at most as many partners as the other vocabulary has entries.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    told = held.join(counts, ["a", "b"]).select(F.col("block").alias("told"), "pair", "count", "best")
    result = ", ".join(f"{c} long" for c in ("id", *_COUNTS, "n_best", "count_sum")) + ", groups string"
    found = aligned.drop("a", "b", "docs").groupBy("block").cogroup(told.groupBy("told")).applyInArrow(_summed, result)
    return found.withColumnRenamed("id", id_col)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's aligned tokens, the groups as a digest."""
    return aligned_tokens(documents(spark, tables_dir), hashed=True).withColumnRenamed("groups", "groups_sha256")
