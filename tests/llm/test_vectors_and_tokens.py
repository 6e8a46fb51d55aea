"""Vector search, vector codes and token alignment against plain brute-force versions.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from zonescore.llm.token_alignment import Tokenizers, aligned_tokens, group_ends
from zonescore.llm.vector_codes import nearest, vector_codes, walsh
from zonescore.llm.vector_graph import nearest_vectors

VECTORS = "vec_id long, embedding array<double>, label string, shard string"
NAN, INF = float("nan"), float("inf")
#: Rows that no vector operator can use, and an extra column with a name of their own.
UNUSABLE = [(900, None, "a", "x"), (901, [], "a", "x"), (902, [1.0, None, 1.0, 1.0], "a", "x"), (903, [NAN] * 4, "a", "x"), (904, [INF] * 4, None, "x")]


def vectors(n, width, seed, copies=0):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=width).tolist(), f"l{i % 3}" if i % 5 else None, "x") for i in range(n)]
    return rows + [(n + i, rows[7][1], "copy", "x") for i in range(copies)]


def test_transform_keeps_distances():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-999, 999, (2, 50, 11))
    np.testing.assert_array_equal(np.square(walsh(x) - walsh(y)).sum(axis=1), 16 * np.square(x - y).sum(axis=1))
    assert [np.count_nonzero(np.diff(row)) for row in walsh(np.eye(8, dtype=np.int64)).T] == list(range(8))


def test_nearest_entry_takes_the_lower_of_equals():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-3, 4, (3000, 5)), rng.integers(-3, 4, (60, 5))
    distances = np.square(parts[:, None] - entries[None]).sum(axis=2)
    codes, found = nearest(parts, entries)
    np.testing.assert_array_equal(codes, distances.argmin(axis=1))
    np.testing.assert_array_equal(found, distances.min(axis=1))


def test_vector_codes(spark):
    rows = vectors(300, 8, 3, copies=40) + [(3, [0.5] * 8, "again", "x"), (None, [0.25] * 8, None, "x")]
    coded, books = vector_codes(spark.createDataFrame(rows + UNUSABLE, VECTORS).repartition(5), entries=16, rounds=3)
    rows.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    parts = np.floor(1024 * np.array([r[1] for r in rows])).astype(int).reshape(-1, 4, 2)
    want = parts[:16].transpose(1, 0, 2).copy()
    distances = lambda: np.stack([np.square(parts[:, p, None] - want[p]).sum(axis=2) for p in range(4)], axis=1)
    for _ in range(3):
        codes = distances().argmin(axis=2)
        for p, e in {(p, e) for row in codes for p, e in enumerate(row)}:
            want[p, e] = parts[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    np.testing.assert_array_equal(books, want)
    expected = Counter((r[0], r[2], bytes(d.argmin(axis=1).tolist()), int(d.min(axis=1).sum())) for r, d in zip(rows, distances()))
    assert Counter((r["vec_id"], r["label"], bytes(r["code"]), r["error"]) for r in coded.collect()) == expected


def test_no_vectors(spark):
    none = spark.createDataFrame(UNUSABLE, VECTORS)
    assert vector_codes(none)[0].collect() == []
    assert nearest_vectors(none, F.lit(True)).collect() == []


def test_components_too_large_to_code(spark):
    with pytest.raises(ValueError, match="scaled component"):
        vector_codes(spark.createDataFrame([(1, [1e30, 0.0], "a", "x")], VECTORS))


def test_nearest_vectors(spark):
    # Lengths differ widely, and one vector has more copies than a result has places.
    rows = [(i, (np.array(v) * 3.0 ** (i % 4)).tolist(), *rest) for i, v, *rest in vectors(1500, 12, 4)]
    rows += [(2000 + i, rows[7][1], "copy", "x") for i in range(30)]
    df = spark.createDataFrame(rows + [(905, [0.0] * 12, "a", "x"), (None, [1.0] * 12, "a", "x")] + UNUSABLE, VECTORS)
    got = defaultdict(list)
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10, shard_rows=200).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert set(got) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        scores = (matrix * matrix[list(ids).index(query)]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        score_of = dict(zip(ids.tolist(), scores))
        assert [r for r, *_ in found] == list(range(1, 11))
        assert found == sorted(found, key=lambda x: (-x[2], x[1]))
        assert all(np.isclose(s, score_of[i]) and i != query for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(ids[order].tolist()))
    assert hits >= 0.98 * 10 * len(got)


def test_few_vectors_return_all_others(spark):
    got = nearest_vectors(spark.createDataFrame(vectors(3, 4, 5, copies=0) + UNUSABLE, VECTORS), F.col("vec_id") == 1).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"] in (0, 2)) for r in got) == [(1, 1, True), (1, 2, True)]


def test_groups_end_where_both_end():
    a, b = group_ends(np.array([2, 5, 6, 9, 12]), np.array([3, 5, 7, 8, 11, 12]))
    assert a.tolist() == [1, 1, 5, 5, 5] and b.tolist() == [1, 1, 5, 5, 5, 5]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéß漢字9'-", k=rng.randint(1, 9))) for _ in range(300)] + ["the", "house", "<|endoftext|>", "</s>", "<0x41>"]
    blanks = [" "] * 12 + ["\n", "  ", "\t", " \n  ", " ", "　 "]
    prose = lambda n: "".join(rng.choice(words) + rng.choice(blanks) for _ in range(n))
    found = [prose(rng.randint(1, 80)) for _ in range(60)] + [prose(5000), None, "", " ", "\n", "a▁b stays whole", "x\x00y", "🦆" * 50]
    return [(i, t, "x") for i, t in enumerate(found)] + [(3, found[3], "x"), (None, found[4], "x")]


def test_aligned_tokens(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    bytes_of = Tokenizers("byte_bpe_50k.json", "piece_bpe_32k.model")
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def spans(ids, size):
        end = np.cumsum([size[i] for i in ids]).tolist()
        return list(zip([0, *end], end, ids))

    def aligned(text):
        whole = f" {text}"
        a, b = byte_level.encode(whole, add_special_tokens=False).ids, pieces.encode(text)
        if b"".join(bytes_of.bytes_b[i] for i in b) != whole.encode():
            return [], [], [], ""
        a, b = spans(a, bytes_of.size_a), spans(b, bytes_of.size_b)
        links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e] if len(a) < 2000 else None
        groups, low = [], 0
        for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if low < e <= cut) for side in (a, b)) if links is not None else "")
            low = cut
        return a, b, links, groups

    short = [t for t in texts if len(t[1] or "") < 5000]
    got = aligned_tokens(spark.createDataFrame(short, "doc_id long, text string, block string").repartition(3)).collect()
    want = [(i, aligned(t) if t else ([], [], [], "")) for i, t, _ in short]
    documents = Counter(pair for _, (_, _, links, _) in want for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    expected = Counter(
        (i, len(a), len(b), len(groups), len(links), sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links), ";".join(groups))
        for i, (a, b, links, groups) in want
    )
    assert Counter(tuple(r) for r in got) == expected
    assert sum(r["n_a"] == 0 for r in got) >= 3


def test_long_text_restores_itself(spark, texts):
    long = next(t for t in texts if len(t[1] or "") > 5000)
    row = aligned_tokens(spark.createDataFrame([long], "doc_id long, text string, block string")).first()
    known = Tokenizers("byte_bpe_50k.json", "piece_bpe_32k.model")
    sides = [g.split("|") for g in row["groups"].split(";")]
    for side, vocabulary in ((0, known.bytes_a), (1, known.bytes_b)):
        assert b"".join(vocabulary[int(i)] for s in sides for i in s[side].split(",")) == f" {long[1]}".encode()
    assert len(sides) == row["n_groups"]
