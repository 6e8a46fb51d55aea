"""Group documents that share most of their word shingles.

Chosen-path set similarity join: every document gets a signature of minwise
tokens. A tree starts with all documents; at each node one or two signature
places are chosen at random, and documents branch by the tokens they have
there, so similar documents tend to stay together. Nodes that have become
small are compared exhaustively, large ones branch again. Independent trees
are repeated until a pair at the threshold is missed with negligible chance.
A node that is still large holds a large group of similar documents and chooses
one place only, so the number of branches stays bounded however large the group
is. Its most central documents are first compared with all others there: copies
of one text that were each changed elsewhere resemble that text, not each other,
and would lose sight of it in the branches. In the first look, each document is
confirmed with the one it resembles most; after that, only pairs between
different groups matter, in that look and in later ones.
Pairs that look similar are then confirmed on their full shingle sets.

Documents with equal sets enter the trees once. In a node, each document is
first paired with its most similar ones; pairs whose documents are already
linked through others need no confirmation, so a large group of near copies
costs no more than a few pairs per member. Then all other pairs that look similar
are confirmed where their documents are still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.llm.exchange import NO_ID, part_count, texts
from zonescore.llm.hashing import Block, blocks, mixed, planes, rolling, spread, unplaned, word_spans
from zonescore.llm.tables import documents, stored
from zonescore.operators.components import components

#: Places of a signature. The share of equal ones estimates similarity to about 0.04.
PLACES = 128
TREES = 10
#: Branchings before nodes are first looked at, and most documents of a node that is compared exhaustively.
FIRST_DEPTH, SMALL_NODE = 2, 96
#: After so many looks, documents of a large node have nearly equal signatures.
LOOKS = 10
#: Estimates are trusted to this margin below the threshold.
MARGIN = 0.16
#: A document's partners in one node that are looked at first; the others follow where groups are still apart.
PARTNERS = 8
#: Central documents of a large node, compared with all others in it.
HUBS = 8

#: The last bit of each place's token, 64 to a number.
BITS = ("bits0", "bits1")

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, joined, and where each text's begin."""
    _, _, text, codes = word_spans(block, lower=True)
    first = np.searchsorted(text, np.arange(len(block.ids) + 1))
    hashes = mixed(rolling(codes, size))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(hashes[a : b - size + 1]))
        else:
            # Fewer words than a shingle: the whole sequence is the only one.
            sets.append(mixed(rolling(codes[a:b], b - a) + np.uint64(b - a)) if b > a else codes[:0])
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int64)
    return np.concatenate(sets) if sets else codes[:0], bounds


def _signatures(block: Block, size: int) -> pa.RecordBatch:
    hashes, bounds = shingle_sets(block, size)
    full = np.flatnonzero(np.diff(bounds))
    tokens = np.zeros((len(block.ids), PLACES), np.uint16)
    sums = np.zeros((2, len(block.ids)), np.uint64)
    if len(full):
        for place, factor in enumerate(_FACTORS):
            tokens[full, place] = np.minimum.reduceat(hashes * factor, bounds[full]) >> np.uint64(16) & np.uint64(0xFFFF)
        sums[0, full] = np.add.reduceat(hashes, bounds[full])
        sums[1, full] = np.add.reduceat(mixed(hashes), bounds[full])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(block.ids),
            pa.array(np.diff(bounds)),
            pa.array(sums[0].view(np.int64)),
            pa.array(sums[1].view(np.int64)),
            pa.array([x.tobytes() for x in tokens], pa.binary()),
            *map(pa.array, np.packbits((tokens & 1).astype(np.uint8), axis=1).view(np.int64).T.copy()),
        ],
        names=["id", "n_shingles", "sum1", "sum2", "signature", *BITS],
    )


def _branch(node: np.ndarray, row: np.ndarray, tokens: np.ndarray, fork: bool) -> tuple[np.ndarray, np.ndarray]:
    """One more branching: the children's names and the documents that go there.

    A node that may fork chooses one place, or with a chance of a third two, so
    that a pair at similarity 0.75 stays together in one child on average.
    """
    draw = mixed(node ^ np.uint64(0x5851F42D4C957F2D))
    first = (draw % np.uint64(PLACES)).astype(np.int64)
    second = (first + 1 + ((draw >> np.uint64(16)) % np.uint64(PLACES - 1)).astype(np.int64)) % PLACES
    two = ((draw >> np.uint64(40)) % np.uint64(3) == 0) & fork
    place, row, node = np.concatenate((first, second[two])), np.concatenate((row, row[two])), np.concatenate((node, node[two]))
    child = mixed(node + mixed(tokens[row, place].astype(np.uint64) * np.uint64(PLACES) + place.astype(np.uint64)))
    return child, row


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, PLACES)


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, tokens = batch.column("id").to_numpy(), _tokens(batch.column("signature"))
        row = np.tile(np.arange(len(ids)), TREES)
        node = mixed(np.repeat(np.arange(1, TREES + 1, dtype=np.uint64), len(ids)))
        for _ in range(FIRST_DEPTH):
            node, row = _branch(node, row, tokens, True)
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(ids[row])], names=["node", "id"])


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Branch large nodes again, the more often the larger they are."""
    for batch in batches:
        ids, tokens = batch.column("id").to_numpy(), _tokens(batch.column("signature"))
        times = np.ceil(np.log2(batch.column("size").to_numpy() / SMALL_NODE)).astype(np.int64)
        for n in np.unique(times):
            row = np.flatnonzero(times == n)
            node = batch.column("node").to_numpy()[row].view(np.uint64)
            for _ in range(n):
                node, row = _branch(node, row, tokens, False)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(ids[row])], names=["node", "id"])


def _compare(least: float, band: int):
    """Within each node (or band of a node), pair every document with its most similar ones."""

    def compare(rows: pa.Table) -> pa.Table:
        node, ids = rows.column("node").to_numpy(), rows.column("id").to_numpy()
        order = np.lexsort((ids, node))
        node, ids = node[order], ids[order]
        tokens = _tokens(rows.column("signature")).astype(np.uint8)[order]
        start = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        end = np.repeat(np.append(start[1:], len(node)), np.diff(np.append(start, len(node))))
        at = np.arange(len(node))
        after = np.minimum(end - at - 1, band)
        found = []
        for low in range(0, len(node), 4096):
            part = slice(low, low + 4096)
            one, other = np.repeat(at[part], after[part]), spread(at[part] + 1, after[part])
            for cut in range(0, len(one), 1 << 17):
                a, b = one[cut : cut + (1 << 17)], other[cut : cut + (1 << 17)]
                alike = np.count_nonzero(tokens[a] == tokens[b], axis=1)
                keep = alike >= least * PLACES
                found.append(np.stack((a[keep], b[keep], alike[keep])))
        a, b, alike = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        # Rank each document's partners, and keep a pair that ranks high for either side.
        one, other, both = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((alike, alike))
        order = np.lexsort((other, -both, one))
        first = np.searchsorted(one[order], one[order], "left")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - first
        rank = np.minimum(rank[: len(a)], rank[len(a) :])
        keep = rank < PARTNERS
        low, high = np.minimum(ids[a], ids[b])[keep], np.maximum(ids[a], ids[b])[keep]
        return pa.table({"a": low, "b": high, "rank": rank[keep]})

    return compare


def _compare_groups(least: float, band: int):
    """Within each node (or band of a node), all similar pairs of documents from different groups."""

    def compare(rows: pa.Table) -> pa.Table:
        node, ids, group = (rows.column(name).to_numpy() for name in ("node", "id", "group"))
        order = np.lexsort((ids, node))
        node, ids, group = node[order], ids[order], group[order]
        tokens = _tokens(rows.column("signature")).astype(np.uint8)[order]
        at = np.arange(len(node))
        after = np.minimum(np.searchsorted(node, node, "right") - at - 1, band)
        found = [np.zeros((2, 0), np.int64)]
        for low in range(0, len(node), 1024):
            part = slice(low, low + 1024)
            a, b = np.repeat(at[part], after[part]), spread(at[part] + 1, after[part])
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            keep = np.count_nonzero(tokens[a] == tokens[b], axis=1) >= least * PLACES
            found.append(np.stack((ids[a[keep]], ids[b[keep]])))
        # The same pair may come from several nodes.
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return compare


def _hubs(large: DataFrame, signatures: DataFrame) -> DataFrame:
    """The ``HUBS`` documents of each node whose bits differ least from those that most of the node has."""
    most = [f"sum(CASE WHEN ({name} >> {i}) & 1 = 1 THEN 1 ELSE -1 END) AS {name}_{i}" for name in BITS for i in range(64)]
    usual = [" | ".join(f"shiftleft(CAST({name}_{i} > 0 AS BIGINT), {i})" for i in range(64)) + f" AS usual_{name}" for name in BITS]
    # Stored, so that Spark can split the join below where one node has many documents.
    centre = stored(large.groupBy("node").agg(*map(F.expr, most)).selectExpr("node", *usual))
    distance = F.expr(" + ".join(f"bit_count({name} ^ usual_{name})" for name in BITS))
    nearest = Window.partitionBy("node").orderBy("distance", "id")
    # Stored, so that the window keeps the nearest of each part before a node's documents meet.
    scored = stored(large.join(centre, "node").select("node", "id", distance.alias("distance")))
    hubs = scored.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= HUBS).join(signatures.select("id", "signature"), "id")
    hubs = hubs.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "id", "signature"))).alias("hubs"))
    return hubs.select("node", F.col("hubs.id").alias("hub_ids"), F.col("hubs.signature").alias("hub_signatures"))


def _compare_hubs(similarity: float, nearest: bool):
    """Pair every document with the similar ones among its node's hubs that are in other groups, or the nearest of these."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, group = batch.column("id").to_numpy(), batch.column("group").to_numpy()
            hubs, groups = (batch.column(c).flatten().to_numpy().reshape(-1, HUBS) for c in ("hub_ids", "hub_groups"))
            theirs = _tokens(batch.column("hub_signatures").flatten()).reshape(-1, HUBS, PLACES)
            alike = np.count_nonzero(_tokens(batch.column("signature"))[:, None] == theirs, axis=2)
            alike[groups == group[:, None]] = -1
            keep = alike >= (similarity - MARGIN) * PLACES
            if nearest:
                keep &= np.arange(HUBS) == np.argmax(alike, axis=1)[:, None]
            row, hub = np.nonzero(keep)
            one, other = ids[row], hubs[row, hub]
            columns = [pa.array(c) for c in (np.minimum(one, other), np.maximum(one, other))]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return compare


class _Groups:
    """Groups of documents in large nodes, as far as links were confirmed in the first look."""

    def __init__(self, reps: DataFrame, read: DataFrame, shingle: int, similarity: float):
        self.read, self.shingle, self.similarity = read, shingle, similarity
        self.signatures = reps.select("id", "signature")
        self.names: DataFrame | None = None

    def pairs_with_hubs(self, large: DataFrame) -> DataFrame:
        """Pairs of documents and central ones of their nodes that are similar but in different groups."""
        hubs = stored(_hubs(large, self.signatures))
        large = large.select("node", "id", "signature")
        if self.names is not None:
            return self._compared(large, hubs, False)
        # At first every document is a group of its own.
        self.names = self.signatures.limit(0).select("id", F.col("id").alias("group"))
        first = stored(self._compared(large, hubs, True).drop("rank").distinct())
        links = stored(_confirmed(first, _sets_of(first, self.read, self.shingle), self.similarity))
        self.names = components(links, stored).select(F.col("node").alias("id"), F.col("component").alias("group"))
        return first.withColumn("rank", F.lit(0).cast("long")).union(self._compared(large, hubs, False))

    def _compared(self, large: DataFrame, hubs: DataFrame, nearest: bool) -> DataFrame:
        group = F.coalesce("group", "id").alias("group")
        own = hubs.select("node", F.posexplode("hub_ids").alias("place", "id")).join(self.names, "id", "left")
        own = own.select("node", F.struct("place", group).alias("of")).groupBy("node").agg(F.sort_array(F.collect_list("of"))["group"].alias("hub_groups"))
        central = large.join(self.names, "id", "left").select("node", "id", "signature", group).join(stored(hubs.join(own, "node")), "node")
        found = central.mapInArrow(_compare_hubs(self.similarity, nearest), "a long, b long")
        return found.withColumn("rank", F.lit(1).cast("long"))


def _candidates(reps: DataFrame, similarity: float, groups: _Groups) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that share a node and look similar, with their best rank; and the nodes that have more pairs."""
    parts = part_count(reps)
    signatures = reps.select("id", "signature", *BITS)
    members = signatures.mapInArrow(_roots, "node long, id long")
    pairs = crowded = None
    for look in range(LOOKS):
        members = stored(members)
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        members = stored(members.join(sizes, "node").join(signatures, "id"))
        large = members.filter(F.col("size") > SMALL_NODE)
        done = large.isEmpty()
        last = look == LOOKS - 1 or done
        # Nodes still large at the last look hold nearly equal documents: there, neighbours are compared.
        small = members if last else members.filter(F.col("size") <= SMALL_NODE)
        more = small.filter(F.col("size") > PARTNERS + 1).select("node", "id", "signature")
        crowded = more if crowded is None else crowded.union(more)
        near = (
            small.withColumn("part", F.pmod("node", F.lit(parts)))
            .groupBy("part")
            .applyInArrow(_compare(similarity - MARGIN, SMALL_NODE), "a long, b long, rank long")
        )
        if not done:
            near = near.union(groups.pairs_with_hubs(large.select("node", "id", "signature", *BITS)))
        # Stored look by look, so that no plan grows with the number of looks.
        near = stored(near)
        pairs = near if pairs is None else pairs.union(near)
        if last:
            break
        members = large.select("node", "id", "size", "signature").mapInArrow(_children, "node long, id long")
    return stored(pairs.groupBy("a", "b").agg(F.min("rank").alias("rank"))), crowded


def _between_groups(crowded: DataFrame, names: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) that share a node and look similar, but aren't in one group."""
    parts = part_count(crowded)
    group = F.coalesce("component", F.col("id")).alias("group")
    grouped = crowded.join(names.select(F.col("node").alias("id"), "component"), "id", "left").select("node", "id", "signature", group)
    pairs = (
        grouped.withColumn("part", F.pmod("node", F.lit(parts)))
        .groupBy("part")
        .applyInArrow(_compare_groups(similarity - MARGIN, SMALL_NODE), "a long, b long")
    )
    return pairs.distinct()


def _sets_of(pairs: DataFrame, read: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents in ``pairs``, as packed sorted hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                hashes, bounds = shingle_sets(block, size)
                own = [planes(hashes[a:b] >> np.uint64(24), 5) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(own, pa.binary())], names=["id", "shingles"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # The ids grow with the corpus, so they are merged with it, never broadcast.
    own = read.join(needed.hint("merge"), "id", "left_semi").select("id", "text")
    return stored(own.mapInArrow(sets, "id long, shingles binary").dropDuplicates(["id"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = unplaned(one.as_py(), np.uint64, 5), unplaned(other.as_py(), np.uint64, 5)
                joined = np.concatenate((one, other))
                joined.sort(kind="stable")
                common = int(np.count_nonzero(joined[1:] == joined[:-1]))
                keep.append(100 * common >= round(100 * similarity) * (len(joined) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.select("a", "b").join(one, "a").join(other, "b").mapInArrow(confirm, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    similarity: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's group of near duplicates, linked directly or through others.

    Two documents are linked if their sets of distinct ``shingle``-word
    sequences (A-Z in lower case) have at least ``similarity`` in common.
    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (true for that document). Fewer words than a
    shingle count as one sequence. A null or empty text has no shingles and is
    linked with nothing. A null id is compared like any other and gets a null
    component if it is the smallest. Repeated rows are linked and get equal
    results. Other columns aren't read.
    """
    read = texts(docs, id_col, text_col)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                yield _signatures(block, shingle)

    sets = ["n_shingles", "sum1", "sum2"]
    signed = stored(
        read.mapInArrow(signatures, "id long, n_shingles long, sum1 long, sum2 long, signature binary, bits0 long, bits1 long")
    )
    same = [F.first(c).alias(c) for c in ("signature", *BITS)]
    reps = stored(signed.filter("n_shingles > 0").groupBy(*sets).agg(F.min("id").alias("id"), *same))
    candidates, crowded = _candidates(reps, similarity, _Groups(reps, read, shingle, similarity))
    full = _sets_of(candidates, read, shingle)
    # The most similar partners link most of a group; then only pairs between groups are open.
    links = stored(_confirmed(candidates.filter("rank < 2"), full, similarity))
    names = components(links, stored)
    one = names.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    other = names.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    between = (
        candidates.filter("rank >= 2")
        .join(one, "a", "left")
        .join(other, "b", "left")
        .filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    )
    more = stored(_confirmed(between, full, similarity))
    links = links.union(more)
    names = components(links, stored)
    # Members of two tight groups rank each other low, however many links there are between the groups.
    untried = _between_groups(crowded, names, similarity).join(candidates, ["a", "b"], "left_anti")
    last = stored(_confirmed(untried, full, similarity))
    if not last.isEmpty():
        names = components(links.union(last), stored)
    named = reps.select(*sets, F.col("id").alias("node")).join(names, "node", "left")
    named = named.select(*sets, F.coalesce("component", "node").alias("component"))
    result = signed.select("id", *sets).join(named, sets, "left")
    component = F.coalesce("component", "id")
    public = [F.when(c != int(NO_ID), c) for c in (F.col("id"), component)]
    return result.select(public[0].alias(id_col), "n_shingles", public[1].alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(documents(spark, tables_dir))
