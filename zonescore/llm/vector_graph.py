"""Find the nearest vectors by walking graphs.

Vectors are dealt out to shards of bounded size. Each shard links its vectors
in a directed graph: a vector is searched for among those already linked, the
vectors met on the way are its possible neighbours, and pruning keeps only
those that no kept neighbour is clearly closer to. What is left points in
different directions, so a walk gets anywhere in a few steps. A query walks
every shard's graph, keeping a beam of the best vectors seen, and the best of
all shards are its result.

Nearness is the largest inner product. Within a shard vectors get one more
component that makes them equally long; then those with the largest inner
product are also the closest, and pruning can rely on distances. Shards hold
vectors of similar length, so that this component stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.llm.hashing import spread
from zonescore.llm.tables import stored
from zonescore.llm.vector_codes import finite

#: Vectors of a shard, and queries that walk a graph together.
SHARD_ROWS, QUERY_ROWS = 8192, 512
#: Links of a vector after pruning, and how many it may have before it is pruned again.
LINKS, MOST_LINKS = 32, 48
#: Vectors kept while building, and how much closer a kept neighbour must be to displace another.
BUILD_BEAM, RELAXED = 64, 1.2
#: Vectors of the beam whose links are followed at a time.
STEPS = 4


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Half the squared distances between equally long rows, less their common length."""
    return -np.matmul(x, y.swapaxes(-1, -2))


def walk(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` points nearest to each query that a greedy search meets, nearest first, and their distances.

    ``links`` has the neighbours of each point, -1 for none. Places of the
    result that stay empty hold -1.
    """
    n = len(queries)
    ids, seen = np.full((n, beam), -1), np.zeros((n, len(points) + 1), bool)
    near, open_ = np.full((n, beam), np.inf, np.float32), np.zeros((n, beam), bool)
    ids[:, 0], near[:, 0], open_[:, 0], seen[:, start], seen[:, -1] = start, _apart(queries, points[start][None])[:, 0], True, True, True
    going = np.arange(n)
    while len(going):
        # The best places whose links weren't followed yet.
        mine = open_[going]
        place = np.argsort(~mine, axis=1, kind="stable")[:, :STEPS]
        chosen = np.take_along_axis(mine, place, 1)
        mine[np.arange(len(going))[:, None], place] = False
        at = np.where(chosen, ids[going[:, None], place], -1)
        new = np.where(at[:, :, None] >= 0, links[at], -1).reshape(len(going), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[going[:, None], new]] = -1
        row, col = np.nonzero(new >= 0)
        seen[going[row], new[row, col]] = True
        found = np.full(new.shape, np.inf, np.float32)
        found[row, col] = -np.einsum("ij,ij->i", queries[going[row]], points[new[row, col]])
        all_near, all_ids = np.concatenate((near[going], found), 1), np.concatenate((ids[going], new), 1)
        all_open = np.concatenate((mine, new >= 0), 1)
        best = np.argpartition(all_near, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_near, best, 1), axis=1, kind="stable"), 1)
        near[going], ids[going], open_[going] = (np.take_along_axis(x, best, 1) for x in (all_near, all_ids, all_open))
        going = going[open_[going].any(axis=1)]
    return ids, near


def prune(points: np.ndarray, at: np.ndarray, options: np.ndarray, length: float) -> np.ndarray:
    """Up to ``LINKS`` different neighbours for each point of ``at`` out of its row of ``options`` (-1: none).

    Options are taken from the nearest on; each one taken rules out those that
    are clearly nearer to it than to the point. ``length`` is the points' squared length.
    """
    options = np.where(options == at[:, None], -1, options)
    options = np.sort(options, axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    near = length + _apart(points[at][:, None], points[options])[:, 0]
    near[options < 0] = np.inf
    order = np.argsort(near, axis=1, kind="stable")
    options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
    between = RELAXED * (length + _apart(points[options], points[options]))
    left, taken = options >= 0, np.zeros(options.shape, bool)
    count = np.zeros(len(at), np.int64)
    for i in range(options.shape[1]):
        take = left[:, i] & (count < LINKS)
        taken[:, i] = take
        count += take
        left &= ~(take[:, None] & (between[:, i] <= near))
    order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
    out = np.full((len(at), MOST_LINKS), -1)
    out[:, : order.shape[1]] = np.take_along_axis(np.where(taken, options, -1), order, 1)
    return out


def _with_reverse(points: np.ndarray, links: np.ndarray, new: np.ndarray, length: float) -> None:
    """Link the neighbours of the ``new`` points back to them."""
    source, place = np.nonzero(links[new] >= 0)
    target, source = links[new][source, place], new[source]
    order = np.lexsort((source, target))
    target, source = target[order], source[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))
    size = np.diff(np.append(first, len(target)))
    for low in range(0, len(first), 256):
        part = slice(low, low + 256)
        at, most = target[first[part]], int(size[part].max())
        back = np.full((len(at), most), -1)
        row = np.repeat(np.arange(len(at)), size[part])
        back[row, spread(np.zeros(len(at), np.int64), size[part])] = source[spread(first[part], size[part])]
        options = np.concatenate((links[at], back), 1)
        full = np.count_nonzero(options >= 0, axis=1) > MOST_LINKS
        roomy = np.sort(options[~full], axis=1)[:, ::-1][:, :MOST_LINKS]
        links[at[~full], : roomy.shape[1]] = roomy
        if full.any():
            links[at[full]] = prune(points, at[full], options[full], length)


def linked(points: np.ndarray) -> tuple[np.ndarray, int]:
    """The graph over equally long, distinct points: each one's neighbours, and the point where walks start."""
    n = len(points)
    length = float(np.square(points[0]).sum())
    links = np.full((n + 1, MOST_LINKS), -1)
    start = int(np.argmax(points @ points.mean(axis=0)))
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate(([start], order[order != start]))
    done = 1
    while done < n:
        # Points of one batch don't see each other, so batches are small beside what is linked.
        new = order[done : done + min(256, max(1, done // 8))]
        met, _ = walk(points, links, start, points[new], BUILD_BEAM)
        links[new] = prune(points, new, met, length)
        _with_reverse(points, links, new, length)
        done += len(new)
    return links, start


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors with the component that makes them equally long."""
    vectors = vectors / max(float(np.sqrt(np.square(vectors).sum(axis=1)).max()), np.finfo(float).tiny)
    more = np.sqrt(np.maximum(0, 1 - np.square(vectors).sum(axis=1)))
    return np.concatenate((vectors, more[:, None]), 1).astype(np.float32)


def _doubles(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _index(rows: pa.Table) -> pa.Table:
    """A shard's vectors and graph as one row. Equal vectors are one point of the graph."""
    ids, vectors = rows.column("id").to_numpy(), _doubles(rows.column("vector"))
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(axis=1))))
    links, start = linked(_lengthened(vectors[first]))
    packed = [ids, np.append(first, len(ids)), vectors[first], links.astype(np.int32)]
    columns = {"shard": rows.column("shard")[:1], "start": pa.array([start], pa.int32())}
    return pa.table(columns | {k: pa.array([x.tobytes()], pa.binary()) for k, x in zip(("ids", "firsts", "vectors", "links"), packed)})


def _nearest(k: int, beam: int):
    """Let blocks of queries walk the graphs beside them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                read = lambda name, dtype=np.float64: np.frombuffer(one[name].as_buffer(), dtype)
                asked, ids, firsts = read("query_ids", np.int64), read("ids", np.int64), read("firsts", np.int64)
                vectors, queries = read("vectors").reshape(len(firsts) - 1, -1), read("queries").reshape(len(asked), -1)
                links = read("links", np.int32).reshape(-1, MOST_LINKS)
                # The added component says nothing about queries.
                norm = np.sqrt(np.square(queries).sum(axis=1))[:, None]
                aim = np.pad((queries / norm).astype(np.float32), ((0, 0), (0, 1)))
                met, _ = walk(_lengthened(vectors), links, one["start"].as_py(), aim, beam)
                query, place = np.nonzero(met >= 0)
                point = met[query, place]
                # Summed in one order for all, so that equal vectors get equal scores.
                score = (queries[query] * vectors[point]).sum(axis=1)
                size = np.diff(firsts)[point]
                query, score, other = np.repeat(query, size), np.repeat(score, size), ids[spread(firsts[point], size)]
                query, score, other = _best(query, score, other, asked[query] != other, k)
                columns = [pa.array([x.tobytes()], pa.binary()) for x in (query, score, other)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["block"].as_py()], pa.int32()), pa.array([one["query_ids"].as_py()], pa.binary()), *columns],
                    names=["block", "query_ids", "query", "score", "other"],
                )

    return search


def _best(query: np.ndarray, score: np.ndarray, other: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, equal ones by id."""
    query, score, other = query[allowed], score[allowed], other[allowed]
    order = np.lexsort((other, -score, query))
    query, score, other = query[order], score[order], other[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query, "left") < k
    return query[keep], score[keep], other[keep]


def _merged(k: int):
    """The best of all shards for each query of a block, shard by shard."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, asked = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)), None
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, dtype: np.frombuffer(batch.column(name)[row].as_buffer(), dtype)
                asked = read("query_ids", np.int64).copy()
                more = read("query", np.int64), read("score", np.float64), read("other", np.int64)
                joined = [np.concatenate(x) for x in zip(best, more)]
                best = _best(*joined, np.ones(len(joined[0]), bool), k)
        query, score, other = best
        rank = np.arange(len(query)) - np.searchsorted(query, query, "left") + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked[query]), pa.array(rank.astype(np.int32)), pa.array(other), pa.array(score)], names=["query_id", "rank", "id", "score"]
        )

    return merge


def _packed(rows: pa.Table) -> pa.Table:
    """A block of queries as one row."""
    packed = {"query_ids": rows.column("id").to_numpy(), "queries": _doubles(rows.column("vector"))}
    return pa.table({"block": rows.column("block")[:1]} | {k: pa.array([x.tobytes()], pa.binary()) for k, x in packed.items()})


def _readable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors as doubles, without those that can't be compared."""
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    usable = finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    return vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def _dealt(vectors: DataFrame, copies: int, shard_rows: int) -> tuple[DataFrame, list[int]]:
    """Vectors with the shard that each belongs to, and all shards."""
    # Of equal vectors, those with the smallest ids fill a result; Spark drops the others before they meet.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = vectors.withColumn("copy", copy).filter(F.col("copy") <= copies).drop("copy")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    # A power of two close to the vector's length.
    level = F.coalesce(F.round(F.log2(square) / 2), F.lit(-1100)).cast("int")
    rows = stored(rows.withColumn("level", level).withColumn("hash", F.xxhash64("vector")))
    # Doubles have about two thousand levels.
    shards = {r["level"]: -(-r["count"] // shard_rows) for r in rows.groupBy("level").count().collect()}
    if not shards:
        return rows.select("id", "vector", F.lit(0).alias("shard")), []
    levels = sorted(shards)
    first = np.concatenate(([0], np.cumsum([shards[x] for x in levels]))).tolist()
    own = F.create_map(*[F.lit(x) for level, at in zip(levels, first) for x in (level, at)])
    many = F.create_map(*[F.lit(x) for level in levels for x in (level, shards[level])])
    shard = own[F.col("level")] + F.pmod("hash", many[F.col("level")]).cast("int")
    return rows.select("id", "vector", shard.alias("shard")), list(range(first[-1]))


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    beam: int = 160,
    shard_rows: int = SHARD_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For every row that meets ``queries``, the ``k`` other rows with the largest inner products found.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the inner
    product in double precision; ties go to the smaller id. With fewer than
    ``k`` other rows, all that were found are returned. ``beam`` trades time
    for completeness, as tests measure against a full comparison.

    Rows take no part if their id is null, or their vector is null, empty, all
    zeros or holds null or non-finite components. All vectors have the same
    number of components, otherwise an error is raised. Equal vectors are found
    together. Rows that share an id are not found by each other, and their
    results are separate rows. An empty table gives no rows. Other columns
    aren't read.
    """
    read = _readable(vectors, id_col, vector_col)
    widths = read.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if widths[0] != widths[1]:
        raise ValueError(f"vectors have between {widths[0]} and {widths[1]} components")
    rows, shards = _dealt(read, k + 1, shard_rows)
    binaries = ", ".join(f"{c} binary" for c in ("ids", "firsts", "vectors", "links"))
    indexes = stored(rows.groupBy("shard").applyInArrow(_index, f"shard int, start int, {binaries}"))
    asked = _readable(vectors.filter(queries), id_col, vector_col)
    blocks = -(-asked.count() // QUERY_ROWS) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    asked = stored(asked.select("id", "vector", block).groupBy("block").applyInArrow(_packed, "block int, query_ids binary, queries binary"))
    every = F.array(*map(F.lit, shards)) if shards else F.array().cast("array<int>")
    met = asked.withColumn("shard", F.explode(every)).join(indexes, "shard")
    met = met.mapInArrow(_nearest(k, beam), "block int, query_ids binary, query binary, score binary, other binary")
    found = met.groupBy("block").applyInArrow(_merged(k), "query_id long, rank int, id long, score double")
    return found.withColumnRenamed("id", id_col)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
