"""Mix sources of a corpus to target weights.

Each source's documents fall into blocks by a hash. How many blocks a source
gives follows from its target; a splitting tree then deals these exact quotas
out to the output shards: at each node, a multivariate hypergeometric draw
says how many of each source's blocks go left, the rest go right. A shard takes
its quota from each source's blocks in a random order, so no two shards draw
the same block, and shuffles what it got by itself.

Only one row per source reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.tables import documents, stored, words

#: Blocks per source at most. A source's share is exact to about one of them.
BLOCKS = 1024
#: No document is taken more often.
MOST_REPEATS = 3


def cycling_weights(sources: Sequence[str | None]) -> list[float]:
    """1, 2, 3, 1, 2, 3, ... for the sources in order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the total size by weight; what exceeds ``most`` times a source's size goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, open_ = np.zeros(len(sizes)), sizes > 0
    left = sizes.sum()
    while open_.any():
        share = left * weights / weights[open_].sum()
        full = open_ & (share > most * sizes)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = most * sizes[full]
        left -= out[full].sum()
        open_ &= ~full
    return out.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: a row per shard; columns sum to the quotas."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    chosen = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(chosen, left, rng), split_quotas(quotas - chosen, shards - left, rng)))


def fitted_times(sizes: np.ndarray, target: float) -> np.ndarray:
    """How often to take each block so that their words come as near to ``target`` as can be found.

    All blocks are taken in whole passes, then in order while they fit. After
    that, blocks are added, dropped or exchanged one at a time, always by the
    change that leaves least.
    """
    total = int(sizes.sum())
    passes = min(MOST_REPEATS, int(target // total)) if total else 0
    times, left = np.full(len(sizes), passes), target - passes * total
    for i, n in enumerate(sizes):
        if passes < MOST_REPEATS and 0 < n <= left:
            times[i] += 1
            left -= n
    order = np.argsort(sizes, kind="stable")
    while len(sizes):
        # A place for no block at all makes additions and removals exchanges too.
        more = np.concatenate((order[(times[order] < MOST_REPEATS) & (sizes[order] > 0)], [-1]))
        less = np.concatenate(([-1], order[(times[order] > 0) & (sizes[order] > 0)]))
        gain, loss = np.where(more < 0, 0, sizes[more]), np.where(less < 0, 0, sizes[less])
        # For each block to add, the block to drop whose size comes next to what would be too much.
        at = np.searchsorted(loss, gain - left)
        near = np.stack((np.maximum(at - 1, 0), np.minimum(at, len(loss) - 1)))
        rest = np.abs(left - gain + loss[near])
        which, best = np.unravel_index(np.argmin(rest), rest.shape)
        if rest[which, best] >= abs(left):
            return times
        add, drop = more[best], less[near[which, best]]
        times[add] += add >= 0
        times[drop] -= drop >= 0
        left += loss[near[which, best]] - gain[best]
    return times


def _draws(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, how often each block is taken."""

    def choose(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["luck", "block"]).reset_index(drop=True)
        times = fitted_times(own["words"].to_numpy(), float(own["target"].iloc[0]))
        return pd.DataFrame({"number": own["number"], "block": own["block"], "luck": own["luck"], "times": times})

    return blocks.join(wanted, "number").groupBy("number").applyInPandas(choose, "number long, block long, luck long, times long")


def mixture(
    docs: DataFrame,
    weigh: Callable[[Sequence[str | None]], Sequence[float]] = cycling_weights,
    shards: int = 8,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """All documents with how often the mix takes each, and into which shards.

    Adds ``mix``: a struct of ``size`` (words), ``source_size``, ``target``
    (its source's words in the mix), ``times`` (0 to 3) and ``shards`` (one per
    time taken). The mix is as large as the corpus. ``weigh`` gets the sources
    by code point, a null source last. Null and empty texts have no words and
    are never taken; repeated rows, and rows of one source without an id, are taken together. A column named ``mix``
    is replaced. Reruns with the same seed agree.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS))
    sized = docs.withColumn("mix", F.struct(F.size(words(F.col(text_col))).cast("long").alias("size"), block.alias("block")))
    blocks = stored(
        docs.select(F.col(source_col).alias("source"), F.size(words(F.col(text_col))).alias("n"), block.alias("block"))
        .groupBy("source", "block")
        .agg(F.sum("n").alias("words"))
    )
    sizes = {r["source"]: r["n"] for r in blocks.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    aims = targets([sizes[s] for s in sources], weigh(sources))
    table = spark.createDataFrame(
        [(i, s, int(sizes[s]), float(t)) for i, (s, t) in enumerate(zip(sources, aims))],
        "number long, source string, source_size long, target double",
    )
    luck = F.xxhash64(F.lit(seed + 1), "number", "block")
    numbered = blocks.join(table, blocks["source"].eqNullSafe(table["source"])).select("number", "block", "words", luck.alias("luck"))
    drawn = stored(_draws(numbered, table.select("number", "target")))

    quotas = np.zeros(len(sources), np.int64)
    for r in drawn.groupBy("number").agg(F.sum("times").alias("n")).collect():
        quotas[r["number"]] = r["n"]
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)) if len(sources) else np.zeros((shards, 0), np.int64)
    ends = np.cumsum(dealt, axis=0)

    def deal(own: pd.DataFrame) -> pd.DataFrame:
        """Give each draw of a source's blocks, in random order, to the next shard with quota left."""
        number = int(own["number"].iloc[0])
        draws = np.random.default_rng([seed, number]).permutation(np.repeat(np.arange(len(own)), own.sort_values("luck")["times"]))
        shard = np.searchsorted(ends[:, number], np.arange(len(draws)), side="right")
        order = np.argsort(draws, kind="stable")
        cuts = np.searchsorted(draws[order], np.arange(len(own) + 1))
        taken = [shard[order[a:b]].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame({"number": number, "block": own.sort_values("luck")["block"].to_numpy(), "shards": taken})

    placed = drawn.groupBy("number").applyInPandas(deal, "number long, block long, shards array<int>")
    plan = placed.join(table, "number").select(
        F.col("source").alias("__source"), F.col("block").alias("__block"), "source_size", "target", "shards"
    )
    joined = sized.alias("d").join(
        plan.select(F.struct("*").alias("__plan")),
        F.col(f"d.{source_col}").eqNullSafe(F.col("__plan.__source")) & (F.col("d.mix.block") == F.col("__plan.__block")),
    )
    own = [F.col(f"d.`{c}`") for c in docs.columns if c != "mix"]
    mix = F.struct(
        F.col("d.mix.size").alias("size"),
        F.col("__plan.source_size").alias("source_size"),
        F.col("__plan.target").alias("target"),
        F.size("__plan.shards").alias("times"),
        F.col("__plan.shards").alias("shards"),
    )
    return joined.select(*own, mix.alias("mix"))


def mixed_documents(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: a row each time a document is taken, shards one after another, each shuffled."""
    columns = docs.columns
    taken = mixture(docs, seed=seed, id_col=id_col, **options).select(*columns, F.posexplode("mix.shards").alias("__time", "__shard"))
    place = F.xxhash64(F.lit(seed + 2), F.col(id_col), "__time")
    return taken.repartitionByRange("__shard", place).sortWithinPartitions("__shard", place).select(*columns)


def weighted_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    return mixture(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.times")).alias("taken"), "mix.shards"
    )
