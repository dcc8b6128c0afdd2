"""Mix the sources of a corpus to target weights, and deal the mix to output shards.

Each source is cut into blocks in a permuted order given by a hash.  A target above
the source's size takes all its blocks once more for each full repeat, and then the
first blocks of the order, the last one cut where the words reach the target.  A
splitting tree hands the blocks to the output shards: at each node the blocks of every
source are divided between both halves of the shards by a draw from the
multivariate hypergeometric distribution, as if all blocks had been shuffled and
cut.  Every shard so gets an exact quota of each source, takes its own run of
the source's permuted blocks, and shuffles its documents locally.

The plan is one short row for each source.  Documents look up their draws where they
lie; nothing is sorted and no text moves until the shards are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.cuts import KEY_BITS, spread, weighted_cuts
from demandlens.llm.text import WORD, read_table, stored

#: Blocks of one source for each output shard.
BLOCKS_PER_SHARD = 16
MOST_REPEATS = 3


def rotating_weights(sources: Sequence[str | None]) -> list[float]:
    """1, 2, 3 and again for the sources in order of their code points, null last."""
    return [1.0 + i % 3 for i in range(len(sources))]


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    total, capped = float(sum(sizes)), set()
    while True:
        rest = total - sum(most * sizes[i] for i in capped)
        shared = sum(w for i, w in enumerate(weights) if i not in capped)
        found = [float(most * s) if i in capped else rest * w / shared for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, (s, t) in enumerate(zip(sizes, found)) if i not in capped and t > most * s}
        if not over:
            return found
        capped |= over


def split_quotas(rng: np.random.Generator, quotas: np.ndarray, shards: int) -> np.ndarray:
    """Quotas of blocks for each shard and source, by recursive draws that keep every source's sum exact."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(rng, half, left), split_quotas(rng, quotas - half, shards - left)])


def mix(documents: DataFrame, shards: int = 8, weigh: Callable[[Sequence[str | None]], list[float]] = rotating_weights, seed: int = 0) -> DataFrame:
    """(document, size, source_size, target, draws) for every row: its columns, words, and its places in the mix.

    ``draws`` holds (shard, place) for each time that the mix takes the document; it may be
    empty.  Places order a shard's documents at random.  A null text has no words.  Rows
    that are equal in id and text are taken alike.  Reruns over the same rows agree.
    """
    spark = documents.sparkSession
    own = documents.select(
        F.struct("*").alias("document"), F.col("source").cast("string").alias("source"), spread("doc_id", "text").alias("key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    sizes = stored(own.select("source", "key", "size"), "mixing")
    found = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    names, words = [r.source for r in found], [r.size for r in found]
    wanted = targets(words, weigh(names)) if sum(words) else [0.0] * len(words)
    whole = [int(t // s) if s else 0 for t, s in zip(wanted, words)]
    rest = {i: t - n * s for i, (t, n, s) in enumerate(zip(wanted, whole, words))}
    order = spark.createDataFrame(list(zip(names, range(len(names)))), "name string, number long")
    numbered = sizes.join(F.broadcast(order), F.col("source").eqNullSafe(F.col("name")))
    cuts = weighted_cuts(numbered, "number", "key", "size", {i: (r, 0.0) for i, r in rest.items() if r > 0})
    blocks = shards * BLOCKS_PER_SHARD
    width = -(-(1 << KEY_BITS) // blocks)
    quotas = np.array([n * blocks + -(-cuts.get(i, 0) // width) for i, n in enumerate(whole)], dtype=np.int64)
    dealt = split_quotas(np.random.default_rng(seed), quotas, shards) if len(quotas) else np.zeros((shards, 0), np.int64)
    ends = np.cumsum(dealt, axis=0)
    plan = spark.createDataFrame(
        [(names[i], words[i], wanted[i], whole[i], cuts.get(i, 0), ends[:, i].tolist()) for i in range(len(names))],
        "name string, source_size long, target double, whole int, cut long, ends array<long>")
    # repeat r takes block b of a source as number r * blocks + b; the shard is the first whose quota reaches beyond it
    draws = F.expr(f"""transform(sequence(1, whole + IF(key < cut, 1, 0)), r -> struct(
        size(filter(ends, e -> e <= (r - 1) * {blocks}L + key div {width}L)) AS shard, xxhash64(key, r, {seed}) AS place))""")
    none = F.expr("CAST(array() AS array<struct<shard: int, place: bigint>>)")
    return own.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).select(
        "document", "size", "source_size", "target", F.when(F.expr("whole + IF(key < cut, 1, 0) > 0"), draws).otherwise(none).alias("draws"))


def mixed_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """The mix itself: documents as often as drawn, each shard in one partition's own random order, with their own columns."""
    drawn = mix(documents, shards).select("document", F.explode("draws").alias("draw"))
    tasks = max(shards, drawn.sparkSession.sparkContext.defaultParallelism)
    # a shard's documents may fill several tasks; the leading bits of their random places tell them apart
    piece = F.pmod(F.shiftright("draw.place", 40), F.lit(-(-tasks // shards)))
    return drawn.repartition(tasks, "draw.shard", piece).sortWithinPartitions("draw.shard", "draw.place").select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target, and where: a shard and a place in it for each draw."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")
