"""Cut a table into shards of equal bytes with a k-d tree over its metadata.

Every node splits along the dimension in which its rows are spread widest, at the
median weighted by bytes, until each leaf holds the target number of bytes.  All
nodes of a level are split together: the medians come from sums over buckets of
the rows, so no rows are sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from demandlens.llm.cuts import spread, weighted_cuts
from demandlens.llm.text import read_table, stored

#: A coordinate, a text and a row within it each take this many bits of a split key.
FIELD_BITS = 20
#: Share of a leaf by which a cut may miss its median, so that equal texts need not part.
SLACK = 0.002


def kd_shards(rows: DataFrame, dimensions: list[str], weight: str, same: str, target_weight: float | None = None, leaves: int = 1) -> DataFrame:
    """``rows`` with their ``shard``, from 0 on: as many as ``leaves`` says, or as leaves of ``target_weight`` need.

    ``dimensions`` are numeric columns (null: the smallest value) and ``weight`` is a
    positive one.  Rows of equal coordinates and equal ``same`` stay together unless they
    alone outweigh the slack of a cut; then the cut runs through them by a hash
    of the row.  An empty table has no shards.  A column ``shard`` of the rows is replaced; no other name clashes.
    """
    total = rows.agg(F.sum(weight).alias("total"), *(f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max))).first()
    if not total["total"]:
        return rows.withColumn("shard", F.lit(0))
    if target_weight is not None:
        leaves = max(1, -(-total["total"] // target_weight))
    top = (1 << FIELD_BITS) - 1

    def key(d: str) -> Column:
        low, high = total[f"min_{d}"] or 0, total[f"max_{d}"] or 0
        place = F.coalesce((F.col(d) - low) / ((high - low) or 1), F.lit(0.0)) * top
        tie = F.shiftright(spread(same), 60 - FIELD_BITS) * (1 << FIELD_BITS) + F.shiftright(spread(*rows.columns), 60 - FIELD_BITS)
        return place.cast("long") * (1 << 2 * FIELD_BITS) + tie

    keys = [f"_key_{i}" for i in range(len(dimensions))]
    placed = rows.select(F.struct("*").alias("row"), F.col(weight).alias("weight"), *(key(d).alias(k) for k, d in zip(keys, dimensions)), F.lit(0).alias("shard"))
    parts = {0: int(leaves)}
    while max(parts.values()) > 1:
        split = {n: p for n, p in parts.items() if p > 1}
        boxes = placed.groupBy("shard").agg(F.sum("weight").alias("weight"), F.array(
            *(F.shiftright(F.max(k), 2 * FIELD_BITS) - F.shiftright(F.min(k), 2 * FIELD_BITS) for k in keys)).alias("widths")).collect()
        widest = {b.shard: b.widths.index(max(b.widths)) for b in boxes if b.shard in split}
        wanted = {b.shard: (b.weight * (split[b.shard] // 2) / split[b.shard], SLACK * b.weight / split[b.shard]) for b in boxes if b.shard in split}
        axes = rows.sparkSession.createDataFrame(list(widest.items()), "node int, axis int")
        along = placed.join(F.broadcast(axes), F.col("shard") == F.col("node")).select(
            "node", F.expr(f"array({', '.join(keys)})[axis]").alias("key"), "weight")
        cuts = weighted_cuts(along, "node", "key", "weight", wanted)
        steps = rows.sparkSession.createDataFrame([(n, widest[n], cut, split[n] // 2) for n, cut in cuts.items()], "node int, axis int, cut long, step int")
        placed = placed.join(F.broadcast(steps), F.col("shard") == F.col("node"), "left").withColumn("shard", F.expr(
            f"shard + IF(array({', '.join(keys)})[axis] >= cut, step, 0)")).drop("node", "axis", "cut", "step")
        # a node without rows has no cut and ends here
        parts = {n: p for n, p in parts.items() if p == 1} | {m: q for n in cuts for m, q in (
            (n, split[n] // 2), (n + split[n] // 2, split[n] - split[n] // 2))}
    return placed.select(*(F.col("row")[c].alias(c) for c in rows.columns if c != "shard"), "shard")


def numbered(rows: DataFrame, group: str, rows_per_task: int = 100_000) -> DataFrame:
    """``rows`` with ``slot``, their number from 0 on within the group, in hashed order.

    A group is numbered in blocks, each after the rows of the blocks before it, so that
    one group may hold any share of the table.
    """
    blocks = max(1, -(-rows.count() // rows_per_task))
    dealt = rows.withColumn("_place", spread(*rows.columns)).withColumn("_block", F.pmod("_place", F.lit(blocks)))
    before = F.sum("n").over(W.partitionBy(group).orderBy("_block").rowsBetween(W.unboundedPreceding, -1))
    starts = dealt.groupBy(group, "_block").agg(F.count("*").alias("n")).select(group, "_block", F.coalesce(before, F.lit(0)).alias("_start"))
    within = F.row_number().over(W.partitionBy(group, "_block").orderBy("_place")) - 1
    return dealt.withColumn("_within", within).join(starts, [group, "_block"]).withColumn(
        "slot", F.col("_start") + F.col("_within")).drop("_place", "_block", "_start", "_within")


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Deal the documents to eight shards of near equal bytes by length and by share of characters beyond ASCII."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    documents = stored(read_table(spark, folder, "documents").select(
        "doc_id", (size + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.log2(size + 1).alias("length"),
        F.coalesce(F.try_divide(size - F.char_length(text), size), F.lit(0.0)).alias("beyond_ascii")), "document-shards")
    placed = kd_shards(documents, ["length", "beyond_ascii"], "size", "text_crc32", leaves=shards)
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
