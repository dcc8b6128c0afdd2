"""Weighted quantiles found by narrowing histograms, for any number of groups at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys lie from 0 to below 2 ** KEY_BITS; each pass over the rows settles PASS_BITS of a cut.
KEY_BITS = 60
PASS_BITS = 10


def spread(*columns: str | Column) -> Column:
    """A key that deals rows out evenly and the same way in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


@dataclass
class _Search:
    wanted: float
    slack: float
    below: float = 0.0
    low: int = 0
    bits: int = KEY_BITS


def weighted_cuts(rows: DataFrame, group: str, key: str, weight: str, wanted: dict[int, tuple[float, float]]) -> dict[int, int]:
    """For each group, the key below which its rows weigh as near to the wanted weight as keys allow.

    ``wanted`` gives each group's weight and a slack: a bucket of keys that weighs no
    more, or holds one row, is not split.  Every pass sums the weights of at most 1,024 buckets a group,
    and six passes tell single keys apart, whatever the number of rows.
    """
    cuts: dict[int, int] = {}
    open_ = {g: _Search(*w) for g, w in wanted.items()}
    spark = rows.sparkSession
    while open_:
        ranges = spark.createDataFrame([(g, s.low, s.bits - PASS_BITS) for g, s in open_.items()], "g long, low long, shift int")
        inside = rows.join(F.broadcast(ranges), F.col(group) == F.col("g")).where(
            (F.col(key) >= F.col("low")) & (F.expr(f"shiftright({key} - low, shift)") < 1 << PASS_BITS))
        found = inside.groupBy("g", F.expr(f"shiftright({key} - low, shift)").alias("bucket")).agg(F.sum(weight).alias("weight"), F.count("*").alias("n")).collect()
        buckets: dict[int, list[tuple[int, int, int]]] = {g: [] for g in open_}
        for row in found:
            buckets[row.g].append((row.bucket, row.weight, row.n))
        for g, search in list(open_.items()):
            below, shift = search.below, search.bits - PASS_BITS
            cut = search.low + (1 << search.bits)
            for bucket, size, n in sorted(buckets[g]):
                if below + size > search.wanted:
                    start = search.low + (bucket << shift)
                    if size > search.slack and n > 1 and shift > 0:
                        open_[g] = _Search(search.wanted, search.slack, below, start, shift)
                        cut = None
                    else:
                        cut = start if search.wanted - below <= below + size - search.wanted else start + (1 << shift)
                    break
                below += size
            if cut is not None:
                cuts[g] = cut
                del open_[g]
    return cuts
