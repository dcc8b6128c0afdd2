"""Exact quantiles by sketch-guided selection, in bounded memory.

The first scan takes a mergeable quantile sketch (KLL) of each column.  A sketch knows every
rank up to a small error, so it gives two values that enclose the wanted order statistic and few other
rows.  The next scan counts exactly what lies below and between them; if little enough
lies between, a last scan fetches those values, else they are sketched and enclosed
again.  Narrowing goes by rank and not by value, so skewed values take no more scans
than even ones: three up to some ten million rows, and one more for every factor of a
thousand.  Linear interpolation between the two neighbouring order statistics then
gives the quantile, as ``percentile`` and ``quantile_cont`` define it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch, and the share of rows on either side of a rank within which it lies for nearly all sketches of that size.
SKETCH = 16384
MARGIN = 0.0005
#: Rows of an enclosed range whose values the driver fetches.
FETCHED = 1 << 14


@dataclass
class _Range:
    """Rows of a column from ``lo`` to ``hi``, both of which occur, and the 0-based ranks sought among them."""

    column: str
    lo: float
    hi: float
    below: int  # rows of the column before the range
    n: int
    sketch: bytes | None
    ranks: list[int]
    margin: float = MARGIN


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, x) for every present (non-null, non-NaN) value of the columns."""
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
    out = df.select(F.inline(parts))
    return out.where(F.col("x").isNotNull() & ~F.isnan("x"))


def _summary(sketched: Column) -> list[Column]:
    return [F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(sketched, SKETCH).alias("sketch")]


def _column_stats(values: DataFrame) -> dict:
    return {r["column_name"]: r for r in values.groupBy("column_name").agg(*_summary(F.col("x"))).collect()}


def _enclose(df: DataFrame, ranges: list[_Range]) -> list[_Range]:
    """Two values around each rank of the ranges, from their sketches; where these overlap, they become one range."""
    def shares(r: _Range) -> list[float]:
        ranks = [(k - r.below + 0.5) / r.n for k in r.ranks]
        return [min(max(at + side, 0.0), 1.0) for at in ranks for side in (-r.margin, r.margin)]

    sketches = df.sparkSession.createDataFrame([(i, r.sketch) for i, r in enumerate(ranges)], "i int, sketch binary")
    # the function takes ranks only as literals
    values = F.coalesce(*[F.when(F.col("i") == i, F.kll_sketch_get_quantile_double("sketch", F.lit(shares(r)))) for i, r in enumerate(ranges)])
    around = []
    for row in sketches.select("i", values.alias("values")).collect():
        r = ranges[row.i]
        for rank, low, high, lo, hi in zip(r.ranks, shares(r)[::2], shares(r)[1::2], row["values"][::2], row["values"][1::2]):
            around.append((r.column, r.lo if low == 0 else lo, r.hi if high == 1 else hi, rank))
    return _united([_Range(column, lo, hi, 0, 0, None, [rank]) for column, lo, hi, rank in around])


def _united(ranges: list[_Range]) -> list[_Range]:
    """The ranges in order, those that overlap put together."""
    united: list[_Range] = []
    for r in sorted(ranges, key=lambda r: (r.column, r.lo, r.hi)):
        last = united[-1] if united else None
        if last and last.column == r.column and r.lo <= last.hi:
            last.hi = max(last.hi, r.hi)
            last.ranks += r.ranks
        else:
            united.append(r)
    return united


def _tagged(values: DataFrame, ranges: list[_Range], tag) -> DataFrame:
    """Values with the tag of the first range that ends at or after them; the others are dropped."""
    x = F.col("x")
    chain = reduce(lambda c, i: c.when((F.col("column_name") == ranges[i].column) & (x <= F.lit(ranges[i].hi)), tag(i, ranges[i])),
                   range(1, len(ranges)), F.when((F.col("column_name") == ranges[0].column) & (x <= F.lit(ranges[0].hi)), tag(0, ranges[0])))
    return values.select("x", chain.alias("t")).where("t IS NOT NULL")


def _narrow(values: DataFrame, ranges: list[_Range], settled: dict) -> list[_Range]:
    """One scan: count what lies before, at both ends of, and inside each enclosed range.

    A rank at an end is settled.  One inside goes on with the strict inside, which holds few rows
    however often a single value repeats.  One outside, where a sketch erred, is enclosed again more widely.
    """
    enclosed = _enclose(values, ranges)
    x = F.col("x")

    def place(i: int, r: _Range) -> Column:
        part = F.when(x < F.lit(r.lo), 0).when(x == F.lit(r.lo), 1).when(x < F.lit(r.hi), 2).otherwise(3)
        return F.lit(4 * i) + part

    found = {row["t"]: row for row in _tagged(values, enclosed, place).groupBy("t").agg(
        *_summary(F.when(F.col("t") % 4 == 2, x))).collect()}
    still: list[_Range] = []
    below, column = 0, None
    for i, r in enumerate(enclosed):
        if r.column != column:
            below, column = 0, r.column
        left = set(r.ranks)
        for part in range(4):
            row = found.get(4 * i + part)
            if row is None:
                continue
            here = [k for k in left if part and below <= k < below + row["n"]]
            left.difference_update(here)
            if here and (part in (1, 3) or row["lo"] == row["hi"]):
                settled.update({(column, k): row["lo"] for k in here})
            elif here:
                still.append(_Range(column, row["lo"], row["hi"], below, row["n"], row["sketch"], here))
            below += row["n"]
        for k in left:
            parent = next(p for p in ranges if p.column == column and k in p.ranks)
            still.append(_Range(column, parent.lo, parent.hi, parent.below, parent.n, parent.sketch, [k], 8 * parent.margin))
    return still


def _fetch(values: DataFrame, ranges: list[_Range], settled: dict) -> None:
    """One scan: the values of small ranges with their counts, from which each rank is picked."""
    tagged = _tagged(values, ranges, lambda i, r: F.when(F.col("x") >= F.lit(r.lo), i))
    rows = tagged.groupBy("t", "x").agg(F.count(F.lit(1)).alias("n")).collect()
    ordered: dict[int, list] = {}
    for row in rows:
        ordered.setdefault(row["t"], []).append((row["x"], row["n"]))
    for i, r in enumerate(ranges):
        seen, wanted = r.below, sorted(set(r.ranks), reverse=True)
        for x, n in sorted(ordered[i]):
            seen += n
            while wanted and wanted[-1] < seen:
                settled[r.column, wanted.pop()] = x


def order_statistics(df: DataFrame, cols: list[str], ranks: dict[str, list[int]], stats: dict | None = None) -> dict[tuple[str, int], float]:
    """Exact 0-based order statistics ``{(column, rank): value}`` of several columns at once.  Infinite values are an error."""
    values = _long(df, cols)
    stats = stats if stats is not None else _column_stats(values)
    settled: dict[tuple[str, int], float] = {}
    open_ = []
    for c in cols:
        if c not in stats or not ranks.get(c):
            continue
        s = stats[c]
        if math.isinf(s["lo"]) or math.isinf(s["hi"]):
            raise ValueError("quantiles need finite values")
        if s["lo"] == s["hi"]:
            settled.update({(c, k): s["lo"] for k in ranks[c]})
        else:
            open_.append(_Range(c, s["lo"], s["hi"], 0, s["n"], s["sketch"], sorted(set(ranks[c]))))
    small: list[_Range] = []
    while open_:
        small += [r for r in open_ if r.n <= FETCHED]
        large = [r for r in open_ if r.n > FETCHED]
        open_ = _narrow(values, large, settled) if large else []
    if small:
        _fetch(values, _united(small), settled)
    return settled


def exact_quantiles(df: DataFrame, cols: list[str], probs) -> dict[tuple[str, float], float | None]:
    """Linearly interpolated quantiles ``{(column, prob): value}``; null for a column with no values."""
    stats = _column_stats(_long(df, cols))
    counts = {c: r["n"] for c, r in stats.items()}
    ranks: dict[str, list[int]] = {}
    for c in cols:
        n = counts.get(c, 0)
        for p in probs:
            if n:
                h = p * (n - 1)
                ranks.setdefault(c, []).extend({math.floor(h), min(math.floor(h) + 1, n - 1)})
    picked = order_statistics(df, cols, ranks, stats=stats)
    out = {}
    for c in cols:
        n = counts.get(c, 0)
        for p in probs:
            if not n:
                out[(c, p)] = None
                continue
            h = p * (n - 1)
            lo_k = math.floor(h)
            lo, hi = picked[(c, lo_k)], picked[(c, min(lo_k + 1, n - 1))]
            out[(c, p)] = lo + (h - lo_k) * (hi - lo)
    return out
