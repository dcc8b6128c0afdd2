"""Reusable relational building blocks shared by the analyses.

Single Spark calls (select, where, groupBy, join) are used directly; these
are the compositions that recur: rows dealt evenly, a share of a group total, change over the
previous row, top-k with a tie rule, a baseline member's value beside every
member, the position of a maximum, gaps between distinct dates and a
centred moving average.  Windows here always run over already-grouped,
small tables or are partitioned by a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.scalar import growth_pct, ratio


def evenly_dealt(df: DataFrame) -> DataFrame:
    """The same rows in partitions of similar, limited size, however large the files that they come from.

    Grouping by whole rows keeps most rows of a task in memory, and the task that reads a large file
    has too many.  A stream is left as it is.
    """
    if df.isStreaming:
        return df
    return df.withColumn("_deal", F.monotonically_increasing_id()).hint("rebalance", F.col("_deal")).drop("_deal")


def share_of_total(df: DataFrame, measure: str, by=(), scale: float = 100.0, name: str = "share_pct") -> DataFrame:
    """Each row's share of the total of its ``by`` group (of all rows when ``by`` is empty)."""
    total = F.sum(measure).over(Window.partitionBy(*by))
    return df.withColumn(name, ratio(F.col(measure), total, scale))


def pct_change(df: DataFrame, keys, order: str, measure: str, name: str = "growth_pct") -> DataFrame:
    """Percent change from the previous row of each group (see ``growth_pct`` for 0 and infinity)."""
    prev = F.lag(measure).over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn(name, growth_pct(F.col(measure), prev))


def top_k(df: DataFrame, measure: str, k: int, key: str, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (nulls last, ties by ``key``), ranked from 1."""
    order = [F.desc_nulls_last(measure), F.asc(key)]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def compare_to_baseline(totals: DataFrame, key: str, member: str, baseline: str, value: str, name: str) -> DataFrame:
    """Put the baseline member's ``value`` beside every row of the same ``key`` (null when absent)."""
    base = F.max(F.when(F.col(member) == baseline, F.col(value))).over(Window.partitionBy(key))
    return totals.withColumn(name, base)


def arg_max(df: DataFrame, keys, value: str, position: str, name: str, peak: str | None = None) -> DataFrame:
    """Per group, the position of the largest value; ties go to the smallest position."""
    pick = F.min_by(position, F.struct((-F.col(value)).alias("v"), F.col(position).alias("p")))
    aggs = [pick.alias(name)] + ([F.max(value).alias(peak)] if peak else [])
    return df.groupBy(*keys).agg(*aggs)


def date_gaps(df: DataFrame, date: str = "date", by=()) -> DataFrame:
    """Days between consecutive distinct dates of each group; the first date has a null gap."""
    distinct = df.select(*by, date).where(F.col(date).isNotNull()).distinct()
    prev = F.lag(date).over(Window.partitionBy(*by).orderBy(date))
    return distinct.withColumn("gap", F.datediff(date, prev))


def centered_moving_average(x: str, keys, order: str, period: int) -> Column:
    """Centred moving average of ``period`` rows; an even period weighs both end points one half.

    Null where the window would reach past either end of the group.
    """
    ordered = Window.partitionBy(*keys).orderBy(order)
    h = period // 2
    col = F.col(x)
    window_sum = F.sum(col).over(ordered.rowsBetween(-h, h))
    first, last = F.lag(col, h).over(ordered), F.lead(col, h).over(ordered)
    avg = (window_sum - (first + last) / 2.0) / float(period) if period % 2 == 0 else window_sum / float(period)
    return F.when(first.isNotNull() & last.isNotNull(), avg)
