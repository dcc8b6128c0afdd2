"""Scalar column helpers: safe ratios, bands, growth and stable hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, scale: float = 1.0) -> Column:
    """``scale * num / den``; null when the denominator is 0 or null."""
    r = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return r if scale == 1.0 else r * F.lit(scale)


def within_band(x, base, lo: float = 0.7, hi: float = 1.3) -> Column:
    """Inclusive test ``lo * base <= x <= hi * base``."""
    return (_col(x) >= F.lit(lo) * _col(base)) & (_col(x) <= F.lit(hi) * _col(base))


def row_total(*cols) -> Column:
    """Sum of measure columns within a row, missing values counted as 0."""
    out = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0))
        out = term if out is None else out + term
    return out


def growth_pct(current, previous) -> Column:
    """Percent change ``(current / previous - 1) * 100``.

    Null when there is no previous value or both are 0; +Infinity (or
    -Infinity) when only the previous value is 0.  Never NaN.
    """
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return (
        F.when(prev.isNull() | cur.isNull(), F.lit(None).cast("double"))
        .when((prev == 0) & (cur == 0), F.lit(None).cast("double"))
        .when((prev == 0) & (cur > 0), F.lit(float("inf")))
        .when(prev == 0, F.lit(float("-inf")))
        .otherwise((cur / prev - F.lit(1.0)) * F.lit(100.0))
    )


def unit_hash(seed: int, *cols) -> Column:
    """Stable pseudo-random number in [0, 1) from a seed and key columns.

    The first 32 bits of the MD5 of ``seed|key1|key2...`` (dates as ISO
    text), so the value depends only on the keys, never on partitioning or
    order, and is reproducible in other SQL engines.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
