"""Calendar roll-ups and per-theme time-series analytics.

All themes are processed in one job: a series is a long table
``(theme, date, value)`` and per-theme steps are windows partitioned by
theme.  Fact rows are reduced to one row per (theme, period) before any
window, so a window partition holds at most one row per calendar period
(a few hundred weeks), however large the raw feeds grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import FREQS, period_end, periods_between, week_ending
from demandlens.operators.prepare import with_merged
from demandlens.operators.relational import arg_max, centered_moving_average


def _sum0(c: str, dtype) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype)).alias(c)


def _fill_calendar(sums: DataFrame, keys: list[str], date: str, freq_of, measures: list[str], types) -> DataFrame:
    """Left-join period sums onto every period between each group's first and last, gaps as 0."""
    bounds = sums.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    calendar = bounds.select(*keys, F.explode(freq_of(F.col("_lo"), F.col("_hi"))).alias(date))
    return calendar.join(sums, keys + [date], "left").select(
        *keys, date, *[F.coalesce(F.col(m), F.lit(0).cast(types[m])).alias(m) for m in measures]
    )


def resample(df: DataFrame, measures: list[str], freqs=FREQS, date: str = "date") -> DataFrame:
    """Sums of the named measures per ``freq`` and period end, with empty periods as 0.

    Each row counts wholly in the period holding its date.  Rows are first
    reduced to one per distinct date, so only that small table is expanded
    into the four frequencies.
    """
    types = {m: df.schema[m].dataType for m in measures}
    daily = df.groupBy(date).agg(*[_sum0(m, types[m]) for m in measures])
    tagged = daily.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("freq"), period_end(date, f).alias("period_end")) for f in freqs])).alias("_p"),
        *measures,
    ).select("_p.freq", "_p.period_end", *measures)
    sums = tagged.groupBy("freq", "period_end").agg(*[_sum0(m, types[m]) for m in measures])

    def periods(lo, hi):
        expr = None
        for f in freqs:
            branch = periods_between(lo, hi, f)
            expr = F.when(F.col("freq") == f, branch) if expr is None else expr.when(F.col("freq") == f, branch)
        return expr

    return _fill_calendar(sums, ["freq"], "period_end", periods, measures, types)


def weekly_trend(df: DataFrame, measure: str, date: str = "date") -> DataFrame:
    """Weekly total on Sunday-ending weeks (a Saturday label moves to the next day), gaps as 0."""
    out = resample(df, [measure], ("W",), date)
    return out.select(F.col("period_end").alias("date"), F.col(measure).alias("total"))


def seasonal_decompose(df: DataFrame, key: str, measure: str, period: int = 52, date: str = "date") -> DataFrame:
    """Classical additive decomposition of each theme's weekly series.

    ``x`` is the measure per theme and Saturday-ending week, 0 for empty
    weeks between the theme's first and last.  With ``h = period // 2`` the
    trend is the centred moving average (for an even period the two end
    points weigh one half), null for the first and last ``h`` weeks.  The
    seasonal term of phase ``t mod period`` is the mean detrended value of
    that phase less the mean of all phase means; the residual is what is
    left.  Series shorter than two periods get null components.
    """
    weekly = df.groupBy(key, week_ending(date, "Sat").alias(date)).agg(
        F.coalesce(F.sum(measure), F.lit(0.0)).cast("double").alias("observed")
    )

    def weeks(lo, hi):
        return F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))

    series = _fill_calendar(weekly, [key], date, weeks, ["observed"], {"observed": "double"})
    ordered = Window.partitionBy(key).orderBy(date)
    x = F.col("observed")
    staged = series.select(
        key,
        date,
        "observed",
        ((F.row_number().over(ordered) - 1) % period).alias("_phase"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_n"),
        centered_moving_average("observed", [key], date, period).alias("trend"),
    )
    phase_means = staged.groupBy(key, "_phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("_s"))
    phase_means = phase_means.withColumn("_s", F.col("_s") - F.avg("_s").over(Window.partitionBy(key)))
    out = staged.join(phase_means, [key, "_phase"], "left")
    long_enough = F.col("_n") >= 2 * period
    trend_c = F.when(long_enough, F.col("trend"))
    seasonal_c = F.when(long_enough, F.col("_s"))
    return out.select(
        key,
        date,
        "observed",
        trend_c.alias("trend"),
        seasonal_c.alias("seasonal"),
        (x - trend_c - seasonal_c).alias("resid"),
    )


def monthly_signals(sales: DataFrame, search: DataFrame, social: DataFrame, key: str = "theme_name") -> DataFrame:
    """Monthly pounds, Google volume and posts per theme over the weeks present in all three feeds.

    The inner join on ``(date, theme)`` happens before the monthly sum, so a
    week missing from any feed is dropped; months between a theme's first
    and last are filled with 0.
    """
    s = sales.groupBy("date", key).agg(F.coalesce(F.sum("sales_lbs_value"), F.lit(0.0)).alias("sales_lbs_value"))
    g = search.groupBy("date", key).agg(F.coalesce(F.sum("google_searchVolume"), F.lit(0)).alias("google_searchVolume"))
    p = social.groupBy("date", key).agg(F.coalesce(F.sum("total_post"), F.lit(0)).alias("total_post"))
    panel = s.join(g, ["date", key]).join(p, ["date", key])
    measures = ["sales_lbs_value", "google_searchVolume", "total_post"]
    types = {"sales_lbs_value": "double", "google_searchVolume": "bigint", "total_post": "bigint"}
    monthly = panel.groupBy(key, F.last_day("date").alias("month_end")).agg(*[_sum0(m, types[m]) for m in measures])

    def months(lo, hi):
        return periods_between(lo, hi, "M")

    return _fill_calendar(monthly, [key], "month_end", months, measures, types)


# Signal pairs compared by cross-correlation: (name, leading candidate x, follower y).
SIGNAL_PAIRS = (
    ("social_search", "total_post", "google_searchVolume"),
    ("search_sales", "google_searchVolume", "sales_lbs_value"),
)


def cross_correlation(monthly: DataFrame, key: str = "theme_name", order: str = "month_end",
                      pairs=SIGNAL_PAIRS, max_lag: int | None = None) -> DataFrame:
    """Raw cross-correlation ``c[k] = sum_i x[i + k] * y[i]`` at every lag, per theme and pair.

    No centring or scaling; products are taken in doubles.  A negative lag
    means ``x`` leads ``y``.  Each theme's series is gathered into one array
    (bounded by the number of months) and the sums run as JVM higher-order
    functions, so no per-pair rows are materialised.
    """
    cols = sorted({c for _, x, y in pairs for c in (x, y)})
    series = monthly.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(order, *[F.col(c).cast("double").alias(c) for c in cols]))).alias("_s")
    )
    out = None
    for name, x, y in pairs:
        n = "size(_s)"
        lo = f"-({n} - 1)" if max_lag is None else f"greatest(-({n} - 1), {-int(max_lag)})"
        hi = f"({n} - 1)" if max_lag is None else f"least({n} - 1, {int(max_lag)})"
        values = F.expr(
            f"transform(sequence({lo}, {hi}), k -> named_struct('lag', CAST(k AS INT), 'value', "
            f"aggregate(sequence(greatest(0, -k), least({n} - 1, {n} - 1 - k)), CAST(0 AS DOUBLE), "
            f"(acc, i) -> acc + _s[i + k].{x} * _s[i].{y})))"
        )
        part = series.select(key, F.lit(name).alias("pair"), F.inline(values))
        out = part if out is None else out.unionByName(part)
    return out.select(key, "pair", "lag", "value")


def lead_lag(xcorr: DataFrame, key: str = "theme_name") -> DataFrame:
    """Lag of the largest cross-correlation per theme and pair; ties go to the most negative lag."""
    return arg_max(xcorr, [key, "pair"], "value", "lag", "best_lag", peak="peak")


# --- equivalent SQL (DuckDB) ----------------------------------------------------

_PERIOD_END_SQL = {
    "W": "CAST({d} + CAST((7 - dayofweek({d})) % 7 AS INTEGER) AS DATE)",
    "M": "last_day({d})",
    "Q": "last_day(CAST(date_trunc('quarter', {d}) + INTERVAL 2 MONTH AS DATE))",
    "Y": "make_date(year({d}), 12, 31)",
}

_CALENDAR_SQL = {
    "W": "SELECT 'W' AS freq, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS period_end FROM b WHERE freq = 'W'",
    "M": "SELECT 'M', last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) FROM b WHERE freq = 'M'",
    "Q": "SELECT 'Q', last_day(CAST(unnest(generate_series(CAST(date_trunc('quarter', lo) AS TIMESTAMP), CAST(date_trunc('quarter', hi) AS TIMESTAMP), INTERVAL 3 MONTH)) + INTERVAL 2 MONTH AS DATE)) FROM b WHERE freq = 'Q'",
    "Y": "SELECT 'Y', make_date(year(unnest(generate_series(CAST(date_trunc('year', lo) AS TIMESTAMP), CAST(date_trunc('year', hi) AS TIMESTAMP), INTERVAL 1 YEAR))), 12, 31) FROM b WHERE freq = 'Y'",
}


def _resample_sql(table: str, measures: dict[str, str], freqs=FREQS) -> str:
    sums = ", ".join(f"CAST(coalesce(sum({m}), 0) AS {t}) AS {m}" for m, t in measures.items())
    tagged = "\n  UNION ALL ".join(
        f"SELECT '{f}' AS freq, {_PERIOD_END_SQL[f].format(d='date')} AS period_end, {', '.join(measures)} FROM {table}"
        for f in freqs
    )
    cal = "\n  UNION ALL ".join(_CALENDAR_SQL[f] for f in freqs)
    fill = ", ".join(f"CAST(coalesce(s.{m}, 0) AS {t}) AS {m}" for m, t in measures.items())
    return with_merged(f"""
, p AS ({tagged}),
s AS (SELECT freq, period_end, {sums} FROM p GROUP BY 1, 2),
b AS (SELECT freq, min(period_end) AS lo, max(period_end) AS hi FROM s GROUP BY 1),
cal AS ({cal})
SELECT cal.freq, cal.period_end, {fill}
FROM cal LEFT JOIN s USING (freq, period_end)""")


RESAMPLE_SALES_SQL = _resample_sql(
    "clean_sales",
    {"sales_dollars_value": "DOUBLE", "sales_units_value": "BIGINT", "sales_lbs_value": "DOUBLE"},
)
RESAMPLE_SEARCH_SQL = _resample_sql(
    "weekly_search",
    {c: "BIGINT" for c in ["google_searchVolume", "chewy_searchVolume", "amazon_searchVolume",
                           "walmart_searchVolume", "total_searchVolume"]},
)
RESAMPLE_SOCIAL_SQL = _resample_sql("weekly_social", {"total_post": "BIGINT"})


def _weekly_trend_sql(table: str, measure: str, cast: str) -> str:
    inner = _resample_sql(table, {measure: cast}, ("W",))
    return f"SELECT period_end AS date, {measure} AS total FROM ({inner})"


WEEKLY_TREND_SALES_SQL = _weekly_trend_sql("common_sales", "sales_lbs_value", "DOUBLE")
WEEKLY_TREND_SEARCH_SQL = _weekly_trend_sql("common_search", "total_searchVolume", "BIGINT")
WEEKLY_TREND_SOCIAL_SQL = _weekly_trend_sql("common_social", "total_post", "BIGINT")

_MONTHLY_CTE = """
, s AS (SELECT date, theme_name, coalesce(sum(sales_lbs_value), 0) AS sales_lbs_value FROM common_sales GROUP BY 1, 2),
g AS (SELECT date, theme_name, coalesce(sum(google_searchVolume), 0) AS google_searchVolume FROM common_search GROUP BY 1, 2),
o AS (SELECT date, theme_name, coalesce(sum(total_post), 0) AS total_post FROM common_social GROUP BY 1, 2),
m AS (
  SELECT theme_name, last_day(date) AS month_end, sum(sales_lbs_value) AS sales_lbs_value,
         sum(google_searchVolume) AS google_searchVolume, sum(total_post) AS total_post
  FROM s JOIN g USING (date, theme_name) JOIN o USING (date, theme_name) GROUP BY 1, 2),
b AS (SELECT theme_name, min(month_end) AS lo, max(month_end) AS hi FROM m GROUP BY 1),
cal AS (
  SELECT theme_name, last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
         CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b),
monthly AS (
  SELECT cal.theme_name, cal.month_end,
         CAST(coalesce(m.sales_lbs_value, 0) AS DOUBLE) AS sales_lbs_value,
         CAST(coalesce(m.google_searchVolume, 0) AS BIGINT) AS google_searchVolume,
         CAST(coalesce(m.total_post, 0) AS BIGINT) AS total_post
  FROM cal LEFT JOIN m USING (theme_name, month_end)),
idx AS (SELECT *, row_number() OVER (PARTITION BY theme_name ORDER BY month_end) - 1 AS i,
               count(*) OVER (PARTITION BY theme_name) AS n FROM monthly),
xc AS (
  SELECT a.theme_name, 'social_search' AS pair, CAST(a.i - b.i AS INTEGER) AS lag,
         sum(CAST(a.total_post AS DOUBLE) * CAST(b.google_searchVolume AS DOUBLE)) AS value
  FROM idx a JOIN idx b USING (theme_name) GROUP BY 1, 2, 3
  UNION ALL
  SELECT a.theme_name, 'search_sales', CAST(a.i - b.i AS INTEGER),
         sum(CAST(a.google_searchVolume AS DOUBLE) * b.sales_lbs_value)
  FROM idx a JOIN idx b USING (theme_name) GROUP BY 1, 2, 3)
"""

MONTHLY_SIGNALS_SQL = with_merged(_MONTHLY_CTE + "SELECT * FROM monthly")
CROSS_CORRELATION_SQL = with_merged(_MONTHLY_CTE + "SELECT * FROM xc")
LEAD_LAG_SQL = with_merged(_MONTHLY_CTE + """
SELECT theme_name, pair, arg_min(lag, (-value, lag)) AS best_lag, max(value) AS peak FROM xc GROUP BY 1, 2""")

def seasonal_decompose_sql(table: str, measure: str) -> str:
    """Equivalent SQL for a 52-week decomposition of ``measure`` per theme of ``table``."""
    return with_merged(f"""
, w AS (
  SELECT theme_name, CAST(date + CAST(6 - dayofweek(date) AS INTEGER) AS DATE) AS date,
         coalesce(sum({measure}), 0) AS x
  FROM {table} GROUP BY 1, 2),
b AS (SELECT theme_name, min(date) AS lo, max(date) AS hi FROM w GROUP BY 1),
cal AS (SELECT theme_name, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS date FROM b),
ser AS (
  SELECT cal.theme_name, cal.date, CAST(coalesce(w.x, 0) AS DOUBLE) AS observed,
         row_number() OVER (PARTITION BY cal.theme_name ORDER BY cal.date) - 1 AS t,
         count(*) OVER (PARTITION BY cal.theme_name) AS n
  FROM cal LEFT JOIN w USING (theme_name, date)),
tr AS (
  SELECT *,
    CASE WHEN t >= 26 AND t <= n - 27 THEN
      (sum(observed) OVER (PARTITION BY theme_name ORDER BY t ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
       - (lag(observed, 26) OVER (PARTITION BY theme_name ORDER BY t)
          + lead(observed, 26) OVER (PARTITION BY theme_name ORDER BY t)) / 2) / 52 END AS trend
  FROM ser),
ph AS (SELECT theme_name, t % 52 AS phase, avg(observed - trend) AS s FROM tr GROUP BY 1, 2),
phc AS (SELECT theme_name, phase, s - avg(s) OVER (PARTITION BY theme_name) AS seasonal FROM ph)
SELECT tr.theme_name, tr.date, tr.observed,
       CASE WHEN n >= 104 THEN trend END AS trend,
       CASE WHEN n >= 104 THEN seasonal END AS seasonal,
       CASE WHEN n >= 104 THEN observed - trend - seasonal END AS resid
FROM tr JOIN phc ON tr.theme_name = phc.theme_name AND tr.t % 52 = phc.phase""")


SEASONAL_DECOMPOSE_SALES_SQL = seasonal_decompose_sql("common_sales", "sales_lbs_value")
SEASONAL_DECOMPOSE_SEARCH_SQL = seasonal_decompose_sql("common_search", "google_searchVolume")

