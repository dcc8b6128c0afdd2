"""Data profiling and quality checks, each a table computed on Spark.

Every profile scans its table once with one wide aggregate (plus one
grouping for repeated rows), then reshapes the single result row into long
form; nothing but the final small table is ever brought together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions.dates import date_from_key, parse_day_first, parse_timestamp_lenient
from demandlens.operators.prepare import with_merged
from demandlens.operators.quantiles import exact_quantiles
from demandlens.operators.relational import date_gaps, evenly_dealt, share_of_total

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                 T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)

PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_float(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str, extra_na=()) -> Column:
    """Null, NaN, or a string exactly equal to ``NA`` (or one of ``extra_na``)."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    cond = c.isNull()
    if _is_float(dtype):
        cond = cond | F.isnan(c)
    if isinstance(dtype, T.StringType):
        cond = cond | c.isin("NA", *extra_na)
    return cond


def _present(df: DataFrame, name: str) -> Column:
    """The value when it is neither null nor NaN, else null."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_float(df.schema[name].dataType) else c


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and stored columns of each table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ])


def variable_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: 1-based position, SQL type, present values and distinct present values."""
    parts = []
    for name, df in tables.items():
        aggs = []
        for c in df.columns:
            aggs.append(F.count(_present(df, c)).alias(f"n_{c}"))
            aggs.append(F.count_distinct(_present(df, c)).alias(f"d_{c}"))
        row = df.agg(*aggs)
        entries = F.array(*[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"n_{c}").alias("non_null"),
                F.col(f"d_{c}").alias("distinct"),
            )
            for i, c in enumerate(df.columns)
        ])
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline(entries)))
    return _union(parts).select("table_name", "column_name", "position", "data_type", "non_null", "distinct")


def missing_summary(tables: dict[str, DataFrame], extra_na=()) -> DataFrame:
    """Missing count and percent of rows per column."""
    parts = []
    for name, df in tables.items():
        row = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(is_missing(df, c, extra_na)).alias(f"m_{c}") for c in df.columns],
        )
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing")) for c in df.columns
        ])
        parts.append(row.select(F.lit(name).alias("table_name"), "_rows", F.inline(entries)))
    return _union(parts).select(
        "table_name", "column_name", "missing",
        F.try_divide(F.col("missing") * 100.0, F.col("_rows")).alias("missing_pct"),
    )


def alike_columns(tables: dict[str, DataFrame]) -> dict[str, list[tuple[str, str]]]:
    """Per table, the pairs of same-typed columns that may hold the same value on every row.

    One scan hashes each value together with its row and combines a column's hashes into one number.
    Equal columns have equal numbers, so a table with very many columns has few pairs left to compare.
    """
    parts = []
    for name, df in tables.items():
        row = F.xxhash64(*df.columns)
        # an index instead of the column's name, which may hold any character
        prints = df.agg(*[F.bit_xor(F.xxhash64(F.col(f"`{c}`"), row)).alias(f"h{i}") for i, c in enumerate(df.columns)])
        parts.append(prints.select(F.lit(name).alias("table_name"), F.array(*prints.columns).alias("prints")))
    found = {r.table_name: r.prints for r in _union(parts).collect()}
    alike = {}
    for name, df in tables.items():
        groups: dict[tuple, list[str]] = {}
        for field, number in zip(df.schema.fields, found[name]):
            groups.setdefault((field.dataType, number), []).append(field.name)
        order = {c: i for i, c in enumerate(df.columns)}
        pairs = (pair for group in groups.values() for pair in combinations(group, 2))
        alike[name] = sorted(pairs, key=lambda pair: (order[pair[0]], order[pair[1]]))
    return alike


def _pair_flags(pairs: list[tuple[str, str]]) -> list[Column]:
    return [F.coalesce(F.bool_and(F.col(a).eqNullSafe(F.col(b))), F.lit(True)).alias(f"eq_{a}__{b}") for a, b in pairs]


def duplicate_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of same-typed columns equal on every row (nulls equal), earlier column first.

    Only the pairs that ``alike_columns`` leaves are compared row by row.
    """
    parts = []
    alike = alike_columns(tables)
    for name, df in tables.items():
        pairs = alike[name]
        if not pairs:
            continue
        row = df.agg(*_pair_flags(pairs))
        entries = F.array(*[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"eq_{a}__{b}").alias("same"))
            for a, b in pairs
        ])
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline(entries)))
    if not parts:
        return next(iter(tables.values())).sparkSession.createDataFrame([], "table_name string, column_a string, column_b string")
    return _union(parts).where("same").select("table_name", "column_a", "column_b")


def health_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of numeric columns, missing cells, repeated rows and repeated columns, in percent."""
    parts = []
    alike = alike_columns(tables)
    for name, df in tables.items():
        cols = df.columns
        numeric = sum(isinstance(df.schema[c].dataType, NUMERIC_TYPES) for c in cols)
        pairs = alike[name]
        missing = sum((F.count_if(is_missing(df, c)) for c in cols), F.lit(0))
        cells = df.agg(F.count(F.lit(1)).alias("_rows"), missing.alias("_missing"), *_pair_flags(pairs))
        # A column repeats when it equals any earlier column of the same type.
        repeated = []
        for col in cols:
            earlier = [F.col(f"eq_{a}__{b}").cast("int") for a, b in pairs if b == col]
            repeated.append(F.greatest(F.lit(0), *earlier) if earlier else F.lit(0))
        dup_cols = sum(repeated, F.lit(0))
        # Copies beyond the first of each distinct row; a scalar subquery, so no join is needed.
        copies = evenly_dealt(df).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))
        ).scalar()
        parts.append(
            cells.withColumn("_dups", copies).select(
                F.lit(name).alias("table_name"),
                F.lit(100.0 * numeric / len(cols)).alias("numeric_pct"),
                F.try_divide(F.col("_missing") * 100.0, F.col("_rows") * len(cols)).alias("missing_pct"),
                F.try_divide(F.col("_dups") * 100.0, F.col("_rows")).alias("duplicate_row_pct"),
                (dup_cols * 100.0 / len(cols)).alias("duplicate_col_pct"),
            )
        )
    return _union(parts)


def distribution_summary(measures: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Mean, sample deviation, range, zero share and sample-corrected skewness and kurtosis.

    Spark's ``skewness`` and ``kurtosis`` are the population values ``g1``
    and ``g2``; they are corrected for sample size as pandas does.
    """
    parts = []
    for table, df, col in measures:
        x = F.col(col).cast("double")
        stats = df.agg(
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            F.count_if(x == 0).alias("_zeros"),
            F.skewness(x).alias("_g1"),
            F.kurtosis(x).alias("_g2"),
        )
        n = F.col("n").cast("double")
        skew = F.when((F.col("n") > 2) & (F.col("stddev") > 0),
                      F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when((F.col("n") > 3) & (F.col("stddev") > 0),
                      ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
        parts.append(stats.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "n", "mean", "stddev", "min", "max",
            F.try_divide(F.col("_zeros") * 100.0, F.col("n")).alias("zero_pct"),
            skew.alias("skewness"), kurt.alias("kurtosis"),
        ))
    return _union(parts)


def zero_summary(measures: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Count of values exactly 0 and their percent of all rows (nulls included in the base)."""
    return _union([
        df.agg(F.count_if(F.col(col) == 0).alias("zeros"), F.count(F.lit(1)).alias("_rows")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "zeros",
            F.try_divide(F.col("zeros") * 100.0, F.col("_rows")).alias("zero_pct"),
        )
        for table, df, col in measures
    ])


QUANTILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("prob", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])


def quantiles(df: DataFrame, cols: list[str], probs=PROBS, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quantiles of each column's non-null values, one row per (column, prob).

    Exact form: linear interpolation between order statistics found by
    distributed selection (about three column scans guided by sketches, see
    ``quantiles.order_statistics``).  Approximate form: Greenwald-Khanna
    sketches merged across tasks (``percentile_approx``), rank error at most
    ``1 / accuracy`` of the count, in one scan.
    """
    if not approx:
        found = exact_quantiles(df, cols, probs)
        rows = [(c, float(p), found[(c, p)]) for c in cols for p in probs]
        return df.sparkSession.createDataFrame(rows, QUANTILE_SCHEMA)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.percentile_approx(x, list(probs), accuracy).alias(f"q_{c}"))
    row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("prob"), F.col(f"q_{c}")[i].alias("value"))
        for c in cols for i, p in enumerate(probs)
    ])
    return row.select(F.inline(entries))


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside ``[Q1 - k IQR, Q3 + k IQR]``; nulls never do.

    The exact quartiles are found first and enter the filter as literals, so
    the rows are never joined to the statistics.
    """
    q = exact_quantiles(df, [col], (0.25, 0.75))
    q1, q3 = q[(col, 0.25)], q[(col, 0.75)]
    if q1 is None:
        return df.where(F.lit(False))
    lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    return df.where((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi)))


def box_stats(df: DataFrame, col: str, k: float = 1.5, above: float | None = None) -> DataFrame:
    """Count, quartiles, IQR, whiskers (extreme values inside the fences) and outlier count.

    With ``above``, only rows whose value is strictly greater count; without any, all figures but the counts are null.
    """
    if above is not None:
        df = df.where(F.col(col) > above)
    x = F.col(col).cast("double")
    q = exact_quantiles(df, [col], (0.25, 0.5, 0.75))
    q1, med, q3 = (F.lit(q[(col, p)]).cast("double") for p in (0.25, 0.5, 0.75))
    lo = q1 - F.lit(k) * (q3 - q1)
    hi = q3 + F.lit(k) * (q3 - q1)
    return df.agg(
        F.count(x).alias("n"),
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).alias("outliers"),
    ).select(
        "n", q1.alias("q1"), med.alias("median"), q3.alias("q3"), (q3 - q1).alias("iqr"),
        "lower_whisker", "upper_whisker", "outliers",
    )


def time_granularity(dates: dict[str, DataFrame]) -> DataFrame:
    """Name each feed's sampling interval from the mean gap between its distinct dates.

    Exactly 1 day is daily and exactly 7 weekly; 28 to 31 monthly, 90 to 92
    quarterly, 365 or more yearly, anything else unknown.  Distinct dates are
    bounded by the calendar, so the gap window per feed is small.
    """
    tagged = _union([d.select(F.lit(feed).alias("feed"), F.col("date")) for feed, d in dates.items()])
    gaps = date_gaps(tagged, "date", by=["feed"])
    stats = gaps.groupBy("feed").agg(
        F.count(F.lit(1)).alias("distinct_dates"),
        F.avg("gap").alias("mean_gap_days"),
        F.stddev_samp("gap").alias("std_gap_days"),
    )
    m = F.col("mean_gap_days")
    name = (F.when(m == 1, "daily").when(m == 7, "weekly").when(m.between(28, 31), "monthly")
            .when(m.between(90, 92), "quarterly").when(m >= 365, "yearly").otherwise("unknown"))
    return stats.select("feed", "distinct_dates", "mean_gap_days", "std_gap_days", name.alias("granularity"))


def raw_dates(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The calendar day of every raw dated row, parsed as the cleaning steps parse it."""
    return {
        "retail_sales": raw["retail_sales"].select(date_from_key("system_calendar_key_N").alias("date")),
        "search_volume": raw["search_volume"].select(parse_day_first("date").alias("date")),
        "social_posts": raw["social_posts"].select(F.to_date(parse_timestamp_lenient("published_date")).alias("date")),
    }


def value_counts(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Rows per value as stored and their percent of all rows."""
    counts = df.groupBy(F.col(col).alias(name or col)).agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(counts, "rows", name="pct")


def products_per_vendor(product_vendor: DataFrame) -> DataFrame:
    """Listings and distinct products per non-null vendor, with the vendor's share of listings."""
    listed = product_vendor.where(F.col("Vendor").isNotNull())
    counts = listed.groupBy(F.col("Vendor").alias("vendor")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("PRODUCT_ID").alias("products")
    )
    return share_of_total(counts, "rows", name="pct")


def theme_coverage(theme_list: DataFrame, product_theme: DataFrame, search: DataFrame, social: DataFrame) -> DataFrame:
    """Per listed theme: products claiming it and whether search and social rows mention it."""
    products = product_theme.groupBy("CLAIM_ID").agg(F.count_distinct("PRODUCT_ID").alias("products"))
    searched = search.select(F.col("Claim_ID").alias("CLAIM_ID")).distinct().withColumn("in_search", F.lit(True))
    posted = social.select(F.col("Theme_Id").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    out = (
        theme_list.join(products, "CLAIM_ID", "left")
        .join(searched, "CLAIM_ID", "left")
        .join(posted, F.col("CLAIM_ID").cast("double") == F.col("_t"), "left")
    )
    return out.select(
        F.col("CLAIM_ID").alias("theme_id"),
        F.col("Claim_Name").alias("theme_name"),
        F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
        F.coalesce("in_search", F.lit(False)).alias("in_search"),
        F.col("_t").isNotNull().alias("in_social"),
    )


def grain_check(layers: dict[str, DataFrame], keys=("date", "theme_name")) -> DataFrame:
    """Row count against distinct key count per layer; grouped layers carry their row counts in ``rows``."""
    return _union([
        df.agg((F.coalesce(F.sum("rows"), F.lit(0)) if "rows" in df.columns else F.count(F.lit(1))).alias("rows"), F.count_distinct(*keys).alias("keys")).select(
            F.lit(name).alias("layer"), "rows", "keys", (F.col("rows") == F.col("keys")).alias("is_unique")
        )
        for name, df in layers.items()
    ])


def search_theme_coverage(raw_search: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct themes per platform and year, plus per platform over all years (year null).

    One ``rollup`` computes both grains in a single aggregation; the
    approximate form uses HyperLogLog++ sketches of relative error ``rsd``.
    """
    rows = raw_search.select("platform", F.year(parse_day_first("date")).alias("year"), "Claim_ID")
    count = F.approx_count_distinct("Claim_ID", rsd) if approx else F.count_distinct("Claim_ID")
    out = rows.rollup("platform", "year").agg(count.alias("themes"), F.grouping("platform").alias("_g"))
    return out.where(F.col("_g") == 0).select("platform", F.col("year").cast("int").alias("year"), "themes")


# --- equivalent SQL (DuckDB) ----------------------------------------------------

MEASURES = (
    ("retail_sales", "sales_dollars_value"),
    ("retail_sales", "sales_units_value"),
    ("retail_sales", "sales_lbs_value"),
    ("search_volume", "searchVolume"),
    ("social_posts", "total_post"),
)

DISTRIBUTION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
  stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
  100.0 * count_if({c} = 0) / count({c}) AS zero_pct, skewness({c}) AS skewness, kurtosis({c}) AS kurtosis
FROM {t}""" for t, c in MEASURES)

ZERO_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} = 0) AS zeros, "
    f"100.0 * count_if({c} = 0) / count(*) AS zero_pct FROM {t}" for t, c in MEASURES)

MEASURE_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS prob, "
    f"CAST(quantile_cont({c}, {p}) AS DOUBLE) AS value FROM retail_sales"
    for c in ("sales_dollars_value", "sales_units_value", "sales_lbs_value") for p in PROBS)

IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(sales_dollars_value, 0.25) AS q1, quantile_cont(sales_dollars_value, 0.75) AS q3
           FROM retail_sales)
SELECT r.* FROM retail_sales r, q
WHERE r.sales_dollars_value < q1 - 1.5 * (q3 - q1) OR r.sales_dollars_value > q3 + 1.5 * (q3 - q1)"""

BOX_STATS_SQL = """
WITH q AS (SELECT quantile_cont(sales_dollars_value, 0.25) AS q1, quantile_cont(sales_dollars_value, 0.5) AS med,
                  quantile_cont(sales_dollars_value, 0.75) AS q3 FROM retail_sales)
SELECT count(v) AS n, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
       any_value(q3 - q1) AS iqr,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM (SELECT sales_dollars_value AS v FROM retail_sales), q"""

LARGE_SALES_BOX_STATS_SQL = BOX_STATS_SQL.replace("retail_sales", "(FROM retail_sales WHERE sales_dollars_value > 1000000)")

PLATFORM_COUNTS_SQL = """
SELECT platform, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM search_volume GROUP BY platform"""

PRODUCTS_PER_VENDOR_SQL = """
SELECT Vendor AS vendor, count(*) AS rows, count(DISTINCT PRODUCT_ID) AS products,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM product_vendor WHERE Vendor IS NOT NULL GROUP BY Vendor"""

THEME_COVERAGE_SQL = """
SELECT t.CLAIM_ID AS theme_id, t.Claim_Name AS theme_name,
       (SELECT count(DISTINCT PRODUCT_ID) FROM product_theme p WHERE p.CLAIM_ID = t.CLAIM_ID) AS products,
       EXISTS (SELECT 1 FROM search_volume s WHERE s.Claim_ID = t.CLAIM_ID) AS in_search,
       EXISTS (SELECT 1 FROM social_posts o WHERE o.Theme_Id = t.CLAIM_ID) AS in_social
FROM theme_list t"""

GRAIN_CHECK_SQL = with_merged("""
SELECT 'merged_sales' AS layer, count(*) AS rows, count(DISTINCT (date, theme_name)) AS keys,
       count(*) = count(DISTINCT (date, theme_name)) AS is_unique FROM merged_sales
UNION ALL SELECT 'merged_search', count(*), count(DISTINCT (date, theme_name)),
       count(*) = count(DISTINCT (date, theme_name)) FROM merged_search
UNION ALL SELECT 'merged_social', count(*), count(DISTINCT (date, theme_name)),
       count(*) = count(DISTINCT (date, theme_name)) FROM merged_social""")

SEARCH_THEME_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT "date", platform, searchVolume, Claim_ID FROM search_volume),
y AS (SELECT platform, CAST(year(strptime("date", '%d-%m-%Y')) AS INTEGER) AS year, Claim_ID FROM d)
SELECT platform, year, count(DISTINCT Claim_ID) AS themes FROM y GROUP BY platform, year
UNION ALL
SELECT platform, CAST(NULL AS INTEGER), count(DISTINCT Claim_ID) FROM y GROUP BY platform"""

TIME_GRANULARITY_SQL = """
WITH d AS (
  SELECT DISTINCT 'retail_sales' AS feed, CAST(strptime(CAST(system_calendar_key_N AS VARCHAR), '%Y%m%d') AS DATE) AS date
  FROM retail_sales
  UNION SELECT 'search_volume', CAST(strptime("date", '%d-%m-%Y') AS DATE) FROM search_volume
  UNION SELECT 'social_posts', CAST(coalesce(try_strptime(published_date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(published_date, '%Y-%m-%d'), try_strptime(published_date, '%m/%d/%Y')) AS DATE)
  FROM social_posts),
g AS (SELECT feed, date, date - lag(date) OVER (PARTITION BY feed ORDER BY date) AS gap FROM d WHERE date IS NOT NULL),
s AS (SELECT feed, count(*) AS distinct_dates, avg(gap) AS mean_gap_days, stddev_samp(gap) AS std_gap_days
      FROM g GROUP BY feed)
SELECT *, CASE WHEN mean_gap_days = 1 THEN 'daily' WHEN mean_gap_days = 7 THEN 'weekly'
               WHEN mean_gap_days BETWEEN 28 AND 31 THEN 'monthly' WHEN mean_gap_days BETWEEN 90 AND 92 THEN 'quarterly'
               WHEN mean_gap_days >= 365 THEN 'yearly' ELSE 'unknown' END AS granularity
FROM s"""


def _sql_present(c: str, dtype) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if _is_float(dtype) else c


def _sql_missing(c: str, dtype) -> str:
    cond = f"{c} IS NULL"
    if _is_float(dtype):
        cond += f" OR isnan({c})"
    if isinstance(dtype, T.StringType):
        cond += f" OR {c} = 'NA'"
    return cond


def _q(c: str) -> str:
    return f'"{c}"'


def table_shapes_sql(raw_schemas: dict[str, T.StructType]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows, CAST({len(s.fields)} AS INTEGER) AS columns FROM {t}"
        for t, s in raw_schemas.items())


def variable_summary_sql(raw_schemas: dict[str, T.StructType]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
        f"'{f.dataType.simpleString()}' AS data_type, count({_sql_present(_q(f.name), f.dataType)}) AS non_null, "
        f"count(DISTINCT {_sql_present(_q(f.name), f.dataType)}) AS \"distinct\" FROM {t}"
        for t, s in raw_schemas.items() for i, f in enumerate(s.fields))


def missing_summary_sql(raw_schemas: dict[str, T.StructType]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
        f"count_if({_sql_missing(_q(f.name), f.dataType)}) AS missing, "
        f"100.0 * count_if({_sql_missing(_q(f.name), f.dataType)}) / count(*) AS missing_pct FROM {t}"
        for t, s in raw_schemas.items() for f in s.fields)


def _sql_pairs(s: T.StructType):
    fields = s.fields
    for i, a in enumerate(fields):
        for b in fields[i + 1:]:
            if a.dataType == b.dataType:
                yield a.name, b.name


def duplicate_columns_sql(raw_schemas: dict[str, T.StructType]) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b FROM {t} "
        f"HAVING coalesce(bool_and({_q(a)} IS NOT DISTINCT FROM {_q(b)}), true)"
        for t, s in raw_schemas.items() for a, b in _sql_pairs(s)]
    return "\nUNION ALL\n".join(parts)


def health_summary_sql(raw_schemas: dict[str, T.StructType]) -> str:
    parts = []
    for t, s in raw_schemas.items():
        n = len(s.fields)
        numeric = sum(isinstance(f.dataType, NUMERIC_TYPES) for f in s.fields)
        missing = " + ".join(f"count_if({_sql_missing(_q(f.name), f.dataType)})" for f in s.fields)
        pairs = list(_sql_pairs(s))
        flags = []
        for f in s.fields:
            earlier = [f"coalesce(bool_and({_q(a)} IS NOT DISTINCT FROM {_q(b)}), true)" for a, b in pairs if b == f.name]
            if earlier:
                flags.append("CAST((" + " OR ".join(earlier) + ") AS INTEGER)")
        dup_cols = " + ".join(flags) if flags else "0"
        cols = ", ".join(_q(f.name) for f in s.fields)
        parts.append(
            f"SELECT '{t}' AS table_name, CAST({100.0 * numeric / n} AS DOUBLE) AS numeric_pct, "
            f"100.0 * ({missing}) / (count(*) * {n}) AS missing_pct, "
            f"100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t}))) / count(*) AS duplicate_row_pct, "
            f"100.0 * ({dup_cols}) / {n} AS duplicate_col_pct FROM {t}")
    return "\nUNION ALL\n".join(parts)
