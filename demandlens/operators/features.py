"""Modelling table, reproducible splits and feature encoding.

The modelling table holds one row per (week, theme) with the client's and
competitors' sales beside search and social signals.  Splits, folds and
samples are a hash of a seed and the row keys, so they never depend on
partitioning or order and can be reproduced in any SQL engine.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.scalar import ratio, unit_hash
from demandlens.operators.prepare import CLIENT, with_merged
from demandlens.operators.quantiles import exact_quantiles

KEYS = ["date", "theme_name"]
TARGET = "client_lbs_value"
VOLUMES = ["google_searchVolume", "chewy_searchVolume", "amazon_searchVolume", "walmart_searchVolume",
           "total_searchVolume"]

# Numeric model inputs in their fixed order; Chewy and total volume are left out.
BASE_FEATURES = [
    "client_unit_price", "competitor_unit_price", "client_dollars_value", "client_units_value",
    "competitor_dollars_value", "competitor_units_value", "google_searchVolume", "amazon_searchVolume",
    "walmart_searchVolume", "total_post",
]
DATE_FEATURES = ["year", "month", "quarter"]
# The four inputs the tuned tree models are refitted on.
KEY_FEATURES = ["client_unit_price", "competitor_unit_price", "total_post", "google_searchVolume"]

SPLIT_SEED = 42
SAMPLE_SEED = 0
FOLD_SEED = 7


def modelling_table(sales: DataFrame, search: DataFrame, social: DataFrame, client: str = CLIENT) -> DataFrame:
    """Client and competitor sales per (week, theme) beside search volumes and posts.

    Each feed is reduced to one row per (date, theme_name) before the inner
    joins, so only weeks present in all three feeds remain, which also
    limits the table to the common themes.  Competitors are the rows with a
    known vendor other than the client.
    """
    is_client = F.col("vendor") == client
    is_rival = F.col("vendor").isNotNull() & (F.col("vendor") != client)

    def total(cond: Column, c: str, zero) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(zero))

    s = sales.groupBy(*KEYS).agg(
        total(is_client, "sales_lbs_value", 0.0).alias("client_lbs_value"),
        total(is_client, "sales_dollars_value", 0.0).alias("client_dollars_value"),
        total(is_client, "sales_units_value", 0).alias("client_units_value"),
        total(is_rival, "sales_dollars_value", 0.0).alias("competitor_dollars_value"),
        total(is_rival, "sales_units_value", 0).alias("competitor_units_value"),
    )
    g = search.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in VOLUMES])
    p = social.groupBy(*KEYS).agg(F.sum("total_post").alias("total_post"))
    return s.join(g, KEYS).join(p, KEYS)


def add_unit_prices(df: DataFrame) -> DataFrame:
    """Dollars over units for client and competitors; null when units are 0."""
    return df.withColumns({
        "client_unit_price": ratio("client_dollars_value", "client_units_value"),
        "competitor_unit_price": ratio("competitor_dollars_value", "competitor_units_value"),
    })


def split_rows(df: DataFrame, test_size: float = 0.3, seed: int = SPLIT_SEED, keys=KEYS) -> DataFrame:
    """Label each row 'train' or 'test' by a hash of the seed and its keys."""
    return df.withColumn("split", F.when(unit_hash(seed, *keys) < test_size, "test").otherwise("train"))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED, keys=KEYS) -> DataFrame:
    """Reproducible row sample: a row is kept when the hash of seed and keys is below ``fraction``."""
    return df.where(unit_hash(seed, *keys) < fraction)


def fold_of(seed: int = FOLD_SEED, folds: int = 2, keys=KEYS) -> Column:
    """Cross-validation fold fixed by a hash of the seed and the row keys."""
    return F.floor(unit_hash(seed, *keys) * folds).cast("int")


def theme_levels(split_table: DataFrame) -> list[str]:
    """Theme names seen in training rows, in code point order (a short category list)."""
    rows = split_table.where(F.col("split") == "train").select("theme_name").distinct().orderBy("theme_name")
    return [r.theme_name for r in rows.collect()]


def indicator_name(level: str) -> str:
    return f"theme={level}"


def _indicators(levels: list[str]) -> dict[str, str]:
    """Numbered column of each theme indicator; the first level has none."""
    return {f"theme_{i}": level for i, level in enumerate(levels[1:], 1)}


def encoder(levels: list[str]) -> SQLTransformer:
    """The encoding as a stage that is saved with a model: date parts and theme indicators beside a table's own columns."""
    parts = [f"CAST({part}(date) AS DOUBLE) AS {part}" for part in DATE_FEATURES]
    for column, level in _indicators(levels).items():
        literal = level.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"IF(theme_name <=> '{literal}', 1D, 0D) AS {column}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def encode(split_table: DataFrame, levels: list[str], exclude=()) -> tuple[DataFrame, dict[str, str]]:
    """Wide feature columns: numeric inputs, date parts and theme indicators.

    Indicators drop the first training level; unseen or missing themes
    encode as all zeros.  Returns the table and the feature name of each
    input column, in order; indicator columns are numbered, as a theme name
    may hold characters that a column name may not.  ``exclude`` leaves out
    features by name, such as sales of the same week that give the target away.
    """
    names = {c: c for c in BASE_FEATURES + DATE_FEATURES} | {c: indicator_name(level) for c, level in _indicators(levels).items()}
    return encoder(levels).transform(split_table), {c: name for c, name in names.items() if name not in exclude}


def feature_long(encoded: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row per (date, theme_name, feature) with the value as a double."""
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(c).cast("double").alias("value")) for c, name in names.items()])
    return encoded.select(*KEYS, F.inline(entries))


def complete_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows with no null among the named features."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(f"`{n}`").isNotNull()
    return df.where(cond)


def price_deciles(df: DataFrame, col: str = "client_unit_price", q: int = 10) -> DataFrame:
    """Equal-count bins of ``col`` closed on the right; the first bin includes the minimum.

    Edges are exact interpolated quantiles computed once as a scalar
    subquery.  Repeated edges make the job fail rather than return
    ambiguous bins.
    """
    probs = [i / q for i in range(q + 1)]
    edges = df.select(F.percentile(F.col(col).cast("double"), F.array(*map(F.lit, probs)))).scalar()
    x = F.col(col)
    # Inner edges strictly below the value; the subquery is evaluated once and reused.
    b = sum(((F.element_at(edges, i) < x).cast("int") for i in range(2, q + 1)), F.lit(0))
    repeated = F.size(F.array_distinct(edges)) < F.size(edges)
    # a filter, so that counting the rows fails too
    unique = F.when(repeated, F.raise_error(F.lit("price bins have repeated edges")).cast("boolean")).otherwise(F.lit(True))
    bin_ = F.when(x.isNotNull(), b)
    out = df.where(unique).select(*KEYS, x.alias(col), bin_.alias("bin"))
    return out.select(
        *KEYS, col, "bin",
        F.element_at(edges, F.col("bin") + 1).alias("lower"),
        F.element_at(edges, F.col("bin") + 2).alias("upper"),
    )


def price_band_share(table: DataFrame, sales: DataFrame) -> DataFrame:
    """The client's share of pounds in each decile of its unit price.

    ``table`` is the modelling table with unit prices; the total counts the pounds that all vendors
    sold in a band's weeks and themes, from merged ``sales``.
    """
    bands = price_deciles(table).where("bin IS NOT NULL").select(*KEYS, "bin", "lower", "upper")
    pounds = sales.groupBy(*KEYS).agg(F.sum("sales_lbs_value").alias("_lbs"))
    return bands.join(table.select(*KEYS, TARGET), KEYS).join(pounds, KEYS, "left").groupBy("bin", "lower", "upper").agg(
        F.sum(TARGET).alias("client_lbs"), F.coalesce(F.sum("_lbs"), F.lit(0.0)).alias("total_lbs"),
    ).withColumn("client_share", ratio("client_lbs", "total_lbs"))


def key_drivers(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Pearson correlation of each numeric column with the target; undefined ones are left out."""
    numeric = [f.name for f in df.schema.fields
               if f.name != target and f.dataType.typeName() in ("long", "integer", "double", "float")]
    y = F.col(target).cast("double")
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs.append(F.corr(x, y).alias(f"r_{c}"))
        aggs.append(F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n_{c}"))
    row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"r_{c}").alias("correlation"), F.col(f"n_{c}").alias("n"))
        for c in numeric
    ])
    out = row.select(F.inline(entries))
    return out.where(F.col("correlation").isNotNull() & ~F.isnan("correlation") & (F.col("n") >= 2))


def outlier_bounds(df: DataFrame, cols, method: str = "mean", k: float = 3.0,
                   lb: float = 0.01, ub: float = 0.99) -> dict[str, tuple[Column, Column]]:
    """Lower and upper bound per column.

    ``method='mean'``: mean -/+ ``k`` sample standard deviations, as a scalar
    subquery evaluated once.  ``method='percentile'``: the exact ``lb``
    and ``ub`` quantiles of the column's values.
    """
    bounds = {}
    if method == "percentile":
        q = exact_quantiles(df, list(cols), (lb, ub))
        for c in cols:
            bounds[c] = (F.lit(q[(c, lb)]).cast("double"), F.lit(q[(c, ub)]).cast("double"))
        return bounds
    if method != "mean":
        raise ValueError(f"unknown method {method!r}")
    ends = [F.avg(c) + F.lit(side * k) * F.stddev_samp(c) for c in cols for side in (-1, 1)]
    found = df.agg(F.array(*ends)).scalar()  # one aggregate for all columns
    return {c: (found[2 * i], found[2 * i + 1]) for i, c in enumerate(cols)}


def cap_outliers(df: DataFrame, cols=("sales_dollars_value", "sales_lbs_value"), method: str = "mean",
                 k: float = 3.0, lb: float = 0.01, ub: float = 0.99, drop: bool = False) -> DataFrame:
    """Cap each column at its bounds, keeping every row and null; or, with ``drop``, drop rows beyond them.

    Bounds come from ``outlier_bounds``: by default mean -/+ 3 sample
    standard deviations.  A dropped row is one with any column strictly
    outside its bounds; nulls are never outside.
    """
    bounds = outlier_bounds(df, cols, method, k, lb, ub)
    if drop:
        outside = F.lit(False)
        for c, (lo, hi) in bounds.items():
            outside = outside | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
        return df.where(~outside)
    caps = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c)
        caps[c] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return df.withColumns(caps)


# --- equivalent SQL (DuckDB) ----------------------------------------------------

_MODELLING_CTE = """
, s AS (
  SELECT date, theme_name,
    coalesce(sum(CASE WHEN vendor = 'A' THEN sales_lbs_value END), 0) AS client_lbs_value,
    coalesce(sum(CASE WHEN vendor = 'A' THEN sales_dollars_value END), 0) AS client_dollars_value,
    CAST(coalesce(sum(CASE WHEN vendor = 'A' THEN sales_units_value END), 0) AS BIGINT) AS client_units_value,
    coalesce(sum(CASE WHEN vendor <> 'A' THEN sales_dollars_value END), 0) AS competitor_dollars_value,
    CAST(coalesce(sum(CASE WHEN vendor <> 'A' THEN sales_units_value END), 0) AS BIGINT) AS competitor_units_value
  FROM merged_sales GROUP BY 1, 2),
g AS (
  SELECT date, theme_name, CAST(sum(google_searchVolume) AS BIGINT) AS google_searchVolume,
    CAST(sum(chewy_searchVolume) AS BIGINT) AS chewy_searchVolume,
    CAST(sum(amazon_searchVolume) AS BIGINT) AS amazon_searchVolume,
    CAST(sum(walmart_searchVolume) AS BIGINT) AS walmart_searchVolume,
    CAST(sum(total_searchVolume) AS BIGINT) AS total_searchVolume
  FROM merged_search GROUP BY 1, 2),
o AS (SELECT date, theme_name, CAST(sum(total_post) AS BIGINT) AS total_post FROM merged_social GROUP BY 1, 2),
mt AS (SELECT * FROM s JOIN g USING (date, theme_name) JOIN o USING (date, theme_name)),
h AS (SELECT *,
  CAST(('0x' || substr(md5('42|' || CAST(date AS VARCHAR) || '|' || theme_name), 1, 8)) AS UBIGINT) / 4294967296.0 AS u42,
  CAST(('0x' || substr(md5('0|' || CAST(date AS VARCHAR) || '|' || theme_name), 1, 8)) AS UBIGINT) / 4294967296.0 AS u0
  FROM mt),
sp AS (SELECT date, theme_name, client_lbs_value, client_dollars_value, client_units_value, competitor_dollars_value,
  competitor_units_value, google_searchVolume, chewy_searchVolume, amazon_searchVolume, walmart_searchVolume,
  total_searchVolume, total_post,
  CASE WHEN client_units_value <> 0 THEN client_dollars_value / client_units_value END AS client_unit_price,
  CASE WHEN competitor_units_value <> 0 THEN competitor_dollars_value / competitor_units_value END AS competitor_unit_price,
  CASE WHEN u42 < 0.3 THEN 'test' ELSE 'train' END AS split
  FROM h)
"""

MODELLING_TABLE_SQL = with_merged(_MODELLING_CTE + "SELECT * FROM mt")
SPLIT_MODELLING_TABLE_SQL = with_merged(_MODELLING_CTE + "SELECT * FROM sp")
SAMPLE_FRACTION_SQL = with_merged(_MODELLING_CTE + "SELECT * EXCLUDE (u42, u0) FROM h WHERE u0 < 0.1")
PRICE_DECILES_SQL = with_merged(_MODELLING_CTE + """
, e AS (SELECT quantile_cont(client_unit_price, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges FROM sp),
b AS (SELECT date, theme_name, client_unit_price, edges,
        CASE WHEN client_unit_price IS NOT NULL THEN
          CAST(len(list_filter(edges[2:10], lambda x: x < client_unit_price)) AS INTEGER) END AS bin
      FROM sp, e)
SELECT date, theme_name, client_unit_price, bin, edges[bin + 1] AS lower, edges[bin + 2] AS upper FROM b""")

_DRIVER_COLUMNS = ["client_dollars_value", "client_units_value", "competitor_dollars_value", "competitor_units_value",
                   "google_searchVolume", "chewy_searchVolume", "amazon_searchVolume", "walmart_searchVolume",
                   "total_searchVolume", "total_post", "client_unit_price", "competitor_unit_price"]

KEY_DRIVERS_SQL = with_merged(_MODELLING_CTE + "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, corr(CAST({c} AS DOUBLE), client_lbs_value) AS correlation, "
    f"count_if({c} IS NOT NULL AND client_lbs_value IS NOT NULL) AS n FROM sp" for c in _DRIVER_COLUMNS)
    + ") WHERE correlation IS NOT NULL AND NOT isnan(correlation) AND n >= 2")

CAP_OUTLIERS_SQL = with_merged("""
, st AS (SELECT avg(sales_dollars_value) AS md, stddev_samp(sales_dollars_value) AS sd,
                avg(sales_lbs_value) AS ml, stddev_samp(sales_lbs_value) AS sl FROM clean_sales)
SELECT date, product_id,
  CASE WHEN sales_dollars_value < md - 3 * sd THEN md - 3 * sd
       WHEN sales_dollars_value > md + 3 * sd THEN md + 3 * sd ELSE sales_dollars_value END AS sales_dollars_value,
  sales_units_value,
  CASE WHEN sales_lbs_value < ml - 3 * sl THEN ml - 3 * sl
       WHEN sales_lbs_value > ml + 3 * sl THEN ml + 3 * sl ELSE sales_lbs_value END AS sales_lbs_value
FROM clean_sales, st""")
