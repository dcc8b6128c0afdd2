"""Cleaning, weekly roll-up and merging of the raw feeds.

The six raw feeds are standardised to common key names (``date``,
``product_id``, ``theme_id``, ``vendor``, ``theme_name``), sales zeros are
imputed from each product's own rates, search and social rows are rolled up
to Saturday-ending weeks, and the three feeds are joined to vendors and
themes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import (
    date_from_key,
    parse_day_first,
    parse_timestamp_lenient,
    week_ending,
)
from demandlens.functions.scalar import row_total
from demandlens.operators.relational import evenly_dealt
from demandlens.sources.schemas import PLATFORMS

CLIENT = "A"

SALES_COLUMNS = ["date", "product_id", "sales_dollars_value", "sales_units_value", "sales_lbs_value"]
SEARCH_VOLUMES = [f"{p}_searchVolume" for p in PLATFORMS] + ["total_searchVolume"]


# --- standardisation -------------------------------------------------------


def standardize_sales(raw: DataFrame) -> DataFrame:
    """Parse the ``yyyyMMdd`` key into ``date``; the day is never moved."""
    return raw.select(
        date_from_key("system_calendar_key_N").alias("date"),
        "product_id",
        "sales_dollars_value",
        "sales_units_value",
        "sales_lbs_value",
    )


def standardize_vendors(raw: DataFrame) -> DataFrame:
    """``PRODUCT_ID, Vendor`` as ``product_id, vendor``; blank spreadsheet columns dropped.

    Vendor codes are kept as stored: ``'A '`` and ``'a'`` are not the client.
    """
    return raw.select(F.col("PRODUCT_ID").alias("product_id"), F.col("Vendor").alias("vendor"))


def standardize_product_themes(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("PRODUCT_ID").alias("product_id"), F.col("CLAIM_ID").alias("theme_id"))


def standardize_themes(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("CLAIM_ID").alias("theme_id"), F.col("Claim_Name").alias("theme_name"))


# --- sales imputation -----------------------------------------------------


def _not_zero(c: str | Column) -> Column:
    # A missing measure is "not zero", so it survives and its units count as donor units.
    return ~(F.col(c) if isinstance(c, str) else c).eqNullSafe(0)


def has_measures(*measures: str | Column) -> Column:
    """Whether none of a sale's measures is exactly 0."""
    return reduce(Column.__and__, map(_not_zero, measures))


MEASURES = ("sales_lbs_value", "sales_dollars_value")


def rate_sums(sales: DataFrame, measures=MEASURES, units: str = "sales_units_value", key: str = "product_id") -> DataFrame:
    """Per product, each measure's total and units over the rows whose measure is not 0.

    One aggregate serves all measures, and map-side partial aggregation keeps a hot product cheap.
    The sums of several batches add up to those of all their rows.
    """
    aggs = []
    for m in measures:
        aggs.append(F.coalesce(F.sum(F.when(_not_zero(m), F.col(m))), F.lit(0.0)).alias(f"_{m}_num"))
        aggs.append(F.sum(F.when(_not_zero(m), F.col(units))).alias(f"_{m}_den"))
    return sales.groupBy(key).agg(*aggs)


def rates_of(sums: DataFrame, measures=MEASURES, key: str = "product_id") -> DataFrame:
    """Rates from ``rate_sums``: a ratio of sums, null without donor rows or when their units add to 0."""
    return sums.select(key, *[F.when(F.col(f"_{m}_den") != 0, F.col(f"_{m}_num") / F.col(f"_{m}_den")).alias(f"_{m}_rate")
                              for m in measures])


def product_rates(sales: DataFrame) -> DataFrame:
    """Per product and measure, ``sum(measure) / sum(units)`` over the rows whose measure is not 0."""
    return rates_of(rate_sums(sales))


# Parts that every product's sales are dealt into.
PARTS = 32


def parted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join in which no key of ``big`` sits in one task.

    A hash of the whole row deals the rows of every key into ``PARTS`` parts,
    the same way when a task is repeated; ``small`` is repeated once per part.
    ``big`` is scanned once, and all keys take the same path.
    """
    part = F.pmod(F.xxhash64(*big.columns), F.lit(PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return big.withColumn("_part", part).join(small.withColumn("_part", parts), [key, "_part"], how).drop("_part")


def impute_zero_by_rate(measure: str, units: str = "sales_units_value") -> Column:
    """A zero becomes ``rate * units``; it stays 0 when the product has no rate."""
    rate = F.col(f"_{measure}_rate")
    return (
        F.when(F.col(measure) == 0, F.coalesce(rate * F.col(units), F.lit(0.0)))
        .otherwise(F.col(measure))
        .alias(measure)
    )


def clean_sales(raw_sales: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Processed sales: both imputations, then rows still 0 in either measure dropped.

    Units never change, so the two imputations are independent and share one
    rate aggregate, joined back on ``product_id``.  Rows with a missing
    measure are kept with the gap.  Repeated rows stay repeated.  ``counts``
    observes ``raw_rows`` and ``clean_rows`` while the result is written.
    """
    sales = standardize_sales(raw_sales)
    return apply_rates(sales, product_rates(sales), counts=counts)


def apply_rates(sales: DataFrame, rates: DataFrame, extra: list[str] | None = None, how: str = "left",
                counts: Observation | None = None) -> DataFrame:
    """Impute zeros of standardised sales from per-product rates, then drop rows still zero.

    ``extra`` columns of ``rates`` (such as a vendor and theme) are carried along.
    """
    joined = parted_join(sales, rates, "product_id", how)
    imputed = joined.select(
        "date",
        "product_id",
        impute_zero_by_rate("sales_dollars_value"),
        "sales_units_value",
        impute_zero_by_rate("sales_lbs_value"),
        *(extra or []),
    )
    if counts is not None:
        imputed = imputed.observe(counts, F.count(F.lit(1)).alias("raw_rows"), F.count_if(has_measures(*MEASURES)).alias("clean_rows"))
    return imputed.where(has_measures(*MEASURES))


def merged_sales(raw_sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Clean sales with vendors and themes, straight from the raw rows in one join.

    The product rates are joined to the bridge first (both are per product),
    so each sale meets its rates and its themes in a single join; inner-join
    fan-out and imputation commute because imputation only reads the sale's
    own columns and its product's rates.
    """
    sales = standardize_sales(raw_sales)
    dim = product_rates(sales).join(bridge, "product_id")
    return apply_rates(sales, dim, ["vendor", "theme_id", "theme_name"], how="inner")


def sales_groups(raw_sales: DataFrame, by_date: bool = True) -> DataFrame:
    """Processed sales pre-aggregated to one row per (product, day), split by zero pattern.

    Equal to summing ``clean_sales`` per (product_id, date), with ``rows``
    the number of surviving rows; with ``by_date=False`` per product only,
    for analyses that never look at the date (the date key is then not even
    read).  The raw rows are reduced map-side
    before anything is shuffled: a product holding a third of all rows
    becomes a handful of rows per day.  This works because imputation is
    linear in units (the zeros of one product and day sum to ``rate *
    units``) and whether a row survives depends only on its zero pattern
    and its product's rates, so both apply to the groups.
    """
    sales = standardize_sales(raw_sales)
    keys = ["product_id", "date"] if by_date else ["product_id"]
    lz = F.col("sales_lbs_value").eqNullSafe(0)
    dz = F.col("sales_dollars_value").eqNullSafe(0)
    uz = F.col("sales_units_value") == 0
    parts = sales.groupBy(*keys, lz.alias("_lz"), dz.alias("_dz"), uz.alias("_uz")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("sales_lbs_value").alias("_lbs"),
        F.sum("sales_dollars_value").alias("_dol"),
        F.sum("sales_units_value").alias("_units"),
    )
    # Donor sums per product over its groups: a window, so the raw rows are
    # scanned once; a product's groups are bounded by days times patterns.
    product = Window.partitionBy("product_id")
    donor_sums = {
        "_ln": F.coalesce(F.sum(F.when(~F.col("_lz"), F.col("_lbs"))).over(product), F.lit(0.0)),
        "_ld": F.sum(F.when(~F.col("_lz"), F.col("_units"))).over(product),
        "_dn": F.coalesce(F.sum(F.when(~F.col("_dz"), F.col("_dol"))).over(product), F.lit(0.0)),
        "_dd": F.sum(F.when(~F.col("_dz"), F.col("_units"))).over(product),
    }
    j = parts.withColumns(donor_sums).withColumns({
        "_rl": F.when(F.col("_ld") != 0, F.col("_ln") / F.col("_ld")),
        "_rd": F.when(F.col("_dd") != 0, F.col("_dn") / F.col("_dd")),
    })

    def survives(zero: str, rate: str):
        return ~F.col(zero) | (~F.col("_uz") & F.col(rate).isNotNull() & (F.col(rate) != 0))

    return j.where(survives("_lz", "_rl") & survives("_dz", "_rd")).select(
        *keys[1:],
        "product_id",
        F.col("_n").alias("rows"),
        F.when(F.col("_dz"), F.col("_rd") * F.col("_units")).otherwise(F.col("_dol")).alias("sales_dollars_value"),
        F.col("_units").alias("sales_units_value"),
        F.when(F.col("_lz"), F.col("_rl") * F.col("_units")).otherwise(F.col("_lbs")).alias("sales_lbs_value"),
    )


# --- search and social roll-ups ---------------------------------------------


def dedup_search(raw_search: DataFrame) -> DataFrame:
    """Drop the spare week and year columns, then exact repeated rows (nulls equal)."""
    return evenly_dealt(raw_search.select("date", "platform", "searchVolume", "Claim_ID")).dropDuplicates()


def weekly_search(raw_search: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Search volume per Saturday-ending week and theme, one column per listed platform plus their total.

    Platforms compare exactly as stored.  Any other platform adds nothing but
    still creates the week's row; a listed platform with no rows gives 0.
    Conditional sums replace a pivot, so the plan is a single aggregation.
    """
    rows = dedup_search(raw_search).select(
        week_ending(parse_day_first("date")).alias("date"),
        F.col("Claim_ID").alias("theme_id"),
        "platform",
        "searchVolume",
    )
    cols = [f"{p}_searchVolume" for p in platforms]
    weekly = rows.groupBy("date", "theme_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("platform") == p, F.col("searchVolume"))), F.lit(0)).alias(c)
            for p, c in zip(platforms, cols)
        ]
    )
    return weekly.withColumn("total_searchVolume", row_total(*cols))


def parse_social(raw_social: DataFrame) -> DataFrame:
    """Theme id as a whole number and the post time parsed leniently (bad text gives null)."""
    return raw_social.select(
        parse_timestamp_lenient("published_date").alias("ts"),
        F.col("Theme_Id").cast("bigint").alias("theme_id"),
        "total_post",
    )


def complete_social(raw_social: DataFrame) -> DataFrame:
    """Parsed social rows of which nothing is missing or unreadable."""
    return parse_social(raw_social).dropna(how="any")


def distinct_social(raw_social: DataFrame) -> DataFrame:
    """Parsed social rows without incomplete and repeated ones.

    Repeats compare the parsed timestamp, so ``2019-03-04`` and
    ``03/04/2019`` are one row, while a row with a time of day differs from
    one without.
    """
    return evenly_dealt(complete_social(raw_social)).dropDuplicates(["ts", "theme_id", "total_post"])


def weekly_social(raw_social: DataFrame) -> DataFrame:
    """Posts per Saturday-ending week and theme over complete, distinct rows.  Unknown theme ids stay."""
    return distinct_social(raw_social).groupBy(week_ending(F.to_date("ts")).alias("date"), "theme_id").agg(
        F.sum("total_post").alias("total_post")
    )


# --- merging ------------------------------------------------------------------


def theme_names(raw_themes: DataFrame) -> DataFrame:
    """The theme lookup, broadcast: the theme list is a fixed short list."""
    return F.broadcast(standardize_themes(raw_themes))


def sales_bridge(raw_vendors: DataFrame, raw_product_themes: DataFrame, raw_themes: DataFrame) -> DataFrame:
    """Product to (vendor, theme, theme name), joined among the lookups before touching sales.

    Inner joins are associative, so joining the small lookups first lets the
    sales table pass through a single join on ``product_id``.  A product with
    several themes (or a repeated lookup row) yields several bridge rows.
    """
    return (
        standardize_vendors(raw_vendors)
        .join(standardize_product_themes(raw_product_themes), "product_id")
        .join(theme_names(raw_themes), "theme_id")
        .select("product_id", "vendor", "theme_id", "theme_name")
    )


def merge_sales(clean: DataFrame, bridge: DataFrame, skew_safe: bool = False) -> DataFrame:
    """One row per sale and theme; sales of products missing from either lookup are lost.

    Given ``sales_groups`` instead of row-level sales, the result keeps
    their ``rows`` column and serves every analysis that only sums.  With
    ``skew_safe`` (for row-level sales) no product sits in one task.
    """
    cols = [c for c in SALES_COLUMNS + ["rows"] if c in clean.columns]
    joined = parted_join(clean, bridge, "product_id") if skew_safe else clean.join(bridge, "product_id")
    return joined.select(*cols, "vendor", "theme_id", "theme_name")


def merge_weekly(weekly: DataFrame, raw_themes: DataFrame) -> DataFrame:
    """Attach theme names to a weekly search or social table; unknown theme ids are lost."""
    return weekly.join(theme_names(raw_themes), "theme_id").select(
        "date", "theme_id", *[c for c in weekly.columns if c not in ("date", "theme_id")], "theme_name"
    )


def common_themes(*merged: DataFrame, col: str = "theme_name") -> DataFrame:
    """Theme names present in every given merged feed, compared exactly."""
    out = merged[0].select(col)
    for df in merged[1:]:
        out = out.intersect(df.select(col))
    return out


def keep_keys(df: DataFrame, keys: DataFrame, on="theme_name", bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi-join; no key list reaches the driver).

    ``bounded`` marks a key set of proven small size, such as theme names
    (a subset of the fixed theme list), which is then broadcast.
    """
    return df.join(F.broadcast(keys) if bounded else keys, on, "left_semi")


def themes_with_products(themes: DataFrame, raw_product_themes: DataFrame) -> DataFrame:
    """The given themes (by ``theme_id``) that any product carries, each with its number of distinct ``products``."""
    carried = standardize_product_themes(raw_product_themes).groupBy("theme_id").agg(F.count_distinct("product_id").alias("products"))
    return themes.join(carried, "theme_id")


# --- equivalent SQL (DuckDB) ----------------------------------------------------

CLEAN_SALES_SQL = """
WITH s AS (
  SELECT CAST(strptime(CAST(system_calendar_key_N AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         product_id, sales_dollars_value, sales_units_value, sales_lbs_value
  FROM retail_sales),
r AS (
  SELECT product_id,
    coalesce(sum(CASE WHEN sales_lbs_value IS DISTINCT FROM 0 THEN sales_lbs_value END), 0) AS ln,
    sum(CASE WHEN sales_lbs_value IS DISTINCT FROM 0 THEN sales_units_value END) AS ld,
    coalesce(sum(CASE WHEN sales_dollars_value IS DISTINCT FROM 0 THEN sales_dollars_value END), 0) AS dn,
    sum(CASE WHEN sales_dollars_value IS DISTINCT FROM 0 THEN sales_units_value END) AS dd
  FROM s GROUP BY product_id),
i AS (
  SELECT s.date, s.product_id,
    CASE WHEN s.sales_dollars_value = 0
         THEN coalesce((CASE WHEN r.dd <> 0 THEN r.dn / r.dd END) * s.sales_units_value, 0)
         ELSE s.sales_dollars_value END AS sales_dollars_value,
    s.sales_units_value,
    CASE WHEN s.sales_lbs_value = 0
         THEN coalesce((CASE WHEN r.ld <> 0 THEN r.ln / r.ld END) * s.sales_units_value, 0)
         ELSE s.sales_lbs_value END AS sales_lbs_value
  FROM s LEFT JOIN r USING (product_id))
SELECT * FROM i
WHERE sales_dollars_value IS DISTINCT FROM 0 AND sales_lbs_value IS DISTINCT FROM 0
"""

WEEKLY_SEARCH_SQL = """
WITH d AS (SELECT DISTINCT "date", platform, searchVolume, Claim_ID FROM search_volume),
w AS (
  SELECT CAST(strptime("date", '%d-%m-%Y') AS DATE) AS day, platform, searchVolume, Claim_ID FROM d)
SELECT CAST(day + CAST(6 - dayofweek(day) AS INTEGER) AS DATE) AS date, Claim_ID AS theme_id,
  CAST(coalesce(sum(CASE WHEN platform = 'google' THEN searchVolume END), 0) AS BIGINT) AS google_searchVolume,
  CAST(coalesce(sum(CASE WHEN platform = 'chewy' THEN searchVolume END), 0) AS BIGINT) AS chewy_searchVolume,
  CAST(coalesce(sum(CASE WHEN platform = 'amazon' THEN searchVolume END), 0) AS BIGINT) AS amazon_searchVolume,
  CAST(coalesce(sum(CASE WHEN platform = 'walmart' THEN searchVolume END), 0) AS BIGINT) AS walmart_searchVolume,
  CAST(coalesce(sum(CASE WHEN platform IN ('google', 'chewy', 'amazon', 'walmart') THEN searchVolume END), 0)
       AS BIGINT) AS total_searchVolume
FROM w GROUP BY 1, 2
"""

WEEKLY_SOCIAL_SQL = """
WITH p AS (
  SELECT coalesce(try_strptime(published_date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(published_date, '%Y-%m-%d'),
                  try_strptime(published_date, '%m/%d/%Y')) AS ts,
         CAST(Theme_Id AS BIGINT) AS theme_id, total_post
  FROM social_posts),
d AS (SELECT DISTINCT ts, theme_id, total_post FROM p
      WHERE ts IS NOT NULL AND theme_id IS NOT NULL AND total_post IS NOT NULL)
SELECT CAST(CAST(ts AS DATE) + CAST(6 - dayofweek(ts) AS INTEGER) AS DATE) AS date, theme_id,
       CAST(sum(total_post) AS BIGINT) AS total_post
FROM d GROUP BY 1, 2
"""

# Views over the raw tables used by the merged-feed SQL below.
MERGED_VIEWS_SQL = f"""
clean_sales AS ({CLEAN_SALES_SQL}),
weekly_search AS ({WEEKLY_SEARCH_SQL}),
weekly_social AS ({WEEKLY_SOCIAL_SQL}),
merged_sales AS (
  SELECT s.date, s.product_id, s.sales_dollars_value, s.sales_units_value, s.sales_lbs_value,
         v.Vendor AS vendor, pt.CLAIM_ID AS theme_id, t.Claim_Name AS theme_name
  FROM clean_sales s JOIN product_vendor v ON s.product_id = v.PRODUCT_ID
  JOIN product_theme pt ON s.product_id = pt.PRODUCT_ID
  JOIN theme_list t ON pt.CLAIM_ID = t.CLAIM_ID),
merged_search AS (
  SELECT w.*, t.Claim_Name AS theme_name FROM weekly_search w JOIN theme_list t ON w.theme_id = t.CLAIM_ID),
merged_social AS (
  SELECT w.*, t.Claim_Name AS theme_name FROM weekly_social w JOIN theme_list t ON w.theme_id = t.CLAIM_ID),
common AS (
  SELECT theme_name FROM merged_sales INTERSECT SELECT theme_name FROM merged_search
  INTERSECT SELECT theme_name FROM merged_social),
common_sales AS (SELECT * FROM merged_sales WHERE theme_name IN (SELECT theme_name FROM common)),
common_search AS (SELECT * FROM merged_search WHERE theme_name IN (SELECT theme_name FROM common)),
common_social AS (SELECT * FROM merged_social WHERE theme_name IN (SELECT theme_name FROM common))
"""


def with_merged(select_sql: str) -> str:
    """Wrap a final SELECT with the views of the cleaned and merged feeds."""
    return f"WITH {MERGED_VIEWS_SQL}\n{select_sql}"


MERGE_SALES_SQL = with_merged("SELECT * FROM merged_sales")
MERGE_SEARCH_SQL = with_merged("SELECT * FROM merged_search")
MERGE_SOCIAL_SQL = with_merged("SELECT * FROM merged_social")
COMMON_THEMES_SQL = with_merged("SELECT theme_name FROM common")
