"""Account for every raw row: kept for the merged layers, or set aside with the reason.

Each function labels the raw rows of one feed with an ``outcome``, the first reason that
applies, and a number of ``copies``, the raw rows that a line stands for.  Repeats of a
search or social row are one line, counted before anything is shuffled, so a row that is
repeated very often costs no more than any other.  ``write_rejected`` saves the lines that are not
kept and takes the counts of all outcomes from the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_timestamp_lenient
from demandlens.operators import prepare

KEPT = "kept"
#: What can become of the rows of each feed, in the order in which reasons apply.
OUTCOMES = {
    "sales": ("zero_measure", "no_vendor", "no_theme", KEPT),
    "search": ("repeated", "unknown_theme", KEPT),
    "social": ("incomplete", "repeated", "unknown_theme", KEPT),
}
REPORT_SCHEMA = "feed string, outcome string, rows bigint, pct double"


def _marked(df: DataFrame, key: str, mark: str) -> DataFrame:
    """The distinct keys of a lookup with a column that is true, for a left join."""
    return df.select(key).distinct().withColumn(mark, F.lit(True))


def sales_outcomes(raw_sales: DataFrame, raw_vendors: DataFrame, raw_product_themes: DataFrame, raw_themes: DataFrame) -> DataFrame:
    """Every raw sale as delivered, with its outcome.

    What decides besides the row itself (rates, vendor, theme) is found per product first, so sales pass
    through one join in which no product sits in one task.  Repeated sales are sales of their own.
    """
    sales = prepare.standardize_sales(raw_sales)
    themed = prepare.standardize_product_themes(raw_product_themes).join(prepare.theme_names(raw_themes), "theme_id", "left_semi")
    products = (prepare.product_rates(sales)
                .join(_marked(prepare.standardize_vendors(raw_vendors), "product_id", "_vendor"), "product_id", "left")
                .join(_marked(themed, "product_id", "_theme"), "product_id", "left"))
    outcome = (F.when(~prepare.has_measures(*(prepare.impute_zero_by_rate(m) for m in prepare.MEASURES)), "zero_measure")
               .when(F.col("_vendor").isNull(), "no_vendor").when(F.col("_theme").isNull(), "no_theme").otherwise(KEPT))
    return prepare.parted_join(sales, products, "product_id", "left").select(*sales.columns, outcome.alias("outcome"), F.lit(1).cast("long").alias("copies"))


def _first_and_repeats(lines: DataFrame, raw_themes: DataFrame, complete: Column) -> DataFrame:
    """Split lines of equal rows: the first row is kept or of an unknown theme, the others are repeats."""
    known = _marked(prepare.theme_names(raw_themes), "theme_id", "_known")
    first = F.struct(F.when(F.col("_known"), KEPT).otherwise("unknown_theme").alias("outcome"), F.lit(1).cast("long").alias("copies"))
    others = F.struct(F.lit("repeated").alias("outcome"), (F.col("_rows") - 1).alias("copies"))
    gaps = F.struct(F.lit("incomplete").alias("outcome"), F.col("_rows").alias("copies"))
    parts = F.when(complete, F.array(first, others)).otherwise(F.array(gaps))
    columns = [c for c in lines.columns if c != "_rows"]
    return lines.join(F.broadcast(known), "theme_id", "left").select(*columns, F.inline(parts)).where("copies > 0")


def search_outcomes(raw_search: DataFrame, raw_themes: DataFrame) -> DataFrame:
    """Every distinct raw search row (spare columns aside) with its outcomes and how many rows each holds."""
    rows = raw_search.select("date", "platform", "searchVolume", F.col("Claim_ID").alias("theme_id"))
    return _first_and_repeats(rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows")), raw_themes, F.lit(True))


def social_outcomes(raw_social: DataFrame, raw_themes: DataFrame) -> DataFrame:
    """Every distinct raw social row with its outcomes; rows that differ only in how a time is written are repeats.

    ``unread`` holds the text of a date that could not be read.
    """
    ts = parse_timestamp_lenient("published_date")
    rows = raw_social.select(ts.alias("ts"), F.col("Theme_Id").cast("bigint").alias("theme_id"), "total_post",
                             F.when(ts.isNull(), F.col("published_date")).alias("unread"))
    complete = F.col("ts").isNotNull() & F.col("theme_id").isNotNull() & F.col("total_post").isNotNull()
    return _first_and_repeats(rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows")), raw_themes, complete)


def write_rejected(store, feed: str, rows: DataFrame) -> list[tuple[str, str, int, float | None]]:
    """Save the rows of a feed that are not kept as layer ``rejected/<feed>``; returns the report lines of all outcomes.

    The counts are observed while the layer is written, so no row is read for them.
    """
    counts = Observation(f"outcomes of {feed}")
    names = OUTCOMES[feed]
    observed = rows.observe(counts, *[F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("copies"))), F.lit(0)).alias(o) for o in names])
    store.write(f"rejected/{feed}", observed.where(F.col("outcome") != KEPT))
    found = counts.get
    total = sum(found.get(o, 0) for o in names)
    return [(feed, o, found.get(o, 0), 100.0 * found.get(o, 0) / total if total else None) for o in names]


# --- equivalent SQL (DuckDB) ----------------------------------------------------

CLEANING_REPORT_SQL = """
WITH r AS (
  SELECT product_id,
    sum(CASE WHEN sales_lbs_value IS DISTINCT FROM 0 THEN sales_lbs_value END) AS ln,
    sum(CASE WHEN sales_lbs_value IS DISTINCT FROM 0 THEN sales_units_value END) AS ld,
    sum(CASE WHEN sales_dollars_value IS DISTINCT FROM 0 THEN sales_dollars_value END) AS dn,
    sum(CASE WHEN sales_dollars_value IS DISTINCT FROM 0 THEN sales_units_value END) AS dd
  FROM retail_sales GROUP BY 1),
sales AS (
  SELECT 'sales' AS feed, CASE
    WHEN sales_lbs_value = 0 AND (coalesce(ld, 0) = 0 OR coalesce(ln, 0) = 0 OR sales_units_value = 0) THEN 'zero_measure'
    WHEN sales_dollars_value = 0 AND (coalesce(dd, 0) = 0 OR coalesce(dn, 0) = 0 OR sales_units_value = 0) THEN 'zero_measure'
    WHEN product_id NOT IN (SELECT PRODUCT_ID FROM product_vendor) THEN 'no_vendor'
    WHEN product_id NOT IN (SELECT PRODUCT_ID FROM product_theme JOIN theme_list USING (CLAIM_ID)) THEN 'no_theme'
    ELSE 'kept' END AS outcome
  FROM retail_sales JOIN r USING (product_id)),
search AS (
  SELECT 'search' AS feed, CASE
    WHEN row_number() OVER (PARTITION BY "date", platform, searchVolume, Claim_ID) > 1 THEN 'repeated'
    WHEN Claim_ID NOT IN (SELECT CLAIM_ID FROM theme_list) THEN 'unknown_theme' ELSE 'kept' END AS outcome
  FROM search_volume),
parsed AS (
  SELECT coalesce(try_strptime(published_date, '%Y-%m-%d %H:%M:%S'), try_strptime(published_date, '%Y-%m-%d'),
                  try_strptime(published_date, '%m/%d/%Y')) AS ts, CAST(Theme_Id AS BIGINT) AS theme_id, total_post
  FROM social_posts),
social AS (
  SELECT 'social' AS feed, CASE
    WHEN ts IS NULL OR theme_id IS NULL OR total_post IS NULL THEN 'incomplete'
    WHEN row_number() OVER (PARTITION BY ts, theme_id, total_post) > 1 THEN 'repeated'
    WHEN theme_id NOT IN (SELECT CLAIM_ID FROM theme_list) THEN 'unknown_theme' ELSE 'kept' END AS outcome
  FROM parsed),
listed AS (SELECT * FROM (VALUES ('sales', 'zero_measure'), ('sales', 'no_vendor'), ('sales', 'no_theme'), ('sales', 'kept'),
  ('search', 'repeated'), ('search', 'unknown_theme'), ('search', 'kept'), ('social', 'incomplete'), ('social', 'repeated'),
  ('social', 'unknown_theme'), ('social', 'kept')) v(feed, outcome)),
n AS (SELECT feed, outcome, count(*) AS rows FROM (FROM sales UNION ALL FROM search UNION ALL FROM social) GROUP BY ALL)
SELECT feed, outcome, coalesce(rows, 0) AS rows, 100.0 * coalesce(rows, 0) / sum(rows) OVER (PARTITION BY feed) AS pct
FROM listed LEFT JOIN n USING (feed, outcome)
"""
