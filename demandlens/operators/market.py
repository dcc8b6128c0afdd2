"""Market analytics: shares, competitors, top themes and growth.

Shares are taken over merged sales, where a sale counts once per theme of
its product; pass sales joined only to vendors for a product-level share.
Vendor codes compare exactly.  Every grouped result is small (vendors,
themes, years), so windows over it without a partition key are cheap; the
fact rows are always reduced by a partial aggregation first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.scalar import ratio, within_band
from demandlens.operators.prepare import CLIENT, with_merged
from demandlens.operators.relational import compare_to_baseline, pct_change, share_of_total, top_k

LBS = "sales_lbs_value"


def client_share(sales: DataFrame, client: str = CLIENT, measure: str = LBS) -> DataFrame:
    """The client's share of the measure, in percent (one row)."""
    return sales.agg(
        ratio(
            F.coalesce(F.sum(F.when(F.col("vendor") == client, F.col(measure))), F.lit(0.0)),
            F.sum(measure),
            100.0,
        ).alias("client_share_pct")
    )


def vendor_share(sales: DataFrame, measure: str = LBS) -> DataFrame:
    """Every non-null vendor's total and its percent of the total over all rows (null vendors included)."""
    per_vendor = sales.groupBy("vendor").agg(F.coalesce(F.sum(measure), F.lit(0.0)).alias("lbs"))
    return share_of_total(per_vendor, "lbs").where(F.col("vendor").isNotNull())


def client_share_by_period(sales: DataFrame, grain: str, client: str = CLIENT, measure: str = LBS) -> DataFrame:
    """Client share as a fraction by ``theme_year``, ``year``, ``month`` (of year, years pooled) or ``year_month``.

    A period without client rows, or with a total of 0, has a null share.
    """
    parts = {
        "theme_year": [F.col("theme_name"), F.year("date").alias("year")],
        "year": [F.year("date").alias("year")],
        "month": [F.month("date").alias("month")],
        "year_month": [F.year("date").alias("year"), F.month("date").alias("month")],
    }[grain]
    return sales.groupBy(*parts).agg(
        ratio(F.sum(F.when(F.col("vendor") == client, F.col(measure))), F.sum(measure)).alias("client_share")
    )


def competitors(sales: DataFrame, client: str = CLIENT, band: float = 0.3, measure: str = LBS,
                key: str = "theme_name") -> DataFrame:
    """Per theme, the other vendors whose total lies within ``band`` of the client's (bounds inclusive).

    Themes without a client total or without a competitor are absent;
    competitors are sorted by code point, each once.
    """
    totals = sales.where(F.col("vendor").isNotNull()).groupBy(key, "vendor").agg(F.sum(measure).alias("total"))
    with_client = compare_to_baseline(totals, key, "vendor", client, "total", "client_lbs")
    close = with_client.where(
        (F.col("vendor") != client)
        & F.col("client_lbs").isNotNull()
        & within_band("total", "client_lbs", 1.0 - band, 1.0 + band)
    )
    return close.groupBy(key, "client_lbs").agg(
        F.array_sort(F.collect_set("vendor")).alias("competitors")
    ).select(key, "client_lbs", "competitors")


def theme_vendor_share(sales: DataFrame, measure: str = LBS, key: str = "theme_name") -> DataFrame:
    """Each non-null vendor's share of the measure within each theme, in percent.

    The denominator is the theme's total over all its rows, null vendors
    included; themes are one window partition each over the small
    (theme, vendor) table.
    """
    totals = sales.groupBy(key, "vendor").agg(F.coalesce(F.sum(measure), F.lit(0.0)).alias("lbs"))
    return share_of_total(totals, "lbs", by=[key]).where(F.col("vendor").isNotNull())


def themes_per_vendor(sales: DataFrame) -> DataFrame:
    """Distinct theme ids each non-null vendor sells under."""
    return sales.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.count_distinct("theme_id").alias("themes")
    )


def top_themes(df: DataFrame, measure: str, k: int = 5, key: str = "theme_name") -> DataFrame:
    """The ``k`` largest theme totals (ties by name) and each one's share of those ``k`` totals."""
    totals = df.groupBy(key).agg(F.sum(measure).alias("total"))
    top = share_of_total(top_k(totals, "total", k, key), "total")
    return top.select("rank", key, "total", "share_pct")


def yearly_growth(df: DataFrame, measure: str, key: str = "theme_name", date: str = "date") -> DataFrame:
    """Yearly total per theme and percent growth over the theme's previous observed year."""
    zero = F.lit(0).cast(df.schema[measure].dataType)
    totals = df.groupBy(key, F.year(date).alias("year")).agg(F.coalesce(F.sum(measure), zero).alias("total"))
    return pct_change(totals, [key], "year", "total").select(key, "year", "total", "growth_pct")


def growth_score(growth: DataFrame, key: str = "theme_name") -> DataFrame:
    """Mean of a theme's defined growth rates; +Infinity if any rate is infinite."""
    g = F.col("growth_pct")
    return growth.groupBy(key).agg(
        F.when(F.max(g) == float("inf"), F.lit(float("inf"))).otherwise(F.avg(g)).alias("mean_growth_pct")
    )


def emerging_themes(growth: DataFrame, k: int = 5, key: str = "theme_name") -> DataFrame:
    """The ``k`` themes with the highest growth score; null scores sort last, ties by name."""
    return top_k(growth_score(growth, key), "mean_growth_pct", k, key).select("rank", key, "mean_growth_pct")


def emerging_trajectories(growth_by_feed: dict[str, DataFrame], k: int = 5, key: str = "theme_name") -> DataFrame:
    """The yearly rows of each feed's ``k`` emerging themes, side by side."""
    parts = []
    for feed, growth in growth_by_feed.items():
        chosen = emerging_themes(growth, k, key).select(key)
        parts.append(
            growth.join(chosen, key, "left_semi").select(
                F.lit(feed).alias("feed"), key, "year", F.col("total").cast("double").alias("total"), "growth_pct"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def competitor_growth(sales: DataFrame, client: str = CLIENT, measure: str = LBS, key: str = "theme_name") -> DataFrame:
    """Yearly total and growth of each close competitor per theme, beside the client's own of the same year.

    Competitors are judged on all years together; growth is over a vendor's nearest earlier year in the theme.
    """
    totals = sales.where(F.col("vendor").isNotNull()).groupBy(key, "vendor", F.year("date").alias("year")).agg(
        F.coalesce(F.sum(measure), F.lit(0.0)).alias("lbs"))
    growth = pct_change(totals, [key, "vendor"], "year", "lbs")
    close = competitors(sales, client, measure=measure, key=key).select(key, F.explode("competitors").alias("vendor"))
    own = growth.where(F.col("vendor") == client).select(key, "year", F.col("lbs").alias("client_lbs"), F.col("growth_pct").alias("client_growth_pct"))
    return growth.join(close, [key, "vendor"]).join(own, [key, "year"], "left").select(
        key, "vendor", "year", "lbs", "growth_pct", "client_lbs", "client_growth_pct")


def theme_scorecard(sales: DataFrame, growth_by_feed: dict[str, DataFrame], leads: DataFrame, client: str = CLIENT, measure: str = LBS,
                    key: str = "theme_name") -> DataFrame:
    """One line per theme of any feed: the client's position, its close competitors, growth by feed, and how far each signal leads.

    ``growth_by_feed`` holds ``yearly_growth`` of each feed, ``leads`` the best lag per signal pair.
    """
    card = sales.groupBy(key).agg(
        F.sum(measure).alias("lbs"), ratio(F.sum(F.when(F.col("vendor") == client, F.col(measure))), F.sum(measure)).alias("client_share"))
    for feed, growth in growth_by_feed.items():
        card = card.join(growth_score(growth, key).withColumnRenamed("mean_growth_pct", f"{feed}_growth_pct"), key, "full")
    pairs = ("social_search", "search_sales")
    lags = leads.groupBy(key).agg(*[F.max(F.when(F.col("pair") == p, F.col("best_lag"))).alias(f"{p}_lag") for p in pairs])
    close = competitors(sales, client, measure=measure, key=key).select(key, "competitors")
    return card.join(close, key, "left").join(lags, key, "left").select(
        key, F.coalesce("lbs", F.lit(0.0)).alias("lbs"), "client_share", F.coalesce("competitors", F.array().cast("array<string>")).alias("competitors"),
        *[f"{feed}_growth_pct" for feed in growth_by_feed], *[f"{p}_lag" for p in pairs])


# --- equivalent SQL (DuckDB) ----------------------------------------------------

CLIENT_SHARE_SQL = with_merged("""
SELECT 100 * coalesce(sum(CASE WHEN vendor = 'A' THEN sales_lbs_value END), 0)
       / nullif(sum(sales_lbs_value), 0) AS client_share_pct
FROM merged_sales""")

VENDOR_SHARE_SQL = with_merged("""
SELECT vendor, lbs, 100 * lbs / nullif(sum(lbs) OVER (), 0) AS share_pct FROM (
  SELECT vendor, coalesce(sum(sales_lbs_value), 0) AS lbs FROM merged_sales GROUP BY vendor)
QUALIFY vendor IS NOT NULL""")

VENDOR_SHARE_BY_PRODUCT_SQL = with_merged("""
SELECT vendor, lbs, 100 * lbs / nullif(sum(lbs) OVER (), 0) AS share_pct FROM (
  SELECT v.Vendor AS vendor, coalesce(sum(s.sales_lbs_value), 0) AS lbs
  FROM clean_sales s JOIN product_vendor v ON s.product_id = v.PRODUCT_ID GROUP BY v.Vendor)
QUALIFY vendor IS NOT NULL""")

CLIENT_SHARE_BY_YEAR_SQL = with_merged("""
SELECT CAST(year(date) AS INTEGER) AS year,
       sum(CASE WHEN vendor = 'A' THEN sales_lbs_value END) / nullif(sum(sales_lbs_value), 0) AS client_share
FROM merged_sales GROUP BY 1""")

CLIENT_SHARE_BY_THEME_YEAR_SQL = with_merged("""
SELECT theme_name, CAST(year(date) AS INTEGER) AS year,
       sum(CASE WHEN vendor = 'A' THEN sales_lbs_value END) / nullif(sum(sales_lbs_value), 0) AS client_share
FROM merged_sales GROUP BY 1, 2""")

CLIENT_SHARE_BY_MONTH_SQL = with_merged("""
SELECT CAST(month(date) AS INTEGER) AS month,
       sum(CASE WHEN vendor = 'A' THEN sales_lbs_value END) / nullif(sum(sales_lbs_value), 0) AS client_share
FROM merged_sales GROUP BY 1""")

CLIENT_SHARE_BY_YEAR_MONTH_SQL = with_merged("""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(CASE WHEN vendor = 'A' THEN sales_lbs_value END) / nullif(sum(sales_lbs_value), 0) AS client_share
FROM merged_sales GROUP BY 1, 2""")

CLOSE_COMPETITORS_SQL = with_merged("""
, totals AS (
  SELECT theme_name, vendor, sum(sales_lbs_value) AS total
  FROM merged_sales WHERE vendor IS NOT NULL GROUP BY 1, 2),
c AS (SELECT theme_name, total AS client_lbs FROM totals WHERE vendor = 'A' AND total IS NOT NULL)
SELECT t.theme_name, c.client_lbs, list_sort(list(DISTINCT t.vendor)) AS competitors
FROM totals t JOIN c USING (theme_name)
WHERE t.vendor <> 'A' AND t.total >= 0.7 * c.client_lbs AND t.total <= 1.3 * c.client_lbs
GROUP BY 1, 2""")

THEME_VENDOR_SHARE_SQL = with_merged("""
SELECT theme_name, vendor, lbs, 100 * lbs / nullif(sum(lbs) OVER (PARTITION BY theme_name), 0) AS share_pct FROM (
  SELECT theme_name, vendor, coalesce(sum(sales_lbs_value), 0) AS lbs FROM merged_sales GROUP BY 1, 2)
QUALIFY vendor IS NOT NULL""")

THEMES_PER_VENDOR_SQL = with_merged("""
SELECT vendor, count(DISTINCT theme_id) AS themes FROM merged_sales WHERE vendor IS NOT NULL GROUP BY 1""")


def _top_sql(table: str, measure: str, cast: str) -> str:
    return with_merged(f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, theme_name) AS INTEGER) AS rank,
       theme_name, total, 100.0 * total / sum(total) OVER () AS share_pct
FROM (SELECT theme_name, CAST(sum({measure}) AS {cast}) AS total FROM {table} GROUP BY 1
      ORDER BY total DESC NULLS LAST, theme_name LIMIT 5)""")


TOP_THEMES_SALES_SQL = _top_sql("common_sales", "sales_lbs_value", "DOUBLE")
TOP_THEMES_SEARCH_SQL = _top_sql("common_search", "total_searchVolume", "BIGINT")
TOP_THEMES_SOCIAL_SQL = _top_sql("common_social", "total_post", "BIGINT")


def _growth_cte(table: str, measure: str, cast: str) -> str:
    return f"""
, totals AS (
  SELECT theme_name, CAST(year(date) AS INTEGER) AS year, CAST(coalesce(sum({measure}), 0) AS {cast}) AS total
  FROM {table} GROUP BY 1, 2),
growth AS (
  SELECT theme_name, year, total,
    CASE WHEN prev IS NULL THEN NULL
         WHEN prev = 0 AND total = 0 THEN NULL
         WHEN prev = 0 AND total > 0 THEN CAST('inf' AS DOUBLE)
         WHEN prev = 0 THEN CAST('-inf' AS DOUBLE)
         ELSE (CAST(total AS DOUBLE) / prev - 1) * 100 END AS growth_pct
  FROM (SELECT *, lag(total) OVER (PARTITION BY theme_name ORDER BY year) AS prev FROM totals))"""


def _growth_sql(table: str, measure: str, cast: str) -> str:
    return with_merged(_growth_cte(table, measure, cast) + "\nSELECT * FROM growth")


def _emerging_sql(table: str, measure: str, cast: str) -> str:
    return with_merged(_growth_cte(table, measure, cast) + """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, theme_name) AS INTEGER) AS rank,
       theme_name, score AS mean_growth_pct
FROM (SELECT theme_name,
        CASE WHEN max(growth_pct) = CAST('inf' AS DOUBLE) THEN CAST('inf' AS DOUBLE)
             ELSE avg(growth_pct) END AS score
      FROM growth GROUP BY 1 ORDER BY score DESC NULLS LAST, theme_name LIMIT 5)""")


YEARLY_GROWTH_SALES_SQL = _growth_sql("merged_sales", "sales_lbs_value", "DOUBLE")
YEARLY_GROWTH_SEARCH_SQL = _growth_sql("merged_search", "total_searchVolume", "BIGINT")
YEARLY_GROWTH_SOCIAL_SQL = _growth_sql("merged_social", "total_post", "BIGINT")
EMERGING_THEMES_SALES_SQL = _emerging_sql("merged_sales", "sales_lbs_value", "DOUBLE")
EMERGING_THEMES_SEARCH_SQL = _emerging_sql("merged_search", "total_searchVolume", "BIGINT")
EMERGING_THEMES_SOCIAL_SQL = _emerging_sql("merged_social", "total_post", "BIGINT")

COMPETITOR_GROWTH_SQL = with_merged("""
, totals AS (SELECT theme_name, vendor, sum(sales_lbs_value) AS total FROM merged_sales WHERE vendor IS NOT NULL GROUP BY 1, 2),
close AS (SELECT t.theme_name, t.vendor FROM totals t JOIN totals c ON t.theme_name = c.theme_name AND c.vendor = 'A'
          WHERE t.vendor <> 'A' AND t.total BETWEEN 0.7 * c.total AND 1.3 * c.total),
years AS (SELECT theme_name, vendor, CAST(year(date) AS INTEGER) AS year, coalesce(sum(sales_lbs_value), 0) AS lbs
          FROM merged_sales WHERE vendor IS NOT NULL GROUP BY 1, 2, 3),
before AS (SELECT *, lag(lbs) OVER (PARTITION BY theme_name, vendor ORDER BY year) AS prev FROM years),
growth AS (SELECT theme_name, vendor, year, lbs,
             CASE WHEN prev <> 0 THEN (lbs / prev - 1) * 100 WHEN prev = 0 AND lbs > 0 THEN CAST('inf' AS DOUBLE) END AS growth_pct FROM before)
SELECT g.*, c.lbs AS client_lbs, c.growth_pct AS client_growth_pct
FROM growth g JOIN close USING (theme_name, vendor)
LEFT JOIN growth c ON c.theme_name = g.theme_name AND c.year = g.year AND c.vendor = 'A'""")
