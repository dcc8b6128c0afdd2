"""Named analyses over one delivery of the six raw feeds.

Each function takes a session and the folder holding the raw Parquet feeds
and returns a lazy DataFrame; nothing is collected.  Jobs that write layers
(preparation, modelling, streaming) live in their own modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import fuzzy, market, prepare, profile, timeseries
from demandlens.plans.feeds import Feeds

# --- preparation ---------------------------------------------------------------


def common_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Theme names present in all three merged feeds: the scope of cross-feed analyses."""
    return Feeds(spark, folder).common_themes


# --- market ----------------------------------------------------------------------


def client_share(spark: SparkSession, folder: str) -> DataFrame:
    """Client vendor A's share of pounds sold, in percent, over merged sales of all themes."""
    return market.client_share(Feeds(spark, folder).merged_product_groups)


def vendor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor's share of pounds sold over merged sales (a sale counts once per theme)."""
    return market.vendor_share(Feeds(spark, folder).merged_product_groups)


def vendor_share_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor's share of pounds with each sale counted once (no theme fan-out)."""
    f = Feeds(spark, folder)
    sales = f.product_groups.join(prepare.standardize_vendors(f.product_vendor), "product_id")
    return market.vendor_share(sales)


def client_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Client share of pounds as a fraction per calendar year."""
    return market.client_share_by_period(Feeds(spark, folder).merged_sales_groups, "year")


def client_share_by_theme_year(spark: SparkSession, folder: str) -> DataFrame:
    """Client share of pounds as a fraction for each theme and calendar year."""
    return market.client_share_by_period(Feeds(spark, folder).merged_sales_groups, "theme_year")


def client_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Client share of pounds as a fraction per month of the year, all years pooled."""
    return market.client_share_by_period(Feeds(spark, folder).merged_sales_groups, "month")


def client_share_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Client share of pounds as a fraction for each month of each year."""
    return market.client_share_by_period(Feeds(spark, folder).merged_sales_groups, "year_month")


def close_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per theme, the vendors whose pounds are within 30 percent of the client's."""
    return market.competitors(Feeds(spark, folder).merged_product_groups)


def theme_vendor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's share of pounds within every theme, over merged sales."""
    return market.theme_vendor_share(Feeds(spark, folder).merged_product_groups)


def themes_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct themes each vendor sells under."""
    return market.themes_per_vendor(Feeds(spark, folder).merged_product_groups)


def top_themes_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Five common themes with the most pounds sold and their share of the five."""
    return market.top_themes(Feeds(spark, folder).common_sales_groups, "sales_lbs_value")


def top_themes_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five common themes with the most search volume and their share of the five."""
    return market.top_themes(Feeds(spark, folder).common_search, "total_searchVolume")


def top_themes_social(spark: SparkSession, folder: str) -> DataFrame:
    """Five common themes with the most social posts and their share of the five."""
    return market.top_themes(Feeds(spark, folder).common_social, "total_post")


def _growth(f: Feeds, feed: str) -> DataFrame:
    if feed == "sales":
        return market.yearly_growth(f.merged_sales_groups, "sales_lbs_value")
    if feed == "search":
        return market.yearly_growth(f.merged_search, "total_searchVolume")
    return market.yearly_growth(f.merged_social, "total_post")


def yearly_growth_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly pounds per theme and growth over the theme's previous observed year."""
    return _growth(Feeds(spark, folder), "sales")


def yearly_growth_search(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly search volume per theme and growth over the previous observed year."""
    return _growth(Feeds(spark, folder), "search")


def yearly_growth_social(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly social posts per theme and growth over the previous observed year."""
    return _growth(Feeds(spark, folder), "social")


def emerging_themes_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Five themes whose pounds sold grew fastest by mean yearly growth."""
    return market.emerging_themes(_growth(Feeds(spark, folder), "sales"))


def emerging_themes_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five themes whose search volume grew fastest by mean yearly growth."""
    return market.emerging_themes(_growth(Feeds(spark, folder), "search"))


def emerging_themes_social(spark: SparkSession, folder: str) -> DataFrame:
    """Five themes whose social posts grew fastest by mean yearly growth."""
    return market.emerging_themes(_growth(Feeds(spark, folder), "social"))


def emerging_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals and growth of each feed's five emerging themes, side by side."""
    f = Feeds(spark, folder)
    return market.emerging_trajectories({feed: _growth(f, feed) for feed in ("sales", "search", "social")})


def competitor_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly pounds and growth of each close competitor per theme beside the client's, to see who is gaining."""
    return market.competitor_growth(Feeds(spark, folder).merged_sales_groups)


def theme_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One line per theme: the client's share and rivals, growth in sales, search and social, and which signal leads."""
    f = Feeds(spark, folder)
    growth = {feed: _growth(f, feed) for feed in ("sales", "search", "social")}
    return market.theme_scorecard(f.merged_sales_groups, growth, timeseries.lead_lag(timeseries.cross_correlation(_monthly(f))))


# --- time series -------------------------------------------------------------------

SEARCH_MEASURES = ["google_searchVolume", "chewy_searchVolume", "amazon_searchVolume",
                   "walmart_searchVolume", "total_searchVolume"]


def resample_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Processed sales summed by week, month, quarter and year, empty periods as 0."""
    measures = ["sales_dollars_value", "sales_units_value", "sales_lbs_value"]
    return timeseries.resample(Feeds(spark, folder).sales_groups, measures)


def resample_search(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly search volumes summed by week, month, quarter and year over all themes."""
    return timeseries.resample(Feeds(spark, folder).weekly_search, SEARCH_MEASURES)


def resample_social(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly social posts summed by week, month, quarter and year over all themes."""
    return timeseries.resample(Feeds(spark, folder).weekly_social, ["total_post"])


def weekly_trend_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly pounds over the common themes on Sunday-ending weeks, gaps as 0."""
    return timeseries.weekly_trend(Feeds(spark, folder).common_sales_groups, "sales_lbs_value")


def weekly_trend_search(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly search volume over the common themes on Sunday-ending weeks, gaps as 0."""
    return timeseries.weekly_trend(Feeds(spark, folder).common_search, "total_searchVolume")


def weekly_trend_social(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly social posts over the common themes on Sunday-ending weeks, gaps as 0."""
    return timeseries.weekly_trend(Feeds(spark, folder).common_social, "total_post")


def seasonal_decompose_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, 52-week season and residual of weekly pounds for every common theme."""
    return timeseries.seasonal_decompose(Feeds(spark, folder).common_sales_groups, "theme_name", "sales_lbs_value")


def seasonal_decompose_search(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, 52-week season and residual of weekly Google search volume for every common theme."""
    return timeseries.seasonal_decompose(Feeds(spark, folder).common_search, "theme_name", "google_searchVolume")


def _monthly(f: Feeds) -> DataFrame:
    # The inner join of the three feeds on (date, theme) already limits the
    # result to the common themes, so no separate semi-join is needed.
    return timeseries.monthly_signals(f.merged_sales_groups, f.merged_search, f.merged_social)


def monthly_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly pounds, Google volume and posts per common theme over weeks in all three feeds."""
    return _monthly(Feeds(spark, folder))


def cross_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cross-correlation at every lag, posts against search and search against sales."""
    return timeseries.cross_correlation(_monthly(Feeds(spark, folder)))


def lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per common theme, the lag in months at which each signal pair matches best."""
    return timeseries.lead_lag(timeseries.cross_correlation(_monthly(Feeds(spark, folder))))


# --- profiles ------------------------------------------------------------------------

SALES_MEASURES = ["sales_dollars_value", "sales_units_value", "sales_lbs_value"]


def _raw_measures(f: Feeds) -> list:
    return [("retail_sales", f.retail_sales, c) for c in SALES_MEASURES] + [
        ("search_volume", f.search_volume, "searchVolume"),
        ("social_posts", f.social_posts, "total_post"),
    ]


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the six raw feeds: the first check of a delivery."""
    return profile.table_shapes(Feeds(spark, folder).raw_tables())


def variable_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Type, present and distinct values of every raw column."""
    return profile.variable_summary(Feeds(spark, folder).raw_tables())


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null, NaN, 'NA') per raw column, in number and percent."""
    return profile.missing_summary(Feeds(spark, folder).raw_tables())


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns, missing cells, repeated rows and repeated columns per raw feed."""
    return profile.health_summary(Feeds(spark, folder).raw_tables())


def duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of raw columns that hold the same value on every row."""
    return profile.duplicate_columns(Feeds(spark, folder).raw_tables())


def distribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation, range, zero share, skewness and kurtosis of each raw measure."""
    return profile.distribution_summary(_raw_measures(Feeds(spark, folder)))


def zero_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Zeros in each raw measure before cleaning."""
    return profile.zero_summary(_raw_measures(Feeds(spark, folder)))


def measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and tail percentiles of each raw sales measure."""
    return profile.quantiles(Feeds(spark, folder).retail_sales, SALES_MEASURES)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of each raw sales measure, in bounded memory."""
    return profile.quantiles(Feeds(spark, folder).retail_sales, SALES_MEASURES, approx=True)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows whose dollars lie outside the 1.5 IQR fences."""
    return profile.iqr_outliers(Feeds(spark, folder).retail_sales, "sales_dollars_value")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of raw dollar sales."""
    return profile.box_stats(Feeds(spark, folder).retail_sales, "sales_dollars_value")


def large_sales_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of the dollar sales over a million, which the plot of all sales squeezes out of sight."""
    return profile.box_stats(Feeds(spark, folder).retail_sales, "sales_dollars_value", above=1_000_000)


def time_granularity(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling interval of each dated raw feed from the gaps between its distinct dates."""
    return profile.time_granularity(profile.raw_dates(Feeds(spark, folder).raw_tables()))


def platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per search platform as stored, to spot stray engines and spellings."""
    return profile.value_counts(Feeds(spark, folder).search_volume, "platform")


def products_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and distinct products per vendor."""
    return profile.products_per_vendor(Feeds(spark, folder).product_vendor)


def theme_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed theme: products claiming it and whether search and social mention it."""
    f = Feeds(spark, folder)
    return profile.theme_coverage(f.theme_list, f.product_theme, f.search_volume, f.social_posts)


def grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct (week, theme name) pairs of each merged layer."""
    f = Feeds(spark, folder)
    return profile.grain_check(
        {"merged_sales": f.merged_sales_groups, "merged_search": f.merged_search, "merged_social": f.merged_social}
    )


def search_theme_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct themes searched per platform, per year and overall."""
    return profile.search_theme_coverage(Feeds(spark, folder).search_volume)


def approx_theme_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct themes searched per platform and year (HyperLogLog++)."""
    return profile.search_theme_coverage(Feeds(spark, folder).search_volume, approx=True)


# --- similar theme names ------------------------------------------------------------


def _themes(f: Feeds) -> DataFrame:
    return prepare.standardize_themes(f.theme_list)


def similar_theme_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Theme name pairs with a matching-characters score of at least 60."""
    return fuzzy.similar_pairs(_themes(Feeds(spark, folder)))


def similar_theme_pairs_edit(spark: SparkSession, folder: str) -> DataFrame:
    """Theme name pairs with an edit-distance similarity of at least 60."""
    return fuzzy.similar_pairs(_themes(Feeds(spark, folder)), metric="levenshtein")


def group_similar_themes(spark: SparkSession, folder: str) -> DataFrame:
    """First-fit groups of similar theme names in id order."""
    themes = _themes(Feeds(spark, folder))
    return fuzzy.group_similar(themes, fuzzy.similar_pairs(themes))


def similar_themes_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """The themes of each group of similar names that carry products, to decide which to treat as one."""
    groups = group_similar_themes(spark, folder).where("group_size > 1")
    return prepare.themes_with_products(groups, Feeds(spark, folder).product_theme).select("group_id", "theme_id", "theme_name", "products")
