import pytest
from conftest import sf
from oracle import assert_same

from demandlens.operators import market, prepare
from demandlens.plans import queries as q
from demandlens.plans.feeds import Feeds

CASES = [
    ("prepare_sales", lambda s, d: Feeds(s, d).clean_sales, prepare.CLEAN_SALES_SQL),
    ("prepare_search", lambda s, d: Feeds(s, d).weekly_search, prepare.WEEKLY_SEARCH_SQL),
    ("prepare_social", lambda s, d: Feeds(s, d).weekly_social, prepare.WEEKLY_SOCIAL_SQL),
    ("merge_sales", lambda s, d: Feeds(s, d).merged_sales, prepare.MERGE_SALES_SQL),
    ("merge_search", lambda s, d: Feeds(s, d).merged_search, prepare.MERGE_SEARCH_SQL),
    ("merge_social", lambda s, d: Feeds(s, d).merged_social, prepare.MERGE_SOCIAL_SQL),
    ("common_themes", q.common_themes, prepare.COMMON_THEMES_SQL),
    ("client_share", q.client_share, market.CLIENT_SHARE_SQL),
    ("vendor_share", q.vendor_share, market.VENDOR_SHARE_SQL),
    ("vendor_share_by_product", q.vendor_share_by_product, market.VENDOR_SHARE_BY_PRODUCT_SQL),
    ("client_share_by_year", q.client_share_by_year, market.CLIENT_SHARE_BY_YEAR_SQL),
    ("client_share_by_month", q.client_share_by_month, market.CLIENT_SHARE_BY_MONTH_SQL),
    ("client_share_by_year_month", q.client_share_by_year_month, market.CLIENT_SHARE_BY_YEAR_MONTH_SQL),
    ("close_competitors", q.close_competitors, market.CLOSE_COMPETITORS_SQL),
    ("themes_per_vendor", q.themes_per_vendor, market.THEMES_PER_VENDOR_SQL),
    ("theme_vendor_share", q.theme_vendor_share, market.THEME_VENDOR_SHARE_SQL),
    ("top_themes_sales", q.top_themes_sales, market.TOP_THEMES_SALES_SQL),
    ("top_themes_search", q.top_themes_search, market.TOP_THEMES_SEARCH_SQL),
    ("top_themes_social", q.top_themes_social, market.TOP_THEMES_SOCIAL_SQL),
    ("yearly_growth_sales", q.yearly_growth_sales, market.YEARLY_GROWTH_SALES_SQL),
    ("yearly_growth_search", q.yearly_growth_search, market.YEARLY_GROWTH_SEARCH_SQL),
    ("yearly_growth_social", q.yearly_growth_social, market.YEARLY_GROWTH_SOCIAL_SQL),
    ("emerging_themes_sales", q.emerging_themes_sales, market.EMERGING_THEMES_SALES_SQL),
    ("emerging_themes_search", q.emerging_themes_search, market.EMERGING_THEMES_SEARCH_SQL),
    ("emerging_themes_social", q.emerging_themes_social, market.EMERGING_THEMES_SOCIAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, sql):
    folder = sf(scale)
    assert_same(build(spark, folder), folder, sql)


def test_minimum_slice_has_client(spark):
    rows = {r.vendor: r.share_pct for r in q.vendor_share(spark, sf("sf0.001")).collect()}
    assert "A" in rows and 0 < rows["A"] < 100


def test_imputation_is_ratio_of_sums(spark):
    raw = spark.createDataFrame(
        [(20190105, 1, 5.0, 2, 10.0), (20190105, 1, 5.0, 8, 20.0), (20190112, 1, 5.0, 4, 0.0),
         (20190112, 2, 5.0, 3, 0.0), (20190112, 3, None, 3, 0.0)],
        "system_calendar_key_N bigint, product_id bigint, sales_dollars_value double, "
        "sales_units_value bigint, sales_lbs_value double",
    )
    out = {(r.product_id, r.sales_units_value): r for r in prepare.clean_sales(raw).collect()}
    assert out[(1, 4)].sales_lbs_value == pytest.approx(12.0)
    # a product whose pounds are all zero has no donor: its rows are dropped
    assert (2, 3) not in out and (3, 3) not in out
    assert len(out) == 3


def test_other_platform_still_creates_a_week(spark):
    raw = spark.createDataFrame(
        [("01-01-2019", "bing", 5, 7, 1, 2019), ("02-01-2019", "Google", 3, 7, 1, 2019)],
        "date string, platform string, searchVolume bigint, Claim_ID bigint, week_number int, year_new int",
    )
    rows = prepare.weekly_search(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert str(r.date) == "2019-01-05"
    assert (r.google_searchVolume, r.chewy_searchVolume, r.amazon_searchVolume,
            r.walmart_searchVolume, r.total_searchVolume) == (0, 0, 0, 0, 0)


def test_fan_out_share_and_band(spark):
    sales = spark.createDataFrame(
        [("A", "t1", 10.0), ("A", "t2", 10.0), ("B", "t1", 10.0)],
        "vendor string, theme_name string, sales_lbs_value double",
    )
    shares = {r.vendor: r.share_pct for r in market.vendor_share(sales).collect()}
    assert shares["A"] == pytest.approx(200 / 3)
    band = spark.createDataFrame(
        [(v, "t", x) for v, x in [("A", 100.0), ("B", 70.0), ("D", 130.0), ("F", 69.0), ("H", 131.0)]],
        "vendor string, theme_name string, sales_lbs_value double",
    )
    (row,) = market.competitors(band).collect()
    assert row.competitors == ["B", "D"]


def test_growth_edge_cases(spark):
    df = spark.createDataFrame(
        [("a", f"{y}-06-01", v) for y, v in [(2017, 100.0), (2018, 150.0), (2019, 75.0)]]
        + [("b", f"{y}-06-01", v) for y, v in [(2017, 0.0), (2018, 10.0), (2019, 20.0)]]
        + [("c", f"{y}-06-01", 0.0) for y in (2017, 2018)]
        + [("d", "2017-06-01", 5.0)],
        "theme_name string, date string, m double",
    ).selectExpr("theme_name", "CAST(date AS DATE) AS date", "m")
    growth = market.yearly_growth(df, "m")
    ranked = [r.theme_name for r in market.emerging_themes(growth).orderBy("rank").collect()]
    assert ranked == ["b", "a", "c", "d"]
    scores = {r.theme_name: r.mean_growth_pct for r in market.growth_score(growth).collect()}
    assert scores["b"] == float("inf") and scores["a"] == pytest.approx(0.0)
    assert scores["c"] is None and scores["d"] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_groups_equal_summed_clean_sales(spark, scale):
    from pyspark.sql import functions as F
    f = Feeds(spark, sf(scale))
    want = f.clean_sales.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_lbs_value").alias("lbs"),
        F.sum("sales_dollars_value").alias("dol"), F.sum("sales_units_value").alias("units"))
    got = f.sales_groups.groupBy("product_id", "date").agg(
        F.sum("rows").alias("rows"), F.sum("sales_lbs_value").alias("lbs"),
        F.sum("sales_dollars_value").alias("dol"), F.sum("sales_units_value").alias("units"))
    w = {(r.product_id, r.date): r for r in want.collect()}
    g = {(r.product_id, r.date): r for r in got.collect()}
    assert w.keys() == g.keys()
    for k, r in w.items():
        assert (g[k].rows, g[k].units) == (r.rows, r.units)
        for c in ("lbs", "dol"):
            if r[c] is None:
                assert g[k][c] is None
            else:
                assert g[k][c] == pytest.approx(r[c], rel=1e-9)
