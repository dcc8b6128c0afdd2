"""Reports that combine analyses equal what the single analyses say."""

import pytest
from conftest import sf
from oracle import assert_same

from demandlens.operators import market
from demandlens.plans import modelling
from demandlens.plans import queries as q
from demandlens.plans.feeds import Feeds


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_competitor_growth_matches_sql(spark, scale):
    assert_same(q.competitor_growth(spark, sf(scale)), sf(scale), market.COMPETITOR_GROWTH_SQL)


def test_scorecard_has_every_theme_and_the_figures_of_the_single_analyses(spark):
    folder = sf("sf0.01")
    f = Feeds(spark, folder)
    card = {r.theme_name: r for r in q.theme_scorecard(spark, folder).collect()}
    themes = {r[0] for feed in (f.merged_product_groups, f.merged_search, f.merged_social) for r in feed.select("theme_name").distinct().collect()}
    assert set(card) == themes
    close = {r.theme_name: r.competitors for r in q.close_competitors(spark, folder).collect()}
    lags = {(r.theme_name, r.pair): r.best_lag for r in q.lead_lag(spark, folder).collect()}
    shares = {r.theme_name: r for r in q.theme_vendor_share(spark, folder).where("vendor = 'A'").collect()}
    growth = {r.theme_name: r.mean_growth_pct for r in market.growth_score(q.yearly_growth_search(spark, folder)).collect()}
    for theme, row in card.items():
        assert row.competitors == close.get(theme, [])
        assert (row.social_search_lag, row.search_sales_lag) == (lags.get((theme, "social_search")), lags.get((theme, "search_sales")))
        assert row.search_growth_pct == pytest.approx(growth.get(theme))
        if theme in shares and row.lbs:
            assert row.client_share == pytest.approx(shares[theme].share_pct / 100)


def test_price_bands_add_up(spark):
    folder = sf("sf0.01")
    bands = modelling.price_band_share(spark, folder).collect()
    table = modelling.split_modelling_table(spark, folder).where("client_unit_price IS NOT NULL").cache()
    assert sorted(r.bin for r in bands) == list(range(10))
    assert sum(r.client_lbs for r in bands) == pytest.approx(table.agg({"client_lbs_value": "sum"}).first()[0])
    sales = Feeds(spark, folder).merged_sales.join(table.select("date", "theme_name"), ["date", "theme_name"])
    assert sum(r.total_lbs for r in bands) == pytest.approx(sales.agg({"sales_lbs_value": "sum"}).first()[0])
    assert all(r.client_share == pytest.approx(r.client_lbs / r.total_lbs) and r.lower < r.upper for r in bands)


def test_drivers_leave_the_answer_out(spark):
    terms = {r.term for r in modelling.sales_drivers(spark, sf("sf0.01")).collect()}
    assert {"intercept", "client_unit_price"} <= terms and not {"client_dollars_value", "client_units_value"} & terms
