"""Every raw row has one outcome, and the counts come from the writes themselves."""

import pytest
from conftest import sf
from oracle import assert_same

from demandlens.operators import audit
from demandlens.plans import data_prep
from demandlens.plans.feeds import Feeds
from demandlens.session import run_dir
from demandlens.sources.tables import LayerStore


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_equals_sql_and_lost_rows_are_saved(spark, scale):
    out = run_dir(spark, "audit")
    report = data_prep.audit_feeds(spark, sf(scale), out)
    assert_same(report, sf(scale), audit.CLEANING_REPORT_SQL)
    saved = {}
    for feed in audit.OUTCOMES:
        for row in LayerStore(spark, out).read(f"rejected/{feed}").groupBy("outcome").sum("copies").collect():
            saved[feed, row[0]] = row[1]
    assert saved == {(r.feed, r.outcome): r.rows for r in report.collect() if r.outcome != "kept" and r.rows}


def test_first_reason_applies(spark):
    """A sale without a vendor or theme that also stays zero is lost for its zero; repeats of an unknown theme are repeats."""
    f = Feeds(spark, sf("odd"))
    sales = spark.createDataFrame([(20200104, 1, 0.0, 0, 1.0), (20200104, 1, 5.0, 1, 1.0), (20200104, 2, 5.0, 1, 1.0), (20200104, 3, 5.0, 1, None)], f.retail_sales.schema)
    vendors = spark.createDataFrame([(2, None), (2, None), (3, "A")], "PRODUCT_ID long, Vendor string")
    themes = spark.createDataFrame([(2, 999), (3, 7), (3, 7)], "PRODUCT_ID long, CLAIM_ID long")
    names = spark.createDataFrame([(7, "low carb")], "CLAIM_ID long, Claim_Name string")
    found = sorted((r.product_id, r.outcome) for r in audit.sales_outcomes(sales, vendors, themes, names).collect())
    assert found == [(1, "no_vendor"), (1, "zero_measure"), (2, "no_theme"), (3, "kept")]
    searches = spark.createDataFrame([("01-01-2020", "google", None, 8, i, None) for i in range(3)] + [("01-01-2020", "google", 4, 7, 0, 1)], f.search_volume.schema)
    found = sorted((r.theme_id, r.outcome, r.copies) for r in audit.search_outcomes(searches, names).collect())
    assert found == [(7, "kept", 1), (8, "repeated", 2), (8, "unknown_theme", 1)]
    posts = spark.createDataFrame([(7.0, "2020-01-02", 1), (7.0, "01/02/2020", 1), (None, "2020-01-02", 1), (7.0, "unknown", 1), (7.0, "unknown", 1)], f.social_posts.schema)
    found = sorted((r.outcome, r.copies) for r in audit.social_outcomes(posts, names).collect())
    assert found == [("incomplete", 1), ("incomplete", 2), ("kept", 1), ("repeated", 1)]


def test_empty_feed_is_reported(spark):
    f = Feeds(spark, sf("odd"))
    store = LayerStore(spark, run_dir(spark, "audit"))
    lines = audit.write_rejected(store, "search", audit.search_outcomes(f.search_volume.limit(0), f.theme_list))
    assert lines == [("search", o, 0, None) for o in audit.OUTCOMES["search"]]


def test_cleaning_reports_its_rows(spark):
    out = run_dir(spark, "audit")
    f, store = Feeds(spark, sf("odd")), LayerStore(spark, out)
    clean = data_prep.clean_sales_layer(store, f)
    want = [(f.retail_sales.count(), clean.count())]
    assert [tuple(r) for r in store.read("reports/sales").collect()] == want and want[0][1] < want[0][0]
    # a run that stopped before the report
    again = LayerStore(spark, run_dir(spark, "audit"))
    again.write("processed/sales", f.clean_sales)
    data_prep.clean_sales_layer(again, f)
    assert [tuple(r) for r in again.read("reports/sales").collect()] == want
