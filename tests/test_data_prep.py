import pytest
from conftest import sf
from oracle import assert_same

from demandlens.operators import prepare
from demandlens.plans import data_prep as dp
from demandlens.plans.feeds import Feeds
from demandlens.session import run_dir
from demandlens.sources.tables import LayerStore

WRITERS = [
    ("prepare_sales", dp.prepare_sales, prepare.CLEAN_SALES_SQL),
    ("prepare_search", dp.prepare_search, prepare.WEEKLY_SEARCH_SQL),
    ("prepare_social", dp.prepare_social, prepare.WEEKLY_SOCIAL_SQL),
    ("merge_sales_feed", dp.merge_sales_feed, prepare.MERGE_SALES_SQL),
    ("merge_search_feed", dp.merge_search_feed, prepare.MERGE_SEARCH_SQL),
    ("merge_social_feed", dp.merge_social_feed, prepare.MERGE_SOCIAL_SQL),
    ("csv_round_trip", dp.csv_round_trip_sales, prepare.CLEAN_SALES_SQL),
]


@pytest.mark.parametrize("name,build,sql", WRITERS, ids=[w[0] for w in WRITERS])
def test_written_layers_match_sql(spark, name, build, sql):
    folder = sf("odd")
    assert_same(build(spark, folder), folder, sql)


def test_csv_round_trip_is_exact(spark):
    folder = sf("odd")
    clean = Feeds(spark, folder).clean_sales
    back = dp.csv_round_trip_sales(spark, folder)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_data_prep_counts_and_rerun(spark):
    folder = sf("sf0.001")
    out = run_dir(spark, "test-prep")
    first = {r.stage: (r.rows, r.lost_pct) for r in dp.run_data_prep(spark, folder, out).collect()}
    f = Feeds(spark, folder)
    assert first["raw_sales"] == (f.retail_sales.count(), None)
    assert first["clean_sales"][0] == f.clean_sales.count()
    assert first["merged_sales"][0] == f.merged_sales.count()
    assert first["common_social"][0] == f.common_social.count()
    rows, lost = first["clean_sales"]
    assert lost == pytest.approx(100 * (1 - rows / first["raw_sales"][0]))
    store = LayerStore(spark, out)
    before = store.read("merged/sales").count()
    again = {r.stage: (r.rows, r.lost_pct) for r in dp.run_data_prep(spark, folder, out).collect()}
    assert again == first and store.read("merged/sales").count() == before
