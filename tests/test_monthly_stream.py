"""The streamed monthly panel equals the batch one, however late and at what pace the feeds arrive."""

import pytest

from demandlens.operators import prepare, timeseries
from demandlens.session import run_dir
from demandlens.sources import schemas
from demandlens.streaming.monthly import MonthlySignals, Sources
from demandlens.streaming.weekly import Incremental

# made-up rows; each wave brings some feeds only
WAVES = [
    {"retail_sales": [(20200104, 1, 10.0, 5, 5.0), (20200208, 1, 4.0, 2, 0.0), (20200418, 1, 4.0, 2, 2.0), (20200105, 1, 1.0, 1, 1.0)],
     "search_volume": [("01-01-2020", "google", 7, 7, 1, 2020), ("01-01-2020", "google", 7, 7, 0, None), ("02-01-2020", "bing", 9, 7, 1, 2020)]},
    # posts arrive last: one with a repeat in another notation, one for a week without searches
    {"social_posts": [(7.0, "2020-01-03", 4), (7.0, "01/03/2020", 4), (7.0, "2020-02-05", 1), (None, "2020-02-05", 9), (7.0, "unknown", 3)]},
    # late: the missing search week, a repeat of an old search, and sales that change the product's rate
    {"retail_sales": [(20200104, 1, 10.0, 5, 25.0), (20200104, 1, 10.0, 5, 5.0)],
     "search_volume": [("01-01-2020", "google", 7, 7, 1, 2020), ("04-02-2020", "google", None, 7, 1, 2020), ("18-04-2020", "google", 3, 7, 1, 2020), ("18-04-2020", "google", 3, 99, 1, 2020)],
     "social_posts": [(7.0, "2020-01-03 00:00:00", 4), (7.0, "2020-04-18", 6)]},
]


def as_dict(panel):
    rows = panel.collect()
    found = {(r.theme_name, r.month_end): (pytest.approx(r.sales_lbs_value), r.google_searchVolume, r.total_post) for r in rows}
    assert len(found) == len(rows)
    return found


def test_panel_equals_batch_after_every_wave(spark):
    themes = spark.createDataFrame([(7, "low carb"), (8, "organic")], schemas.RAW["theme_list"])
    bridge = spark.createDataFrame([(1, "A", 7, "low carb"), (1, "A", 8, "organic")], "product_id bigint, vendor string, theme_id bigint, theme_name string")
    root = run_dir(spark, "monthly")
    sources = Sources(*[f"{root}/in/{name}" for name in ("retail_sales", "search_volume", "social_posts")])
    seen = {name: [] for name in vars(sources)}
    for name in seen:
        spark.createDataFrame([], schemas.RAW[name]).write.parquet(getattr(sources, name))
    sizes = []
    for wave in WAVES:
        for name, rows in wave.items():
            seen[name] += rows
            spark.createDataFrame(rows, schemas.RAW[name]).repartition(2).write.mode("append").parquet(getattr(sources, name))
        job = MonthlySignals(spark, sources, f"{root}/out", bridge, themes, merge_after=2)  # started again for every wave
        job.advance(sales_files=1, search_files=1)
        sales, search, social = (spark.createDataFrame(seen[name], schemas.RAW[name]) for name in seen)
        want = as_dict(timeseries.monthly_signals(prepare.merged_sales(sales, bridge), prepare.merge_weekly(prepare.weekly_search(search), themes),
                                                  prepare.merge_weekly(prepare.weekly_social(social), themes)))
        assert as_dict(job.current()) == want
        sizes.append(len(want))
    assert sizes == [0, 1, 4]  # January, then also February to April
    job.advance()
    assert as_dict(job.current()) == want


def test_repeated_batch_adds_nothing(spark, monkeypatch):
    """A stop between the commit of a batch's sums and that of its checkpoint repeats the batch."""
    themes = spark.createDataFrame([(7, "low carb")], schemas.RAW["theme_list"])
    bridge = spark.createDataFrame([(1, "A", 7, "low carb")], "product_id bigint, vendor string, theme_id bigint, theme_name string")
    root = run_dir(spark, "monthly")
    sources = Sources(*[f"{root}/in/{name}" for name in ("retail_sales", "search_volume", "social_posts")])
    for name, rows in WAVES[2].items():
        spark.createDataFrame(rows, schemas.RAW[name]).coalesce(1).write.parquet(getattr(sources, name))
    job = MonthlySignals(spark, sources, f"{root}/out", bridge, themes)
    job.advance()
    before = as_dict(job.current())
    # the same first batches again, their progress forgotten but their sums committed
    monkeypatch.setattr(Incremental, "checkpoint", property(lambda inc: f"{inc.root}/_checkpoint-again"))
    job.advance()
    assert as_dict(job.current()) == before and before
