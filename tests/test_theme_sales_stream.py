"""Weekly pounds per theme from a stream equal the batch result, whatever arrives late."""

import datetime

import pytest

from demandlens.operators import prepare
from demandlens.session import run_dir
from demandlens.sources import schemas
from demandlens.streaming import weekly

# made-up sales: (day, product, dollars, units, pounds)
WAVES = [
    [(20200104, 1, 10.0, 5, 5.0), (20200111, 1, 4.0, 2, 0.0), (20200104, 2, 3.0, 1, 0.0), (20200111, 3, 9.0, 3, None)],
    # a late and a restated row change product 1's rate; product 2 gets one
    [(20200104, 1, 10.0, 5, 15.0), (20200104, 1, 10.0, 5, 5.0), (20200118, 2, 0.0, 2, 8.0), (20200118, 1, 0.0, 0, 0.0)],
    # a negative row brings product 1's rate to zero, so its imputed day is dropped
    [(20200118, 1, -1.0, 1, -25.0)],
]


def as_dict(df):
    rows = [((r.date, r.theme_name), (r.lbs, r.rows)) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_late_restated_and_negative_sales(spark):
    bridge = spark.createDataFrame([(1, "A", 7, "low carb"), (1, "A", 8, "organic"), (2, "B", 7, "low carb"), (3, "B", 8, "organic")],
                                   "product_id bigint, vendor string, theme_id bigint, theme_name string")
    root = run_dir(spark, "theme-sales")
    seen = []
    for wave in WAVES:
        seen += wave
        spark.createDataFrame(wave, schemas.RETAIL_SALES).coalesce(1).write.mode("append").parquet(f"{root}/in")
        got = as_dict(weekly.stream_theme_sales(spark, f"{root}/in", f"{root}/out", bridge))
        want = as_dict(weekly.theme_sales(prepare.merged_sales(spark.createDataFrame(seen, schemas.RETAIL_SALES), bridge)))
        assert got.keys() == want.keys()
        for key, (lbs, rows) in want.items():
            assert got[key] == (pytest.approx(lbs), rows)
    assert (datetime.date(2020, 1, 11), "low carb") not in got
    # started again with nothing new, it counts nothing twice
    assert as_dict(weekly.stream_theme_sales(spark, f"{root}/in", f"{root}/out", bridge)) == got
    # the last batch wrote only its own day
    last = spark.read.parquet(f"{root}/out/settled").where("batch = 2")
    assert {r.date for r in last.collect()} == {datetime.date(2020, 1, 18)}
