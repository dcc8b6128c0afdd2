import pytest
from conftest import sf
from oracle import assert_same

from demandlens.operators import timeseries as ts
from demandlens.plans import queries as q

CASES = [
    ("resample_sales", q.resample_sales, ts.RESAMPLE_SALES_SQL),
    ("resample_search", q.resample_search, ts.RESAMPLE_SEARCH_SQL),
    ("resample_social", q.resample_social, ts.RESAMPLE_SOCIAL_SQL),
    ("weekly_trend_sales", q.weekly_trend_sales, ts.WEEKLY_TREND_SALES_SQL),
    ("weekly_trend_search", q.weekly_trend_search, ts.WEEKLY_TREND_SEARCH_SQL),
    ("weekly_trend_social", q.weekly_trend_social, ts.WEEKLY_TREND_SOCIAL_SQL),
    ("monthly_signals", q.monthly_signals, ts.MONTHLY_SIGNALS_SQL),
    ("cross_correlation", q.cross_correlation, ts.CROSS_CORRELATION_SQL),
    ("lead_lag", q.lead_lag, ts.LEAD_LAG_SQL),
    ("seasonal_decompose_sales", q.seasonal_decompose_sales, ts.SEASONAL_DECOMPOSE_SALES_SQL),
    ("seasonal_decompose_search", q.seasonal_decompose_search, ts.SEASONAL_DECOMPOSE_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, sql):
    folder = sf(scale)
    assert_same(build(spark, folder), folder, sql)


def _dated(spark, rows, schema="date string, m double"):
    return spark.createDataFrame(rows, schema).selectExpr("CAST(date AS DATE) AS date", "m")


def test_sunday_weeks_fill_gaps(spark):
    df = _dated(spark, [("2019-01-05", 3.0), ("2019-01-06", 4.0), ("2019-01-27", 8.0)])
    got = [(str(r.date), r.total) for r in ts.weekly_trend(df, "m").orderBy("date").collect()]
    assert got == [("2019-01-06", 7.0), ("2019-01-13", 0.0), ("2019-01-20", 0.0), ("2019-01-27", 8.0)]


def test_resample_keeps_totals(spark):
    df = _dated(spark, [("2019-01-05", 3.0), ("2019-02-28", 4.0), ("2020-12-31", 8.0)])
    totals = {r.freq: r.s for r in ts.resample(df, ["m"]).groupBy("freq").agg({"m": "sum"}).toDF("freq", "s").collect()}
    assert totals == {"W": 15.0, "M": 15.0, "Q": 15.0, "Y": 15.0}
    months = ts.resample(df, ["m"], ("M",)).count()
    assert months == 24


def test_decomposition_small_period(spark):
    values = [10, 22, 14, 6, 14, 26, 18, 10, 18, 30, 22, 14]
    import datetime
    start = datetime.date(2019, 1, 5)
    rows = [("t", str(start + datetime.timedelta(days=7 * i)), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "theme_name string, date string, sales_lbs_value double") \
        .selectExpr("theme_name", "CAST(date AS DATE) AS date", "sales_lbs_value")
    out = ts.seasonal_decompose(df, "theme_name", "sales_lbs_value", period=4).orderBy("date").collect()
    trend = [r.trend for r in out]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2] == pytest.approx(13.5) and trend[-3] == pytest.approx(20.5)
    assert [round(r.seasonal, 6) for r in out[:4]] == [-1.5, 9.5, 0.5, -8.5]
    for r in out[2:-2]:
        assert r.trend + r.seasonal + r.resid == pytest.approx(r.observed)


def test_lag_sign(spark):
    import datetime
    months = [datetime.date(2019, m, 1) for m in (1, 2, 3, 4)]
    rows = [("t", m, 0.0, y, x) for m, x, y in zip(months, [0, 5, 1, 0], [0, 0, 5, 1])]
    monthly = spark.createDataFrame(rows, "theme_name string, month_end date, sales_lbs_value double, "
                                          "google_searchVolume bigint, total_post bigint")
    xc = ts.cross_correlation(monthly, pairs=(("p", "total_post", "google_searchVolume"),))
    got = [r.value for r in xc.orderBy("lag").collect()]
    assert got == [0, 5, 26, 5, 0, 0, 0]
    (best,) = ts.lead_lag(xc).collect()
    assert best.best_lag == -1 and best.peak == 26
