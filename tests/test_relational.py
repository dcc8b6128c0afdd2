import datetime

import pytest
from pyspark.sql import functions as F

from demandlens.operators import prepare, profile
from demandlens.operators import relational as rel
from demandlens.sources import schemas


def test_share_pct_change_top_k(spark):
    df = spark.createDataFrame([("a", 2017, 10.0), ("a", 2018, 15.0), ("b", 2017, 30.0), ("b", 2018, None)],
                               "k string, year int, v double")
    shares = {(r.k, r.year): r.share_pct for r in rel.share_of_total(df, "v", by=["year"]).collect()}
    assert shares[("a", 2017)] == pytest.approx(25.0) and shares[("a", 2018)] == pytest.approx(100.0)
    growth = {(r.k, r.year): r.growth_pct for r in rel.pct_change(df, ["k"], "year", "v").collect()}
    assert growth[("a", 2017)] is None and growth[("a", 2018)] == pytest.approx(50.0)
    top = [(r.rank, r.k, r.year) for r in rel.top_k(df, "v", 2, "k").orderBy("rank").collect()]
    assert top == [(1, "b", 2017), (2, "a", 2018)]


def test_baseline_arg_max_gaps(spark):
    t = spark.createDataFrame([("x", "A", 5.0), ("x", "B", 4.0), ("y", "B", 1.0)], "key string, who string, v double")
    base = {(r.key, r.who): r.base for r in rel.compare_to_baseline(t, "key", "who", "A", "v", "base").collect()}
    assert base == {("x", "A"): 5.0, ("x", "B"): 5.0, ("y", "B"): None}
    lags = spark.createDataFrame([("p", -1, 3.0), ("p", 1, 3.0), ("p", 0, 2.0)], "g string, lag int, value double")
    (best,) = rel.arg_max(lags, ["g"], "value", "lag", "best", peak="peak").collect()
    assert (best.best, best.peak) == (-1, 3.0)
    d = spark.createDataFrame([(datetime.date(2019, 1, x),) for x in (1, 2, 2, 5)], "date date")
    assert sorted((r.gap or 0) for r in rel.date_gaps(d).collect()) == [0, 1, 3]


def test_centered_moving_average(spark):
    rows = [("t", i, float(v)) for i, v in enumerate([10, 22, 14, 6, 14, 26, 18, 10])]
    df = spark.createDataFrame(rows, "k string, t int, x double")
    out = df.select("t", rel.centered_moving_average("x", ["k"], "t", 4).alias("m")).orderBy("t").collect()
    assert [r.m for r in out][:2] == [None, None] and out[2].m == pytest.approx(13.5)
    odd = df.select("t", rel.centered_moving_average("x", ["k"], "t", 3).alias("m")).orderBy("t").collect()
    assert odd[0].m is None and odd[1].m == pytest.approx((10 + 22 + 14) / 3)


def test_parted_join_equals_plain_join(spark):
    from demandlens.operators import prepare
    # made-up rows for the test: key 1 holds most of them
    big = spark.createDataFrame([(1, i) for i in range(200)] + [(1, 5)] * 3 + [(k, k) for k in range(2, 12)] + [(99, 0), (None, 1)],
                                "product_id long, v long")
    small = spark.createDataFrame([(k, f"t{k}") for k in range(1, 12)] + [(1, "u1")], "product_id long, w string")
    for how in ("inner", "left"):
        got = prepare.parted_join(big, small, "product_id", how)
        want = big.join(small, "product_id", how)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_of_one_large_partition_are_dealt_evenly(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        dealt = rel.evenly_dealt(spark.range(0, 400_000, 1, 1))
        assert dealt.columns == ["id"]
        parts = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(name, before)
    assert sum(parts) == 400_000 and len(parts) > 1 and max(parts) < 1.2 * 400_000 / len(parts)


def test_whole_rows_are_grouped_only_after_they_are_dealt(spark, capsys):
    search = spark.createDataFrame([], schemas.SEARCH_VOLUME)
    social = spark.createDataFrame([], schemas.SOCIAL_POSTS)
    for grouped in (prepare.dedup_search(search), prepare.distinct_social(social), profile.health_summary({"search_volume": search})):
        grouped.explain("extended")
        assert "RebalancePartitions" in capsys.readouterr().out
