import numpy as np
import pytest
from conftest import sf
from oracle import assert_same

from demandlens.operators import features as fe
from demandlens.plans import modelling as m

CASES = [
    ("modelling_table", m.modelling_table, fe.MODELLING_TABLE_SQL),
    ("split_modelling_table", m.split_modelling_table, fe.SPLIT_MODELLING_TABLE_SQL),
    ("sample_fraction", m.sample_fraction, fe.SAMPLE_FRACTION_SQL),
    ("price_deciles", m.price_deciles, fe.PRICE_DECILES_SQL),
    ("key_drivers", m.key_drivers, fe.KEY_DRIVERS_SQL),
    ("cap_outliers", m.cap_outliers, fe.CAP_OUTLIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, sql):
    folder = sf(scale)
    assert_same(build(spark, folder), folder, sql)


def test_split_share_and_stability(spark):
    split = m.split_modelling_table(spark, sf("sf0.01"))
    n = split.count()
    test = split.where("split = 'test'").count()
    assert n >= 1000 and 0.27 <= test / n <= 0.33
    again = split.repartition(3).where("split = 'test'").select("date", "theme_name")
    assert again.exceptAll(split.where("split = 'test'").select("date", "theme_name")).count() == 0


def test_one_hot_drops_first_level(spark):
    import datetime
    d = datetime.date(2019, 1, 5)
    rows = [(d, t, s) for t, s in [("b", "train"), ("a", "train"), ("c", "train"), (None, "test")]]
    df = spark.createDataFrame(rows, "date date, theme_name string, split string")
    for c in fe.BASE_FEATURES:
        df = df.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.0))
    levels = fe.theme_levels(df)
    enc, names = fe.encode(df, levels)
    assert [n for n in names.values() if n.startswith("theme=")] == ["theme=b", "theme=c"]
    column = {n: c for c, n in names.items()}
    got = {r.theme_name: (r[column["theme=b"]], r[column["theme=c"]]) for r in enc.collect()}
    assert got == {"b": (1.0, 0.0), "a": (0.0, 0.0), "c": (0.0, 1.0), None: (0.0, 0.0)}


def test_deciles_small_case(spark):
    import datetime
    rows = [(datetime.date(2019, 1, 5) + datetime.timedelta(days=7 * i), "t", float(i + 1)) for i in range(11)]
    df = spark.createDataFrame(rows, "date date, theme_name string, client_unit_price double")
    got = [r.bin for r in fe.price_deciles(df).orderBy("client_unit_price").collect()]
    assert got == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=200)
    rows = [(float(a), float(b), float(c), 1.0, float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "f1 double, f2 double, f3 double, k double, client_lbs_value double")
    from demandlens.operators import models
    _, report = models.fit_ols(df, ["f1", "f2", "f3", "k"])
    terms = {r[0]: r for r in report}
    assert "k" not in terms  # constant features are dropped
    design = np.column_stack([x, np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    for name, b in zip(["f1", "f2", "f3", "intercept"], beta):
        assert terms[name][1] == pytest.approx(b, rel=1e-6)
        assert terms[name][2] > 0 and terms[name][4] <= 1.0


def test_feature_table_columns(spark):
    ft = m.feature_table(spark, sf("sf0.001"))
    assert ft.columns == ["date", "theme_name", "feature", "value"]
    feats = {r.feature for r in ft.select("feature").distinct().collect()}
    assert set(fe.BASE_FEATURES + fe.DATE_FEATURES) <= feats
    assert "chewy_searchVolume" not in feats and fe.TARGET not in feats
    assert ft.groupBy("date", "theme_name", "feature").count().where("count > 1").count() == 0


def test_tune_tree_and_report(spark):
    rep = m.tune_tree(spark, sf("sf0.01"))
    rows = {r.dataset: r for r in rep.collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r.mae <= r.rmse + 1e-9
        assert "maxDepth" in r.best_params
    again = {r.dataset: r.rmse for r in m.tune_tree(spark, sf("sf0.01")).collect()}
    assert again == {k: v.rmse for k, v in rows.items()}


def test_cap_outliers_percentile_and_drop(spark):
    rows = [(float(x),) for x in range(1, 101)] + [(None,)]
    df = spark.createDataFrame(rows, "v double")
    capped = fe.cap_outliers(df, ["v"], method="percentile", lb=0.1, ub=0.9)
    vals = sorted(r.v for r in capped.collect() if r.v is not None)
    assert capped.count() == 101 and vals[0] == pytest.approx(10.9) and vals[-1] == pytest.approx(90.1)
    kept = fe.cap_outliers(df, ["v"], method="percentile", lb=0.1, ub=0.9, drop=True)
    got = sorted(r.v for r in kept.collect() if r.v is not None)
    assert got[0] == 11.0 and got[-1] == 90.0 and kept.where("v IS NULL").count() == 1
    assert fe.cap_outliers(df, ["v"], drop=True).count() == 101
