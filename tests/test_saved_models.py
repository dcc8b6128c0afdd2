"""Fitted models repeat under other session settings and score tables they have not seen."""

import datetime
import time
from collections import Counter

import pytest
from conftest import sf
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from demandlens.operators import features as fe
from demandlens.operators import models
from demandlens.plans.modelling import KINDS, NEW_WEEKS, Modelling


@pytest.fixture
def small_forest(monkeypatch):
    monkeypatch.setattr(models, "forest_grid", lambda est: ParamGridBuilder().addGrid(est.numTrees, [4]).addGrid(est.maxDepth, [2, 5]).build())


def test_forest_repeats_under_other_settings(spark, small_forest):
    first = Modelling(spark, sf("sf0.01"))
    table, names = first.encoded
    names = list(names)
    found = []
    settings = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(s) for s in settings]
    try:
        for parts, adaptive in (("3", "true"), ("11", "false")):
            spark.conf.set(settings[0], parts)
            spark.conf.set(settings[1], adaptive)
            # other input partitions too
            model, params, search = models.tune("forest", table.where("split = 'train'").repartition(int(parts)), names)
            assert dict(search)[params] == max(r2 for _, r2 in search)
            found.append([r.rmse for r in models.report(model, table, table, fe.KEY_FEATURES).collect()])
    finally:
        for setting, value in zip(settings, before):
            spark.conf.set(setting, value)
    assert found[0] == pytest.approx(found[1], rel=1e-9)


def test_kinds_are_tuned_side_by_side_as_by_cross_validation(spark, small_forest, monkeypatch):
    day = datetime.date(2020, 1, 4)
    rows = spark.createDataFrame(
        [(day + datetime.timedelta(days=7 * (i // 3)), f"theme {i % 3}", 1.0 + i % 7, 2.0 + i % 5, i % 11, i * i % 13, float(i % 7 * 3 + i % 11)) for i in range(120)],
        f"date date, theme_name string, {fe.KEY_FEATURES[0]} double, {fe.KEY_FEATURES[1]} double, {fe.KEY_FEATURES[2]} long, {fe.KEY_FEATURES[3]} long, {fe.TARGET} double")
    dealt = models.assembler(fe.KEY_FEATURES).transform(models.in_fixed_order(rows).withColumn("_fold", fe.fold_of())).select("features", fe.TARGET, "_fold")
    want = {}
    for kind in ("tree", "forest"):
        est, grid = models.estimator(kind)
        want[kind] = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=RegressionEvaluator(labelCol=fe.TARGET, metricName="r2"), foldCol="_fold",
                                    numFolds=2, parallelism=4).fit(dealt).avgMetrics
    fits = []
    for est in (DecisionTreeRegressor, RandomForestRegressor):
        def fit(self, table, original=est._fit):
            start = time.monotonic()
            model = original(self, table)
            fits.append((type(self), start, time.monotonic()))
            return model
        monkeypatch.setattr(est, "_fit", fit)
    found = models.tune_all(["tree", "forest"], rows, fe.KEY_FEATURES)
    for kind, (_, params, search) in found.items():
        assert [r2 for _, r2 in search] == pytest.approx(want[kind], rel=1e-9)
        assert dict(search)[params] == max(r2 for _, r2 in search)
    # each candidate once a fold, and the chosen one on all rows
    assert Counter(kind for kind, *_ in fits) == {DecisionTreeRegressor: 8 * 2 + 1, RandomForestRegressor: 2 * 2 + 1}
    assert min(start for kind, start, _ in fits if kind is RandomForestRegressor) < max(end for kind, _, end in fits if kind is DecisionTreeRegressor)


def test_saved_models_score_new_tables(spark, small_forest):
    job = Modelling(spark, sf("sf0.01"))
    # the client's most frequent theme gets a name with a dot, made up for the test
    known = job.table.where("client_units_value > 0").groupBy("theme_name").count().orderBy(F.desc("count"), "theme_name").first()[0]
    job.__dict__["table"] = job.table.withColumn("theme_name", F.when(F.col("theme_name") == known, "zero fat no. 1").otherwise(F.col("theme_name")))
    coefficients, _ = job.fit_ols()
    assert "theme=zero fat no. 1" in {r.term for r in coefficients.collect()}
    job.tune("forest")
    later = Modelling(spark, sf("sf0.01"), job.out_dir)
    new = later.split_table.drop("split", fe.TARGET).withColumn("theme_name", F.lit("never seen"))
    for kind in ("ols", "forest"):
        scored = later.score(kind)
        assert scored.columns == [*fe.KEYS, "split", fe.TARGET, "prediction"]
        assert scored.count() == later.split_table.count() and scored.where("prediction IS NOT NULL").count() > 0
        unseen = later.score(kind, new)
        assert unseen.count() == new.count() and unseen.where("prediction IS NOT NULL").count() > 0


def test_new_weeks_are_scored_from_the_saved_models_alone(spark, small_forest, monkeypatch):
    monkeypatch.setattr(models, "boosted_grid", lambda est: ParamGridBuilder().addGrid(est.maxIter, [2, 3]).build())
    job = Modelling(spark, sf("sf0.01"), until=NEW_WEEKS)
    found = job.score_new().cache()
    new = fe.add_unit_prices(job.table).where(F.col("date") >= F.lit(NEW_WEEKS))
    assert found.groupBy("model").count().collect() and {r["count"] for r in found.groupBy("model").count().collect()} == {new.count()}
    assert job.split_table.where(F.col("date") >= F.lit(NEW_WEEKS)).count() == 0
    # least squares by hand from the coefficient report, for themes seen or not
    terms = {r.term: r.coefficient for r in job.store.read("ols_coefficients").collect()}
    for row in new.join(found.where("model = 'ols'").select(*fe.KEYS, "prediction"), fe.KEYS).collect():
        values = {**row.asDict(), "year": row.date.year, "month": row.date.month, "quarter": (row.date.month + 2) // 3, fe.indicator_name(row.theme_name): 1, "intercept": 1}
        used = [c for c in terms if not c.startswith("theme=") or c in values]
        if any(values[c] is None for c in used):
            assert row.prediction is None
        else:
            assert row.prediction == pytest.approx(sum(terms[c] * float(values[c]) for c in used), rel=1e-6, abs=1e-4)
    # the actual values and the other rows have no influence
    some = new.orderBy(F.desc("theme_name"), "date").limit(5).withColumn(fe.TARGET, F.lit(-1.0))
    for kind in KINDS:
        alone = {(r.date, r.theme_name): r.prediction for r in job.score(kind, some).collect()}
        assert alone.items() <= {(r.date, r.theme_name): r.prediction for r in found.where(F.col("model") == kind).collect()}.items()


def test_tuning_scores_name_the_chosen(spark, small_forest, monkeypatch):
    monkeypatch.setattr(models, "boosted_grid", lambda est: ParamGridBuilder().addGrid(est.maxIter, [2, 3]).build())
    job = Modelling(spark, sf("sf0.01"))
    rows = job.tuning_scores().collect()
    assert {(r.model, r.params) for r in rows if r.chosen} == {(k, job.store.read(f"{k}_report").first().best_params) for k in KINDS[1:]}
    assert len(rows) == 8 + 2 + 2 and all(r.cv_r2 <= 1 for r in rows)
    assert all(r.cv_r2 == max(o.cv_r2 for o in rows if o.model == r.model) for r in rows if r.chosen)


def test_theme_names_with_quotes_are_encoded(spark):
    names = ["a", "it's", 'b\\"c', "{x} -- ?"]  # made up for the test
    table = spark.createDataFrame([(n,) for n in [*names, "unseen", None]], "theme_name string").withColumn("date", F.to_date(F.lit("2020-05-02")))
    rows = fe.encoder(names).transform(table).collect()
    assert [[r[f"theme_{i}"] for i in (1, 2, 3)] for r in rows] == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert (rows[0].year, rows[0].month, rows[0].quarter) == (2020, 5, 2)


def test_singular_design_has_no_standard_errors(spark):
    rows = [(float(i), 2.0 * i, 3.0 * i + 1) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, client_lbs_value double")
    _, report = models.fit_ols(df, ["a", "b"])
    assert {r[2] for r in report} == {None}


def test_excluded_features_are_left_out(spark):
    _, names = Modelling(spark, sf("sf0.001"), exclude=("client_dollars_value", "client_units_value")).encoded
    assert "client_unit_price" in names and not {"client_dollars_value", "client_units_value"} & set(names)
