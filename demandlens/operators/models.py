"""Regression models of client pounds with Spark MLlib.

Ordinary least squares reports coefficients with standard errors; tree,
forest and boosted-tree models are tuned by two-fold cross-validated R
squared over a parameter grid, refitted on four key inputs and reported on
the training and test rows.  Every fit is a distributed MLlib job over a
cached training table; only coefficients and metrics reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.operators.features import KEY_FEATURES, KEYS, TARGET, complete_rows, fold_of

MODEL_SEED = 42
# Partitions that tree models are fitted on, whatever the session's settings.
MODEL_PARTS = 8

REPORT_SCHEMA = "dataset string, rmse double, mae double, mape double, r2 double"
OLS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def assembler(names: list[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(names), outputCol=output, handleInvalid="error")


def constant_features(df: DataFrame, names: list[str]) -> list[str]:
    """Features whose value never varies over ``df``: minimum equals maximum.

    One pass of plain min/max aggregates (no distinct counting); only the
    names reach the driver.
    """
    if not names:
        return []
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.min(F.col(f"`{n}`")).alias(f"lo{i}"), F.max(F.col(f"`{n}`")).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return [n for i, n in enumerate(names) if row[f"lo{i}"] == row[f"hi{i}"]]


def fit_ols(train: DataFrame, names: list[str], target: str = TARGET):
    """Least squares with an intercept by the normal equations; constant features dropped first.

    Returns the fitted pipeline and the coefficient report rows.  When the
    design is singular MLlib falls back to an iterative solver, which gives
    coefficients without standard errors; those figures are then null.
    """
    rows = complete_rows(train, names).cache()
    constant = set(constant_features(rows, names))
    keep = [n for n in names if n not in constant]
    lr = LinearRegression(featuresCol="features", labelCol=target, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=True)
    model = Pipeline(stages=[assembler(keep), lr]).fit(rows)
    rows.unpersist()
    lm = model.stages[-1]
    coefs = list(lm.coefficients.toArray()) + [lm.intercept]
    try:
        s = lm.summary
        se, tv, pv = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    except UnsupportedOperationException:  # singular design
        se = tv = pv = [None] * len(coefs)
    terms = keep + ["intercept"]
    report = [(t, float(c), _f(e), _f(tt), _f(p)) for t, c, e, tt, p in zip(terms, coefs, se, tv, pv)]
    return model, report


def _f(x):
    return None if x is None else float(x)


# Parameter grids.  Spark has no cost-complexity pruning; ``minInfoGain`` is
# its analogue, and a minimum split size of m maps to ``minInstancesPerNode``
# of max(1, m // 2).
def tree_grid(est: DecisionTreeRegressor):
    return (ParamGridBuilder()
            .addGrid(est.maxDepth, [3, 5])
            .addGrid(est.minInstancesPerNode, [1, 2])
            .addGrid(est.minInfoGain, [0.3, 0.5])
            .build())


def forest_grid(est: RandomForestRegressor):
    return (ParamGridBuilder()
            .addGrid(est.numTrees, [100, 200, 300])
            .addGrid(est.bootstrap, [True, False])
            .addGrid(est.maxDepth, [3, 5])
            .addGrid(est.minInstancesPerNode, [1, 2])
            .build())


def boosted_grid(est: GBTRegressor):
    # Row subsampling off or on; everything else fixed.
    return ParamGridBuilder().addGrid(est.subsamplingRate, [1.0, 0.8]).build()


def estimator(kind: str, target: str = TARGET, seed: int = MODEL_SEED):
    if kind == "tree":
        est = DecisionTreeRegressor(featuresCol="features", labelCol=target, seed=seed)
        return est, tree_grid(est)
    if kind == "forest":
        est = RandomForestRegressor(featuresCol="features", labelCol=target, seed=seed,
                                    featureSubsetStrategy="all")
        return est, forest_grid(est)
    if kind == "boosted":
        est = GBTRegressor(featuresCol="features", labelCol=target, seed=seed, maxIter=100, maxDepth=6,
                           stepSize=0.3)
        return est, boosted_grid(est)
    raise ValueError(f"unknown model kind {kind!r}")


def describe_params(params: dict) -> str:
    return ", ".join(f"{p.name}={v}" for p, v in sorted(params.items(), key=lambda kv: kv[0].name))


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """Rows in the same partitions and order every time: bagging draws its samples by both."""
    return rows.repartition(MODEL_PARTS, *KEYS).sortWithinPartitions(*KEYS)


def tune(kind: str, train: DataFrame, names: list[str], target: str = TARGET, seed: int = MODEL_SEED,
         folds: int = 2, parallelism: int = 8):
    """Tune one kind of model, see ``tune_all``."""
    return tune_all([kind], train, names, target, seed, folds, parallelism)[kind]


def tune_all(kinds, train: DataFrame, names: list[str], target: str = TARGET, seed: int = MODEL_SEED,
             folds: int = 2, parallelism: int = 8) -> dict:
    """For each kind, cross-validate the grid on all features, then refit the best candidate on the key features.

    Folds are a hash of the row keys, so the search is repeatable however
    the training rows are partitioned.  Returns for each kind the refitted pipeline, a
    description of the chosen parameters, and the mean R squared of every candidate.

    A fit is a long chain of small jobs, so the fits of all kinds, candidates and folds run
    side by side, ``parallelism`` at a time.
    """
    rows = in_fixed_order(complete_rows(train, names)).withColumn("_fold", fold_of(folds=folds))
    rows = assembler(names).transform(rows).select("features", target, "_fold").cache()
    refit_rows = in_fixed_order(complete_rows(train, KEY_FEATURES)).cache()
    filled = rows.select("_fold").distinct().count()
    if filled < folds:
        raise ValueError(f"{folds} folds need training rows in each; only {filled} have any")
    evaluator = RegressionEvaluator(labelCol=target, predictionCol="prediction", metricName="r2")

    def r2(est, params, fold: int) -> float:
        model = est.fit(rows.where(F.col("_fold") != fold), params)
        return evaluator.evaluate(model.transform(rows.where(F.col("_fold") == fold)))

    def refit(est, grid, scores):
        metrics = [sum(score.result() for score in of_folds) / folds for of_folds in scores]
        best = max(range(len(grid)), key=lambda i: (metrics[i], -i))
        model = Pipeline(stages=[assembler(KEY_FEATURES), est.copy(grid[best])]).fit(refit_rows)
        return model, describe_params(grid[best]), [(describe_params(p), float(m)) for p, m in zip(grid, metrics)]

    in_thread = inheritable_thread_target(train.sparkSession)
    with ThreadPoolExecutor(len(kinds)) as refits, ThreadPoolExecutor(parallelism) as searches:
        found = {}
        # boosted trees first: theirs is the longest chain, as each tree needs the one before
        for kind in sorted(kinds, key=lambda kind: kind != "boosted"):
            est, grid = estimator(kind, target, seed)
            scores = [[searches.submit(in_thread(r2), est, params, fold) for fold in range(folds)] for params in grid]
            found[kind] = refits.submit(in_thread(refit), est, grid, scores)
        found = {kind: result.result() for kind, result in found.items()}
    rows.unpersist()
    refit_rows.unpersist()
    return found


def predict(model: PipelineModel, df: DataFrame, names: list[str]) -> DataFrame:
    """Model output for rows whose inputs are all present; other rows get a null prediction."""
    done = complete_rows(df, names)
    scored = model.transform(done).drop("features")
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(f"`{n}`").isNull()
    missing = df.where(cond).withColumn("prediction", F.lit(None).cast("double"))
    return scored.unionByName(missing)


def with_encoding(encoder: SQLTransformer, model: PipelineModel) -> PipelineModel:
    """The model as it is saved: its encoding first, so that it scores tables by itself."""
    return PipelineModel(stages=[encoder, *model.stages])


def score(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Predictions of a model with its encoding for every row of an unencoded table.

    A row whose inputs are not all present gets a null prediction; a theme that the model does not
    know has no indicator set.
    """
    encoder, *rest = model.stages
    return predict(PipelineModel(stages=rest), encoder.transform(table), rest[0].getInputCols())


def regression_metrics(pred: DataFrame, target: str = TARGET, label: str | None = None) -> DataFrame:
    """RMSE, MAE, MAPE (percent, over nonzero targets) and R squared in one aggregate."""
    y = F.col(target).cast("double")
    err = y - F.col("prediction")
    row = pred.where(F.col("prediction").isNotNull() & y.isNotNull()).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(err) / F.abs(y) * 100.0)).alias("mape"),
        (1.0 - F.try_divide(F.sum(err * err), F.var_pop(y) * F.count(F.lit(1)))).alias("r2"),
    )
    cols = ["rmse", "mae", "mape", "r2"]
    return row.select(F.lit(label).alias("dataset"), *cols) if label else row


def report(model: PipelineModel, train: DataFrame, test: DataFrame, names: list[str],
           target: str = TARGET) -> DataFrame:
    """Train and test error rows of one model."""
    return regression_metrics(predict(model, train, names), target, "train").unionByName(
        regression_metrics(predict(model, test, names), target, "test")
    )


def ols_report_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, OLS_SCHEMA)
