"""The modelling job: table, split, features, least squares and tuned tree models.

Layers are committed under an output folder: the modelling table, the
train and test features and targets, the fitted models and the regression
reports.  The modelling table is read back from its committed layer, so the
many model fits reuse it instead of recomputing the feeds.
"""

from __future__ import annotations

import datetime
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import features as fe
from demandlens.operators import models
from demandlens.plans.data_prep import clean_sales_layer
from demandlens.plans.feeds import Feeds
from demandlens.session import run_dir
from demandlens.sources.tables import LayerStore

TREE_KINDS = ("tree", "forest", "boosted")
KINDS = ("ols", *TREE_KINDS)
#: Weeks from this day on are new to the models of ``score_new_weeks``.
NEW_WEEKS = datetime.date(2022, 1, 1)


class Modelling:
    """One modelling run over a delivery, writing its layers under ``out_dir``.

    ``exclude`` leaves features out of least squares and of the search for tree parameters.
    With ``until``, the models learn from all rows before that day and see none from it on.
    """

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None, exclude=(), until: datetime.date | None = None):
        self.spark = spark
        self.until = until
        self.exclude = exclude
        self.feeds = Feeds(spark, folder)
        self.out_dir = out_dir or run_dir(spark, "modelling")
        self.store = LayerStore(spark, self.out_dir)

    def model_path(self, name: str) -> str:
        return f"{self.out_dir}/models/{name}"

    @cached_property
    def table(self) -> DataFrame:
        f = self.feeds
        return self.store.ensure(
            "modelling", lambda: fe.modelling_table(f.merged_sales_groups, f.merged_search, f.merged_social)
        )

    @cached_property
    def split_table(self) -> DataFrame:
        """The modelling table with unit prices and the train/test label, saved as features and targets."""
        def build():
            rows = fe.add_unit_prices(self.table)
            if self.until is None:
                return fe.split_rows(rows)
            return rows.where(F.col("date") < F.lit(self.until)).withColumn("split", F.lit("train"))

        split = self.store.ensure("split", build)
        feature_cols = [c for c in split.columns if c not in (fe.TARGET, "split")]
        for part in ("train", "test"):
            rows = split.where(F.col("split") == part)
            self.store.ensure(f"{part}_features", lambda rows=rows: rows.select(*feature_cols))
            self.store.ensure(f"{part}_target", lambda rows=rows: rows.select(*fe.KEYS, fe.TARGET))
        return split

    @cached_property
    def levels(self) -> list[str]:
        """Theme names that the models know, from the saved training rows."""
        return fe.theme_levels(self.split_table)

    @cached_property
    def encoded(self) -> tuple[DataFrame, dict[str, str]]:
        return fe.encode(self.split_table, self.levels, self.exclude)

    def feature_table(self) -> DataFrame:
        encoded, names = self.encoded
        return fe.feature_long(encoded, names)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        encoded, _ = self.encoded
        return encoded.where(F.col("split") == "train"), encoded.where(F.col("split") == "test")

    def _save(self, kind: str, model: PipelineModel) -> None:
        models.with_encoding(fe.encoder(self.levels), model).write().overwrite().save(self.model_path(kind))

    def fit_ols(self) -> tuple[DataFrame, DataFrame]:
        """Coefficient report and the ols train/test error rows."""
        _, names = self.encoded
        train, test = self._parts()
        model, rows = models.fit_ols(train, list(names))
        rows = [(names.get(term, term), *figures) for term, *figures in rows]
        self._save("ols", model)
        coef = self.store.ensure("ols_coefficients", lambda: models.ols_report_frame(self.spark, rows))
        used = model.stages[0].getInputCols()
        errors = self.store.ensure("ols_report", lambda: models.report(model, train, test, used))
        return coef, errors

    def tune(self, kind: str) -> DataFrame:
        """Tuned, refitted and saved model of ``kind``; returns its error rows with the chosen parameters."""
        return self.tune_all([kind])[kind]

    def tune_all(self, kinds=TREE_KINDS) -> dict[str, DataFrame]:
        """``tune`` for several kinds at once, which takes little longer than the slowest of them."""
        _, names = self.encoded
        train, test = self._parts()
        reports = {}
        for kind, (model, params, search) in models.tune_all(kinds, train, list(names)).items():
            self.store.ensure(f"{kind}_search", lambda search=search: self.spark.createDataFrame(search, "params string, r2 double"))
            self._save(kind, model)
            rows = models.report(model, train, test, fe.KEY_FEATURES).withColumn("best_params", F.lit(params))
            reports[kind] = self.store.ensure(f"{kind}_report", lambda rows=rows: rows)
        return reports

    def run(self, kinds=TREE_KINDS) -> DataFrame:
        """All models: one error row per (model, dataset)."""
        _, ols = self.fit_ols()
        out = ols.select(F.lit("ols").alias("model"), "dataset", "rmse", "mae", "mape", "r2")
        reports = self.tune_all(kinds)
        for kind in kinds:
            out = out.unionByName(reports[kind].select(F.lit(kind).alias("model"), "dataset", "rmse", "mae", "mape", "r2"))
        return out

    def score(self, kind: str = "forest", table: DataFrame | None = None) -> DataFrame:
        """Predictions of the saved ``kind`` model for every row of a table, by default the split table.

        ``table`` has the columns of the modelling table with unit prices; its target may be
        missing, and themes unseen in training count as none of the known ones.  Nothing but the
        model's own folder is read besides the table.
        """
        pred = models.score(PipelineModel.load(self.model_path(kind)), self.split_table if table is None else table)
        return pred.select(*fe.KEYS, *[c for c in ("split", fe.TARGET) if c in pred.columns], "prediction")

    def score_new(self) -> DataFrame:
        """Fit and save every model on the rows before ``until``, then load each and predict the rows from then on (saved)."""
        self.fit_ols()
        self.tune_all()
        new = fe.add_unit_prices(self.table).where(F.col("date") >= F.lit(self.until))
        parts = [self.score(kind, new).select(F.lit(kind).alias("model"), *fe.KEYS, fe.TARGET, "prediction") for kind in KINDS]
        return self.store.ensure("predictions", lambda: reduce(DataFrame.unionByName, parts))

    def tuning_scores(self) -> DataFrame:
        """Every candidate of the three searches with its cross-validated R squared, and whether it was chosen (saved)."""
        parts = []
        for kind, report in self.tune_all().items():
            best = report.first().best_params
            parts.append(self.store.read(f"{kind}_search").select(
                F.lit(kind).alias("model"), "params", F.col("r2").alias("cv_r2"), (F.col("params") == best).alias("chosen")))
        return self.store.ensure("tuning_scores", lambda: reduce(DataFrame.unionByName, parts))


# --- named queries -------------------------------------------------------------


def modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly client and competitor sales beside search and social signals per common theme (saved)."""
    return Modelling(spark, folder).table


def split_modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling table with unit prices and a reproducible 70/30 split; features and targets saved apart."""
    return Modelling(spark, folder).split_table


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded model inputs per (week, theme), in long form."""
    return Modelling(spark, folder).feature_table()


def fit_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients with standard errors, t and p values (model and report saved)."""
    coef, _ = Modelling(spark, folder).fit_ols()
    return coef


def tune_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Regression tree tuned by two-fold cross-validated R squared, refitted on four key inputs."""
    return Modelling(spark, folder).tune("tree")


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest tuned by two-fold cross-validated R squared, refitted on four key inputs."""
    return Modelling(spark, folder).tune("forest")


def tune_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees tuned by two-fold cross-validated R squared, refitted on four key inputs."""
    return Modelling(spark, folder).tune("boosted")


def modelling_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job: errors of least squares and the three tuned tree models."""
    return Modelling(spark, folder).run()


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the tuned forest, load it back and score every modelling row."""
    job = Modelling(spark, folder)
    job.tune("forest")
    return job.score("forest")


def score_new_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Models fitted on the weeks before 2022 and saved, then loaded to predict client pounds from 2022 on."""
    return Modelling(spark, folder, until=NEW_WEEKS).score_new()


def tuning_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all candidates tried for the tree, forest and boosted models."""
    return Modelling(spark, folder).tuning_scores()


def key_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each numeric modelling column with client pounds."""
    return fe.key_drivers(_split(spark, folder))


def price_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Each modelling row's client unit price in one of ten equal-count bins."""
    return fe.price_deciles(_split(spark, folder))


def sample_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 10 percent sample of the modelling table."""
    f = Feeds(spark, folder)
    return fe.sample_rows(fe.modelling_table(f.merged_sales_groups, f.merged_search, f.merged_social))


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Processed sales with dollars and pounds capped at three standard deviations."""
    clean = clean_sales_layer(LayerStore(spark, run_dir(spark, "cap-outliers")), Feeds(spark, folder))
    return fe.cap_outliers(clean)


def price_band_share(spark: SparkSession, folder: str) -> DataFrame:
    """The client's share of pounds in each decile of its unit price, to see at which prices it holds its position."""
    job = Modelling(spark, folder)
    return fe.price_band_share(job.split_table, job.feeds.merged_sales_groups)


def sales_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients without the client's own dollars and units, which give its pounds away."""
    coefficients, _ = Modelling(spark, folder, exclude=("client_dollars_value", "client_units_value")).fit_ols()
    return coefficients


def _split(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return fe.split_rows(fe.add_unit_prices(fe.modelling_table(f.merged_sales_groups, f.merged_search, f.merged_social)))
