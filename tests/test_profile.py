import math

import numpy as np
import pandas as pd
import pytest
from conftest import sf
from oracle import assert_same, duck_rows
from pyspark.sql import functions as F

from demandlens.operators import profile as pr
from demandlens.plans import queries as q
from demandlens.sources.schemas import RAW

CASES = [
    ("table_shapes", q.table_shapes, pr.table_shapes_sql(RAW)),
    ("variable_summary", q.variable_summary, pr.variable_summary_sql(RAW)),
    ("missing_summary", q.missing_summary, pr.missing_summary_sql(RAW)),
    ("health_summary", q.health_summary, pr.health_summary_sql(RAW)),
    ("duplicate_columns", q.duplicate_columns, pr.duplicate_columns_sql(RAW)),
    ("distribution_summary", q.distribution_summary, pr.DISTRIBUTION_SUMMARY_SQL),
    ("zero_summary", q.zero_summary, pr.ZERO_SUMMARY_SQL),
    ("measure_quantiles", q.measure_quantiles, pr.MEASURE_QUANTILES_SQL),
    ("iqr_outliers", q.iqr_outliers, pr.IQR_OUTLIERS_SQL),
    ("box_stats", q.box_stats, pr.BOX_STATS_SQL),
    ("time_granularity", q.time_granularity, pr.TIME_GRANULARITY_SQL),
    ("platform_counts", q.platform_counts, pr.PLATFORM_COUNTS_SQL),
    ("products_per_vendor", q.products_per_vendor, pr.PRODUCTS_PER_VENDOR_SQL),
    ("theme_coverage", q.theme_coverage, pr.THEME_COVERAGE_SQL),
    ("grain_check", q.grain_check, pr.GRAIN_CHECK_SQL),
    ("search_theme_coverage", q.search_theme_coverage, pr.SEARCH_THEME_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, sql):
    folder = sf(scale)
    assert_same(build(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_theme_counts_within_five_percent(spark, scale):
    folder = sf(scale)
    exact = {(r.platform, r.year): r.themes for r in q.search_theme_coverage(spark, folder).collect()}
    approx = {(r.platform, r.year): r.themes for r in q.approx_theme_counts(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= math.ceil(0.05 * n), (k, n, approx[k])
        if n == 1:
            assert approx[k] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, scale):
    folder = sf(scale)
    got = q.approx_measure_quantiles(spark, folder).collect()
    by_col = {}
    for r in got:
        by_col.setdefault(r.column_name, []).append((r.prob, r.value))
    for col, pairs in by_col.items():
        _, vals = duck_rows(folder, f"SELECT {col} FROM retail_sales WHERE {col} IS NOT NULL ORDER BY 1")
        values = [v[0] for v in vals]
        n = len(values)
        pairs.sort()
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)
        for p, v in pairs:
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = p * n
            # some rank r of the value lies within 0.01 * n of prob * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, p, v)


def test_moments_small_case(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    (r,) = pr.distribution_summary([("t", df, "x")]).collect()
    assert r.skewness == pytest.approx(2.232396, abs=1e-6)
    assert r.kurtosis == pytest.approx(4.986866, abs=1e-6)
    out = pr.iqr_outliers(df, "x").collect()
    assert [o.x for o in out] == [100.0]
    (b,) = pr.box_stats(df, "x").collect()
    assert (b.q1, b.q3, b.outliers, b.upper_whisker) == (2.0, 4.0, 1, 4.0)


def test_granularity_unknown_with_gap(spark):
    df = spark.createDataFrame([(f"2019-01-0{d}",) for d in (1, 2, 3, 5)], "d string").selectExpr("CAST(d AS DATE) AS date")
    (r,) = pr.time_granularity({"f": df}).collect()
    assert r.granularity == "unknown" and r.mean_gap_days == pytest.approx(4 / 3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distributed_selection_matches_sql(spark, scale):
    from demandlens.operators import quantiles as qs
    folder = sf(scale)
    df = spark.read.parquet(f"{folder}/retail_sales.parquet")
    cols = ["sales_dollars_value", "sales_units_value", "sales_lbs_value"]
    got = qs.exact_quantiles(df, cols, pr.PROBS)
    _, want = duck_rows(folder, pr.MEASURE_QUANTILES_SQL)
    assert len(want) == len(got)
    for c, p, v in want:
        assert got[(c, p)] == pytest.approx(v, rel=1e-12, abs=1e-9), (c, p)


@pytest.mark.parametrize("sketch", [8, 16384])
def test_selection_of_skewed_and_repeated_values(spark, monkeypatch, sketch):
    """Few rows may be fetched, so ranges are narrowed often; with tiny sketches many of them miss."""
    from demandlens.operators import quantiles as qs
    monkeypatch.setattr(qs, "FETCHED", 40)
    monkeypatch.setattr(qs, "SKETCH", sketch)
    rng = np.random.default_rng(3)
    n = 20_000
    columns = {"skewed": rng.exponential(1, n) ** 40, "repeated": rng.choice([1.0, 2.0, 2.0, 3.0], n), "cents": np.round(rng.lognormal(0, 6, n), 2)}
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(5).cache()
    probs = (0.0, 0.0001, 0.25, 0.5, 0.5001, 0.9, 0.999, 1.0)
    found = qs.exact_quantiles(df, list(columns), probs)
    for name, values in columns.items():
        assert [found[name, p] for p in probs] == pytest.approx(np.quantile(values, probs), rel=1e-9), name


def test_three_scans_settle_skewed_sales(spark, monkeypatch):
    from demandlens.operators import quantiles as qs
    scans = []
    for name in ("_column_stats", "_narrow", "_fetch"):
        monkeypatch.setattr(qs, name, lambda *a, run=getattr(qs, name): scans.append(1) or run(*a))
    df = spark.read.parquet(f"{sf('sf0.1')}/retail_sales.parquet")
    assert None not in qs.exact_quantiles(df, ["sales_dollars_value"], pr.PROBS).values()
    assert len(scans) <= 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_large_sales_match_sql(spark, scale):
    assert_same(q.large_sales_box_stats(spark, sf(scale)), sf(scale), pr.LARGE_SALES_BOX_STATS_SQL)
    sales = spark.read.parquet(f"{sf(scale)}/retail_sales.parquet")
    sql = pr.LARGE_SALES_BOX_STATS_SQL.replace("1000000", "2000")  # the tables may hold no sale over a million
    assert pr.box_stats(sales, "sales_dollars_value", above=2000).first().n > 10
    assert_same(pr.box_stats(sales, "sales_dollars_value", above=2000), sf(scale), sql)


def test_no_large_values(spark):
    (row,) = pr.box_stats(spark.createDataFrame([(5.0,), (None,)], "x double"), "x", above=5).collect()
    assert (row.n, row.outliers) == (0, 0) and {row.q1, row.median, row.q3, row.iqr, row.lower_whisker, row.upper_whisker} == {None}


def test_repeated_columns_of_a_wide_table(spark):
    """500 columns: copies, one with other nulls, one with the same values in another order, and equal numbers of another type."""
    rows = [(i, None if i % 5 == 0 else i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v int").select(
        "v", F.col("v").alias("copy"), F.coalesce("v", F.lit(0)).alias("filled"), (6 - F.col("v")).alias("turned"), F.col("v").cast("long").alias("long"),
        F.col("v").alias("again"), *[(F.col("v") + i).alias(f"c{i}") for i in range(1, 495)])
    found = {(r.column_a, r.column_b) for r in pr.duplicate_columns({"t": df}).collect()}
    assert len(df.columns) == 500 and found == {("v", "copy"), ("v", "again"), ("copy", "again")}
    assert pr.duplicate_columns({"t": df.select("v", "turned")}).count() == 0
    assert pr.duplicate_columns({"t": df.select("v", "filled", "turned").limit(0)}).count() == 3  # no row tells them apart
    zeros = spark.createDataFrame([(0.0, -0.0), (float("nan"), float("nan"))], "a double, b double")
    assert pr.duplicate_columns({"t": zeros}).count() == 1
