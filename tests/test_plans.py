"""Physical-plan properties that matter at scale."""

import pytest
from conftest import sf

from demandlens.plans import queries as q
from demandlens.plans.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "vendor_share", "close_competitors", "yearly_growth_sales", "lead_lag", "seasonal_decompose_sales",
    "resample_sales", "health_summary", "theme_coverage", "weekly_trend_search", "approx_theme_counts",
])
def test_no_python_udf(spark, name):
    text = plan(getattr(q, name)(spark, sf("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_only_the_name_scorer_uses_python(spark):
    assert "ArrowEvalPython" in plan(q.similar_theme_pairs(spark, sf("sf0.001")))
    assert "EvalPython" not in plan(q.similar_theme_pairs_edit(spark, sf("sf0.001")))


def test_scans_read_only_needed_columns(spark):
    text = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    df = q.vendor_share(spark, sf("sf0.001"))
    formatted = df._jdf.queryExecution().explainString(text)
    sales_schemas = [line for line in formatted.splitlines() if "ReadSchema" in line and "sales_lbs_value" in line]
    assert sales_schemas and all("system_calendar_key_N" not in line for line in sales_schemas)
    vendor_schemas = [line for line in formatted.splitlines() if "ReadSchema" in line and "Vendor" in line]
    assert vendor_schemas and all("Unnamed" not in line for line in vendor_schemas)


def test_raw_sales_shuffle_after_partial_aggregation(spark):
    text = plan(q.client_share_by_year(spark, sf("sf0.001")))
    # every exchange that carries sales sits above a partial aggregate, never above the raw scan
    for block in text.split("Exchange")[1:]:
        head = block.split("\n")
        first = next((line for line in head[1:] if line.strip()), "")
        assert "FileScan" not in first and "Scan parquet" not in first


def test_window_partitions_are_keyed_or_small(spark):
    text = plan(q.seasonal_decompose_sales(spark, sf("sf0.001")))
    for line in text.splitlines():
        if "Window [" in line:
            assert "theme_name" in line.split("]", 1)[-1] or "specifiedwindowframe" in line.lower()


@pytest.mark.parametrize("layer", ["clean_sales", "merged_sales"])
def test_row_level_sales_are_scanned_twice(spark, layer):
    text = plan(getattr(Feeds(spark, sf("sf0.001")), layer))
    initial = text.split("== Initial Plan ==")[-1]
    assert sum("FileScan" in line and "retail_sales" in line for line in initial.splitlines()) == 2
