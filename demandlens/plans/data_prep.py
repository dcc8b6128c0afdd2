"""The preparation job: raw feeds to processed and merged layers, restartable.

Each layer is committed atomically (see ``LayerStore``).  A run started
again on the same output folder keeps the layers already committed,
ignores any half-written attempt left by a stopped run and writes the rest,
so every layer ends up equal to the one an uninterrupted run writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import audit, prepare
from demandlens.plans.feeds import Feeds
from demandlens.session import run_dir
from demandlens.sources import schemas
from demandlens.sources.csv_feeds import csv_round_trip
from demandlens.sources.tables import LayerStore

# (stage, the stage it derives from)
STAGES = (
    ("raw_sales", None), ("clean_sales", "raw_sales"),
    ("raw_search", None), ("weekly_search", "raw_search"),
    ("raw_social", None), ("weekly_social", "raw_social"),
    ("merged_sales", "clean_sales"), ("merged_search", "weekly_search"), ("merged_social", "weekly_social"),
    ("common_sales", "merged_sales"), ("common_search", "merged_search"), ("common_social", "merged_social"),
)


def run_data_prep(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the processed and merged layers under ``out_dir`` and return each stage's row count."""
    raw = Feeds(spark, folder)
    store = LayerStore(spark, out_dir)
    clean = clean_sales_layer(store, raw)
    search = store.ensure("processed/search", lambda: prepare.weekly_search(raw.search_volume))
    social = store.ensure("processed/social", lambda: prepare.weekly_social(raw.social_posts))
    vendors = store.ensure("processed/product_vendor", lambda: prepare.standardize_vendors(raw.product_vendor))
    bridge = store.ensure("processed/product_theme",
                          lambda: prepare.standardize_product_themes(raw.product_theme))
    themes = store.ensure("processed/theme_list", lambda: prepare.standardize_themes(raw.theme_list))
    lookup = F.broadcast(themes)
    merged_sales = store.ensure(
        "merged/sales",
        lambda: prepare.merge_sales(
            clean, vendors.join(bridge, "product_id").join(lookup, "theme_id"), skew_safe=True
        ),
    )
    merged_search = store.ensure("merged/search", lambda: _with_names(search, lookup))
    merged_social = store.ensure("merged/social", lambda: _with_names(social, lookup))
    common = prepare.common_themes(merged_sales, merged_search, merged_social)
    frames = {
        "raw_sales": raw.retail_sales, "clean_sales": clean,
        "raw_search": raw.search_volume, "weekly_search": search,
        "raw_social": raw.social_posts, "weekly_social": social,
        "merged_sales": merged_sales, "merged_search": merged_search, "merged_social": merged_social,
        "common_sales": prepare.keep_keys(merged_sales, common, bounded=True),
        "common_search": prepare.keep_keys(merged_search, common, bounded=True),
        "common_social": prepare.keep_keys(merged_social, common, bounded=True),
    }
    return stage_counts(frames)


def clean_sales_layer(store: LayerStore, raw: Feeds) -> DataFrame:
    """The processed sales layer, with the rows before and after cleaning reported in ``reports/sales``.

    Both figures are observed while the layer is written.  Only a run that was stopped between the two
    writes leaves the report to be counted afterwards.
    """
    rows = {}
    if not store.is_complete("processed/sales"):
        counts = Observation("cleaning of sales")
        store.write("processed/sales", prepare.clean_sales(raw.retail_sales, counts))
        rows = counts.get
    clean = store.read("processed/sales", schemas.CLEAN_SALES)
    if not store.is_complete("reports/sales"):
        rows = rows or {"raw_rows": raw.retail_sales.count(), "clean_rows": clean.count()}
        store.write("reports/sales", store.spark.createDataFrame([(rows["raw_rows"], rows["clean_rows"])], "raw_rows bigint, clean_rows bigint"))
    return clean


def _with_names(weekly: DataFrame, lookup: DataFrame) -> DataFrame:
    return weekly.join(lookup, "theme_id").select(
        "date", "theme_id", *[c for c in weekly.columns if c not in ("date", "theme_id")], "theme_name"
    )


def audit_feeds(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write each feed's lost rows to ``rejected/<feed>`` and the number of rows by outcome to ``reports/cleaning``."""
    f, store = Feeds(spark, folder), LayerStore(spark, out_dir)
    lines = [
        *audit.write_rejected(store, "sales", audit.sales_outcomes(f.retail_sales, f.product_vendor, f.product_theme, f.theme_list)),
        *audit.write_rejected(store, "search", audit.search_outcomes(f.search_volume, f.theme_list)),
        *audit.write_rejected(store, "social", audit.social_outcomes(f.social_posts, f.theme_list)),
    ]
    return store.write("reports/cleaning", spark.createDataFrame(lines, audit.REPORT_SCHEMA))


def stage_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows per stage and the percent lost against the stage it derives from."""
    counts = None
    for stage, parent in STAGES:
        part = frames[stage].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(parent).cast("string").alias("parent"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    parents = counts.select(F.col("stage").alias("parent"), F.col("rows").alias("_parent_rows"))
    return counts.join(parents, "parent", "left").select(
        "stage", "rows",
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("rows").cast("double"), F.col("_parent_rows")))).alias("lost_pct"),
    )


# --- named queries -------------------------------------------------------------


def data_prep_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole preparation into a fresh output folder and return every stage's row count."""
    return run_data_prep(spark, folder, run_dir(spark, "data-prep"))


def prepare_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw sales feed (dates parsed, zeros imputed, empty rows dropped); save the layer and its row report."""
    return clean_sales_layer(LayerStore(spark, run_dir(spark, "prepare-sales")), Feeds(spark, folder))


def prepare_search(spark: SparkSession, folder: str) -> DataFrame:
    """Roll daily search up to Saturday weeks per theme, one column per platform; save the layer."""
    store = LayerStore(spark, run_dir(spark, "prepare-search"))
    return store.write("processed/search", Feeds(spark, folder).weekly_search)


def prepare_social(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, deduplicate and roll social posts up to Saturday weeks per theme; save the layer."""
    store = LayerStore(spark, run_dir(spark, "prepare-social"))
    return store.write("processed/social", Feeds(spark, folder).weekly_social)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every raw sales, search and social row; rows that are lost are saved with the reason."""
    return audit_feeds(spark, folder, run_dir(spark, "cleaning-report"))


def merge_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Attach vendors, themes and theme names to clean sales and save the merged layer."""
    f = Feeds(spark, folder)
    store = LayerStore(spark, run_dir(spark, "merge-sales"))
    for name, df in (("product_vendor", prepare.standardize_vendors(f.product_vendor)),
                     ("product_theme", prepare.standardize_product_themes(f.product_theme)),
                     ("theme_list", prepare.standardize_themes(f.theme_list))):
        store.ensure(f"processed/{name}", lambda df=df: df)
    return store.write("merged/sales", f.merged_sales)


def merge_search_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Attach theme names to the weekly search table and save the merged layer."""
    store = LayerStore(spark, run_dir(spark, "merge-search"))
    return store.write("merged/search", Feeds(spark, folder).merged_search)


def merge_social_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Attach theme names to the weekly social table and save the merged layer."""
    store = LayerStore(spark, run_dir(spark, "merge-social"))
    return store.write("merged/social", Feeds(spark, folder).merged_social)


def csv_round_trip_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write processed sales as header CSV without an index and read it back with its schema."""
    out = run_dir(spark, "csv-round-trip")
    return csv_round_trip(Feeds(spark, folder).clean_sales, f"{out}/processed/sales", schemas.CLEAN_SALES)


# --- equivalent SQL (DuckDB) ----------------------------------------------------

_COUNTS = {
    "raw_sales": "retail_sales", "clean_sales": "clean_sales",
    "raw_search": "search_volume", "weekly_search": "weekly_search",
    "raw_social": "social_posts", "weekly_social": "weekly_social",
    "merged_sales": "merged_sales", "merged_search": "merged_search", "merged_social": "merged_social",
    "common_sales": "common_sales", "common_search": "common_search", "common_social": "common_social",
}

DATA_PREP_RUN_SQL = prepare.with_merged(
    ", counts AS (" + "\n  UNION ALL ".join(
        f"SELECT '{stage}' AS stage, {repr(parent) if parent else 'CAST(NULL AS VARCHAR)'} AS parent, "
        f"count(*) AS rows FROM {_COUNTS[stage]}" for stage, parent in STAGES) + ")\n"
    + """SELECT c.stage, c.rows, 100.0 * (1 - CAST(c.rows AS DOUBLE) / p.rows) AS lost_pct
FROM counts c LEFT JOIN counts p ON c.parent = p.stage""")
