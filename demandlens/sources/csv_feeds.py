"""Header CSV feeds: typed ingest of a delivery and CSV copies of processed layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.sources import schemas
from demandlens.sources.tables import LayerStore, drop_unnamed, read_table, write_table

FEEDS = tuple(schemas.RAW)


def read_delivered_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed from ``<folder>/<name>`` CSV files with a header, typed by its declared schema.

    Blank-header and saved-index columns are dropped; an unquoted empty
    field is null and a quoted empty string stays empty.
    """
    return drop_unnamed(read_table(spark, f"{folder.rstrip('/')}/{name}", schemas.delivered_csv(name), "csv"))


def ingest_csv(spark: SparkSession, csv_folder: str, out_dir: str) -> DataFrame:
    """Load every delivered CSV feed into a committed, typed Parquet raw layer.

    Returns one row per feed with the rows read and the columns kept.
    """
    store = LayerStore(spark, out_dir)
    parts = []
    for name in FEEDS:
        layer = store.ensure(f"raw/{name}", lambda name=name: read_delivered_csv(spark, csv_folder, name))
        parts.append(layer.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("feed"), "rows", F.lit(len(layer.columns)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_round_trip(df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` as header CSV (ISO dates, no index column) and read it back with ``schema``."""
    write_table(df, path, "csv")
    return read_table(df.sparkSession, path, schema, "csv")


def ingest_summary_sql() -> str:
    """Equivalent SQL (DuckDB) for the ingest summary: rows per feed and the columns kept."""
    kept = {name: len([f for f in schemas.delivered_csv(name).fields if not f.name.startswith("_c")]) for name in FEEDS}
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS feed, count(*) AS rows, CAST({kept[name]} AS INTEGER) AS columns FROM {name}"
        for name in FEEDS)
