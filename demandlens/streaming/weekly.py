"""Weekly tables kept current as raw files keep arriving.

Each job reads a folder of raw Parquet files as a stream and handles every
micro-batch in ``foreachBatch``.  Sales keep additive sums (``ThemeSales``).
Search and social posts, whose repeats must be removed, work in three steps:

1. The batch's rows are committed under ``rows/batch=<id>``, partitioned by
   the week they belong to.  A batch replayed after a restart finds
   its rows already committed and does not add them again.
2. The weeks the batch can change are recomputed from every committed row
   of those weeks (partition pruning keeps this to the touched weeks), and
   the new figures are committed as version ``result/batch=<id>``.
3. The current table is, per week, the version of the latest batch that
   touched it.

Spark's checkpoint keeps the progress of the file source, so a restarted
job resumes with the files it has not seen.  Repeats are removed over all
rows of a week, however far apart they arrive, and no row is dropped for
arriving late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions.dates import parse_day_first, parse_timestamp_lenient, week_ending
from demandlens.operators import prepare
from demandlens.sources import schemas
from demandlens.sources.tables import _fs, path_exists


class Incremental:
    """Committed row batches and result versions under one output folder."""

    def __init__(self, spark: SparkSession, out_dir: str, part_col: str):
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.part_col = part_col

    @property
    def rows_root(self) -> str:
        return f"{self.root}/rows"

    @property
    def result_root(self) -> str:
        return f"{self.root}/result"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _commit(self, df: DataFrame, target: str, partition_by: str | None = None) -> None:
        """Write ``df`` to a private attempt folder and rename it to ``target`` (once).

        Rows of one partition value come together first, so that not every task writes a file for each value.
        """
        if path_exists(self.spark, target):
            return
        attempt = f"{self.root}/_staging/attempt-{uuid.uuid4().hex}"
        if partition_by:
            df = df.hint("rebalance", F.col(partition_by))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(attempt)
        fs, src = _fs(self.spark, attempt)
        _, dst = _fs(self.spark, target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst) and not fs.exists(dst):
            raise RuntimeError(f"could not commit {target}")

    def commit_rows(self, rows: DataFrame, batch_id: int) -> str | None:
        """Commit a batch's rows once; ``None`` when the batch holds no rows."""
        target = f"{self.rows_root}/batch={batch_id}"
        if not path_exists(self.spark, target):
            if rows.isEmpty():
                return None
            self._commit(rows, target, self.part_col)
        return target

    def touched(self, committed: str | None) -> list:
        """Partition values of one committed batch (a calendar-bounded list)."""
        if committed is None:
            return []
        df = self.spark.read.parquet(committed)
        if self.part_col not in df.columns:
            return []
        return [r[0] for r in df.select(self.part_col).distinct().collect()]

    def rows(self, values: list | None = None) -> DataFrame:
        """Committed rows of every batch, limited to the given partition values (pruned)."""
        df = self.spark.read.option("basePath", self.rows_root).parquet(self.rows_root)
        return df if values is None else df.where(F.col(self.part_col).isin(values))

    def commit_result(self, df: DataFrame, batch_id: int) -> None:
        self._commit(df, f"{self.result_root}/batch={batch_id}")

    def current(self, key: str, schema: T.StructType) -> DataFrame:
        """Per ``key`` (the week), the rows of the latest version that recomputed it."""
        if not path_exists(self.spark, self.result_root):
            return self.spark.createDataFrame([], schema)
        versions = self.spark.read.parquet(self.result_root)
        latest = F.max("batch").over(Window.partitionBy(key))
        return versions.withColumn("_latest", latest).where(F.col("batch") == F.col("_latest")) \
            .select(*[f.name for f in schema.fields])


def _run(spark: SparkSession, source_dir: str, schema: T.StructType, inc: Incremental,
         handle: Callable[[DataFrame, int], None], files_per_batch: int | None) -> None:
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    query = (stream.parquet(source_dir).writeStream.foreachBatch(handle)
             .option("checkpointLocation", inc.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_weekly_search(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekly search table current over the files in ``source_dir``; returns the current table."""
    inc = Incremental(spark, out_dir, "week")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare.dedup_search(batch).withColumn("week", week_ending(parse_day_first("date")))
        weeks = inc.touched(inc.commit_rows(rows, batch_id))
        if weeks:
            inc.commit_result(prepare.weekly_search(inc.rows(weeks)), batch_id)

    _run(spark, source_dir, schemas.SEARCH_VOLUME, inc, handle, files_per_batch)
    return inc.current("date", schemas.WEEKLY_SEARCH)


def stream_weekly_social(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekly social table current over the files in ``source_dir``; returns the current table."""
    inc = Incremental(spark, out_dir, "week")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("_ts", parse_timestamp_lenient("published_date"))
        complete = parsed.where(F.col("_ts").isNotNull() & F.col("Theme_Id").isNotNull() & F.col("total_post").isNotNull())
        rows = complete.select(*schemas.SOCIAL_POSTS.fieldNames(), week_ending(F.to_date("_ts")).alias("week"))
        weeks = inc.touched(inc.commit_rows(rows, batch_id))
        if weeks:
            inc.commit_result(prepare.weekly_social(inc.rows(weeks)), batch_id)

    _run(spark, source_dir, schemas.SOCIAL_POSTS, inc, handle, files_per_batch)
    return inc.current("date", schemas.WEEKLY_SOCIAL)


THEME_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("theme_name", T.StringType()),
    T.StructField("lbs", T.DoubleType()),
    T.StructField("rows", T.LongType()),
])


def theme_sales(merged: DataFrame) -> DataFrame:
    """Pounds and merged rows per (date, theme name)."""
    return merged.groupBy("date", "theme_name").agg(
        F.sum("sales_lbs_value").alias("lbs"), F.count(F.lit(1)).alias("rows")
    )


class ThemeSales:
    """Additive sums of sales, one small set per batch, from which pounds per theme follow at any time.

    - ``settled``: pounds and rows per (date, theme name) of the sales with no zero measure; no
      later row can change them.
    - ``open``: sums per (product, date, zero pattern) of the sales with a zero measure, a few
      percent of all, whose pounds and survival depend on the product's rates.
    - ``rates``: the sums behind each product's rates.

    A batch reads only its own rows and rewrites nothing.  Rates apply when the table is read,
    so every day with a zero follows its product's rate over all rows seen.
    """

    SCHEMAS = {
        "settled": "date date, theme_name string, lbs double, rows bigint",
        "open": "product_id bigint, date date, no_lbs boolean, no_dollars boolean, units bigint, lbs double, rows bigint",
        "rates": "product_id bigint, " + ", ".join(f"_{m}_num double, _{m}_den bigint" for m in prepare.MEASURES),
    }

    def __init__(self, inc: Incremental, bridge: DataFrame):
        self.inc = inc
        self.themes = bridge.select("product_id", "theme_name")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's sums; a replayed batch finds them there and adds nothing."""
        sales = prepare.standardize_sales(batch).withColumns({
            "no_lbs": F.col("sales_lbs_value").eqNullSafe(0), "no_dollars": F.col("sales_dollars_value").eqNullSafe(0)}).persist()
        sums = [F.sum("sales_lbs_value").alias("lbs"), F.count(F.lit(1)).alias("rows")]
        zero = F.col("no_lbs") | F.col("no_dollars")
        # summed per product and day before the join, so a hot product brings few rows
        settled = sales.where(~zero).groupBy("product_id", "date").agg(*sums).join(self.themes, "product_id")
        tables = {
            "settled": settled.groupBy("date", "theme_name").agg(F.sum("lbs").alias("lbs"), F.sum("rows").alias("rows")),
            # without units a zero stays zero, and the row is dropped at any rate
            "open": sales.where(zero & (F.col("sales_units_value") != 0)).groupBy("product_id", "date", "no_lbs", "no_dollars").agg(
                F.sum("sales_units_value").alias("units"), *sums),
            "rates": prepare.rate_sums(sales),
        }
        for name, table in tables.items():
            self.inc._commit(table, f"{self.inc.root}/{name}/batch={batch_id}")
        sales.unpersist()

    def _read(self, name: str) -> DataFrame:
        return self.inc.spark.read.schema(self.SCHEMAS[name]).parquet(f"{self.inc.root}/{name}")

    def current(self) -> DataFrame:
        """Pounds and merged rows per (date, theme name) over all batches."""
        if not path_exists(self.inc.spark, f"{self.inc.root}/rates"):
            return self.inc.spark.createDataFrame([], THEME_SALES)
        sums = self._read("rates")
        rates = prepare.rates_of(sums.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in sums.columns if c.startswith("_")]))
        lbs_rate, dollars_rate = (F.col(f"_{m}_rate") for m in prepare.MEASURES)
        imputed = self._read("open").join(rates, "product_id").where(
            (~F.col("no_lbs") | (lbs_rate != 0)) & (~F.col("no_dollars") | (dollars_rate != 0))
        ).withColumn("lbs", F.when(F.col("no_lbs"), lbs_rate * F.col("units")).otherwise(F.col("lbs"))).join(self.themes, "product_id")
        columns = [f.name for f in THEME_SALES.fields]
        return self._read("settled").select(*columns).unionByName(imputed.select(*columns)).groupBy("date", "theme_name").agg(
            F.sum("lbs").alias("lbs"), F.sum("rows").alias("rows"))


def stream_theme_sales(spark: SparkSession, source_dir: str, out_dir: str, bridge: DataFrame,
                       files_per_batch: int | None = None) -> DataFrame:
    """Keep weekly pounds per theme current as sales files arrive; returns the current table.

    ``bridge`` maps products to (vendor, theme_id, theme_name) and stays the same between runs.
    """
    inc = Incremental(spark, out_dir, "date")
    sales = ThemeSales(inc, bridge)
    _run(spark, source_dir, schemas.RETAIL_SALES, inc, sales.add, files_per_batch)
    return sales.current()


# --- equivalent SQL (DuckDB) ----------------------------------------------------

THEME_SALES_SQL = prepare.with_merged("""
SELECT date, theme_name, sum(sales_lbs_value) AS lbs, count(*) AS rows FROM merged_sales GROUP BY 1, 2""")
