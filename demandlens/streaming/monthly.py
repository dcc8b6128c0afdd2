"""The monthly panel of pounds, Google volume and posts per theme, kept current while three feeds arrive.

Each feed is a stream of its own, at its own pace.  All three keep additive sums per date and theme,
one small table per batch, so a batch reads only its own rows and rewrites nothing:

- Sales add up as in ``weekly.ThemeSales``: imputed pounds follow each product's rates over all rows
  seen, so earlier months change with the rates.
- Search and social rows pass Spark's streaming ``dropDuplicates`` first.  Its state holds every distinct row, so a
  repeat counts once however late it comes; let the session use the RocksDB state store when feeds are large.

The panel is aligned when it is read: a week counts once all three feeds have it, however late the
last one arrives.  Spark's checkpoints keep each stream's progress and state.  A batch that is
repeated after a stop finds its sums committed and adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlens.functions.dates import parse_day_first, week_ending
from demandlens.operators import prepare, timeseries
from demandlens.sources import schemas
from demandlens.sources.tables import child_folders, path_exists
from demandlens.streaming.weekly import Incremental, ThemeSales

#: Batches whose sums are read one by one before they are merged into one table.
MERGE_AFTER = 32


class BatchSums:
    """Sums per key, committed batch by batch under ``<root>/sums`` and merged now and then under ``<root>/merged``."""

    def __init__(self, inc: Incremental, keys: tuple[str, ...], measure: str, merge_after: int = MERGE_AFTER):
        self.inc, self.keys, self.measure, self.merge_after = inc, keys, measure, merge_after

    def add(self, rows: DataFrame, batch_id: int, value: Column) -> None:
        """Commit a batch's sums once.

        ``rows`` is read exactly once either way: reading it is what moves the stream's state on.
        """
        target = f"{self.inc.root}/sums/batch={batch_id}"
        if path_exists(self.inc.spark, target):
            rows.write.format("noop").mode("overwrite").save()
        else:
            self.inc._commit(rows.groupBy(*self.keys).agg(F.coalesce(F.sum(value), F.lit(0)).alias(self.measure)), target)

    def _numbers(self, folder: str) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in child_folders(self.inc.spark, f"{self.inc.root}/{folder}") if "=" in name)

    def current(self, schema: str) -> DataFrame:
        """The sums over all batches: those merged last and the batches since."""
        merged = self._numbers("merged")[-1:]
        paths = [f"{self.inc.root}/merged/batch={n}" for n in merged]
        paths += [f"{self.inc.root}/sums/batch={n}" for n in self._numbers("sums") if n > (merged or [-1])[0]]
        if not paths:
            return self.inc.spark.createDataFrame([], schema)
        return self.inc.spark.read.schema(schema).parquet(*paths).groupBy(*self.keys).agg(F.sum(self.measure).alias(self.measure))

    def merge(self, schema: str) -> None:
        """Merge the sums into one table when enough batches have come; the batches stay where they are."""
        batches, merged = self._numbers("sums"), self._numbers("merged")
        if sum(n > (merged or [-1])[-1] for n in batches) >= self.merge_after:
            self.inc._commit(self.current(schema), f"{self.inc.root}/merged/batch={batches[-1]}")


SEARCH_SUMS = "date date, theme_id bigint, google_searchVolume bigint"
SOCIAL_SUMS = "date date, theme_id bigint, total_post bigint"


@dataclass
class Sources:
    """Folders into which the files of each feed arrive."""

    retail_sales: str
    search_volume: str
    social_posts: str


class MonthlySignals:
    """The streams of the three feeds and the panel that follows from them, all under ``out_dir``.

    ``bridge`` maps products to themes and ``raw_themes`` names the themes; both stay the same between runs.
    """

    def __init__(self, spark: SparkSession, sources: Sources, out_dir: str, bridge: DataFrame, raw_themes: DataFrame, merge_after: int = MERGE_AFTER):
        self.spark, self.sources, self.raw_themes = spark, sources, raw_themes
        sales, search, social = (Incremental(spark, f"{out_dir.rstrip('/')}/{name}", "date") for name in ("sales", "search", "social"))
        self.sales = ThemeSales(sales, bridge)
        self.search = BatchSums(search, ("date", "theme_id"), "google_searchVolume", merge_after)
        self.social = BatchSums(social, ("date", "theme_id"), "total_post", merge_after)

    def _stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.RAW[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(getattr(self.sources, name))

    def _start(self, rows: DataFrame, handle, inc: Incremental) -> StreamingQuery:
        return rows.writeStream.foreachBatch(handle).option("checkpointLocation", inc.checkpoint).trigger(availableNow=True).start()

    def _start_sales(self, files: int | None) -> StreamingQuery:
        return self._start(self._stream("retail_sales", files), self.sales.add, self.sales.inc)

    def _start_search(self, files: int | None) -> StreamingQuery:
        rows = prepare.dedup_search(self._stream("search_volume", files)).select(
            week_ending(parse_day_first("date")).alias("date"), F.col("Claim_ID").alias("theme_id"), "platform", "searchVolume")
        google = F.when(F.col("platform") == "google", F.col("searchVolume"))
        return self._start(rows, lambda batch, number: self.search.add(batch, number, google), self.search.inc)

    def _start_social(self, files: int | None) -> StreamingQuery:
        rows = prepare.distinct_social(self._stream("social_posts", files)).select(
            week_ending(F.to_date("ts")).alias("date"), "theme_id", "total_post")
        return self._start(rows, lambda batch, number: self.social.add(batch, number, F.col("total_post")), self.social.inc)

    def advance(self, sales_files: int | None = None, search_files: int | None = None, social_files: int | None = None) -> None:
        """Take in every file that has arrived, the three feeds side by side; the arguments bound a batch's files."""
        queries = [self._start_sales(sales_files), self._start_search(search_files), self._start_social(social_files)]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        self.search.merge(SEARCH_SUMS)
        self.social.merge(SOCIAL_SUMS)

    def current(self) -> DataFrame:
        """One row per common theme and month, from its first to its last week that all feeds have."""
        return timeseries.monthly_signals(
            self.sales.current().withColumnRenamed("lbs", "sales_lbs_value"),
            prepare.merge_weekly(self.search.current(SEARCH_SUMS), self.raw_themes),
            prepare.merge_weekly(self.social.current(SOCIAL_SUMS), self.raw_themes))
