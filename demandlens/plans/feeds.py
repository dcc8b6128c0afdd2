"""The six raw feeds of one delivery and the tables derived from them.

``Feeds`` reads each raw table once with its declared schema and builds the
cleaned, weekly and merged tables lazily, so a job pays only for what it
uses and Catalyst prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import prepare
from demandlens.sources.tables import read_raw


class Feeds:
    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    # raw feeds
    @cached_property
    def retail_sales(self) -> DataFrame:
        return self.raw("retail_sales")

    @cached_property
    def search_volume(self) -> DataFrame:
        return self.raw("search_volume")

    @cached_property
    def social_posts(self) -> DataFrame:
        return self.raw("social_posts")

    @cached_property
    def product_vendor(self) -> DataFrame:
        return self.raw("product_vendor")

    @cached_property
    def product_theme(self) -> DataFrame:
        return self.raw("product_theme")

    @cached_property
    def theme_list(self) -> DataFrame:
        return self.raw("theme_list")

    def raw_tables(self) -> dict[str, DataFrame]:
        return {
            "retail_sales": self.retail_sales,
            "search_volume": self.search_volume,
            "social_posts": self.social_posts,
            "product_vendor": self.product_vendor,
            "product_theme": self.product_theme,
            "theme_list": self.theme_list,
        }

    # processed layers
    @cached_property
    def clean_sales(self) -> DataFrame:
        return prepare.clean_sales(self.retail_sales)

    @cached_property
    def weekly_search(self) -> DataFrame:
        return prepare.weekly_search(self.search_volume)

    @cached_property
    def weekly_social(self) -> DataFrame:
        return prepare.weekly_social(self.social_posts)

    @cached_property
    def bridge(self) -> DataFrame:
        return prepare.sales_bridge(self.product_vendor, self.product_theme, self.theme_list)

    # merged layers
    @cached_property
    def merged_sales(self) -> DataFrame:
        return prepare.merged_sales(self.retail_sales, self.bridge)

    @cached_property
    def merged_search(self) -> DataFrame:
        return prepare.merge_weekly(self.weekly_search, self.theme_list)

    @cached_property
    def merged_social(self) -> DataFrame:
        return prepare.merge_weekly(self.weekly_social, self.theme_list)

    @cached_property
    def common_themes(self) -> DataFrame:
        # Removing repeats and summing weeks drop no theme, so the valid raw rows tell which themes occur.
        search = self.search_volume.select(F.col("Claim_ID").alias("theme_id"))
        social = prepare.complete_social(self.social_posts).select("theme_id")
        names = [ids.distinct().join(prepare.theme_names(self.theme_list), "theme_id") for ids in (search, social)]
        return prepare.common_themes(self.merged_product_groups, *names)

    @cached_property
    def common_sales(self) -> DataFrame:
        return prepare.keep_keys(self.merged_sales, self.common_themes, bounded=True)

    @cached_property
    def common_search(self) -> DataFrame:
        return prepare.keep_keys(self.merged_search, self.common_themes, bounded=True)

    @cached_property
    def common_social(self) -> DataFrame:
        return prepare.keep_keys(self.merged_social, self.common_themes, bounded=True)

    # sales pre-aggregated per (product, day): for every analysis that only sums
    @cached_property
    def sales_groups(self) -> DataFrame:
        return prepare.sales_groups(self.retail_sales)

    @cached_property
    def merged_sales_groups(self) -> DataFrame:
        return prepare.merge_sales(self.sales_groups, self.bridge)

    # ... and per product only, for analyses that never use the date
    @cached_property
    def product_groups(self) -> DataFrame:
        return prepare.sales_groups(self.retail_sales, by_date=False)

    @cached_property
    def merged_product_groups(self) -> DataFrame:
        return prepare.merge_sales(self.product_groups, self.bridge)

    @cached_property
    def common_sales_groups(self) -> DataFrame:
        return prepare.keep_keys(self.merged_sales_groups, self.common_themes, bounded=True)
