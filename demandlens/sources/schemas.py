"""Declared schemas of the six raw feeds and the processed layers.

Raw column names are those of the delivered files, mixed case included.
"""

from __future__ import annotations

from pyspark.sql import types as T

RETAIL_SALES = T.StructType(
    [
        T.StructField("system_calendar_key_N", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_dollars_value", T.DoubleType()),
        T.StructField("sales_units_value", T.LongType()),
        T.StructField("sales_lbs_value", T.DoubleType()),
    ]
)

SEARCH_VOLUME = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("searchVolume", T.LongType()),
        T.StructField("Claim_ID", T.LongType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("year_new", T.IntegerType()),
    ]
)

SOCIAL_POSTS = T.StructType(
    [
        T.StructField("Theme_Id", T.DoubleType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("total_post", T.LongType()),
    ]
)

PRODUCT_VENDOR = T.StructType(
    [T.StructField("PRODUCT_ID", T.LongType()), T.StructField("Vendor", T.StringType())]
    + [T.StructField(f"Unnamed_{i}", T.StringType()) for i in range(2, 7)]
)

PRODUCT_THEME = T.StructType(
    [T.StructField("PRODUCT_ID", T.LongType()), T.StructField("CLAIM_ID", T.LongType())]
)

THEME_LIST = T.StructType(
    [T.StructField("CLAIM_ID", T.LongType()), T.StructField("Claim_Name", T.StringType())]
)

RAW = {
    "retail_sales": RETAIL_SALES,
    "search_volume": SEARCH_VOLUME,
    "social_posts": SOCIAL_POSTS,
    "product_vendor": PRODUCT_VENDOR,
    "product_theme": PRODUCT_THEME,
    "theme_list": THEME_LIST,
}

# Processed layers.
CLEAN_SALES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_dollars_value", T.DoubleType()),
        T.StructField("sales_units_value", T.LongType()),
        T.StructField("sales_lbs_value", T.DoubleType()),
    ]
)

# The four search platforms the analysis keeps, in column order.
PLATFORMS = ("google", "chewy", "amazon", "walmart")

WEEKLY_SEARCH = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("theme_id", T.LongType())]
    + [T.StructField(f"{p}_searchVolume", T.LongType()) for p in PLATFORMS]
    + [T.StructField("total_searchVolume", T.LongType())]
)

WEEKLY_SOCIAL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("theme_id", T.LongType()),
        T.StructField("total_post", T.LongType()),
    ]
)


def delivered_csv(name: str) -> T.StructType:
    """Layout of a feed as delivered in CSV: blank header cells become positional ``_cN`` columns."""
    schema = RAW[name]
    if name == "product_vendor":
        return T.StructType(schema.fields[:2] + [T.StructField(f"_c{i}", T.StringType()) for i in range(2, 7)])
    return schema
