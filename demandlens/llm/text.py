"""Text conventions shared by the operators: what a word is, and how tables are read and kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.session import run_dir

#: A word is a longest run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(WORD), F.lit(0))


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, A-Z in lower case; ``bytes.split`` cuts at exactly those six characters."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def id_text(name: str) -> Column:
    """An id column as text, for pandas: it would turn whole numbers into floats beside a null."""
    return F.col(name).cast("string").alias(name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read to the shared folder, and read it from there.

    This computes it once, and a lost executor costs no recomputation.
    """
    path = f"{run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
