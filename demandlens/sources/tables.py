"""Readers and writers of tables and committed layers.

A layer is written to a private attempt folder and then renamed into place,
so a reader never mistakes a half-written layer for a complete one, and a
restarted job can tell which layers are finished.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlens.sources import schemas

COMMITTED = "committed"

_UNNAMED = re.compile(r"^(Unnamed[:_ ]\s*\d+|_c\d+|index|)$")

# Token that never occurs in the feeds, given to the CSV reader as its null
# marker: an unquoted empty field then reads as null while a quoted empty
# string ("") stays an empty string.
_CSV_NULL = "\u0000"

# Header, ISO dates, and spaces kept exactly (Spark trims them when writing by default).
CSV_WRITE_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw feed ``name`` from ``folder`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"
    return read_table(spark, path, schemas.RAW[name], fmt)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Scan a table; CSV files carry a header row and ISO dates."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(header=True, mode="FAILFAST", nullValue=_CSV_NULL, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path)
    return reader.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a table to a new path (an existing one is an error); no row index column is written."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.format(fmt).save(path)


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop saved index columns and blank-header columns (``Unnamed: n``, ``Unnamed_n``, ``_cN``)."""
    return df.drop(*[c for c in df.columns if _UNNAMED.match(c)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


class LayerStore:
    """Committed layers under one root folder.

    ``write`` puts the rows into ``<root>/<name>/attempt-<id>`` and renames
    that folder to ``<root>/<name>/committed`` once Spark has finished the
    write.  An attempt folder left behind by a stopped run is never read and
    is replaced by a fresh attempt.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/{COMMITTED}"

    def is_complete(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        attempt = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
        write_table(df, attempt, fmt)
        fs, src = _fs(self.spark, attempt)
        _, dst = _fs(self.spark, self.path(name))
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not commit layer {name}")
        return self.read(name, df.schema, fmt)

    def read(self, name: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
        return read_table(self.spark, self.path(name), schema, fmt)

    def ensure(self, name: str, build, schema: T.StructType | None = None) -> DataFrame:
        """Return the committed layer, writing it from ``build()`` first if it is missing."""
        if self.is_complete(name):
            return self.read(name, schema)
        return self.write(name, build())
