"""Prepare a text corpus for training: filter, remove near copies, decontaminate, mix, and write token records.

Each stage takes the documents that the one before kept.  ``run`` writes every stage as
Parquet to the shared folder and reads it again, so a lost executor never costs more
than the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.llm.decontamination import drop_leaks
from demandlens.llm.mixing import mixed_documents
from demandlens.llm.near_duplicates import drop_near_duplicates
from demandlens.llm.quality_rules import keep_good
from demandlens.llm.text import read_table, stored
from demandlens.llm.token_records import record_documents


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(documents)


def distinct_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(documents)


def clean_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that leak no passage of the benchmark."""
    return drop_leaks(documents, read_table(spark, folder, "benchmark"))


def weighted_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix to the sources' target weights takes them."""
    return mixed_documents(documents)


def token_records(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the record files written from it."""
    return record_documents(documents)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", weighted_documents),
    ("token records", token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
