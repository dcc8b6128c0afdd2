"""Find near copies by SimHash fingerprints that differ in few bits.

A fingerprint is cut into two segments of 32 bits.  If two fingerprints differ in at
most two bits, one segment differs in at most one.  Each segment is therefore
indexed once per bit with that bit as a wildcard; fingerprints that meet under an
index key are candidates, and those within two bits are linked.

Copies share a fingerprint and enter the index once.  Where very many different
fingerprints meet under one key, comparing all pairs would grow with the square
of their number.  Those fingerprints are linked through centres instead: every
fingerprint names itself and its 64 neighbours at one bit, and all that name the
same centre lie within two bits of each other.  Two fingerprints within two bits
always share a centre, so no link is lost.

Every table here grows with the documents.  Merge joins keep Spark from broadcasting
one through the driver while it is still below the limit for broadcasts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from demandlens.llm.text import folded_words, read_table, stored

#: Fingerprints that may be compared in pairs under one index key; more are linked through centres.
CROWD = 64
SHINGLE = 3


def fingerprint_of(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of a text's shingles of ``size`` words, each hashed by XXH64 with seed 42; 0 without words."""
    found = folded_words(text)
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)))) if len(found) >= size else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_of(t) for t in text], dtype="int64")


def _variants(fingerprints: DataFrame) -> DataFrame:
    """Both segments of each fingerprint, once for each bit taken out."""
    return fingerprints.select("fp", F.explode(F.expr(
        "flatten(transform(array(0, 32), s -> transform(sequence(0, 31), i -> "
        "((shiftrightunsigned(fp, s) & 4294967295L & ~shiftleft(1L, i)) * 64 + s + i))))")).alias("key"))


def _within(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= 2


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints within two bits, enough to connect all that are within two bits.

    Every fingerprint becomes many rows here, which Spark's size estimates don't foresee.  Merge joins keep it
    from broadcasting them through the driver.
    """
    variants = _variants(fingerprints)
    crowds = variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(variants.join(crowds.hint("merge"), "key"), "near-duplicates")
    few = met.where(F.col("n") <= CROWD)
    others = few.select("key", F.col("fp").alias("b")).hint("merge")
    pairs = few.select("key", F.col("fp").alias("a")).join(others, "key").where((F.col("a") < F.col("b")) & _within("a", "b"))
    many = met.where(F.col("n") > CROWD).select("fp").distinct()
    centred = many.select("fp", F.explode(F.expr("array_append(transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)), fp)")).alias("centre"))
    first = centred.groupBy("centre").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = centred.join(first.hint("merge"), "centre").where("a < fp").select("a", F.col("fp").alias("b"))
    return pairs.select("a", "b").union(stars).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches, as (node, root).

    Every round, each node hangs its larger neighbours on its smallest one, then each
    node its smaller neighbours; the number of rounds grows with the logarithm of the
    longest path.  Rounds end when no edge changes.
    """
    def seal(some: DataFrame) -> tuple:
        """Count and hash sums of the edges: the same for the same set of edges."""
        return tuple(some.select(F.xxhash64("a", "b").alias("h")).agg(F.count("*"), F.bit_xor("h"), F.sum(F.shiftright("h", 20))).first())

    edges, sealed = stored(edges, "components"), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.join(least.hint("merge"), "node").where("other > node").select(F.col("root").alias("a"), F.col("other").alias("b")).where("a < b").distinct()
        up = large.toDF("root", "node")
        smallest = up.groupBy("node").agg(F.min("root").alias("root"))
        small = up.withColumnRenamed("root", "other").join(smallest.hint("merge"), "node").select(
            "root", F.explode(F.array("node", "other")).alias("b")).where("root < b").toDF("a", "b").distinct()
        following = stored(small, "components")
        before, sealed = sealed, seal(following)
        if sealed == before:
            return following.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        edges = following


def _grouped(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key, fp) of every row, and the group ``root`` of every fingerprint."""
    prints = stored(documents.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint("text").alias("fp")), "fingerprints")
    distinct = prints.select("fp").distinct()
    roots = components(links(distinct)).withColumnRenamed("node", "fp")
    return prints, distinct.join(roots.hint("merge"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id): the smallest id among all documents that chains of near copies connect.

    Texts without words, null ones included, have fingerprint 0 and link like any other.
    Ids may repeat; a null id becomes a group's id only if the whole group has none.
    """
    prints, roots = _grouped(documents)
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    ids = roots.join(first.hint("merge"), "fp").groupBy("root").agg(F.min("first").alias("component_id"))
    groups = roots.join(ids.hint("merge"), "root").select("fp", "component_id")
    return prints.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, that with the smallest id, with its own columns.

    Rows without an id come after all others; of exact repeats of a row, one stays.
    """
    prints, roots = _grouped(documents)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    firsts = prints.groupBy("fp").agg(F.min(rank).alias("first")).join(roots.hint("merge"), "fp").groupBy("root").agg(F.min("first").alias("first"))
    stays = firsts.select(F.col("first.doc_id").alias("stays_id"), F.col("first.text_key").alias("stays_key"))
    own = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    met = own.join(stays.hint("merge"), F.col("own_id").eqNullSafe(F.col("stays_id")) & (F.col("own_key") == F.col("stays_key")))
    return met.dropDuplicates(["own_id", "own_key"]).select("document.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
