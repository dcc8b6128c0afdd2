"""Similar theme names: a similarity join and first-fit grouping.

Candidate pairs come from an equi-join on geometric length buckets.  Both
scores are bounded by the length ratio (a matching-characters score of
``s`` needs ``min / max >= s / (200 - s)``; an edit-distance score of ``s``
needs ``min / max >= s / 100``), so two names that can reach the threshold
lie in the same or a neighbouring bucket and no qualifying pair is lost.
Matching characters are also shared characters in a common order, so a pair whose
shared characters are too few, or whose edit distance is too large, cannot reach the score and
drops out before the scorer runs.

First-fit grouping (each name joins the earliest group holding a similar
name; groups never merge) equals, on the graph of edges from each name to
every similar later name, labelling each name with the smallest position
that reaches it.  Every round takes the smallest label among the similar earlier
names and then the label of one's label, so the distance that labels travel
doubles: a chain of a thousand names needs about ten rounds.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.session import shared_dir


def min_length_ratio(metric: str, threshold: float) -> float:
    """Smallest ``min(len) / max(len)`` of a pair that can still score ``threshold``."""
    if metric == "ratio":
        # round-half-even reaches the threshold from threshold - 0.5
        s = max(threshold - 0.5, 0.0)
        return s / (200.0 - s) if s < 200 else 1.0
    if metric == "levenshtein":
        return max(threshold, 0.0) / 100.0
    raise ValueError(f"unknown metric {metric!r}")


def _bucket(length: Column, ratio: float) -> Column:
    if ratio <= 0:
        return F.lit(0)
    if ratio >= 1:
        return length
    width = -math.log(ratio)
    return F.when(length == 0, F.lit(-2)).otherwise(F.floor(F.log(length.cast("double")) / F.lit(width))).cast("int")


def _ratio_scorer():
    """Arrow-batched scorer: ``round(100 * 2M / (len a + len b))``, halves to even, exactly.

    ``M`` is the number of matching characters of the recursive
    longest-common-block decomposition of (later, earlier), as
    ``difflib.SequenceMatcher`` finds it without junk heuristics (names are
    far shorter than its 200-character auto-junk limit; it is disabled
    anyway).  Defined in a closure so the worker needs only the standard
    library.
    """

    def score(later: pd.Series, earlier: pd.Series) -> pd.Series:
        import difflib

        out = []
        for b, a in zip(later, earlier):
            total = len(a) + len(b)
            if total == 0:
                out.append(100)
                continue
            m = sum(blk.size for blk in difflib.SequenceMatcher(None, b, a, autojunk=False).get_matching_blocks())
            q, r = divmod(200 * m, total)
            if 2 * r > total or (2 * r == total and q % 2 == 1):
                q += 1
            out.append(q)
        return pd.Series(out, dtype="int32")

    return F.pandas_udf(score, T.IntegerType())


def _counted_characters(name: Column) -> Column:
    """The characters of a name, each numbered by its occurrence: two names share as many of these as they share characters."""
    characters = F.filter(F.split(name, ""), lambda c: c != "")
    return F.transform(characters, lambda c, i: F.concat(c, F.size(F.filter(F.slice(characters, 1, i), lambda d: d == c)).cast("string")))


def candidate_pairs(names: DataFrame, id_col: str = "theme_id", name_col: str = "theme_name",
                    threshold: float = 60, metric: str = "ratio") -> DataFrame:
    """Pairs (earlier ``a``, later ``b`` by id) that may reach the threshold, found without scoring any."""
    r = min_length_ratio(metric, threshold)
    base = names.select(F.col(id_col).alias("id"), F.col(name_col).alias("name"),
                        F.char_length(name_col).alias("len"), _counted_characters(F.col(name_col)).alias("chars"))
    base = base.withColumn("bucket", _bucket(F.col("len"), r))
    left = base.select(*[F.col(c).alias(f"{c}_a") for c in ("id", "name", "len", "chars")], F.col("bucket").alias("_k"))
    right = base.select(*[F.col(c).alias(f"{c}_b") for c in ("id", "name", "len", "chars")],
                        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("_k"))
    lo, hi = F.least("len_a", "len_b"), F.greatest("len_a", "len_b")
    cand = left.join(right, "_k").where(
        (F.col("id_a") < F.col("id_b")) & ((hi == 0) | (lo.cast("double") >= F.lit(r) * hi - F.lit(1e-9)))
    )
    if metric == "ratio":
        # M matching characters score 200 M / both lengths, rounded; their names are at most both lengths - 2 M edits apart
        both, least = F.col("len_a") + F.col("len_b"), max(threshold - 0.5, 0.0) / 100.0
        cand = cand.where((2 * F.size(F.array_intersect("chars_a", "chars_b")) >= least * both - 1e-9)
                          & (F.levenshtein("name_a", "name_b") <= (1 - least) * both + 1e-9))
    return cand.select("id_a", "name_a", "id_b", "name_b", hi.alias("longer"))


def similar_pairs(names: DataFrame, id_col: str = "theme_id", name_col: str = "theme_name",
                  threshold: float = 60, metric: str = "ratio") -> DataFrame:
    """Pairs (earlier ``a``, later ``b`` by id) whose similarity is at least ``threshold``.

    ``metric='ratio'`` is the matching-characters score (an integer);
    ``metric='levenshtein'`` is ``100 * (1 - distance / max length)``,
    computed natively.  Lengths count code points.
    """
    cand = candidate_pairs(names, id_col, name_col, threshold, metric)
    if metric == "ratio":
        score = _ratio_scorer()(F.col("name_b"), F.col("name_a"))
    else:
        d = F.levenshtein("name_a", "name_b").cast("double")
        score = F.when(F.col("longer") == 0, F.lit(100.0)).otherwise(F.lit(100.0) * (F.lit(1.0) - d / F.col("longer").cast("double")))
    scored = cand.select("id_a", "name_a", "id_b", "name_b", score.alias("score"))
    return scored.where(F.col("score") >= threshold)


def group_similar(names: DataFrame, pairs: DataFrame, id_col: str = "theme_id", name_col: str = "theme_name") -> DataFrame:
    """First-fit groups in id order: ``group_id`` is the id of the group's first member.

    A name's label is always one that reaches it, and so is the label's own label.  Labels only
    fall, and the rounds end when none does.
    """
    shared_dir(names.sparkSession)
    edges = pairs.select("id_a", "id_b").distinct().checkpoint()
    labels = names.select(F.col(id_col).alias("id"), F.col(id_col).alias("label")).checkpoint()
    while True:
        offered = edges.join(labels.select(F.col("id").alias("id_a"), F.col("label").alias("_offer")), "id_a") \
            .groupBy("id_b").agg(F.min("_offer").alias("_offer"))
        stepped = labels.join(offered, labels.id == offered.id_b, "left").select(
            "id", F.col("label").alias("_before"), F.least("label", F.coalesce("_offer", "label")).alias("label")).checkpoint()
        jumped = stepped.join(stepped.select(F.col("id").alias("label"), F.col("label").alias("_further")), "label").select(
            "id", "_before", F.col("_further").alias("label")).checkpoint()
        labels = jumped.select("id", "label")
        if jumped.where(F.col("label") < F.col("_before")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        names.select(F.col(id_col).alias("theme_id"), F.col(name_col).alias("theme_name"))
        .join(labels.withColumnRenamed("id", "theme_id"), "theme_id")
        .join(sizes, "label")
        .select("theme_id", "theme_name", F.col("label").alias("group_id"), "group_size")
    )
