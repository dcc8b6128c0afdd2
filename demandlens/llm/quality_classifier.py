"""Score documents for quality with a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over statistics of the text,
transformed so that they spread evenly.  A document's score is the probability of the
good class: the difference of the two log densities, each a Mahalanobis distance found
with the Cholesky factor of the class's covariance, which is computed once.  Shrinkage
draws each covariance towards that of all classes and towards a round one, so it stays
invertible with few labels or statistics that never vary.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.text import read_table, stored

#: Shares of a class's covariance taken from that of all classes together, and then from a round one.
POOLED = 0.1
ROUND = 0.02
#: Counts that a share starts from, so that a few words say little.
PRIOR = 10
#: Bytes that are squeezed at once, which bounds how far apart repeats count, and the bytes that each adds by itself.
BLOCK = 1 << 15
FRAME = 8

_BYTES = np.arange(256)
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128),  # small letters, and all beyond ASCII
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    np.isin(_BYTES, list(b".,;:!?'\"()-")),  # punctuation
    (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)),  # white space
]).astype(np.float64)

#: What ``statistics`` measures, in order.
STATISTICS = ("words", "word length", "capitals", "digits", "punctuation", "symbols", "repeated words", "commonest word",
              "repeated lines", "squeezed size", "line length")


def _odds(part: float, whole: float) -> float:
    """Log odds of a share, starting from one in twenty."""
    return float(np.log((part + 0.05 * PRIOR) / (whole - part + 0.95 * PRIOR)))


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one whole UTF-8 text; those of an empty text are defined too."""
    words = text.split()
    n = len(words)
    counted, squeezed = np.zeros(256), 0
    for start in range(0, len(text), BLOCK):
        block = text[start:start + BLOCK]
        counted += np.bincount(np.frombuffer(block, np.uint8), minlength=256)
        squeezed += len(zlib.compress(block, 1)) - FRAME
    capitals, small, digits, punctuation, space = _KINDS @ counted
    seen = len(text) - space
    often = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)),
        float(np.log1p(seen / max(n, 1))),
        _odds(capitals, capitals + small),
        _odds(digits, seen),
        _odds(punctuation, seen),
        _odds(seen - capitals - small - digits - punctuation, seen),
        _odds(n - len(often), n),
        _odds(max(often.values(), default=1) - 1, n),
        _odds(len(lines) - len(set(lines)), len(lines)),
        float(np.log((squeezed + PRIOR) / (len(text) + PRIOR))),
        float(np.log1p(n / max(len(lines), 1))),
    ]


def measured(documents: DataFrame) -> DataFrame:
    """(doc_id, x) of every row: the statistics of its text, a null one counting as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), x], ["doc_id", "x"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(measure, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, x array<double>")


@dataclass
class Discriminant:
    """Two normal distributions over scaled statistics, the bad class first.

    ``whitening`` holds the inverse Cholesky factor of each class's covariance, found once.
    """

    scale: np.ndarray
    means: list[np.ndarray]
    whitening: list[np.ndarray]
    offsets: list[float]

    @classmethod
    def from_moments(cls, counts: list[float], sums: list[np.ndarray], products: list[np.ndarray],
                     pooled: float = POOLED, round_: float = ROUND) -> Discriminant:
        """The model from each class's number of rows, sum of statistics and sum of their outer products.

        A class without rows lies where all rows do; without any rows both classes are alike.
        """
        size, total = len(sums[0]), sum(counts)
        middle = sum(sums) / max(total, 1)
        means = [s / n if n else middle for n, s in zip(counts, sums)]
        spread = [p - n * np.outer(m, m) for n, m, p in zip(counts, means, products)]
        common = sum(spread) / max(total, 1)
        scale = np.sqrt(np.maximum(np.diag(common), 0))
        scale = np.where(scale > 1e-6, scale, 1.0)
        whitening, offsets = [], []
        for n, own in zip(counts, spread):
            covariance = ((1 - pooled) * own / n + pooled * common if n else common) / np.outer(scale, scale)
            size_of_all = max(np.trace(covariance) / size, 1e-3)
            factor = np.linalg.cholesky((1 - round_) * covariance + round_ * size_of_all * np.eye(size))
            whitening.append(np.linalg.inv(factor))
            offsets.append(float(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum()))
        return cls(scale, [m / scale for m in means], whitening, offsets)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density of the good class less that of the bad one, both with their shares of the labels."""
        bad, good = (o - 0.5 * np.square((x / self.scale - m) @ w.T).sum(axis=1) for m, w, o in zip(self.means, self.whitening, self.offsets))
        return good - bad


def fit(labelled: DataFrame) -> Discriminant:
    """The model of rows (x, label), label 1 being good; rows with other labels don't count.

    Spark adds up the moments of each class; two rows reach the driver.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(F.col("x")[i]) for i in range(size)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    found = {row[0]: row[1:] for row in labelled.where("label IN (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect()}
    counts, means, products = [], [], []
    for label in (0, 1):
        n, *moments = found.get(label, [0] * (1 + size + len(pairs)))
        product = np.zeros((size, size))
        for (i, j), value in zip(pairs, moments[size:]):
            product[i, j] = product[j, i] = value
        counts.append(n)
        means.append(np.array(moments[:size], float))
        products.append(product)
    return Discriminant.from_moments(counts, means, products)


def scored(measures: DataFrame, model: Discriminant) -> DataFrame:
    """The rows of (doc_id, held_out, x) with ``score``, the probability of the good class, in place of ``x``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            probability = 1 / (1 + np.exp(-np.clip(model.log_odds(x), -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(probability)], ["doc_id", "held_out", "score"])

    return measures.mapInArrow(score, f"doc_id {measures.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    The model learns from the ``quality`` of all labelled documents outside a fifth that a hash of the id
    holds out.  Null and empty texts are scored like others; a null id is not held out and has no label.
    Repeated rows are scored alike, and other columns don't matter.  Without labels every score is one half.
    Texts are read once, where they lie; only their statistics are stored and joined with labels.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    measures = stored(measured(documents).select("doc_id", held_out.alias("held_out"), "x"), "text-statistics")
    known = labels.select("doc_id", F.col("quality").alias("label"))
    model = fit(measures.where("NOT held_out").join(known, "doc_id").select("x", "label"))
    return scored(measures, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder, learnt from its labels."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
