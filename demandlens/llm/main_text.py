"""Extract the main text of web pages with a linear-chain conditional random field.

A page is the sequence of its leaf blocks, each either main text or not.  Features are
the tags and class names of a block's ancestors and the shape of its text; weights
between neighbours make main text hang together.  The model is fitted once on labelled
pages, travels to the tasks, and decodes every page by Viterbi.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.labelled_pages import labelled_pages
from demandlens.llm.page_blocks import Block, blocks
from demandlens.llm.text import id_text, read_table

#: Labelled pages that the default model is fitted on.
TRAINING_PAGES = 500
#: Private characters that no page holds, one for each label.
_MARKS = ("\ue000", "\ue001")


def shape(block: Block) -> tuple[str, ...]:
    """What a block's text looks like, whatever its words and language."""
    size = len(block.text)
    return (f"length {min(size, 2000).bit_length()}", f"links {4 * block.linked // size}", "sentence" if block.text[-1] in ".!?…" else "no sentence",
            "copyright" if "©" in block.text[:20] else "no copyright")


@dataclass
class ChainModel:
    """Weights of each feature and of each pair of neighbouring labels, for the labels 0 and 1 (main text)."""

    weights: dict[str, tuple[float, float]]
    steps: list[list[float]]

    def __post_init__(self):
        self.known: dict[tuple[str, ...], tuple[float, float]] = {}

    def score(self, features: tuple[str, ...]) -> tuple[float, float]:
        if features not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            found = [self.weights[f] for f in features if f in self.weights]
            self.known[features] = (sum(w[0] for w in found), sum(w[1] for w in found))
        return self.known[features]

    def decode(self, page: list[Block]) -> list[int]:
        """The most probable labels of a page's blocks; of equal ones, the label 0."""
        (aa, ab), (ba, bb) = self.steps
        back: list[tuple[int, int]] = []
        a = b = 0.0
        for i, block in enumerate(page):
            (p0, p1), (s0, s1) = self.score(block.path), self.score(shape(block))
            if i:
                from_a, from_b = int(b + ba > a + aa), int(b + bb > a + ab)
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
                back.append((from_a, from_b))
            a, b = a + p0 + s0, b + p1 + s1
        label = int(b > a)
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return labels[::-1][:len(page)]

    def main_text(self, page: str | None) -> str:
        found = blocks(page)
        return "\n".join(b.text for b, label in zip(found, self.decode(found)) if label)


def fit_chain(pages: list[list[Block]], labels: list[list[int]], rounds: int = 120, rate: float = 0.1, decay: float = 1e-3) -> ChainModel:
    """Fit by maximum likelihood: forward and backward sums over all pages at once, and Adam steps."""
    features = [[(*b.path, *shape(b)) for b in page] for page in pages]
    number = {f: i for i, f in enumerate(sorted({f for page in features for b in page for f in b}))}
    longest, n = max(map(len, pages)), len(pages)
    there = np.array([[i < len(p) for i in range(longest)] for p in pages])
    truth = np.array([[*y, *[0] * (longest - len(y))] for y in labels])
    row = np.repeat(np.arange(there.sum()), [len(b) for page in features for b in page])
    column = np.array([number[f] for page in features for b in page for f in b])
    weights, steps = np.zeros((len(number), 2)), np.zeros((2, 2))
    moments = [np.zeros_like(x) for x in (weights, weights, steps, steps)]
    real = np.eye(2)[truth]
    pairs = there[:, 1:]
    real_steps = np.einsum("pt,pta,ptb->ab", pairs, real[:, :-1], real[:, 1:])
    for turn in range(1, rounds + 1):
        own = np.zeros((n, longest, 2))
        own[there] = np.stack([np.bincount(row, weights[column, k], minlength=there.sum()) for k in (0, 1)], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] += np.where(there[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1), 0)
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(steps + (own + behind)[:, t + 1, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        chance = np.exp(ahead + behind - total[:, :, None])
        joint = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, 1:, None, None]) * pairs[:, :, None, None]
        off = (real - chance)[there]
        slopes = (np.stack([np.bincount(column, off[row, k], minlength=len(number)) for k in (0, 1)], axis=1) / n - decay * weights,
                  (real_steps - joint.sum((0, 1))) / n - decay * steps)
        for k, (value, slope) in enumerate(zip((weights, steps), slopes)):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            value += rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.999 ** turn)) + 1e-8)
    return ChainModel({f: (float(weights[i, 0]), float(weights[i, 1])) for f, i in number.items()}, steps.tolist())


def labelled_blocks(count: int, seed: int = 0) -> tuple[list[list[Block]], list[list[int]]]:
    """Blocks of the labelled pages, and 1 for those that are main text."""
    pages = [[b for b in blocks(p) if len(b.text) > 1] for p in labelled_pages(count, _MARKS, seed)]
    labels = [[int(_MARKS[1] in b.text) for b in page] for page in pages]
    return [[Block(b.path, b.text.translate({ord(m): None for m in _MARKS}), b.linked) for b in page] for page in pages], labels


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """(page_id, url, text) of every row: the main text's blocks, one a line.

    Character references are decoded, and white space inside a block becomes one space.  A
    null, empty or text-free page gives an empty text.  Repeated rows stay.
    """

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [model.main_text(h) for h in batch["html"]]})

    return pages.select(id_text("page_id"), "url", "html").mapInPandas(extracted, "page_id string, url string, text string").withColumn(
        "page_id", F.col("page_id").cast("long"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    model = fit_chain(*labelled_blocks(TRAINING_PAGES))
    return extract_main_text(read_table(spark, folder, "pages"), model).selectExpr(
        "page_id", "url", "text", "CAST(char_length(text) AS long) AS n_chars")
