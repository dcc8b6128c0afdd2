"""Find documents that leak benchmark passages, paraphrases included, by latent semantic retrieval.

Benchmark items are cut into short passages weighted by TF-IDF, with document
frequencies over the whole corpus.  A randomised singular value decomposition of
these passages, summed up by Spark tasks, gives every benchmark word a place in a latent
space.  Windows of the documents are placed there too, and the places where an item
could begin are tried in the order of their cosine.  A place counts as a leak if the
longest common subsequence of the item and the text around it holds most of the item's
words, or fewer of them but also the item's answer.

Items are a query set: they are taken in blocks of bounded size, and each block is
searched for in all documents.  No cosine is too low to be tried: text is left out only
where it has too few of an item's words to be a leak, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from demandlens.llm.text import id_text, read_table

#: Items searched for in one pass over the documents, and dimensions of their latent space: enough to tell the items' passages apart.
ITEMS = 256
DIMENSIONS = 512
#: Words of a passage, and from one window of a document to the next.
WINDOW = 16
STRIDE = 4
#: Share of an item's words, in order, that proves a leak alone, or together with the answer.
COPIED, PARAPHRASED = 0.7, 0.5
#: An item without an answer of its own is checked by its last words.
ANSWER_WORDS = 5

_LEAKS = "doc_id long, item_id long, cosine double, common double, answered boolean"


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, letters beyond A-Z included: copies are often shouted."""
    return text.lower().encode("utf-8", "replace").split() if text else []


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence; the columns of its table are the bits of one integer."""
    where: dict[bytes, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        met = row & where.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def slack(words: list[bytes]) -> int:
    """How many words on either side of an item's place in a text are compared with it too."""
    return len(words) // 4 + STRIDE


@dataclass
class Index:
    """Passages of one block of items in the latent space."""

    items: list[tuple[int, list[bytes], list[bytes]]]
    number: dict[bytes, int]
    weights: np.ndarray  # of each benchmark word; the last is that of all other words
    places: np.ndarray  # benchmark words x dimensions, weighted; the last is that of all other words
    passages: np.ndarray  # dimensions x passages
    owner: np.ndarray  # item and first word of each passage
    first: np.ndarray

    def __post_init__(self) -> None:
        self.counts = np.zeros((len(self.number), len(self.items)), np.float32)
        for i, (_, words, _) in enumerate(self.items):
            np.add.at(self.counts[:, i], [self.number[w] for w in words], 1)
        self.lengths = self.counts.sum(0, dtype=float)
        # the rarest words of each answer, some repeated where it has few
        rarest = [sorted({self.number[w] for w in answer}, key=lambda n: -self.weights[n])[:ANSWER_WORDS] for _, _, answer in self.items]
        self.answers = np.array([np.resize(r, ANSWER_WORDS) for r in rarest])
        longest = max(len(words) + 2 * slack(words) for _, words, _ in self.items)
        self.reach = -(-longest // STRIDE) * STRIDE

    def likely(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first word, item) of each stretch of a text that has enough of an item's words to leak it.

        Stretches are twice as long as any text compared with an item and begin half their length
        apart, so each such text lies in one.  An item's words that occur in the stretch at all are
        no fewer than those found in order, so no leak is left out.
        """
        for begin in range(0, len(ids), 64 * self.reach):
            some = ids[begin:begin + 65 * self.reach]
            place = np.flatnonzero(some < len(self.number))
            words, index = np.unique(some[place], return_inverse=True)
            present = np.zeros((65, len(words) + 1), np.float32)
            present[place // self.reach, index] = 1
            present = np.maximum(present[:-1], present[1:])[:-(-len(some) // self.reach)]
            shared = (present[:, :-1] @ self.counts[words]).astype(float) / self.lengths
            stretch, item = np.nonzero(shared >= PARAPHRASED)
            wanted = self.answers[item]
            at = np.searchsorted(words, wanted)
            answered = ((np.append(words, -1)[at] == wanted) & (present[stretch[:, None], at] > 0)).all(1)
            kept = answered | (shared[stretch, item] >= COPIED)
            yield from zip((begin + stretch[kept] * self.reach).tolist(), item[kept].tolist())

    def cosines(self, ids: np.ndarray, item: int, places: np.ndarray) -> np.ndarray:
        """For each place where the item could begin in a text, the highest cosine of a passage and the window there."""
        own = np.flatnonzero(self.owner == item)
        windows, index = np.unique(places[:, None] + self.first[own], return_inverse=True)
        at = windows[:, None] + np.arange(WINDOW)
        inside = (at >= 0) & (at < len(ids))
        words = np.where(inside, ids[np.clip(at, 0, len(ids) - 1)], len(self.number))
        vectors = np.stack([self.places[w].sum(0) for w in words])
        # a benchmark word found n times in a window counts n times in the vector, so n * n times in its square
        times = np.where(words < len(self.number), (words[:, :, None] == words[:, None, :]).sum(2), 1)
        norms = np.sqrt(np.maximum((self.weights[words] ** 2 * times * inside).sum(1), 1e-9))
        cosine = vectors @ self.passages[:, own] / norms[:, None]
        return cosine[index.reshape(len(places), len(own)), np.arange(len(own))].max(1)

    def leaks(self, text: str | None) -> Iterator[tuple[int, float, float, bool]]:
        """(item id, cosine, common share, answered) of each item that the text leaks."""
        found = folded_words(text)
        if not found:
            return
        ids = np.fromiter(map(self.number.get, found, repeat(len(self.number))), np.int64, len(found))
        verdicts: dict[int, tuple[float, float, bool]] = {}
        for begin, item in self.likely(ids):
            _, words, answer = self.items[item]
            if item in verdicts and verdicts[item][1] >= COPIED:
                continue
            if common_subsequence(words, found[begin:begin + 2 * self.reach]) < PARAPHRASED * len(words):
                continue
            near = slack(words)
            places = np.arange(begin if begin else -(len(words) // STRIDE * STRIDE), min(len(found), begin + self.reach) + near, STRIDE)
            cosines = self.cosines(ids, item, places)
            for k in np.argsort(-cosines, kind="stable"):
                around = found[max(0, places[k] - near):max(0, places[k] + len(words) + near)]
                common = common_subsequence(words, around) / len(words)
                if common < PARAPHRASED or item in verdicts and common <= verdicts[item][1]:
                    continue
                answered = not Counter(answer) - Counter(around)
                if common >= COPIED or answered:
                    verdicts[item] = (float(cosines[k]), common, answered)
                if common >= COPIED:
                    break
        for item, verdict in verdicts.items():
            yield self.items[item][0], *verdict


def singular_vectors(rows: DataFrame, width: int, rank: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of a sparse matrix with rows (columns, weights), by randomised iteration.

    Each round multiplies the matrix and its transpose with a thin basis.  Tasks sum up
    their rows' share, so the driver gets one ``width`` x ``rank`` matrix from each.
    """

    def product(basis: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(basis.shape)
            for batch in batches:
                for columns, weights in zip(batch["columns"], batch["weights"]):
                    total[columns] += np.outer(weights, weights @ basis[columns])
            yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

        total = np.zeros(basis.shape, np.float32)
        for part in rows.mapInPandas(partial, "total binary").toLocalIterator():
            total += np.frombuffer(part.total, np.float32).reshape(basis.shape)
        return total

    # single precision halves what travels between the driver and the tasks
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, rank + 10))).astype(np.float32))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(product(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    return (basis @ turn[:, ::-1])[:, :rank][:, values[::-1][:rank] > 1e-5]


def document_frequencies(documents: DataFrame, number: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many texts each of the given words occurs, and the number of texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch["text"]:
                counts.update(number[w] for w in number.keys() & folded_words(text))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}, dtype="int64")

    found = documents.select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in found}
    return np.array([counts.get(i, 0) for i in range(len(number))], float), counts.get(-1, 0)


def build_index(documents: DataFrame, items: list[tuple[int, list[bytes], list[bytes]]]) -> Index:
    number = {w: i for i, w in enumerate(sorted({w for _, words, answer in items for w in words + answer}))}
    seen, texts = document_frequencies(documents, number)
    weights = np.log((texts + 1) / (seen + 1)) + 0.01
    # other words weigh as much as a benchmark word does on average, which does not grow with the corpus
    weights = np.append(weights, weights.mean())
    cut = [(i, s, words[s:s + WINDOW]) for i, (_, words, _) in enumerate(items) for s in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)]
    rows = []
    for _, _, words in cut:
        columns, counts = np.unique([number[w] for w in words], return_counts=True)
        row = counts * weights[columns]
        rows.append((columns.tolist(), (row / np.linalg.norm(row)).tolist()))
    matrix = documents.sparkSession.createDataFrame(rows, "columns array<int>, weights array<double>").coalesce(2)
    space = singular_vectors(matrix, len(number), DIMENSIONS)
    passages = np.stack([np.array(w) @ space[c] for c, w in rows], axis=1)
    passages /= np.linalg.norm(passages, axis=0)
    places = np.vstack([space * weights[:-1, None], np.zeros((1, space.shape[1]))]).astype(np.float32)
    return Index(items, number, weights, places, passages.astype(np.float32), np.array([i for i, _, _ in cut]), np.array([s for _, s, _ in cut]))


def indexes(documents: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """One index for each block of items; items without words can't leak."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    block: list[tuple[int, list[bytes], list[bytes]]] = []
    for row in benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator():
        words = folded_words(row.text)
        if words and row.item_id is not None:
            block.append((row.item_id, words, folded_words(row.answer) or words[-ANSWER_WORDS:]))
        if len(block) == ITEMS:
            yield build_index(documents, block)
            block = []
    if block:
        yield build_index(documents, block)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, answered) for every benchmark item that a document leaks.

    ``common`` is the share of the item's words found in order.  Null and empty texts leak
    nothing; repeated rows are reported as often as they come; an empty benchmark gives no rows.
    """

    def search(index: Index) -> DataFrame:
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(i, *leak) for i, text in zip(batch["doc_id"], batch["text"]) for leak in index.leaks(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "common", "answered"])

        return documents.select(id_text("doc_id"), "text").mapInPandas(found, _LEAKS.replace("doc_id long", "doc_id string")).withColumn(
            "doc_id", F.col("doc_id").cast("long"))

    parts = [search(index) for index in indexes(documents, benchmark)]
    return reduce(DataFrame.union, parts) if parts else documents.sparkSession.createDataFrame([], _LEAKS)


def _clean(index: Index) -> Callable[..., Column]:
    def clean(text: pd.Series) -> pd.Series:
        return pd.Series([next(index.leaks(t), None) is None for t in text], dtype=bool)

    return F.pandas_udf(clean, BooleanType())


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with their own columns."""
    kept = documents
    for index in indexes(documents, benchmark):
        kept = kept.where(_clean(index)("text"))
    return kept


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, word for word or paraphrased."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
