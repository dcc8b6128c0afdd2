"""Group spelling variants: words that differ by one letter from a far more frequent one.

Every letter is hashed to one of a few symbols, so a word becomes a reduced word, and many
words share one.  Two words that differ by one edit have reduced words that differ by one
edit or none.  The full one-edit neighbourhood of a reduced word is small, as there are few
symbols to insert; it is joined with the reduced vocabulary, and the words behind each
reduced pair are then compared in full.

Reduced words are written as numbers whose digits are their symbols.  This keeps
neighbourhoods small and quick to make, however long a word is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from demandlens.llm.text import stored

#: Letters of words: basic Latin and its supplement.  Only A-Z are put in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Symbols that letters are hashed to.  More symbols make larger neighbourhoods and fewer words to compare.
SYMBOLS = 4
#: Different words that a task counts in memory before it passes the counts on.
COUNTED = 1 << 18


def runs_of_letters(text: bytes) -> list[str]:
    """The words of a UTF-8 text, A-Z in lower case (``bytes.lower`` changes no other letters)."""
    return LETTERS.findall(text.lower().decode())


def vocabulary(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) for words of at least ``shortest`` letters that occur at least ``least`` times; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            long = [(w, n) for w, n in counted.items() if len(w) >= shortest]
            counted.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counted.update(runs_of_letters(text.as_py()))
                if len(counted) > COUNTED:
                    yield passed_on()
        yield passed_on()

    texts = documents.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Reduction:
    """Numbers of reduced words: symbols 1 to ``symbols`` as digits, the first letter lowest.

    Numbers are exact up to 27 letters with four symbols; those of longer words are cut to 64 bits,
    where two might coincide, which only gives more words to compare.
    """

    def __init__(self, symbols: int = SYMBOLS):
        self.symbols = np.arange(1, symbols + 1, dtype=np.uint64)
        self.base = np.uint64(symbols + 1 + symbols % 2)  # odd, so that it has an inverse
        self.inverse = np.uint64(pow(int(self.base), -1, 1 << 64))
        self.table = (np.arange(256) % symbols + 1).astype(np.uint64)

    def _digits(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of a word, the weight of each place, and the number of each of its beginnings."""
        digits = self.table[np.frombuffer(word.encode("latin-1"), np.uint8)]
        places = np.cumprod(np.append(np.uint64(1), np.full(len(digits), self.base)), dtype=np.uint64)
        return digits, places, np.append(np.uint64(0), np.cumsum(digits * places[:-1], dtype=np.uint64))

    def number(self, word: str) -> int:
        return int(self._digits(word)[2][-1:].view(np.int64)[0])

    def neighbourhood(self, word: str) -> np.ndarray:
        """Numbers of a word's reduced word and of all that one inserted, deleted or replaced symbol makes of it, each once."""
        digits, places, head = self._digits(word)
        whole = head[-1]
        deleted = head[:-1] + (whole - head[1:]) * self.inverse
        replaced = whole + (self.symbols[:, None] - digits) * places[:-1]
        inserted = head + self.symbols[:, None] * places + (whole - head) * self.base
        return np.unique(np.concatenate([[whole], deleted, replaced.ravel(), inserted.ravel()])).view(np.int64)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words of (word, n) that differ by exactly one edit."""
    reduction = Reduction(symbols)

    @F.pandas_udf(LongType())
    def reduced(word: pd.Series) -> pd.Series:
        return word.map(reduction.number)

    @F.pandas_udf(ArrayType(LongType()))
    def neighbourhood(word: pd.Series) -> pd.Series:
        return word.map(reduction.neighbourhood)

    own = stored(words.select("word", "n", reduced("word").alias("reduced")), "reduced-words")
    samples = own.groupBy("reduced").agg(F.min("word").alias("word"))
    around = samples.select("reduced", F.explode(neighbourhood("word")).alias("other"))
    met = around.join(samples.select(F.col("reduced").alias("other")), "other")
    candidates = own.select("word", "reduced").join(met, "reduced").select("word", "other")
    near = own.select(F.col("reduced").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return candidates.join(near, (candidates["other"] == near["other"]) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms.

    Every round takes the root of one's root, so chains halve; a form is at least twice as frequent
    as its word, so no chain is longer than the logarithm of the largest count.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3, times: int = 2, symbols: int = SYMBOLS) -> DataFrame:
    """Every word of the documents with the word that it is likely a misspelling of.

    (word, form, root, n, n_near, form_n): ``form`` is the most frequent word at one edit (the first in code
    point order among equals) if it occurs at least ``times`` as often, else null; ``root`` is where the chain
    of forms ends, the word itself without a form.  Null texts have no words; repeated rows count again;
    ids and other columns don't matter.
    """
    words = stored(vocabulary(documents, shortest, least), "vocabulary")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
