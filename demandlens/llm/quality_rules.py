"""Keep or reject documents by a table of thresholds, compiled into one Spark projection.

Every measure is a built-in Spark expression over the document's own words and
lines, so documents are judged where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.text import read_table, words

#: Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "on", "be", "at", "by", "this", "are", "was",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "que", "qui", "dans", "pour", "par", "sur", "est", "pas", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "ein", "eine", "dem", "nicht", "für", "auf", "im",
    "el", "los", "las", "y", "del", "se", "con", "una", "su", "para", "es", "al", "lo", "como", "por", "no",
)


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies from ``low`` to ``high``, both included; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.04),
    Rule("repeated_line_ratio", high=0.5),
    Rule("repeated_word_ratio", high=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row wherever the optimizer moves the expression."""
    return F.transform(F.array(value), use)[0]


def _verdict(rules: Sequence[Rule], measures: Column) -> Column:
    tests = [measures[r.measure] >= r.low for r in rules if r.low is not None] + [measures[r.measure] <= r.high for r in rules if r.high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def _repeated(w: Column) -> Column:
    """Words inside three-word windows that occur more than once."""
    def starts(found: Column) -> Column:
        same = F.filter(found, lambda x, k: F.coalesce(x["h"] == F.get(found, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(found, k + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(hashes: Column) -> Column:
        # sorted by hash, equal windows lie side by side
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        words_each = _let(_let(windows, starts), lambda at: F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), x + 3) - x)))
        return F.aggregate(words_each, F.lit(0).cast("long"), lambda a, x: a + x)

    hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    # most texts repeat no window and need no sorting
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def measure(text: str, rules: Sequence[Rule]) -> Column:
    """All measures of a text and its verdict ``passed``, as one struct."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    counts = _let(words(text), lambda w: _let(lines, lambda found: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated(w).alias("n_repeat_words"), F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop_words"))))
    measures = _let(counts, lambda c: F.struct(
        *(c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        ratio(c["word_chars"], c["n_words"]).alias("mean_word_length"), ratio(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
        ratio(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"), ratio(c["n_dup_lines"], c["n_lines"]).alias("repeated_line_ratio"),
        ratio(c["n_repeat_words"], c["n_words"]).alias("repeated_word_ratio")))
    return _let(measures, lambda m: F.struct(m.alias("measures"), _verdict(rules, m).alias("passed")))


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Each document's own columns in the struct ``document``, its measures, and ``passed``.

    ``n_repeat_words`` counts words inside three-word windows that occur more than
    once in the text; ``n_dup_lines`` counts lines that hold a word and equal an
    earlier line.  Ratios are per word, or per line that holds a word.  A null, empty or
    blank text has no words, and all its ratios are 0.  Rows are judged one by one,
    so repeated rows stay, and no column name can clash.
    """
    return documents.select(F.struct("*").alias("document"), measure(text, rules).alias("judged")).select("document", "judged.measures.*", "judged.passed")


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return documents.where(measure("text", rules)["passed"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is kept."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), "symbol_ratio", "stop_word_ratio",
    )
