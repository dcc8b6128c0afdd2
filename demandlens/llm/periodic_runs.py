"""Find stretches of words that repeat with a fixed period, as they are read.

A square is a word sequence written twice in a row; overlapping squares of one period
merge into a run.  The finder reads words one stretch after another.  At every power of
two, each completed block of that many words becomes a catcher: the suffixes that end
in new words are compared with the two or three catchers whose distance lies within the level's
range of periods.  A suffix that equals its catcher starts a comparison of the text with
itself at that distance, which every further word advances until one differs.  When it has
lasted for a whole period, it holds a square, and when it ends, the run is complete.

Any repetition at distance ``p`` lasts for at least ``p`` words, so it holds a whole
aligned block of the level that serves ``p``, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run that counts.
SHORTEST = 12
#: Words that a finder takes in at once, which bounds its working memory.
STRETCH = 1 << 16
#: Blocks of a level whose fingerprints are kept: enough for the level's catchers and for the next level to start.
KEPT = 7


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of blocks from those of their halves; equal blocks have equal fingerprints."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


class _Level:
    """Fingerprints of the latest windows of ``size`` words, the first of which starts at word ``first``."""

    def __init__(self, size: int):
        self.size, self.first, self.prints = size, 0, np.empty(0, np.uint64)
        self.caught = 0  # start of the first window not yet compared with the catchers

    @property
    def after(self) -> int:
        return self.first + len(self.prints)

    def extend(self, prints: np.ndarray) -> None:
        self.prints = np.concatenate([self.prints, prints]) if len(self.prints) else prints

    def forget(self) -> None:
        spare = len(self.prints) - KEPT * self.size
        if spare > 0:
            self.first, self.prints = self.first + spare, self.prints[spare:].copy()


class RunFinder:
    """Runs of a growing sequence of words, each given by a number.

    ``runs()`` holds every stretch of at least ``shortest`` words, and at least two periods,
    whose words equal those one period before, and that no neighbouring word extends.
    """

    def __init__(self, shortest: int = SHORTEST):
        self.shortest = max(2, shortest)
        #: Blocks of the lowest level: a run that is long enough holds one at any period.
        self.lowest = 1 << (((self.shortest + 1) // 2 + 1) // 2).bit_length() - 1
        self.n = 0
        self.words = np.empty(0, np.int64)
        #: For each word, where the farthest-reaching known run over it ends, and that run's period.
        self.until = np.empty(0, np.int64)
        self.step = np.empty(0, np.int64)
        self.levels = [_Level(1)]
        self.going: dict[int, int] = {}  # period: start of a comparison that reaches the last word
        self.compared: dict[int, int] = {}  # period: end of its latest comparison
        self.found: dict[tuple[int, int], int] = {}

    def append(self, words: np.ndarray) -> None:
        """Read further words."""
        if len(words) == 0:
            return
        before, self.n = self.n, self.n + len(words)
        if self.n > len(self.words):
            room = max(self.n, 2 * len(self.words))
            self.words, self.until, self.step = (np.concatenate([a[:before], np.zeros(room - before, np.int64)]) for a in (self.words, self.until, self.step))
        self.words[before:self.n] = words
        for period, start in sorted(self.going.items()):
            del self.going[period]
            self._settle(period, start, self._last_equal(before, period))
        self.levels[0].extend(_joined(words.astype(np.uint64), np.uint64(1)))
        size = 1
        while True:
            if size >= self.lowest:
                self._catch(self.levels[size.bit_length() - 1])
            size *= 2
            if size > self.lowest and 2 * (2 * size - 1) > self.n:
                break
            if size.bit_length() > len(self.levels):
                self.levels.append(_Level(size))
            half, level = self.levels[size.bit_length() - 2], self.levels[size.bit_length() - 1]
            start, stop = level.after, self.n - size + 1
            if stop > start:
                lower = half.prints[start - half.first:]
                level.extend(_joined(lower[:stop - start], lower[size // 2:size // 2 + stop - start]))
        for level in self.levels:
            level.forget()

    def _catch(self, level: _Level) -> None:
        """Compare the suffixes that end in new words with the level's catchers."""
        size = level.size
        nearest, farthest = (1 if size == self.lowest else 2 * size - 1), 4 * size - 2
        fresh, level.caught = np.arange(level.caught, level.after), level.after
        starts, periods = [], []
        catcher = (fresh - nearest) // size * size
        for _ in range(-(-(farthest - nearest + 1) // size)):
            reached = np.flatnonzero((catcher >= level.first) & (fresh - catcher <= farthest))
            equal = reached[level.prints[fresh[reached] - level.first] == level.prints[catcher[reached] - level.first]]
            starts.append(fresh[equal])
            periods.append(fresh[equal] - catcher[equal])
            catcher = catcher - size
        start, period = np.concatenate(starts), np.concatenate(periods)
        if len(start):
            new = ~self._inside(start, period, size)
            self._compare(start[new], period[new], size)

    def _inside(self, start: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
        """Whether a suffix and its catcher lie in a known run whose period divides their distance: they would only give that run again."""
        return (self.until[start - period] >= start + size) & (period % np.maximum(self.step[start - period], 1) == 0)

    def _compare(self, starts: np.ndarray, periods: np.ndarray, size: int) -> None:
        """Follow the text at each distance from where a suffix equals its catcher."""
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        bounds = [0, *(np.flatnonzero(np.diff(periods)) + 1).tolist(), len(periods)]
        for low, high in zip(bounds, bounds[1:]):
            if low == high:
                continue
            period, at = int(periods[low]), starts[low:high]
            at = at[~self._inside(at, period, size)]
            k = np.searchsorted(at, self.compared.get(period, 0))
            while k < len(at):
                start = int(at[k])
                self._settle(period, self._first_equal(start, period), self._last_equal(start, period))
                k = max(k + 1, np.searchsorted(at, self.compared[period]))

    def _last_equal(self, at: int, period: int) -> int:
        """End of the stretch from ``at`` whose words equal those one period before."""
        words, step = self.words, 16
        while at < self.n:
            stop = min(self.n, at + step)
            other = words[at:stop] != words[at - period:stop - period]
            k = int(other.argmax())
            if other[k]:
                return at + k
            at, step = stop, 2 * step
        return at

    def _first_equal(self, at: int, period: int) -> int:
        """Start of the stretch before ``at`` whose words equal those one period before."""
        words, step = self.words, 16
        while at > period:
            start = max(period, at - step)
            other = words[start:at][::-1] != words[start - period:at - period][::-1]
            k = int(other.argmax())
            if other[k]:
                return at - k
            at, step = start, 2 * step
        return at

    def _settle(self, period: int, start: int, stop: int) -> None:
        """Record a comparison: a run if it holds a square, and open while it reaches the last word."""
        self.compared[period] = stop
        if stop == self.n:
            self.going[period] = start
        first, length = start - period, stop - start + period
        if stop - start >= period:
            known = slice(first, stop)
            farther = self.until[known] < stop
            self.step[known][farther] = period
            self.until[known][farther] = stop
            if stop < self.n and length >= self.shortest:
                self.found[first, length] = min(period, self.found.get((first, length), period))

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs up to the last word, by start, then period."""
        found = dict(self.found)
        for period, start in self.going.items():
            first, length = start - period, self.n - start + period
            if length >= max(2 * period, self.shortest):
                found[first, length] = min(period, found.get((first, length), period))
        return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def word_runs(words: list, shortest: int = SHORTEST, stretch: int = STRETCH) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a list of words."""
    if len(words) < shortest:
        return []
    numbers = dict(zip(words, range(len(words))))
    finder = RunFinder(shortest)
    for start in range(0, len(words), stretch):
        finder.append(np.fromiter(map(numbers.__getitem__, words[start:start + stretch]), np.int64))
    return finder.runs()


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats: of each run, its first period stays."""
    if not runs:
        return words
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(stays)]


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its runs as (start, length, period), and its words without the repeats.

    Words are counted from 0 and joined by one space.  Null and empty texts have no runs and an empty
    collapsed text.  Repeated rows and null ids are kept; other columns don't matter.  Rows are read
    where they lie, and every text is read whole.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for text in batch.column("text"):
                words = text.as_py().split()  # of bytes: cuts at exactly the six white-space characters
                runs = word_runs(words, shortest)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(b" ".join(collapsed(words, runs)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, run), pa.array(left, pa.binary())], ["doc_id", "runs", "collapsed"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return texts.mapInArrow(read, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run (the first of equals), and digests of its runs and collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
