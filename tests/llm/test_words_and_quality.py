"""Periodic runs and spelling variants against brute-force versions, and the quality score on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.llm import periodic_runs, quality_classifier, spelling_variants

SYLLABLES = "ba ke lo mi nu ra se to vi dé".split()


def _plain_runs(words, shortest):
    """Every maximal stretch of every period, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - period]:
                j += 1
            if j - i >= period and j - i + period >= shortest:
                found.setdefault((i - period, j - i + period), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _sequences():
    rng = random.Random(5)
    fibonacci = ["b", "a"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from ([], ["a"] * 11, ["a"] * 300, list("abcab" * 30), list(fibonacci[-1]), [bin(i).count("1") % 2 for i in range(400)])
    for _ in range(150):
        words = [rng.randrange(rng.choice([1, 2, 3, 9, 60])) for _ in range(rng.randint(1, 140))]
        if rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(2, 9)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        yield words


@pytest.mark.parametrize("shortest", [2, 12, 31])
def test_runs_equal_brute_force_however_the_words_arrive(shortest):
    rng = random.Random(shortest)
    for words in _sequences():
        want = _plain_runs(words, shortest)
        for stretch in (1 << 16, 1, rng.randint(2, 40)):
            assert periodic_runs.word_runs(words, shortest, stretch) == want, (words, stretch)


def test_runs_of_documents(spark):
    texts = [None, "", " \n", "one", "x " * 12, "x " * 11, "start  " + "la lo li " * 5 + "end", "a b c d e f g h i j k l m n", ("w%d " * 9 % tuple(range(9))) * 3000]
    rows = [(2**53 + 1 + i, t, "clash", [1]) for i, t in enumerate(texts)] + [(None, "y y " * 9, "clash", [])] + [(2**53 + 5, texts[4], "again", [])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<int>").repartition(3)
    found = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.periodic_runs(documents).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain_runs(words, 12) if len(words) < 1000 else [(0, len(words), 9)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        want[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert found == want
    digests = {r.doc_id: r for r in periodic_runs.run_digests(documents).collect()}
    assert (digests[2**53 + 7].start, digests[2**53 + 7].length, digests[2**53 + 7].period, digests[2**53 + 7].exponent_milli) == (1, 15, 3, 5000)
    assert digests[2**53 + 1].n_runs == 0 and digests[2**53 + 1].start is None
    assert periodic_runs.run_digests(documents.limit(0)).count() == 0


def _plain_variants(texts):
    counted = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counted.items() if len(w) >= 5 and n >= 3}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(60)]
    texts = [None, "", "—", "ÀÉÎ " * 3 + "Über ÜBER über " * 3, ("z" * 3000 + " ") * 4 + ("z" * 2999 + "é ") * 9,
             "firmly " * 20 + "firmli " * 8 + "firmlio " * 3]
    for _ in range(150):
        some = []
        for stem in rng.choices(stems, weights=[1 / (i + 1) for i in range(60)], k=80):
            if rng.random() < 0.2:
                i = rng.randrange(len(stem))
                stem = stem[:i] + rng.choice(["", "a", "é", "ß", stem[i] * 2]) + stem[i + 1:]
            some.append(stem.upper() if stem.isascii() and rng.random() < 0.1 else stem)
        texts.append(rng.choice([" ", ", ", "1"]).join(some))
    documents = spark.createDataFrame([(None if i == 7 else i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(4)
    found = [tuple(r) for r in spelling_variants.spelling_variants(documents).collect()]
    want = _plain_variants(texts)
    assert len(found) == len(want) and set(found) == want
    assert any(w[1] and w[2] != w[1] for w in want), "no chain of forms"
    assert spelling_variants.spelling_variants(documents.limit(0)).count() == 0


def test_neighbourhood_holds_every_edit_once():
    reduction = spelling_variants.Reduction(3)
    letters = "abcé"  # one letter a symbol, and one more that shares the first one's
    word = "abcab"
    edits = {word[:i] + c + word[i + k:] for i in range(6) for c in ["", *letters] for k in (0, 1)}
    numbers = reduction.neighbourhood(word)
    assert len(set(numbers.tolist())) == len(numbers)
    assert set(numbers.tolist()) == {reduction.number(e) for e in edits if abs(len(e) - 5) <= 1}


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up plain texts, and texts full of symbols, capitals or repeats; every other one is labelled."""
    rng = random.Random(11)
    rows = []
    for i in range(1200):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 300))]
        good = i % 4 > 0
        if not good:
            words = rng.choice([[w + "$$$" for w in words], [w.upper() + "!!" for w in words], words[:3] * 60])
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_quality_of_held_out_documents(spark, judged):
    odd = [(5000, None, 0), (5001, "", 1), (None, "no id", 1), (5002, "long " * 200_000, 0), (3, judged[3][1], 1)]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in judged + odd], "doc_id long, text string, score double").repartition(5)
    labels = spark.createDataFrame([(i, q) for i, _, q in judged if i % 2 == 0 or i % 3 == 0] + [(9999, 1), (7, None)], "doc_id long, quality int")
    found = quality_classifier.score_quality(documents, labels).collect()
    assert len(found) == len(judged) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    truth = {i: q for i, _, q in judged}
    held = [(r.predicted, truth[r.doc_id]) for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 150 and np.mean([p == q for p, q in held]) > 0.97
    # labels of held-out rows have no influence
    is_held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    turned = labels.withColumn("quality", F.when(is_held, 1 - F.col("quality")).otherwise(F.col("quality")))
    again = {r.doc_id: r.score for r in quality_classifier.score_quality(documents, turned).collect()}
    assert all(again[r.doc_id] == pytest.approx(r.score, abs=1e-9) for r in found)


def test_quality_without_documents_or_labels(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_classifier.score_quality(documents, none).collect()] == [0.5, 0.5]
    assert quality_classifier.score_quality(documents.limit(0), none).count() == 0
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(0 < r.score <= 1 for r in quality_classifier.score_quality(documents, one).collect())


def test_discriminant_equals_normal_densities():
    rng = np.random.default_rng(2)
    size = len(quality_classifier.STATISTICS)
    classes = [rng.normal(k, 1 + k, (500, size)) @ rng.normal(size=(size, size)) for k in (0, 1)]
    model = quality_classifier.Discriminant.from_moments([500, 500], [c.sum(0) for c in classes], [c.T @ c for c in classes], 0, 0)
    x = np.concatenate([c[:20] for c in classes])

    def density(rows):
        covariance, away = np.cov(rows.T, bias=True), x - rows.mean(0)
        return -0.5 * (np.linalg.slogdet(covariance)[1] + np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away))

    assert model.log_odds(x) == pytest.approx(density(classes[1]) - density(classes[0]), rel=1e-6, abs=1e-6)
