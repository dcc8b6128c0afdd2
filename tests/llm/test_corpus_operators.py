"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on rows made up here."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandlens.llm import decontamination, language_model, main_text, mixing, near_duplicates, quality_rules, sharding, token_counts, token_records, tool_calls
from demandlens.llm.page_blocks import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = "the river of stones and light is in a valley that we know for its long winters and the short days of".split()
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def _text(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(BASE[i] if i < len(BASE) else f"word{i}" for i in rng.integers(0, 300, n))


@pytest.fixture(scope="module")
def documents(spark):
    """Null, blank, tiny, repeated and long texts, ties, a null id, and columns whose names could clash."""
    texts = [None, "", " \n\t ", "one", "one two", "a b c a b c", "x\nx\n \nx", "# * $ % & | < >", "Ünï cödé ünï cödé"]
    texts += [_text(i, 40 + 7 * i) for i in range(40)] + [_text(3, 61)] * 5 + [_text(1, 20_000)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "kept", i) for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], (None, _text(77, 90), "s1", "kept", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, passed string, key long").repartition(3).cache()


@pytest.fixture(scope="module")
def rows(documents):
    return documents.collect()


def test_quality_measures_equal_a_plain_count(documents, rows):
    found = Counter((r.document.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.judge(documents).collect())
    want = Counter()
    for r in rows:
        text = r.text or ""
        words, seen, repeated_lines, inside = WORD.findall(text), set(), 0, set()
        for line in text.split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        for i, w in enumerate(windows):
            if count[w] > 1:
                inside |= {i, i + 1, i + 2}
        want[(r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside))] += 1
    assert found == want
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < len(rows)


def test_near_duplicates_equal_all_pairs(documents, rows, monkeypatch):
    def plain(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert all(near_duplicates.fingerprint_of(r.text) % 2 ** 64 == plain(r.text) for r in rows)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({r.component_id for r in near_duplicates.near_duplicate_groups(documents).where("doc_id IS NOT NULL").collect()} | {None})


@pytest.mark.parametrize("crowd", [64, 1])
def test_links_connect_all_fingerprints_within_two_bits(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(-2 ** 63, 2 ** 63 - 1, 20)}
    for v in list(values):
        for _ in range(6):
            v ^= int(np.left_shift(np.int64(1), rng.integers(0, 64))) ^ int(np.left_shift(np.int64(1), rng.integers(0, 64)))
            values.add(v)
    values = sorted(values)
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) % 2 ** 64).bit_count() <= 2:
                    root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in values for b in values if ((a ^ b) % 2 ** 64).bit_count() <= 2):
            break
    edges = near_duplicates.links(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r.node: r.root for r in near_duplicates.components(edges).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_index_keys_of_near_copies_are_not_broadcast(spark):
    """Each of 2,000 pairs meets under more than 30 keys: far more rows than the fingerprints that they are made from."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1m", "spark.sql.maxBroadcastTableSize": "2m"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, limit in limits.items():
            spark.conf.set(name, limit)
        first = F.shiftleft(F.xxhash64("id"), 2)
        prints = near_duplicates.stored(spark.range(2000).select(F.explode(F.array(first, first + 1)).alias("fp")), "fingerprints")
        assert near_duplicates.links(prints).where("b = a + 1").count() == 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_near_copies_are_found_without_any_broadcast(spark):
    """Made-up texts, each twice; a broadcast of any table would fail."""
    documents = spark.range(40).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.md5(F.concat(F.col("id") % 20, F.lit(f" {i}"))) for i in range(9)]).alias("text"))
    name = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "1")
        assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(documents).collect()) == list(range(20))
        groups = near_duplicates.near_duplicate_groups(documents).collect()
        assert len(groups) == 40 and all(r.component_id == r.doc_id % 20 for r in groups)
    finally:
        spark.conf.set(name, before)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 97 + 1).alias("size"), (F.col("id") % 31).alias("x"), (F.col("id") % 7).alias("y"), F.lit("k").alias("shard_name"))
    placed = sharding.numbered(sharding.kd_shards(rows, ["x", "y"], "size", "id", 4000 * 49 / 5), "shard", rows_per_task=300).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 4000 and len(sizes) == 5 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert sharding.kd_shards(rows.limit(0), ["x"], "size", "id", 10).count() == 0


def test_mix_meets_its_targets(spark, documents):
    assert mixing.targets([10, 100], [9, 1]) == [30.0, 80.0]
    quotas = np.array([5, 0, 17, 40])
    dealt = mixing.split_quotas(np.random.default_rng(0), quotas, 5)
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 3
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9 + 1).cast("int")).alias("text"), (F.col("id") % 4).cast("string").alias("source"))
    drawn = mixing.mix(many).selectExpr("document.source", "document.doc_id", "size", "target", "size * size(draws) AS taken", "draws").toPandas()
    assert (drawn.taken <= 3 * drawn["size"]).all()
    for _, part in drawn.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 9
    assert {d.shard for draws in drawn.draws for d in draws} == set(range(8))
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_the_mix_tells_where_each_document_goes(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.source_mix(spark, str(tmp_path)).collect()
    assert len(found) == documents.count()
    assert all(r.taken == r.size * len(r.draws) and all(0 <= d.shard < 8 for d in r.draws) for r in found)
    assert len({d.shard for r in found for d in r.draws}) == 8


def test_language_model_is_normalised_and_beats_word_frequencies(spark, documents, rows):
    found = {r.doc_id: r for r in language_model.score_texts(documents, cells=6).where("doc_id IS NOT NULL").collect()}
    counts = Counter(t for r in rows if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 != 1 for t in [*(w.lower() for w in WORD.findall(r.text or "") if w.isascii()), *(
        w.encode().lower().decode() for w in WORD.findall(r.text or "") if not w.isascii()), ""])
    total, types = sum(counts.values()), len(counts)
    for r in rows:
        if r.doc_id is None:
            continue
        tokens = [*(w.encode().lower().decode() for w in WORD.findall(r.text or "")), ""]
        got = found[r.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert got.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens))
    # one-word texts differ only in that word: the chances of all first words can't sum to more than 1
    firsts = spark.createDataFrame([(i, w) for i, w in enumerate(["red", "red", "blue", "green", "red", "unheard"])], "doc_id long, text string")
    assert sum(10 ** s for s in {r.score for r in language_model.score_texts(firsts).collect()}) <= 1.0001
    assert language_model.score_texts(documents.limit(0)).count() == 0


def test_language_model_learns_from_the_whole_previous_word(spark):
    # both first words end in the same letter, and only they tell which word follows
    texts = [(i, "stone river " * 20 if i % 2 else "lake cloud " * 20) for i in range(40)] + [(100, "stone river"), (101, "stone cloud")]
    found = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), cells=4).collect()}
    assert found[100] > found[101] + 1


@pytest.mark.parametrize("cells", [1, 6])
def test_language_model_equals_the_plain_formula_where_every_pair_is_seen_once(spark, cells):
    # a lone customer has a table of its own, so the seating is certain and the score has one value
    texts = ["a b c d e f", "b d a", "c a e b e", "d b a c"]
    documents = spark.createDataFrame([(None, t) for t in texts] + [(i, "a b e a new") for i in range(20)], "doc_id long, text string")
    documents = documents.where("doc_id IS NULL OR crc32(CAST(doc_id AS string)) % 5 = 1").repartition(2)
    pairs = Counter(p for t in texts for p in zip(["", *t.split()], [*t.split(), ""]))
    once = {p for p, n in pairs.items() if n == 1}
    assert len(once) == len(pairs)
    of_context, of_word = Counter(c for c, _ in pairs), Counter(w for _, w in pairs)

    def chance(context, word):
        prior = (of_word[word] + 0.5) / (len(pairs) + 0.5 * (len(of_word) + 1))
        n = of_context[context]
        d, s = language_model.DISCOUNT, language_model.STRENGTH
        return (((context, word) in pairs) * (1 - d) + (s + d * n) * prior) / (s + n)

    want = Counter()
    rows = documents.collect()
    for r in rows:
        words = r.text.split()
        want[r.doc_id, round(sum(math.log10(chance(*p)) for p in zip(["", *words], [*words, ""])), 4)] += 1
    assert any(r.doc_id is not None for r in rows)
    assert Counter((r.doc_id, round(r.score, 4)) for r in language_model.score_texts(documents, cells=cells).collect()) == want


def test_language_model_leaves_little_on_disk(spark):
    texts = [(i, _text(i, 2000)) for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(4).cache()
    documents.count()
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def local_bytes():
        found = files.getAllFiles()
        return sum(found.apply(i).length() for i in range(found.size()))

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = local_bytes(), spark.conf.get(setting, None)
    scores = language_model.score_texts(documents, cells=6)
    # the steps' own results are in the shared folder, so next to nothing may stay in the local ones
    assert local_bytes() - before < 0.02 * sum(len(t) for _, t in texts)
    assert spark.conf.get(setting, None) == was
    assert scores.count() == len(texts)


def test_language_model_cuts_words_at_six_white_space_characters():
    texts = ["left out", None, "", " \n\t ", "One\x0bTWO\x0c three\r", "a\x1cb\x85c\u00a0D \u00c9"]
    want = [[*(w.decode() for w in (t or "").encode().lower().split()), language_model.END] for t in texts]
    for kind in (pa.string(), pa.large_string()):
        assert language_model._tokens(pa.array(texts, kind)[1:]).to_pylist() == want[1:]


def test_every_customer_finds_a_seat_again():
    rng = np.random.default_rng(5)
    adding = np.array([2, 5000, 1, 0, 37])
    owner, seated = language_model.seat(rng, np.zeros(0, np.int64), np.zeros(0, np.int64), adding, np.full(5, 0.5))
    assert np.bincount(owner, seated, 5).tolist() == adding.tolist() and (seated > 0).all() and (np.diff(owner) >= 0).all()


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    item = "which of these seven silver rivers crosses the northern plain before it reaches the amber sea answer the winding teral".split()
    other = [w if i % 6 else "changed" for i, w in enumerate(item)]
    clean = [_text(i, 200) for i in range(30)]
    texts = [*clean, f"{clean[0]} {' '.join(item)} {clean[1]}", f"{clean[2]} {' '.join(other).upper()} {clean[3]}", " ".join(item[:6]), None, "", "the " * 300]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == {(30, 5), (31, 5)}
    assert decontamination.drop_leaks(documents, benchmark).count() == len(texts) - 2
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("times", [1, 100_000])
def test_reworded_items_are_found_at_any_corpus_size(spark, monkeypatch, times):
    counted = decontamination.document_frequencies
    monkeypatch.setattr(decontamination, "document_frequencies", lambda *a: tuple(x * times for x in counted(*a)))
    rng, items, texts = np.random.default_rng(4), [_text(1000 + i, 40).split() for i in range(40)], [_text(i, 200) for i in range(30)]
    for share in (0.3, 0.45):
        for i, item in enumerate(items):
            changed = set(rng.choice(35, int(share * 40), replace=False).tolist())
            texts.append(f"{texts[i % 30]} {' '.join(f'new{k}' if k in changed else w for k, w in enumerate(item))} {texts[i % 7]}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found >= {(30 + i, i % 40) for i in range(80)}


def test_an_item_that_repeats_a_word_is_found_among_other_words(spark):
    item = "tick tick tick tick near the old mill".split()
    text = " ".join("tick" if i % 5 == 0 else f"new{i}" for i in range(16))
    documents = spark.createDataFrame([(i, _text(i, 200)) for i in range(300)] + [(300, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item), "tick")], "item_id long, text string, answer string")
    assert [r.doc_id for r in decontamination.find_leaks(documents, benchmark).collect()] == [300]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # conversations made up for this test
    calls = spark.createDataFrame([
        (1, 3, "b", "add", '{"y": "$a", "x": 2}'), (1, 5, "a", "add", '{"x": 1, "y": 1.5}'), (1, 6, "c", "add", '{"x": "one", "z": 1}'), (2, 1, "d", "sing", "{}"),
        (2, 2, "e", "add", "{x"), (2, 3, "f", "add", '{"x": "$g", "y": 1}'), (2, 4, "g", "add", '{"x": "$f", "y": 1}'), (2, 5, None, "add", None),
    ], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 6, "a", "2.5"), (1, 7, "a", "again"), (1, 8, "b", "4.5"), (2, 9, "zz", "?")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)], "name string, field string, type string, required boolean")
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert sorted((r.turn, r.status) for r in rows if r.status.startswith(("rep", "unid"))) == [(5, "unidentified call"), (7, "repeated result")]
    found = {r.call_id: r for r in rows if not r.status.startswith(("rep", "unid"))}
    assert {k: (r.level, r.status, r.faults) for k, r in found.items()} == {
        "a": (0, "linked", []), "b": (1, "linked", []), "c": (0, "unanswered", ["argument x is no integer", "no argument y", "unknown argument z"]),
        "d": (0, "unanswered", ["unknown tool"]), "e": (0, "unanswered", ["arguments are no JSON object"]),
        "f": (None, "unanswered", []), "g": (None, "unanswered", []), "zz": (None, "orphan", [])}
    assert found["b"].json == '{"arguments":{"x":2,"y":"$a"},"id":"b","name":"add","result":"4.5"}'


def test_identifiers_used_again_lose_no_call_and_no_result(spark):
    # conversations made up for this test
    calls = spark.createDataFrame([
        (1, 1, "call_1", "say", '{"x": 1}'), (1, 3, "call_2", "say", '{"x": "$call_1"}'), (2, 1, "call_1", "say", '{"x": "$call_2"}'), (2, 3, "call_2", "say", '{"x": 2}'),
        (2, 5, "call_2", "say", '{"x": "$call_1"}'), (2, 5, "call_2", "say", '{"x": "$call_1"}'), (None, 1, "call_1", "say", '{"x": 3}'), (2, 7, None, "say", '{"x": 4}'),
    ], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([
        (1, 2, "call_1", "a"), (2, 2, "call_1", "b"), (2, 4, "call_2", "c"), (2, 6, "call_2", "d"), (None, 2, "call_1", "e"), (2, 8, None, "f"), (3, 2, "call_1", "g"),
    ], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("say", "x", "integer", True)], "name string, field string, type string, required boolean")
    found = Counter((r.conv_id, r.turn, r.level, r.status, r.n_results, r.json[-12:-2] if "result" in r.json else None) for r in tool_calls.link_tool_calls(calls, results, schemas).collect())
    assert found == Counter([
        (1, 1, 0, "linked", 1, 'result":"a'), (1, 3, 1, "unanswered", 0, None), (2, 1, 1, "linked", 1, 'result":"b'), (2, 3, 0, "linked", 2, 'result":"c'),
        (2, 5, 2, "repeated call", 0, None), (2, 5, 2, "repeated call", 0, None), (None, 1, 0, "linked", 1, 'result":"e'), (2, 7, 0, "unidentified call", 0, None),
        (2, 6, None, "repeated result", 0, 'result":"d'), (2, 8, None, "unidentified result", 0, 'result":"f'), (3, 2, None, "orphan", 1, 'result":"g')])


def test_main_text_of_unseen_pages():
    model = main_text.fit_chain(*main_text.labelled_blocks(300))
    pages, labels = main_text.labelled_blocks(200, seed=5)
    right = sum(a == b for page, label in zip(pages, labels) for a, b in zip(model.decode(page), label))
    assert right > 0.98 * sum(map(len, pages))
    page = "<script>if (a<b) '</p>'</script><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  part<br>ends.<p>Second</article><footer>© x</footer>"
    assert model.main_text(page) == "A & B\nFirst part ends.\nSecond"
    assert model.main_text(None) == model.main_text("") == model.main_text("<p> </p><!-- x") == ""
    assert [b.text for b in blocks("<ul><li>a<li>b</ul></div>c <p id='x")] == ["a", "b", "c"]
    for end in ("", "</head>"):
        assert [b.text for b in blocks(f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style>{end}<body><p>a</p>")] == ["a"]


@needs_tokenizers
def test_token_counts_equal_the_library(documents, rows):
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["a  b ", " a", "x▁y", "漢字 " * 40, "no-break" * 50, "<s> </s>\n\n  end", "é" * 300]
    small = token_counts.PieceCounter(model, chunk=64, overlap=2)
    assert [small.count(t) for t in odd] == [len(whole.encode(t)) for t in odd]
    found = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, model, 100).collect())
    assert found == Counter((r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or ""))) for r in rows)


@needs_tokenizers
def test_token_records_read_back_equal(documents, rows, tmp_path):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole, fast = Tokenizer.from_str(definition), token_records.ByteEncoder(definition)
    texts = ["a   b", "a\n  b \n", " <|endoftext|> x", "it's 12  \t3", "　é"]
    for text, ids in zip(texts, fast.encode(texts), strict=True):
        assert np.frombuffer(ids, fast.kind).tolist() == whole.encode(text, add_special_tokens=False).ids
    folder = f"file://{tmp_path}/records"
    found = sorted(token_records.read_records(token_records.write_records(documents, folder, definition, 2), folder).collect(), key=lambda r: r.start)
    ids = [(r.doc_id, whole.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in ids)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)
    damaged = bytearray(token_records.frame(1, b"\x01\x00", 2))
    damaged[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_frame(__import__("io").BytesIO(bytes(damaged)), 0)
