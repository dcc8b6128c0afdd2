import random

import duckdb
import pytest
from conftest import sf
from pyspark.sql.classic.dataframe import DataFrame

from demandlens.operators import fuzzy
from demandlens.plans import queries as q


def _block(s, t):
    """Longest common run of s and t: earliest in s, then earliest in t."""
    best = (0, 0, 0)
    for i in range(len(s)):
        for j in range(len(t)):
            k = 0
            while i + k < len(s) and j + k < len(t) and s[i + k] == t[j + k]:
                k += 1
            if k > best[0]:
                best = (k, i, j)
    return best


def matches(s, t):
    if not s or not t:
        return 0
    k, i, j = _block(s, t)
    if k == 0:
        return 0
    return k + matches(s[:i], t[:j]) + matches(s[i + k:], t[j + k:])


def ratio_score(earlier, later):
    total = len(earlier) + len(later)
    if total == 0:
        return 100
    return round(100 * 2 * matches(later, earlier) / total)  # Python rounds halves to even


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _themes():
    rows = duckdb.sql(f"SELECT CLAIM_ID, Claim_Name FROM read_parquet('{sf('sf0.001')}/theme_list.parquet') "
                      "ORDER BY CLAIM_ID").fetchall()
    return rows


def test_score_examples():
    # the score runs the later name against the earlier one, so it is asymmetric
    assert ratio_score("low carb", "low fat") == 67
    assert ratio_score("diet", "tide") == 25
    assert ratio_score("tide", "diet") == 50


def test_pairs_match_brute_force(spark):
    themes = _themes()
    want = {}
    for x in range(len(themes)):
        for y in range(x + 1, len(themes)):
            (ia, a), (ib, b) = themes[x], themes[y]
            s = ratio_score(a, b)
            if s >= 60:
                want[(ia, ib)] = s
    got = {(r.id_a, r.id_b): r.score for r in q.similar_theme_pairs(spark, sf("sf0.001")).collect()}
    assert got == want and len(want) > 0


def test_most_pairs_are_never_scored(spark):
    themes = _themes()
    names = spark.createDataFrame(themes, "theme_id long, theme_name string")
    assert fuzzy.candidate_pairs(names).count() < 0.2 * len(themes) * (len(themes) - 1) / 2


@pytest.mark.parametrize("threshold", [0, 35, 61, 90])
def test_random_pairs_match_brute_force(spark, threshold):
    rng = random.Random(threshold)
    names = [(i, "".join(rng.choices("aab é.", k=rng.randint(0, 9)))) for i in range(90)]
    want = {(i, j): ratio_score(a, b) for i, a in names for j, b in names if i < j}
    found = fuzzy.similar_pairs(spark.createDataFrame(names, "theme_id long, theme_name string"), threshold=threshold)
    assert {(r.id_a, r.id_b): r.score for r in found.collect()} == {pair: s for pair, s in want.items() if s >= threshold}


def test_edit_pairs_match_brute_force(spark):
    themes = _themes()
    want = {}
    for x in range(len(themes)):
        for y in range(x + 1, len(themes)):
            (ia, a), (ib, b) = themes[x], themes[y]
            hi = max(len(a), len(b))
            s = 100.0 if hi == 0 else 100.0 * (1 - levenshtein(a, b) / hi)
            if s >= 60:
                want[(ia, ib)] = s
    got = {(r.id_a, r.id_b): r.score for r in q.similar_theme_pairs_edit(spark, sf("sf0.001")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def first_fit(names):
    groups = []
    for i, n in names:
        for g in groups:
            if any(ratio_score(m, n) >= 60 for _, m in g):
                g.append((i, n))
                break
        else:
            groups.append([(i, n)])
    return {i: (g[0][0], len(g)) for g in groups for i, _ in g}


def test_groups_match_first_fit(spark):
    want = first_fit(_themes())
    got = {r.theme_id: (r.group_id, r.group_size) for r in q.group_similar_themes(spark, sf("sf0.001")).collect()}
    assert got == want


def test_groups_are_not_components(spark):
    names = spark.createDataFrame([(1, "aaaa"), (2, "bbbb"), (3, "aaaabbbb")], "theme_id bigint, theme_name string")
    out = fuzzy.group_similar(names, fuzzy.similar_pairs(names))
    got = {r.theme_name: r.group_id for r in out.collect()}
    assert got == {"aaaa": 1, "aaaabbbb": 1, "bbbb": 2}


def test_a_long_chain_of_similar_names_takes_few_rounds(spark, monkeypatch):
    kept = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: kept.append(df) or checkpoint(df, eager))
    names = spark.createDataFrame([(i, f"n{i}") for i in range(1, 301)], "theme_id long, theme_name string")
    pairs = spark.createDataFrame([(i, i + 1) for i in range(1, 300)], "id_a long, id_b long")
    assert {(r.group_id, r.group_size) for r in fuzzy.group_similar(names, pairs).collect()} == {(1, 300)}
    assert len(kept) <= 2 + 2 * 10


def test_groups_of_random_links_equal_first_fit(spark):
    rng = random.Random(4)
    n = 120
    links = {tuple(sorted(rng.sample(range(1, n + 1), 2))) for _ in range(110)}
    want, formed = {}, []
    for b in range(1, n + 1):
        want[b] = next((g for g in formed if any(want[a] == g and (a, b) in links for a in want)), b)
        formed += [b] if want[b] == b else []
    names = spark.createDataFrame([(i, f"n{i}") for i in range(1, n + 1)], "theme_id long, theme_name string")
    found = fuzzy.group_similar(names, spark.createDataFrame(sorted(links), "id_a long, id_b long")).collect()
    assert {r.theme_id: r.group_id for r in found} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_themes_with_products(spark, scale):
    folder = sf(scale)
    groups = first_fit(duckdb.sql(f"SELECT CLAIM_ID, Claim_Name FROM '{folder}/theme_list.parquet' ORDER BY CLAIM_ID").fetchall())
    products = duckdb.sql(f"SELECT CLAIM_ID, count(DISTINCT PRODUCT_ID) FROM '{folder}/product_theme.parquet' GROUP BY 1").fetchall()
    want = {(groups[t][0], t, n) for t, n in products if t in groups and groups[t][1] > 1}
    assert {(r.group_id, r.theme_id, r.products) for r in q.similar_themes_with_products(spark, folder).collect()} == want and want
