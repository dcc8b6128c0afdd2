"""Ids beyond the precision of floats, shard counts that are no power of two, clashing column names, and capitals."""

import os

import pytest
from pyspark.sql import functions as F

from demandlens.llm import decontamination, language_model, main_text, quality_rules, sharding, token_counts

BIG = 2**53 + 1
TEXT = "the river of stones and light is in a valley that we know for its long winters and the short days of spring " * 3


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(BIG, TEXT), (None, TEXT), (BIG + 2, None)], "doc_id long, text string").coalesce(1)


def _ids(df, name="doc_id"):
    return sorted((r[0] for r in df.select(name).collect()), key=lambda i: (i is None, i))


def test_large_ids_beside_a_null_stay_exact(spark, documents):
    everything = [BIG, BIG + 2, None]
    assert _ids(language_model.score_texts(documents)) == everything
    items = spark.createDataFrame([(1, TEXT[:100])], "item_id long, text string")
    assert set(_ids(decontamination.find_leaks(documents, items))) == {BIG, None}
    pages = documents.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"))
    model = main_text.fit_chain(*main_text.labelled_blocks(20))
    assert _ids(main_text.extract_main_text(pages, model), "page_id") == everything


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_large_ids_of_token_counts(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        assert _ids(token_counts.count_tokens(documents, file.read(), 10)) == [BIG, BIG + 2, None]


@pytest.mark.parametrize("shards", [1, 5, 7])
def test_as_many_shards_as_asked(spark, shards):
    rows = spark.range(3000).select("id", (F.col("id") % 83).alias("node"), (F.col("id") % 7 + 1).alias("weight"), F.lit("mine").alias("shard"),
                                    F.lit(1).alias("cut"), F.lit(2).alias("step"), F.lit(3).alias("axis"), F.lit(4).alias("row"))
    placed = sharding.kd_shards(rows, ["node", "id"], "weight", "id", leaves=shards)
    assert sorted(placed.columns) == sorted(rows.columns)
    sizes = {r.shard: r.total for r in placed.groupBy("shard").agg(F.sum("weight").alias("total")).collect()}
    assert sorted(sizes) == list(range(shards)) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert placed.drop("shard").exceptAll(rows.drop("shard")).count() == 0 and placed.count() == 3000


def test_clean_text_in_capitals_is_kept(spark):
    text = " ".join(f"the {w}{i} of" for i, w in enumerate("river stones light valley winters".split() * 5))
    rows = spark.createDataFrame([(1, text), (2, text.upper())], "doc_id long, text string")
    assert quality_rules.keep_good(rows).count() == 2
