"""Very long texts, empty tables and the first and last stage of the pipeline."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ranklane.llm import language, toxicity
from ranklane.llm.texts import SLICE_BYTES, Texts, word_pieces

# Made up for the tests.
WORDS = ["river", "Stone", "wInter", "a", "ñandú", "x" * 70, "42", "-", "..."]


@pytest.mark.parametrize("most", [1, 7, 50, 1000, 10**6])
def test_pieces_hold_every_word_pair_and_subword(most):
    text = Texts.of([" ".join(np.random.default_rng(1).choice(WORDS, 400))])
    parts = [toxicity.features(p)[1] for p in word_pieces(text, toxicity._IN_WORD[toxicity.LOWER], 2, most)]
    assert set(np.concatenate(parts).tolist()) == set(toxicity.features(text)[1].tolist())
    parts = [language.subwords(p)[1] for p in word_pieces(text, language._IN_WORD[language.LOWER], 0, most)]
    assert sorted(np.concatenate(parts).tolist()) == sorted(language.subwords(text)[1].tolist())


def test_a_long_text_counts_like_its_parts():
    part = " ".join(np.random.default_rng(2).choice(WORDS, 2000)) + " "
    times = 3 * SLICE_BYTES // len(part)
    one, many = Texts.of([part + part]), Texts.of([part * times])
    assert len(many.data) > 2 * SLICE_BYTES
    assert np.array_equal(toxicity.distinct_features(one), toxicity.distinct_features(many))
    (a, n), (b, m) = language.count_subwords(Texts.of([part])), language.count_subwords(many)
    assert np.array_equal(a, b) and np.array_equal(n * times, m)


def test_stages_on_empty_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    none = spark.read.parquet(os.path.join(base, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, none, base)
        assert left.count() == 0 and (name == "packing" or left.columns == none.columns)


def test_toxic_documents_go_and_the_rest_is_packed_whole(spark, tmp_path):
    rng = np.random.default_rng(3)
    # Made up for the test: one word marks toxic documents.
    rows = [(k, " ".join([*rng.choice(WORDS[:5], 30), *["grumblefoot"] * (k % 4 == 0)]), "web") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {k for k in range(400) if k % 4}
    packed = corpus_pipeline.pack_documents(spark, left, str(tmp_path))
    sizes = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert len(sizes) == 300 and all(r["n"] == r["all"] for r in sizes)
