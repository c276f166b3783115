"""Corpus operators against brute force, on small tables that hold nulls, empty and repeated texts and clashing columns."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from ranklane.llm import language, packing, parsing, pieces, quality, sharding, simhash, token_counts, toxicity

WORDS = "the of and river stone winter market people under light garden paper window silver morning quiet".split()
# Made up for the tests: clean and odd texts.
TEXTS = [
    None, "", " ", "\n\t", "a", "aaaa aaaaa", "Don't  stop\n\n now ", "日本語 \U0001f600 ñandú É", "x" * 3000, "<|endoftext|> a<|endoftext|>",
    *[" ".join(np.random.default_rng(k).choice(WORDS, 40 + 7 * k)) for k in range(20)], *["same text of a few words here"] * 30, "\x00\x01 \xa0 ▁y",
]
SCHEMA = "doc_id long, text string, score double, shard int, ids string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 1.0, 5, "i", None) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(model("byte_bpe_50k.json"))
    got = rows_of(token_counts.count_tokens(docs, model("byte_bpe_50k.json")))
    for k, text in enumerate(TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[k]["n_tokens"], got[k]["n_bytes"]) == (want, len((text or "").encode()))
    assert token_counts.count_tokens(empty, model("byte_bpe_50k.json")).count() == 0


def test_pieces_equal_the_library_and_decode(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = model("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(docs, path, check=True)
    decoded = rows_of(pieces.decode_pieces(encoded, path, keep=["doc_id", "ids"]))
    for k, text in enumerate(TEXTS):
        assert decoded[k]["ids"] == library.encode(text or "")
        assert decoded[k]["decoded"] == (text or "").replace("▁", " ")
    assert [r["doc_id"] for r in encoded.filter("not restored").collect()] == [len(TEXTS) - 1]
    assert pieces.decode_pieces(pieces.encode_pieces(empty, path), path).count() == 0


def test_odd_words_get_the_ids_of_the_library():
    from tokenizers import Tokenizer

    # Made up for the test: random strings of characters that tokenizers treat apart.
    odd = [*"abcXYZ09 \n\t.,;:!?#$%&*|()\"'<>_-İßéΣςŉ\u0307\u200d日\xa0\u2028½ـन\U0001f600\x1f\x85", "'s", "'ll", "<|endoftext|>"]
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(odd, rng.integers(30))) for _ in range(5000)] + ["İ|", "aİ."]
    with open(model("word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    words, library = packing.WordEncoder(content), Tokenizer.from_str(content)
    for text, ids in zip(texts, words.encode(packing.Texts.of(texts))):
        assert np.frombuffer(ids, words.kind).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_gives_every_id_back(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(model("word_bpe_49k.json"))
    packed = packing.pack(docs, model("word_bpe_49k.json"), window=64).cache()
    by_doc = collections.defaultdict(list)
    for r in packed.collect():
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
        by_doc[r["doc_id"]].append((r["start"], r["ids"]))
    for k, text in enumerate(TEXTS):
        assert [i for _, ids in sorted(by_doc[k]) for i in ids] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    sizes = [len(r["ids"]) for r in packing.sequences(packed).orderBy("sequence_id").collect()]
    assert set(sizes[:-1]) == {64} and sizes[-1] <= 64
    assert packing.pack(empty, model("word_bpe_49k.json")).count() == 0


def test_quality_measures_equal_brute_force(docs, empty):
    got = rows_of(quality.judge_quality(docs))
    for k, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert not got[k]["kept"] or len(words) >= 50
    assert quality.judge_quality(empty).count() == 0


def test_rule_accuracies_separate_planted_junk():
    clean, junk = "g" * len(quality.RULES), "b" + "g" * (len(quality.RULES) - 1)
    prior, weights = quality.learn_accuracies({clean: 900, junk: 100})
    odds = lambda p: prior + sum(w.get(v, 0.0) for v, w in zip(p, weights))
    assert odds(clean) > 0 > odds(junk)
    assert quality.learn_accuracies({})[0] == pytest.approx(math.log(9))


@pytest.mark.parametrize("alarm", [0.005, 0.05, 0.1])
def test_false_alarms_of_rules_are_learnt(alarm):
    rng = np.random.default_rng(6)
    # Made up for the test: votes on 20,000 documents, a tenth of them bad; the first rule has the most false alarms.
    good, hits, alarms = rng.random(20_000) < 0.9, [0.6, 0.7, 0.8, 0.5, 0.6, 0.4], [alarm, 0.01, 0.005, 0.01, 0.002, 0.01]
    votes = np.stack([np.where(rng.random(len(good)) < np.where(good, a, h), "b", "g") for h, a in zip(hits, alarms)], 1)
    share, rates = quality.estimate_rates(collections.Counter("".join(v) for v in votes))
    assert share == pytest.approx(0.9, abs=0.01)
    assert [h for h, _ in rates] == pytest.approx(hits, abs=0.04) and [a for _, a in rates] == pytest.approx(alarms, abs=0.005)


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_a_single_active_rule_is_believed_at_every_size(size):
    quiet = "g" * (len(quality.RULES) - 1)
    prior, weights = quality.learn_accuracies({"g" + quiet: 92 * size, "b" + quiet: 8 * size})
    assert prior + sum(w["g"] for w in weights) > 1 and prior + weights[0]["b"] + sum(w["g"] for w in weights[1:]) < -1


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = rows_of(simhash.near_duplicates(docs))
    prints = [fingerprint(t) for t in TEXTS]
    parent = list(range(len(prints)))
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert [(got[k]["fingerprint"], got[k]["component_id"]) for k in range(len(TEXTS))] == [(f"{p:016x}", parent[k]) for k, p in enumerate(prints)]
    assert simhash.near_duplicates(empty).count() == 0


def test_chains_of_close_fingerprints_are_one_component(spark):
    from ranklane.llm.components import smallest_reachable

    rng = np.random.default_rng(2)
    chain = [0]
    for bit in range(40):
        chain.append(chain[-1] ^ (1 << bit))
    values = sorted({*chain, *rng.integers(0, 1 << 62, 300).tolist()})
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "f long"), 2)
    roots = {r["node"]: r["root"] for r in smallest_reachable(links).collect()}
    assert {roots.get(v, v) for v in chain} == {min(chain)}


def test_shards_are_even_and_gapless(docs, empty):
    got = sharding.shuffle_into_shards(docs, 4, rows_per_block=5).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert sorted(r["doc_id"] for r in got) == list(range(len(TEXTS))) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(empty, 4).count() == 0


def test_hypergeometric_draws_of_huge_tables():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 3 * 10**9, 10**9, 10**6) for _ in range(50)]
    assert abs(np.mean(draws) - 750_000) < 500 and len(set(draws)) > 40
    matrix = sharding.communication_matrix([5, 0, 9, 2], 3, 1)
    assert matrix.sum(1).tolist() == [5, 0, 9, 2] and matrix.sum(0).tolist() == [6, 5, 5]


def test_edited_texts_and_fingerprints(docs, empty):
    got = rows_of(parsing.compare_with_next(docs))
    prints = {}
    for k, text in enumerate(t or "" for t in TEXTS):
        after, half = TEXTS[(k + 1) % len(TEXTS)] or "", len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[k]["n_chars"], got[k]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got[k]["fingerprint"]) == got[k]["fingerprint"]
    assert len(set(prints.values())) == len(prints)
    assert parsing.compare_with_next(empty).count() == 0


def test_toxicity_and_language_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    # Made up for the test: one word marks toxic texts, and two languages have their own words.
    other = "der und fluss stein winter markt leute unter licht garten papier fenster silber morgen".split()
    rows = []
    for k in range(400):
        words = list(rng.choice(other if k % 3 == 0 else WORDS, 30))
        if k % 4 == 0:
            words.insert(int(rng.integers(30)), "grumblefoot")
        rows.append((k, " ".join(words), int(k % 4 == 0), "de" if k % 3 == 0 else "en"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    train, test = table.filter("doc_id < 300"), table.filter("doc_id >= 300")
    scored = rows_of(toxicity.score_toxicity(test, toxicity.fit_toxicity(train)))
    assert np.mean([(scored[r[0]]["score"] >= 0.7) == r[2] for r in rows[300:]]) > 0.95
    fitted = language.fit_language(train)
    told = rows_of(language.identify_language(test, fitted))
    assert np.mean([told[r[0]]["lang_pred"] == r[3] for r in rows[300:]]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_language(odd, fitted).collect()} == {"und"}
    assert toxicity.score_toxicity(odd, toxicity.train([])).select("score").distinct().first()[0] == 0.5


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    base = os.path.join(data_root, "odd")
    found = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:3]:
        left = stage(spark, found, base)
        assert left.columns == found.columns and 0 < left.count() < found.count()
        found = left
    assert found.count() == found.select("text").distinct().count()


def test_texts_that_share_an_id_are_told_apart(spark):
    one, two, three = (" ".join(np.random.default_rng(k).choice(WORDS, 60)) for k in range(3))
    # Made up for the test: id 1 has two texts, one of them twice, and a copy of the other has id 2.
    rows = [(1, one), (1, one), (1, two), (2, two), (3, three), (None, three), (4, None), (5, "")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, one), (1, two), (3, three), (None, three), (4, None)], key=str)
