"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords, given to a linear
softmax. Both layers are trained together by stochastic gradient descent. Since
both are linear, the trained layers fold into one small table with a row per
subword bucket and a column per language, which is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from ranklane.llm.texts import LOWER, Spans, Texts, map_texts, word_pieces, word_spans
from ranklane.sources.tables import read_table

#: Subwords are hashed to 2**BITS embeddings of DIMENSIONS numbers.
BITS, DIMENSIONS = 15, 16
#: At most so many documents with a known language train the model, chosen by a hash of their id.
EXAMPLES = 4000
#: Answers below the confidence at which held-back examples reach this accuracy are marked as unsure.
SURE_ACCURACY = 0.99
UNKNOWN = "und"

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(97, 123), *range(128, 256)]] = True


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every two- and four-byte piece of a word and of every whole word."""
    data = LOWER[texts.data]
    starts, ends, text = word_spans(_IN_WORD[data], texts.offsets)
    spans, numbers, buckets = Spans(data), [text], []
    buckets.append(spans.hash(starts, ends))
    for size in (2, 4):
        count = np.maximum(ends - starts - size + 1, 0)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts, count)
        numbers.append(np.repeat(text, count))
        buckets.append(spans.hash(at, at + size))
    return np.concatenate(numbers), (np.concatenate(buckets) >> np.uint64(64 - BITS)).astype(np.int64)


def count_subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number times 2**BITS plus bucket, each once, in order, and how often it comes. A very long text is read in pieces."""
    found = []
    for piece in word_pieces(texts, _IN_WORD[LOWER]):
        number, at = subwords(piece)
        found.append(np.unique((number << BITS) | at, return_counts=True))
    if len(found) == 1:
        return found[0]
    seen, back = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
    return seen, np.bincount(back, np.concatenate([n for _, n in found]), len(seen)).astype(np.int64)


@dataclass
class LanguageModel:
    """``table[b, l]``: what subword bucket b says for language l; ``sure`` is the confidence that answers should reach."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    sure: float = 0.0

    def probabilities(self, texts: Texts) -> np.ndarray:
        count, sums = np.zeros(len(texts)), np.zeros((self.table.shape[1], len(texts)))
        columns = self.table.T.copy()
        for piece in word_pieces(texts, _IN_WORD[LOWER]):
            text, at = subwords(piece)
            count += np.bincount(text, minlength=len(texts))
            for total, column in zip(sums, columns):
                total += np.bincount(text, column[at], len(texts))
        return softmax(((sums / np.maximum(count, 1)).T + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: Sequence[tuple[np.ndarray, np.ndarray, str]], epochs: int = 6, rate: float = 1.0, seed: int = 3) -> LanguageModel:
    """Learn from (distinct buckets, their counts, language). A fifth is held back to set temperature and ``sure``."""
    languages = sorted({x[2] for x in examples})
    number = {name: k for k, name in enumerate(languages)}
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(examples))
    back, order = order[: len(order) // 5], order[len(order) // 5 :]
    shares = [(at, (count / max(count.sum(), 1)).astype(np.float32), number[name]) for at, count, name in examples]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(order).tolist():
            at, share, name = shares[k]
            mean = share @ embeddings[at]
            error = softmax(mean @ layer + bias)
            error[name] -= 1
            embeddings[at] -= step * len(at) * share[:, None] / max(len(at), 1) * (layer @ error) * 10
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    model = LanguageModel(languages, embeddings @ layer, bias)
    if len(back):
        logits = np.stack([shares[k][1] @ model.table[shares[k][0]] + bias for k in back])
        truth = np.array([shares[k][2] for k in back])
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(truth)), truth], 1e-9)).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        chance = softmax(logits / model.temperature)
        best, right = chance.max(1), chance.argmax(1) == truth
        falling = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[falling]) >= SURE_ACCURACY * np.arange(1, len(right) + 1))
        model.sure = float(best[falling][good[-1]]) if len(good) else 1.0
    return model


def fit_language(examples: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Train on a table of bounded size; subwords are counted by tasks. Rows without a language are left out."""

    def start():
        def compute(texts: Texts) -> list:
            seen, count = count_subwords(texts)
            cuts = np.searchsorted(seen >> BITS, np.arange(len(texts) + 1))
            pairs = np.stack([seen & ((1 << BITS) - 1), count], 1).astype(np.int32)
            return [pa.array([pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())]

        return compute

    made = map_texts(examples.filter(F.col(lang).isNotNull()).withColumnRenamed(lang, "language"), text, ["language"], [StructField("pairs", BinaryType())], start).toArrow()
    rows = sorted(zip(made["language"].to_pylist(), made["pairs"].to_pylist()))
    return train([(p[:, 0], p[:, 1], name) for name, raw in rows for p in [np.frombuffer(raw, np.int32).reshape(-1, 2)]])


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep``, ``lang_pred``, ``score`` (calibrated probability) and ``sure`` for each whole text.

    Texts without any letter, null and empty ones among them, are ``und`` with
    score 0; so is everything if no language was learnt.
    Equal rows get equal answers, an empty table gives an empty result, and columns
    that are not kept may have any name.
    """

    def start():
        def compute(texts: Texts) -> list:
            if not model.languages:
                return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)]
            chance = model.probabilities(texts)
            best = chance.max(1)
            return [pa.array(model.languages).take(pa.array(chance.argmax(1))), best, best >= model.sure]

        return compute

    renamed = [f"r{i}" for i in range(len(keep))]
    source = df.select(*[F.col(c).alias(r) for c, r in zip(keep, renamed)], F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"), F.col(text).alias("text"))
    made = map_texts(source, "text", [*renamed, "letters"], [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("sure", BooleanType())], start)
    return made.select(
        *[F.col(r).alias(c) for c, r in zip(keep, renamed)], F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), (F.col("letters") & F.col("sure")).alias("sure"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    documents = read_table(spark, sf_dir, "documents")
    chosen = documents.filter(F.col("lang").isNotNull() & ~held_out()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    model = fit_language(documents.filter(~held_out()).select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang"))
    return identify_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")
