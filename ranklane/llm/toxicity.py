"""Toxicity scores from a sparse linear model of word n-grams and skip-grams.

The model is a logistic regression trained by follow-the-regularised-leader with
a learning rate per coordinate. Its L1 penalty leaves most hashed features at
exactly zero, so the weights that reach every task are a few kilobytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from ranklane.llm.texts import LOWER, Spans, Texts, map_texts, mix, word_pieces, word_spans
from ranklane.sources.tables import read_table

#: Features are hashed to 2**BITS coordinates.
BITS = 20
#: At most so many labelled documents train the model, chosen by a hash of their id.
EXAMPLES = 12_000
#: Documents at or above this score count as toxic.
THRESHOLD = 0.7

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and coordinate of every word, word pair and pair with one word between."""
    data = LOWER[texts.data]
    starts, ends, text = word_spans(_IN_WORD[data], texts.offsets)
    words = Spans(data).hash(starts, ends)
    found = [(text, words)]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        found.append((text[gap:][same], mix(words[:-gap][same] * np.uint64(salt) + words[gap:][same])))
    return np.concatenate([t for t, _ in found]), (np.concatenate([h for _, h in found]) >> np.uint64(64 - BITS)).astype(np.int64)


def distinct_features(texts: Texts, weights: np.ndarray | None = None) -> np.ndarray:
    """Text number times 2**BITS plus coordinate, each once, in order; with ``weights`` only coordinates that have one.

    A very long text is read in pieces, which share two words so that no pair is lost.
    """
    found = []
    for piece in word_pieces(texts, _IN_WORD[LOWER], overlap=2):
        text, at = features(piece)
        if weights is not None:
            known = weights[at] != 0
            text, at = text[known], at[known]
        found.append(np.unique((text << BITS) | at))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    """The coordinates with a weight, their weights, and the log-odds of a text without any of them."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[self.coordinates] = self.weights
        seen = distinct_features(texts, dense)
        odds = self.bias + np.bincount(seen >> BITS, dense[seen & ((1 << BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(examples: Sequence[tuple[np.ndarray, int]], rate: float = 3.0, l1: float = 8.0, l2: float = 0.0, epochs: int = 8, seed: int = 1) -> ToxicityModel:
    """Follow-the-regularised-leader over (distinct coordinates, label) pairs. Without examples every score is 0.5."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 1.0
    solve = lambda z, n: np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)).tolist():
            at, label = examples[k]
            own_n = n[at]
            w = solve(z[at], own_n)
            error = 1 / (1 + np.exp(-min(max(bias + w.sum(), -30.0), 30.0))) - label
            grown = own_n + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(own_n)) / rate * w
            n[at] = grown
            bias_n += error * error
            bias -= 0.5 * error / np.sqrt(bias_n)
    w = solve(z, n)
    at = np.flatnonzero(w)
    return ToxicityModel(at, w[at].astype(np.float32), float(bias))


def fit_toxicity(examples: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a table of labelled texts of bounded size; features are made by tasks. Rows without a label are left out."""

    def start():
        def compute(texts: Texts) -> list:
            seen = distinct_features(texts)
            cuts = np.searchsorted(seen >> BITS, np.arange(len(texts) + 1))
            own = (seen & ((1 << BITS) - 1)).astype(np.int32)
            return [pa.array([own[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())]

        return compute

    made = map_texts(examples.filter(F.col(label).isNotNull()).withColumnRenamed(label, "label"), text, ["label"], [StructField("at", BinaryType())], start)
    rows = made.toArrow()
    examples = [(np.frombuffer(a.as_buffer(), np.int32), int(y)) for a, y in zip(rows["at"], rows["label"].to_pylist())]
    return train(sorted(examples, key=lambda x: (x[1], zlib.crc32(x[0]))))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str | Column = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score``, 0 to 1, for each whole text, however long.

    Null and empty texts get the model's base rate. Equal rows score alike, an empty
    table gives an empty result, and columns that are not kept may have any name.
    """
    return map_texts(df, text, keep, [StructField("score", DoubleType())], lambda: lambda texts: [model.score(texts)])


def labelled(documents: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents; of several labels of one id the highest counts."""
    one = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model of the labelled documents that are not held out."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(labelled(documents, read_table(spark, sf_dir, "labels").filter(~held_out())))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
