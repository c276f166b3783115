"""Document fingerprints from locally consistent parsing.

A text is cut into phrases of a few symbols, the phrases into phrases of phrases,
and so on up to one. Cuts come from deterministic coin tossing: each symbol gets a
small label from the lowest bit in which it differs from its left neighbour, and
phrases begin where labels peak. A cut thus depends on a few neighbours only, so a
passage that two texts share is cut alike in both, whatever lies before it, and
its inner phrases get the same names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.llm.texts import SLICE_BYTES, Texts, mix
from ranklane.sources.tables import read_table

#: The phrases that fingerprints compare: two levels up, about ten characters long.
LEVEL = 2
#: A fingerprint keeps the least phrase name of each of so many classes, as 16 bits.
BINS = 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.concatenate([[1], np.full(63, _FACTOR, np.uint64)]).astype(np.uint64), dtype=np.uint64)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit that differs from the left neighbour's label, plus that bit: still unlike the neighbour's."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    apart = labels ^ left
    low = apart & (~apart + labels.dtype.type(1))
    return (np.bitwise_count(low - labels.dtype.type(1)) * np.uint8(2) + ((labels & low) != 0)).astype(np.uint8)


def parse_level(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of the phrases and the texts they belong to."""
    change = np.ones(len(names), bool)
    change[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(change)
    if len(at) < len(names):  # a run of equal symbols counts as one, named after its length
        length = np.diff(np.append(at, len(names))).astype(np.uint64)
        names, text = names[at].astype(np.uint64), text[at]
        names = np.where(length > 1, mix(names + length * _FACTOR), names)
    first = np.ones(len(names), bool)
    first[1:] = text[1:] != text[:-1]
    labels = _toss(_toss(_toss(names, first), first), first)
    begins = first.copy()
    begins[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    at = np.flatnonzero(begins)
    length = np.diff(np.append(at, len(names)))
    place = np.arange(len(names)) - np.repeat(at, length)
    return mix(np.add.reduceat((names.astype(np.uint64) + np.uint64(1)) * _POWERS[place % 64], at) + length.astype(np.uint64)), text[at]


def fingerprints(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The name of each whole text (0 if empty), and its BINS kept phrase names (0 where a class has none)."""
    whole, least = np.zeros(len(texts), np.uint64), np.full(len(texts) * BINS, np.iinfo(np.uint64).max)
    names, text, level = texts.data, np.repeat(np.arange(len(texts)), np.diff(texts.offsets)), 0
    while len(names):
        names, text = parse_level(names, text)
        level += 1
        if level == LEVEL:
            spread = mix(names * _FACTOR)
            np.minimum.at(least, text * BINS + (spread >> np.uint64(58)).astype(np.int64), spread & np.uint64((1 << 58) - 1))
        if level >= LEVEL:
            alone = np.bincount(text, minlength=len(texts))[text] == 1
            whole[text[alone]] = names[alone]
            names, text = names[~alone], text[~alone]
    kept = np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(65535)).astype(np.uint16)
    return whole, kept.reshape(-1, BINS)


def as_text(whole: np.ndarray, kept: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal digits: 16 for the whole text, then 4 per class."""
    rows = np.concatenate([whole.astype(">u8").view(np.uint8).reshape(-1, 8), kept.astype(">u2").view(np.uint8).reshape(-1, 2 * BINS)], axis=1)
    line, width = rows.tobytes().hex(), 2 * rows.shape[1]
    return [line[i : i + width] for i in range(0, len(line), width)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases in common, 0 to 1, from kept phrase names; two empty texts are alike."""
    either = ((a != 0) | (b != 0)).sum(1)
    common = ((a == b) & (a != 0)).sum(1) / np.maximum(either, 1)
    return np.where(either == 0, 1.0, 2 * common / (1 + common))


def splice(own: bytes, following: bytes) -> tuple[int, bytes]:
    """Code points of ``own``; and ``own`` with its last half replaced by as many code points from the start of ``following``."""
    text, after = own.decode(), following.decode()
    half = len(text) // 2
    return len(text), (text[: len(text) - half] + after[:half]).encode()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        raw = [r[2] for r in held]
        spliced = [splice(a, b) for a, b in zip(raw, raw[1:])]
        whole, kept = fingerprints(Texts.of(raw))
        new_whole, new_kept = fingerprints(Texts.of([e for _, e in spliced]))
        rows = np.flatnonzero([not r[1] for r in held[:-1]])
        columns = [
            pa.array([r[0] for r in held[:-1]], pa.int64()), pa.array([n for n, _ in spliced], pa.int64()), pa.array([hashlib.sha256(e).hexdigest() for _, e in spliced], pa.string()),
            pa.array(as_text(whole, kept)[:-1], pa.string()), pa.array(as_text(new_whole, new_kept), pa.string()), pa.array(likeness(kept[:-1], new_kept)), pa.array(likeness(kept[:-1], kept[1:])),
        ]
        return pa.RecordBatch.from_arrays([c.take(pa.array(rows)) for c in columns], names=names)

    for batch in batches:
        for doc_id, guest, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            held.append((doc_id, guest, text.as_buffer().to_pybytes()))
            size += len(held[-1][2])
            if size > SLICE_BYTES and len(held) > 1:
                yield flush()
                held, size = held[-1:], len(held[-1][2])
    if len(held) > 1:
        yield flush()


def compare_with_next(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint of each text, of the text with its last half replaced from the next one, and how alike they are.

    Texts follow each other by ascending id, the first after the last; null ids
    come first, and equal ids in the order of their texts. Null texts are empty.
    A table of one row is its own successor; an empty table gives an empty result.
    Ids are cut into ranges, one per task, and each range also gets the first text
    of the next one, so every text is moved once.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = df.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = sorted(set(docs.agg(F.percentile_approx("id", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0] or []))
    own = F.coalesce(F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<bigint>"), lambda c: c < F.col("id"))), F.lit(0))
    own = F.when(F.col("id").isNull(), 0).otherwise(own).cast("int")
    order = F.coalesce("id", F.lit(-(1 << 63)))
    firsts = sorted((r["range"], r["first"]) for r in docs.groupBy(own.alias("range")).agg(F.min(order).alias("first")).collect())
    if not firsts:
        return docs.select(F.col("id").alias(doc_id), F.lit(0).cast("long").alias("n_chars"), *[F.lit("").alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")], *[F.lit(0.0).alias(c) for c in ("near_edited", "near_next")])
    before = df.sparkSession.createDataFrame([(firsts[k - 1][0], first) for k, (_, first) in enumerate(firsts)], "range int, first bigint")
    guests = docs.join(F.broadcast(before), order == F.col("first")).groupBy("range").agg(F.min("text").alias("text"))
    rows = docs.select(own.alias("range"), F.lit(False).alias("guest"), "id", "text").union(guests.select("range", F.lit(True), F.lit(None).cast("long"), "text"))
    dealt = rows.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "guest", "id", "text")
    made = dealt.select("id", "guest", F.col("text").cast("binary").alias("text")).mapInArrow(
        _compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return made.withColumnRenamed("id", doc_id)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return compare_with_next(read_table(spark, sf_dir, "documents"))
