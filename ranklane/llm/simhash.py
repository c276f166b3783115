"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree on most of their 16-bit blocks, so all
that agree on some pair of blocks form a shard, and any two fingerprints within
the radius meet in a shard. Each shard has a BK-tree: a node's children are keyed
by their Hamming distance to it, and a search follows only keys within the radius
of its own distance. Equal fingerprints count once, so a group of exact copies
costs as much as one document, and each shard reports a spanning set of links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ranklane.llm.components import merge_labels, smallest_reachable
from ranklane.llm.texts import Texts, map_texts
from ranklane.session import materialize
from ranklane.sources.tables import read_table

#: (query, node) pairs that a tree search holds at once.
FRONTIER = 1 << 20


def shingle_hashes(text: bytes, words_per_shingle: int) -> list[int]:
    """XXH64 with seed 42 of the text's word shingles, repeats included; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return []
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words_per_shingle, len(words))
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    return [digest(line[a:b], 42) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]


def fingerprints(texts: Texts, words_per_shingle: int) -> np.ndarray:
    """64 bits per text, each set if it is set in over half of the text's shingle hashes; zero without a word."""
    each = [shingle_hashes(t, words_per_shingle) for t in texts.as_bytes()]
    sizes = np.array([len(h) for h in each], np.int64)
    out = np.zeros(len(each), np.uint64)
    full = np.flatnonzero(sizes)
    block = 1 << 17
    for k in full[sizes[full] > block].tolist():
        hashes = np.array(each[k], np.uint64)
        counts = sum(np.unpackbits(hashes[i : i + block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, len(hashes), block))
        out[k] = np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]
    full = full[sizes[full] <= block]
    if len(full):
        bits = np.unpackbits(np.array([h for k in full.tolist() for h in each[k]], np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        counts = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * counts > sizes[full][:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


class Trees:
    """The BK-trees of many shards, built level by level; items are numbered as in ``values``."""

    def __init__(self, values: np.ndarray, shards: np.ndarray):
        self.values = values
        n = len(values)
        #: Nodes ordered by (parent, distance to the parent), for looking up children by key.
        keys, nodes, parent, items = [], [], shards.astype(np.int64) * 65, np.arange(n)
        self.roots = None
        while len(items):
            order = np.lexsort((items, parent))
            items, parent = items[order], parent[order]
            first = np.concatenate([[True], parent[1:] != parent[:-1]])
            heads = items[first]
            own = heads[np.cumsum(first) - 1]
            if self.roots is None:
                self.roots = np.zeros(n, np.int64)
                self.roots[items] = own
            else:
                keys.append(parent[first])
                nodes.append(heads)
            items, own = items[~first], own[~first]
            parent = own * 65 + np.bitwise_count(values[items] ^ values[own])
        keys, nodes = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, nodes))
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], nodes[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of items within the radius, each once, in pieces of bounded size."""
        step = 4096
        for begin in range(0, len(self.values), step):
            todo = [(q := np.arange(begin, min(begin + step, len(self.values))), self.roots[q])]
            while todo:
                query, node = todo.pop()
                apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                near = (apart <= radius) & (query > node)
                if near.any():
                    yield query[near], node[near]
                low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
                high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right")
                count = high - low
                ends = np.cumsum(count)
                cuts = [0, *np.searchsorted(ends, np.arange(FRONTIER, ends[-1], FRONTIER)).tolist(), len(count)] if len(ends) else [0]
                for a, b in zip(cuts, cuts[1:]):
                    if total := int(count[a:b].sum()):
                        at = np.arange(total) - np.repeat(np.cumsum(count[a:b]) - count[a:b], count[a:b])
                        todo.append((np.repeat(query[a:b], count[a:b]), self.nodes[np.repeat(low[a:b], count[a:b]) + at]))


def _shard_links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def solve(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        change = np.concatenate([[True], keys[1:] != keys[:-1]])
        shard = np.cumsum(change) - 1
        shared = np.bincount(shard)[shard] > 1
        values, shard = values[shared], shard[shared]
        labels = np.arange(len(values))
        for a, b in Trees(values.view(np.uint64), shard).links(radius) if len(values) else ():
            labels = merge_labels(labels, a, b)
        moved = np.flatnonzero(labels != np.arange(len(values)))
        return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[labels[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False)])
            if len(keys) and keys[0] != keys[-1]:
                last = int(np.searchsorted(keys, keys[-1]))
                yield solve(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield solve(keys, values)

    return run


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links that connect the distinct fingerprints of a one-column table whenever at most ``radius`` (0 to 2) bits differ."""
    if not 0 <= radius <= 2:
        raise ValueError("two of four blocks agree for certain only up to two differing bits")
    (name,) = fingerprints.columns
    block = lambda k: F.shiftrightunsigned(F.col("b"), 16 * k).bitwiseAND(0xFFFF)
    pairs = [(F.lit(n << 32) + F.shiftleft(block(i), 16) + block(j)) for n, (i, j) in enumerate(combinations(range(4), 2))]
    dealt = fingerprints.select(F.col(name).alias("b")).distinct().select(F.explode(F.array(*pairs)).alias("shard"), "b")
    return dealt.repartition("shard").sortWithinPartitions("shard", "b").mapInArrow(_shard_links(radius), "a long, b long")


def near_duplicates(df: DataFrame, text: str | Column = "text", doc_id: str = "doc_id", words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id in reach over links. Null and empty
    texts have fingerprint zero and are linked like others. Repeated rows stay;
    null ids keep a null-free component if it has any id. An empty table gives an
    empty result.
    """
    start = lambda: lambda texts: [fingerprints(texts, words_per_shingle).view(np.int64)]
    docs = materialize(map_texts(df, text, [doc_id], [StructField("bits", LongType())], start).toDF("id", "bits"), "fingerprints")
    first = docs.groupBy("bits").agg(F.min("id").alias("id"))
    linked = smallest_reachable(link_fingerprints(docs.select("bits"), radius))
    named = first.join(linked, first.bits == linked.node, "left").select("bits", "id", F.coalesce("root", "bits").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    return docs.join(named.join(least, "root").select("bits", "component_id"), "bits").select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
