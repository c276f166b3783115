"""Nearest vectors by an index of cells, so that not every pair is multiplied.

Centres are learnt from a bounded sample. Every vector lies in the cell of its
nearest centre, and is compared with the members of the cells nearest to it. How
many cells to probe is read off the sample: as many as hold the wanted share of
the sample's true neighbours. ``factors.blocked_top_k`` is the exact way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.functions.frames import top_k
from ranklane.operators.factors import TIE_DIGITS, _block_top_k

#: Vectors that the index is fitted on, whatever the table's size.
SAMPLE = 20_000
QUERIES = 1_000
#: Aimed at on the sample; neighbours in the whole table are nearer, so its recall is higher.
RECALL = 0.95
ROWS_PER_BLOCK = 2_000


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 42) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; a group that runs empty starts anew at some vector."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-12, sums / np.maximum(norm, 1e-12), vectors[rng.choice(len(vectors), cells)])
    return centres


def probes_needed(vectors: np.ndarray, centres: np.ndarray, k: int, recall: float, seed: int = 42) -> int:
    """The fewest cells to probe that hold ``recall`` of the ``k`` nearest sampled vectors of sampled queries."""
    some = np.random.default_rng(seed).permutation(len(vectors))[:QUERIES]
    scores = vectors[some] @ vectors.T
    scores[np.arange(len(some)), some] = -np.inf
    k = min(k, len(vectors) - 1)
    if k < 1:
        return 1
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(vectors[some] @ centres.T), axis=1), axis=1)
    ranks = np.take_along_axis(place, np.argmax(vectors @ centres.T, axis=1)[near], 1)
    return int(np.quantile(ranks, recall, method="higher")) + 1


def indexed_neighbours(vectors: DataFrame, k: int, id_col: str, out_id: str, recall: float = RECALL, sample: int = SAMPLE, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """About the ``k`` most similar other vectors by cosine: ``id_col``, ``out_id``, ``score`` and ``rank``.

    ``vectors`` has integral ids and unit ``features``. A crowded cell is cut into
    blocks, and tasks take pairs of blocks. Ties go to the lower id.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    drawn = vectors.orderBy(F.xxhash64(id_col, F.lit(42))).limit(sample).select("features").toPandas()["features"]
    if not len(drawn):
        return vectors.select(id_col, F.col(id_col).alias(out_id), F.lit(0.0).alias("score"), F.lit(1).alias("rank"))
    known = np.stack(drawn.to_numpy())
    centres = fit_centres(known, max(1, min(math.isqrt(count), len(known) // 8)))
    probes = probes_needed(known, centres, k, recall)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(np.stack(batch["vec"].to_numpy()) @ centres.T), axis=1, kind="stable")[:, :probes]
                yield batch.assign(cells=list(near))

    placed = vectors.select(F.col(id_col).cast("long").alias("a"), F.col("features").alias("vec")).mapInPandas(cells, "a long, vec array<double>, cells array<long>")
    members = placed.select("a", "vec", F.get("cells", F.lit(0)).alias("cell"))
    asked = placed.select("a", "vec", F.explode("cells").alias("cell"))
    blocks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias(name))
    # One row per cell, of which there are at most an eighth of the sample.
    parts = F.broadcast(blocks(members, "rights").join(blocks(asked, "lefts"), "cell"))
    own = lambda n: F.pmod(F.xxhash64("a"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = asked.join(parts, "cell").select("cell", F.lit("L").alias("side"), "a", F.lit(None).cast("long").alias("b"), "vec", own("lefts").alias("lb"), every("rights").alias("rb"))
    rows = rows.unionByName(members.join(parts, "cell").select("cell", F.lit("R").alias("side"), "a", F.lit(None).cast("long").alias("b"), "vec", own("rights").alias("rb"), every("lefts").alias("lb")))
    found = rows.groupBy("cell", "lb", "rb").applyInPandas(lambda block: _block_top_k(block, k, False, None), "a long, b long, s double")
    best = top_k(found, ["a"], [F.round("s", TIE_DIGITS).desc(), F.col("b").asc()], k)
    return best.select(F.col("a").alias(id_col), F.col("b").alias(out_id), F.col("s").alias("score"), F.col("rank").cast("int").alias("rank"))


def measured_recall(found: DataFrame, exact: DataFrame, id_col: str, out_id: str) -> float | None:
    """The share of exact neighbours that were found."""
    hit = exact.select(id_col, out_id).join(found.select(id_col, out_id, F.lit(1).alias("_hit")), [id_col, out_id], "left")
    return hit.agg(F.avg(F.coalesce("_hit", F.lit(0)))).first()[0]
