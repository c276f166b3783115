"""Neighbourhood collaborative filtering on a long rating table.

Similarity is the cosine of rating vectors after centring every cell of the
dense matrix (unrated cells count as 0) on a per-user mean taken over all M
items, m_u = sum_u / M. No dense matrix is built; both variants reduce to sparse
dot products plus closed-form corrections:

* users: G(u,v) = sum_i r_ui r_vi - M m_u m_v
* items: H(i,j) = sum_u r_ui r_uj - a_i - a_j + S, with a_i = sum_u r_ui m_u, S = sum_u m_u^2

The dot products are computed in blocks: entities are hashed into ``nb`` blocks,
every entity's vector is sent to the ``nb`` block pairs its block takes part in,
and each block pair is multiplied in NumPy, some rows at a time, and keeps only
the best ``k`` partners per entity. Where few pairs of a block meet, only those
are worked out. Among very many entities that meet less often than their vectors
would be sent, co-rated pairs are found by a sparse join instead (``corated``).
All ways are exact.

Neighbours are pairs with at least one co-rated dimension and positive
similarity, never the entity itself and never a zero-norm vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.functions.arrays import best_per_row, best_per_run
from ranklane.functions.frames import ordered_positions, top_k
from ranklane.operators.corated import MOST_RATERS, TIE_DIGITS, corated_neighbours
from ranklane.session import materialize

#: Entities of a block at most.
ENTITIES_PER_BLOCK = 20_000
# From so many blocks on, a sparse join of co-rated pairs may be cheaper than to multiply all blocks.
_MOST_BLOCKS = 4
# Positions of a common order that are broadcast, since every user asks for them.
_HEAD = 1000
# Cells of a product, or single products of its sparse part, that a task holds at once.
_CELLS = 1 << 21
# Dimensions that fill more than this share of two blocks are multiplied as a dense matrix, the fullest ones first.
_DENSE_SHARE, _MOST_DENSE = 1 / 300, 512
# Where blocks have more cells than this per meeting of two values, only the cells that a meeting falls on are worked out.
_CELLS_PER_MEETING = 2


def _block_count(n_entities: int, n_rows: int, entities_per_block: int, rows_per_block: int, cores: int = 1) -> int:
    """Blocks needed to bound each block's entities and rows, and enough block pairs to occupy every core."""
    nb = max(1, math.ceil(n_entities / entities_per_block), math.ceil(n_rows / rows_per_block))
    while nb * (nb + 1) // 2 < cores and nb < max(1, n_entities):
        nb += 1
    return nb


@dataclass
class _Vectors:
    """Sparse vectors in entity order: ``stats`` has each entity's ``e``, ``p``, ``l`` and ``n``, the other arrays each value's row, dimension and value."""

    stats: dict[str, np.ndarray]
    row: np.ndarray
    dim: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(table: pa.Table, dims: np.ndarray) -> _Vectors:
        sizes = pc.list_value_length(table["v"]).to_numpy()
        order = np.argsort(table["e"].to_numpy())
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        row = np.repeat(place, sizes)
        by_row = np.argsort(row, kind="stable")
        value = pc.list_flatten(table["v"]).to_numpy()
        return _Vectors({c: table[c].to_numpy()[order] for c in ("e", "p", "l", "n")}, row[by_row], dims[by_row], value[by_row])

    def __len__(self) -> int:
        return len(self.stats["e"])

    def dense(self, place: np.ndarray, width: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Rows ``first`` to ``last`` as a matrix of the dimensions with a ``place`` of 0 or more."""
        a, b = np.searchsorted(self.row, [first, len(self) if last is None else last])
        column = place[self.dim[a:b]]
        out = np.zeros(((len(self) if last is None else last) - first, width))
        out[self.row[a:b][column >= 0] - first, column[column >= 0]] = self.value[a:b][column >= 0]
        return out


@dataclass
class _Meetings:
    """Where left values meet the right values of their dimension; ``raters`` counts the right ones."""

    left: _Vectors
    right: _Vectors
    raters: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.right.dim, kind="stable")
        self.row, self.value, self.starts = self.right.row[order], self.right.value[order], np.cumsum(self.raters) - self.raters

    def of(self, first: int, last: int, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Cells, counted from row ``first`` and in the order of rows, and what each meeting adds there; only ``wanted`` dimensions, if given."""
        left, width = self.left, len(self.right)
        a, b = np.searchsorted(left.row, [first, last])
        at = np.arange(a, b) if wanted is None else a + np.flatnonzero(wanted[left.dim[a:b]])
        sizes = self.raters[left.dim[at]]
        ends = np.cumsum(sizes)
        cuts = np.searchsorted(ends, np.arange(_CELLS, ends[-1] if len(ends) else 0, _CELLS)).tolist()
        for i, j in zip([0, *cuts], [*cuts, len(at)]):
            some, size = at[i:j], sizes[i:j]
            met = np.arange(size.sum()) + np.repeat(self.starts[left.dim[some]] - np.cumsum(size) + size, size)
            yield np.repeat((left.row[some] - first) * width, size) + self.row[met], np.repeat(left.value[some], size) * self.value[met]


def _products(left: _Vectors, right: _Vectors, n_dims: int, signed: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Dot products of some left rows at a time with all right ones: the first left row, the products, and which pairs share a dimension.

    Full dimensions are multiplied as dense matrices. In all others each left value meets the right values of its dimension.
    """
    full = np.bincount(left.dim, minlength=n_dims) * (raters := np.bincount(right.dim, minlength=n_dims)) / (len(left) * len(right))
    dense = np.argsort(-full, kind="stable")[:_MOST_DENSE]
    dense = dense[full[dense] > _DENSE_SHARE]
    place = np.full(n_dims, -1)
    place[dense] = np.arange(len(dense))
    theirs = right.dense(place, len(dense)).T
    meetings = _Meetings(left, right, raters)
    step = max(1, _CELLS // len(right))
    for first in range(0, len(left), step):
        last = min(first + step, len(left))
        own = left.dense(place, len(dense), first, last)
        dot = own @ theirs
        shared = (own != 0).astype(np.float32) @ (theirs != 0).astype(np.float32) > 0 if signed else None
        for cell, product in meetings.of(first, last, place < 0):
            np.add.at(dot.reshape(-1), cell, product)
            if signed:
                shared.reshape(-1)[cell] = True
        yield first, dot, dot > 0 if shared is None else shared


def _met_products(left: _Vectors, right: _Vectors, raters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Left rows in ascending order, right rows and dot products of the pairs that share a dimension, for some left rows at a time.

    The work grows with the meetings alone: cells without any are neither cleared nor read.
    """
    meetings, width = _Meetings(left, right, raters), len(right)
    step = max(1, _CELLS // width)
    dot, seen = np.zeros(step * width), np.zeros(step * width, np.int32)
    for first in range(0, len(left), step):
        found = []
        for cell, product in meetings.of(first, min(first + step, len(left))):
            np.add.at(dot, cell, product)
            new = cell[seen[cell] == 0]
            number = np.arange(1, len(new) + 1, dtype=np.int32)
            seen[new] = number
            found.append(new[seen[new] == number])
        cells = np.concatenate(found)
        yield first + cells // width, cells % width, dot[cells]
        dot[cells], seen[cells] = 0, 0


def _nearest(left: _Vectors, right: _Vectors, n_dims: int, k: int, scale: float, const: float, kind: str, candidates: str) -> pa.Table:
    """The best ``k`` right partners of every left row.

    ``kind`` "cosine": inner / (n_a n_b) with inner = dot + scale p_a p_b + l_a + l_b + const.
    ``kind`` "jaccard": dot / (n_a + n_b - dot) for 0/1 values, n being the set size.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def score(dot: np.ndarray, own: dict[str, np.ndarray], theirs: dict[str, np.ndarray]) -> None:
        if kind == "jaccard":
            dot /= own["n"] + theirs["n"] - dot
        else:
            dot += (scale * own["p"]) * theirs["p"]
            dot += own["l"] + const
            dot += theirs["l"]
            dot /= own["n"] * theirs["n"]

    raters = np.bincount(right.dim, minlength=n_dims)
    if candidates != "all" and raters[left.dim].sum() * _CELLS_PER_MEETING < len(left) * len(right):
        for row, column, dot in _met_products(left, right, raters):
            own, theirs = ({c: x[at] for c, x in v.stats.items()} for v, at in ((left, row), (right, column)))
            score(dot, own, theirs)
            at = np.flatnonzero((dot > 0) & (own["e"] != theirs["e"]))
            at = at[best_per_run(row[at], column[at], dot[at], k, TIE_DIGITS)]
            found.append((own["e"][at], theirs["e"][at], dot[at]))
        return pa.table(dict(zip("efs", map(np.concatenate, zip(*found)))))
    theirs = right.stats
    for first, dot, shared in _products(left, right, n_dims, candidates != "all" and bool((left.value <= 0).any() or (right.value <= 0).any())):
        own = {c: x[first : first + len(dot), None] for c, x in left.stats.items()}
        score(dot, own, theirs)
        allowed = own["e"] != theirs["e"]
        if candidates != "all":
            allowed &= shared & (dot > 0)
        row, column = best_per_row(dot, allowed, k, TIE_DIGITS)
        found.append((left.stats["e"][first + row], theirs["e"][column], dot[row, column]))
    return pa.table(dict(zip("efs", map(np.concatenate, zip(*found)))))


def centred_cosine_neighbours(
    entries: DataFrame,
    entity_col: str,
    dim_col: str,
    value_col: str,
    entity_stats: DataFrame,
    scale: float,
    const: float,
    k: int,
    n_entities: int,
    n_rows: int,
    out_entity: str,
    out_neighbour: str,
    entities_per_block: int = ENTITIES_PER_BLOCK,
    rows_per_block: int = 2_000_000,
    kind: str = "cosine",
    dim_type: str | None = "long",
    candidates: str = "co_rated",
) -> DataFrame:
    """Top-k neighbours by inner(e,f) / (n_e n_f), inner = dot + scale*p_e*p_f + l_e + l_f + const.

    With ``kind="jaccard"`` the values are set memberships and the score is
    |common| / |union|; ``n`` is then the set size. ``dim_type`` None keeps the
    dimension column's own type (string tags, for example). ``candidates="all"``
    scores every pair of entities, negative similarities included, instead of
    co-rated pairs with positive similarity.

    ``entity_stats`` holds one row per entity with columns ``p``, ``l`` and ``n``
    (the norm, sqrt of inner(e,e)). IDs must be integral. With a boolean column
    ``sought``, only the entities where it holds get partners, from all entities.
    """
    if "sought" not in entity_stats.columns:
        entity_stats = entity_stats.withColumn("sought", F.lit(True))
    cores = entries.sparkSession.sparkContext.defaultParallelism
    nb = _block_count(n_entities, n_rows, entities_per_block, rows_per_block, cores)
    rating = F.struct((F.col(dim_col).cast(dim_type) if dim_type else F.col(dim_col)).alias("d"), F.col(value_col).cast("double").alias("v"))
    vectors = entries.groupBy(F.col(entity_col).cast("long").alias("e")).agg(F.collect_list(rating).alias("r"))
    block = F.pmod(F.xxhash64("e"), F.lit(nb)).cast("int")
    rows = (
        vectors.join(entity_stats.withColumnRenamed(entity_col, "e").filter("n > 0"), "e")
        .select("e", "p", "l", "n", "sought", F.col("r.d").alias("d"), F.col("r.v").alias("v"), block.alias("blk"), F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("other"))
        .withColumn("lo", F.least("blk", "other"))
        .withColumn("hi", F.greatest("blk", "other"))
        .drop("other")
    )

    def compare(table: pa.Table) -> pa.Table:
        codes = pc.list_flatten(table["d"]).combine_chunks().dictionary_encode()
        dims, sizes = codes.indices.to_numpy().astype(np.int64), pc.list_value_length(table["d"]).to_numpy()
        lo, hi = table["lo"][0].as_py(), table["hi"][0].as_py()
        block, sought = table["blk"].to_numpy(), table["sought"].to_numpy()
        part = lambda rows: _Vectors.of(table.filter(pa.array(rows)), dims[np.repeat(rows, sizes)])
        pairs = [(part((block == a) & sought), part(block == b)) for a, b in sorted({(lo, hi), (hi, lo)})]
        found = [_nearest(a, b, len(codes.dictionary), k, scale, const, kind, candidates) for a, b in pairs if len(a) and len(b)]
        return pa.concat_tables(found) if found else pa.table({"e": pa.array([], pa.int64()), "f": pa.array([], pa.int64()), "s": pa.array([], pa.float64())})

    best = top_k(rows.groupBy("lo", "hi").applyInArrow(compare, "e long, f long, s double"), ["e"], [F.round("s", TIE_DIGITS).desc(), F.col("f").asc()], k)
    return best.select(
        F.col("e").alias(out_entity),
        F.col("f").alias(out_neighbour),
        F.col("s").alias("similarity"),
        F.col("rank").cast("int").alias("rank"),
    )


def _by_join(matrix: DataFrame, entity_col: str, dim_col: str, value_col: str, stats: DataFrame, a: Column, b: Column, q: Column, k: int, most_raters: int) -> DataFrame:
    """The ``k`` nearest co-rated partners by the sparse join; ``a``, ``b`` and ``q`` as ``corated_neighbours`` reads them."""
    entries = matrix.select(F.col(entity_col).cast("long").alias("e"), F.col(dim_col).cast("long").alias("d"), F.col(value_col).cast("double").alias("v"))
    own = stats.select(F.col(entity_col).cast("long").alias("e"), "n", a.alias("a"), b.alias("b"), q.alias("q"))
    found = corated_neighbours(entries, own, k, most_raters)
    return found.select(F.col("e").alias(entity_col), F.col("f").alias("neighbor_id"), F.col("s").alias("similarity"), F.col("rank").cast("int").alias("rank"))


def _few_meet(matrix: DataFrame, dim_col: str, sent: float) -> bool:
    """Whether entities meet in a dimension less often than values would be ``sent`` to pairs of blocks, so that joining them is cheaper."""
    meetings = matrix.groupBy(dim_col).count().agg(F.sum(F.col("count").cast("double") ** 2)).first()[0] or 0.0
    return meetings < sent


def _sizes(matrix: DataFrame, user_col: str, item_col: str) -> tuple[int, int, int]:
    row = matrix.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(user_col).alias("u"),
        F.countDistinct(item_col).alias("m"),
    ).first()
    return int(row["n"]), int(row["u"]), int(row["m"])


def user_neighbours(
    matrix: DataFrame,
    k: int = 5,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    entities_per_block: int = ENTITIES_PER_BLOCK,
    candidates: str = "co_rated",
    most_raters: int | None = None,
) -> DataFrame:
    """Top-k users per user by centred cosine: ``user_id, neighbor_id, similarity, rank``.

    ``candidates="all"`` keeps the best k among all other users, negative similarities included.
    With ``most_raters``, more than a few blocks of users are compared by the sparse join, however many pairs meet.
    """
    n_rows, n_users, n_items = _sizes(matrix, user_col, item_col)
    m = float(max(n_items, 1))
    stats = matrix.groupBy(user_col).agg(
        F.sum(rating_col).alias("_sum"), F.sum(F.col(rating_col) * F.col(rating_col)).alias("_sq")
    )
    mu = F.col("_sum") / F.lit(m)
    g_self = F.col("_sq") - F.lit(m) * mu * mu
    stats = stats.select(
        user_col,
        mu.alias("p"),
        F.lit(0.0).alias("l"),
        F.when(g_self > 0, F.sqrt(g_self)).otherwise(F.lit(0.0)).alias("n"),
    )
    if candidates == "all" and n_users > entities_per_block and matrix.agg(F.min(rating_col)).first()[0] >= 0:
        # Without negative ratings, only users with an item in common are positively similar. Whoever has k such partners needs no others.
        near = user_neighbours(matrix, k, user_col, item_col, rating_col, entities_per_block, most_raters=most_raters)
        near = materialize(near.filter(F.round("similarity", TIE_DIGITS) > 0), "near_users")
        served = near.filter(F.col("rank") == k).select(user_col)
        stats = stats.join(served.withColumn("sought", F.lit(False)), user_col, "left").fillna(True, ["sought"])
        rest = centred_cosine_neighbours(
            matrix, user_col, item_col, rating_col, stats, -m, 0.0, k, n_users, n_rows, user_col, "neighbor_id",
            entities_per_block=entities_per_block, candidates=candidates,
        )
        return near.join(served, user_col, "left_semi").unionByName(rest)
    if candidates == "co_rated" and n_users > _MOST_BLOCKS * entities_per_block and (most_raters or _few_meet(matrix, item_col, n_rows * n_users / entities_per_block)):
        return _by_join(matrix, user_col, item_col, rating_col, stats, F.lit(0.0), F.lit(m) * F.col("p"), F.col("p"), k, most_raters or MOST_RATERS)
    return centred_cosine_neighbours(
        matrix, user_col, item_col, rating_col, stats, -m, 0.0, k, n_users, n_rows, user_col, "neighbor_id",
        entities_per_block=entities_per_block, candidates=candidates,
    )


def item_neighbours(
    matrix: DataFrame,
    k: int = 5,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    entities_per_block: int = ENTITIES_PER_BLOCK,
    most_raters: int | None = None,
) -> DataFrame:
    """Top-k items per item by cosine of item columns of the user-centred matrix; ``most_raters`` as for users."""
    n_rows, n_users, n_items = _sizes(matrix, user_col, item_col)
    m = float(max(n_items, 1))
    user_mean = matrix.groupBy(user_col).agg((F.sum(rating_col) / F.lit(m)).alias("_mu"))
    s_total = user_mean.agg(F.sum(F.col("_mu") * F.col("_mu")).alias("_s"))
    with_mean = matrix.join(user_mean, user_col)
    item_stats = with_mean.groupBy(item_col).agg(
        F.sum(F.col(rating_col) * F.col("_mu")).alias("_a"),
        F.sum(F.col(rating_col) * F.col(rating_col)).alias("_sq"),
    )
    s_value = float(s_total.first()["_s"] or 0.0)
    h_self = F.col("_sq") - 2 * F.col("_a") + F.lit(s_value)
    stats = item_stats.select(
        item_col,
        F.lit(0.0).alias("p"),
        (-F.col("_a")).alias("l"),
        F.when(h_self > 0, F.sqrt(h_self)).otherwise(F.lit(0.0)).alias("n"),
    )
    if n_items > _MOST_BLOCKS * entities_per_block and (most_raters or _few_meet(matrix, user_col, n_rows * n_items / entities_per_block)):
        return _by_join(matrix, item_col, user_col, rating_col, stats, F.col("l") + F.lit(s_value), F.lit(1.0), -F.col("l"), k, most_raters or MOST_RATERS)
    return centred_cosine_neighbours(
        matrix, item_col, user_col, rating_col, stats, 0.0, s_value, k, n_items, n_rows, item_col, "neighbor_id",
        entities_per_block=entities_per_block,
    )


def user_knn_scores(
    neighbours: DataFrame,
    matrix: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
) -> DataFrame:
    """p(u,i) = sum_v sim(u,v) r_vi / sum_v |sim(u,v)| over u's neighbours, for items some neighbour rated.

    An unrated cell counts as 0 in the numerator; the denominator runs over all
    of u's neighbours. Returns ``user_id, item_id, score`` for every such item,
    rated by u or not. A neighbour with many ratings makes one join key large;
    adaptive execution splits such skewed partitions.
    """
    den = neighbours.groupBy(user_col).agg(F.sum(F.abs("similarity")).alias("_den"))
    edges = neighbours.select(F.col(user_col).alias("_u"), F.col("neighbor_id").alias("_v"), "similarity")
    rated = matrix.select(F.col(user_col).alias("_v"), F.col(item_col).alias("_i"), F.col(rating_col).alias("_r"))
    num = (
        edges.join(rated, "_v")
        .groupBy("_u", "_i")
        .agg(F.sum(F.col("similarity") * F.col("_r")).alias("_num"))
        .withColumnRenamed("_u", user_col)
    )
    return num.join(den, user_col).select(
        user_col,
        F.col("_i").alias(item_col),
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0)).alias("score"),
    )


def item_knn_scores(
    neighbours: DataFrame,
    matrix: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
) -> DataFrame:
    """p(u,i) = sum_j sim(i,j) r_uj / sum_j |sim(i,j)| over i's neighbours j, for items with a neighbour u rated."""
    den = neighbours.groupBy(item_col).agg(F.sum(F.abs("similarity")).alias("_den"))
    edges = neighbours.select(F.col(item_col).alias("_i"), F.col("neighbor_id").alias("_j"), "similarity")
    rated = matrix.select(F.col(user_col).alias("_u"), F.col(item_col).alias("_j"), F.col(rating_col).alias("_r"))
    num = (
        rated.join(edges, "_j")
        .groupBy("_u", "_i")
        .agg(F.sum(F.col("similarity") * F.col("_r")).alias("_num"))
        .withColumnRenamed("_i", item_col)
    )
    return num.join(den, item_col).select(
        F.col("_u").alias(user_col),
        item_col,
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0)).alias("score"),
    )


def recommend_unseen(
    scores: DataFrame,
    matrix: DataFrame,
    n: int = 5,
    user_col: str = "user_id",
    item_col: str = "item_id",
    score_col: str = "score",
) -> DataFrame:
    """Top-n scored items per user among items the user has not rated; ties by lower item id."""
    unseen = scores.join(matrix.select(user_col, item_col), [user_col, item_col], "left_anti")
    ranked = top_k(unseen, [user_col], [F.round(score_col, TIE_DIGITS).desc(), F.col(item_col).asc()], n)
    return ranked.select(user_col, item_col, score_col, F.col("rank").cast("int").alias("rank"))


def item_popularity(matrix: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Distinct raters per item."""
    return matrix.groupBy(item_col).agg(F.countDistinct(user_col).alias("popularity"))


def popularity_positions(matrix: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Items in popularity order: ``item_id, popularity, position`` (1 = most raters, ties by lower id)."""
    return ordered_positions(item_popularity(matrix, user_col, item_col), "popularity", item_col, "position")


def first_unseen(
    positions: DataFrame,
    matrix: DataFrame,
    users: DataFrame,
    n: int,
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """For every user, the first n items of one common order that they have not rated, with ``position`` and ``rank``.

    A user who rated h items skips at most h of the head, so the answer lies in
    positions 1..n+h. Each user expands to exactly those n+h positions, so the
    work is linear in (users x n) + ratings with no cross product. The first
    positions, which every user asks for, are broadcast; only the few rows of
    long histories are joined to the rest of the order.
    """
    history = matrix.groupBy(user_col).agg(F.count(F.lit(1)).alias("_h"))
    everyone = users.select(user_col).distinct().join(history, user_col, "left").fillna(0, ["_h"])
    wanted = everyone.select(user_col, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_h") + F.lit(n))).alias("position"))
    head, rest = F.col("position") <= _HEAD, F.col("position") > _HEAD
    candidates = wanted.filter(head).join(F.broadcast(positions.filter(head)), "position")
    candidates = candidates.unionByName(wanted.filter(rest).join(positions.filter(rest), "position"))
    unseen = candidates.join(matrix.select(user_col, item_col), [user_col, item_col], "left_anti")
    return top_k(unseen, [user_col], [F.col("position").asc()], n)


def recommend_popular(
    matrix: DataFrame,
    users: DataFrame,
    n: int = 5,
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """For every user, the n most popular items they have not rated (ties by lower item id)."""
    ranked = first_unseen(popularity_positions(matrix, user_col, item_col), matrix, users, n, user_col, item_col)
    return ranked.select(user_col, item_col, F.col("popularity").cast("long"), F.col("rank").cast("int"))


def tag_jaccard_neighbours(item_tags: DataFrame, k: int = 10, item_col: str = "item_id", tag_col: str = "tag") -> DataFrame:
    """Top-k other items per item by Jaccard similarity of their tag sets (pairs sharing at least one tag).

    ``item_tags`` holds one row per distinct (item, tag). Returns
    ``item_id, other_item_id, similarity, rank``.
    """
    pairs = item_tags.select(item_col, tag_col).distinct()
    sizes = pairs.groupBy(item_col).agg(F.count(F.lit(1)).cast("double").alias("n"))
    stats = sizes.select(item_col, F.lit(0.0).alias("p"), F.lit(0.0).alias("l"), "n")
    counts = sizes.agg(F.count(F.lit(1)).alias("items"), F.sum("n").alias("rows")).first()
    entries = pairs.withColumn("_one", F.lit(1.0))
    return centred_cosine_neighbours(
        entries, item_col, tag_col, "_one", stats, 0.0, 0.0, k,
        int(counts["items"] or 0), int(counts["rows"] or 0), item_col, "other_item_id",
        kind="jaccard", dim_type=None,
    )
