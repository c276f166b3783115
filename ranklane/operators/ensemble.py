"""Combining per-source candidate lists: union, priority merge, confidence merge, weighted blend, fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.functions.frames import top_k

TIE_DIGITS = 12


def current_lists(candidates: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Per (user_id, source) the rows of the list generated last; blank rows (null item_id) dropped unless asked.

    The window spans one user's list versions for one source, a handful of rows.
    """
    latest = F.max("generated_at").over(Window.partitionBy("user_id", "source"))
    cur = candidates.withColumn("_latest", latest).filter(F.col("generated_at") == F.col("_latest")).drop("_latest")
    return cur if keep_blank else cur.filter(F.col("item_id").isNotNull())


def source_priority(order: Sequence[str], col: str = "source") -> Column:
    """Position of the source in ``order`` (1-based); unknown sources sort last."""
    expr = F.lit(len(order) + 1)
    for pos, name in reversed(list(enumerate(order, start=1))):
        expr = F.when(F.col(col) == name, F.lit(pos)).otherwise(expr)
    return expr


def merge_in_order(items: DataFrame, order_cols: Sequence[str], n: int, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Walk each user's items in ``order_cols`` order, skip items already taken, keep the first n.

    The first occurrence of an item is found with ``min_by`` per (user, item)
    (partial aggregation), then the top n per user is a ``WindowGroupLimit``.
    A null in an order column sorts after every value.
    """
    key = F.struct(*[part for c in order_cols for part in (F.col(c).isNull(), F.col(c))])
    firsts = items.groupBy(user_col, item_col).agg(F.min_by(F.struct(*[F.col(c) for c in items.columns if c not in (user_col, item_col)]), key).alias("_r"))
    flat = firsts.select(user_col, item_col, "_r.*")
    return top_k(flat, [user_col], [*[F.col(c).asc_nulls_last() for c in order_cols], F.col(item_col).asc()], n)


def merge_by_confidence(lists: DataFrame, tie_order: Sequence[str], n: int = 10) -> DataFrame:
    """Sources of each user ordered by confidence (descending, ties by ``tie_order``), items taken list by list."""
    sources = lists.select("user_id", "source", "confidence").distinct()
    sources = sources.withColumn(
        "_spos",
        F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("confidence").desc(), source_priority(tie_order))),
    )
    items = lists.select("user_id", "item_id", "source", "rank").join(sources.select("user_id", "source", "_spos"), ["user_id", "source"])
    merged = merge_in_order(items.withColumnRenamed("rank", "_lrank"), ["_spos", "_lrank"], n, "user_id", "item_id")
    return merged.select("user_id", "item_id", "source", F.col("rank").cast("int"))


def blend_weighted(lists: DataFrame, weights: Mapping[str, float], n: int = 10) -> DataFrame:
    """Min-max scale each (user, source) list, sum weight * scaled per (user, item), keep the best n."""
    w = Window.partitionBy("user_id", "source")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    scaled = lists.withColumn("_norm", F.when(hi != lo, (F.col("score") - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    weight = F.lit(0.0)
    for src, value in weights.items():
        weight = F.when(F.col("source") == src, F.lit(value)).otherwise(weight)
    blended = scaled.groupBy("user_id", "item_id").agg(F.sum(weight * F.col("_norm")).alias("blended"))
    ranked = top_k(blended, ["user_id"], [F.round("blended", TIE_DIGITS).desc(), F.col("item_id").asc()], n)
    return ranked.select("user_id", "item_id", "blended", F.col("rank").cast("int"))
