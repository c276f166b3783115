"""Rating-table preparation shared by the neighbourhood, factor and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.functions.frames import latest_by


def current_ratings(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    time_col: str = "rating_date",
    id_col: str = "rating_id",
    lo: float = 1.0,
    hi: float = 5.0,
) -> DataFrame:
    """The rating matrix: in-range ratings, one per (user, item), latest write wins.

    Rows with a null or out-of-range rating are dropped; for each pair the row
    with the latest time, then the highest id, is kept. Returns
    ``user_id, item_id, rating DOUBLE, rating_date, rating_id`` under the given names.
    Aggregated with ``max_by`` so each map task ships one row per pair.
    """
    valid = ratings.select(
        user_col,
        item_col,
        F.col(rating_col).cast("double").alias(rating_col),
        time_col,
        id_col,
    ).filter(F.col(rating_col).between(lo, hi))
    return latest_by(valid, [user_col, item_col], [time_col, id_col], [rating_col, time_col, id_col])


def min_support(
    matrix: DataFrame, user_col: str = "user_id", item_col: str = "item_id", min_count: int = 5
) -> DataFrame:
    """Keep rows whose user and item each have at least ``min_count`` rows (one pass, not iterated)."""
    users = matrix.groupBy(user_col).count().filter(F.col("count") >= min_count).select(user_col)
    items = matrix.groupBy(item_col).count().filter(F.col("count") >= min_count).select(item_col)
    kept = matrix.join(users, user_col, "left_semi").join(items, item_col, "left_semi")
    return kept.select(*matrix.columns)


def center_ratings(
    matrix: DataFrame, user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating"
) -> DataFrame:
    """Three centred copies of each rating.

    ``by_user_all``: minus the user's sum over all M items (unrated counted as 0);
    ``by_user_seen``: minus the mean of the user's own ratings;
    ``by_item_all``: minus the item's sum over all U users.
    The statistics are grouped aggregates joined back on their key.
    """
    dims = matrix.agg(
        F.countDistinct(item_col).alias("_m"),
        F.countDistinct(user_col).alias("_u"),
    )
    per_user = matrix.groupBy(user_col).agg(F.sum(rating_col).alias("_us"), F.avg(rating_col).alias("_ua"))
    per_item = matrix.groupBy(item_col).agg(F.sum(rating_col).alias("_is"))
    joined = matrix.join(per_user, user_col).join(per_item, item_col).crossJoin(F.broadcast(dims))
    r = F.col(rating_col)
    return joined.select(
        user_col,
        item_col,
        r.alias(rating_col),
        (r - F.col("_us") / F.col("_m")).alias("by_user_all"),
        (r - F.col("_ua")).alias("by_user_seen"),
        (r - F.col("_is") / F.col("_u")).alias("by_item_all"),
    )


def remove_biases(
    matrix: DataFrame, user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating"
) -> DataFrame:
    """r - m_u - m_i + mu on observed rows only; unrated cells stay absent.

    mu is the mean over observed ratings; m_u and m_i are zero-filled means
    (sum over all M items, resp. all U users).
    """
    dims = matrix.agg(
        F.countDistinct(item_col).alias("_m"),
        F.countDistinct(user_col).alias("_u"),
        F.avg(rating_col).alias("_mu"),
    )
    per_user = matrix.groupBy(user_col).agg(F.sum(rating_col).alias("_us"))
    per_item = matrix.groupBy(item_col).agg(F.sum(rating_col).alias("_is"))
    joined = matrix.join(per_user, user_col).join(per_item, item_col).crossJoin(F.broadcast(dims))
    adjusted = F.col(rating_col) - F.col("_us") / F.col("_m") - F.col("_is") / F.col("_u") + F.col("_mu")
    return joined.select(user_col, item_col, adjusted.alias(rating_col))
