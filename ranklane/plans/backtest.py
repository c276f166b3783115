"""Backtests: recommendations from earlier ratings, checked against what users liked later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import ordered_positions, top_k
from ranklane.operators import knn
from ranklane.operators.evaluation import ranking_metrics
from ranklane.operators.ratings import current_ratings
from ranklane.session import materialize
from ranklane.sources import read_table

TOP_N = 10
LIKED = 4.0
PAST_SHARE = 0.8
NEIGHBOURS = 30
#: How many neighbourhoods' worth the item's mean over all users counts.
MEAN_WEIGHT = 5.0


def split_by_time(ratings: DataFrame, share: float = PAST_SHARE, time_col: str = "rating_date") -> tuple[DataFrame, DataFrame]:
    """Past and future rows. The cut is the earliest time by which at least ``share`` of the rows have happened.

    Found from counts: of days first, then of the times within the one day that holds the cut.
    """
    total = ratings.count()
    day, before = F.to_date(time_col), 0
    wanted = -(-total * round(share * 1000) // 1000)
    rows = ratings
    for unit in (day, F.col(time_col)):
        for name, n in rows.groupBy(unit.alias("unit")).count().orderBy("unit").toLocalIterator():
            if before + n >= wanted:
                break
            before += n
        else:
            return ratings, ratings.limit(0)
        rows = rows.filter(unit == F.lit(name))
    return ratings.filter(F.col(time_col) <= F.lit(name)), ratings.filter(F.col(time_col) > F.lit(name))


def recommend_expected(matrix: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` unrated items per user with the highest expected rating, where not rating an item counts as 0.

    The expectation mixes the user's nearest neighbours with the mean over all
    users. An item that no neighbour rated scores by its mean alone, so such
    items are taken from one common order, and every user gets ``n`` items if so
    many exist.
    """
    users = matrix.select("user_id").distinct()
    count = max(users.count(), 1)
    weight = MEAN_WEIGHT / (1 + MEAN_WEIGHT)
    means = materialize(ordered_positions(matrix.groupBy("item_id").agg((F.sum("rating") / count).alias("mean")), "mean", "item_id"), "item_means")
    near = knn.user_knn_scores(knn.user_neighbours(matrix, k=NEIGHBOURS), matrix).join(means.select("item_id", "mean"), "item_id")
    near = near.select("user_id", "item_id", (F.col("score") / (1 + MEAN_WEIGHT) + weight * F.col("mean")).alias("score"))
    near = near.join(matrix.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    order = [F.round("score", knn.TIE_DIGITS).desc(), F.col("item_id").asc()]
    common = knn.first_unseen(means, matrix, users, n).select("user_id", "item_id", (weight * F.col("mean")).alias("score"))
    # An item on both lists has its whole score on the first, which is the higher one.
    best = top_k(near, ["user_id"], order, n).drop("rank").unionByName(common).groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    return top_k(best, ["user_id"], order, n).select("user_id", "item_id", "score", F.col("rank").cast("int").alias("rank"))


def ranking_report(lists: dict[str, DataFrame], liked: DataFrame, k: int = TOP_N) -> DataFrame:
    """One row per model: mean precision, recall, average precision and reciprocal rank at ``k`` over users who liked something later."""
    out = None
    for name, recs in lists.items():
        items = F.transform(F.sort_array(F.collect_list(F.struct("rank", "item_id"))), lambda x: x["item_id"])
        served = recs.join(liked.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id").agg(items.alias("items")).withColumn("list", F.col("user_id"))
        scored = ranking_metrics(served, liked, k, list_id="list")
        row = scored.agg(
            F.lit(name).alias("model"), F.count("*").alias("users"), F.avg("precision_at_k").alias("precision"), F.avg("recall_at_k").alias("recall"),
            F.avg("average_precision").alias("mean_average_precision"), F.avg("reciprocal_rank").alias("mean_reciprocal_rank"))
        out = row if out is None else out.unionByName(row)
    return out


def run_backtest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recommendations from the past with a ``hit`` flag, and the report that compares them with the most rated items.

    ``ratings`` may hold copies of a row and ratings out of range; neither counts.
    """
    rows = ratings.filter(F.col("rating").between(1, 5)).dropDuplicates(["rating_id"])
    past, future = split_by_time(materialize(rows, "backtest_ratings"))
    matrix = materialize(current_ratings(past).select("user_id", "item_id", "rating"), "backtest_past")
    liked = future.filter(F.col("rating") >= LIKED).select("user_id", "item_id").distinct()
    recs = recommend_expected(matrix).join(liked.withColumn("hit", F.lit(True)), ["user_id", "item_id"], "left")
    recs = materialize(recs.select("user_id", "item_id", "score", "rank", F.coalesce("hit", F.lit(False)).alias("hit")), "backtest_recommendations")
    new = liked.join(matrix, ["user_id", "item_id"], "left_anti")
    popular = knn.recommend_popular(matrix, matrix.select("user_id"), TOP_N)
    return recs, materialize(ranking_report({"neighbours": recs, "most_rated": popular}, new), "backtest_report")


def backtest_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten new items per user from a model of the earlier ratings, each marked if the user liked it later.

    The report of the run is written beside the recommendations; ``backtest_report`` returns it.
    """
    return run_backtest(read_table(spark, base_dir, "ratings"))[0]


def backtest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the model and the most rated items foretell what users like later, at ten items."""
    return run_backtest(read_table(spark, base_dir, "ratings"))[1]
