"""Neighbourhood recommendation queries over the ratings extract."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import top_k
from ranklane.operators import knn
from ranklane.operators.ratings import center_ratings as _center, current_ratings, min_support, remove_biases
from ranklane.plans.sqlparts import (
    CURRENT_RATINGS_CTE,
    ITEM_SIMILARITY_CTE,
    USER_SIMILARITY_CTE,
    item_similarity_cte,
    user_similarity_cte,
)
from ranklane.sources import read_table


def _matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current rating matrix, computed once per job.

    Neighbour jobs read the matrix four or five times (sizes, statistics, block
    products, predictions, the unseen filter). It is persisted (memory, then
    disk), so the raw ratings are scanned and shuffled once; a lost block is
    recomputed from its short lineage (one scan and one aggregate).
    """
    matrix = current_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "item_id", "rating")
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)


def center_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current rating centred three ways (user mean over all items, user's own mean, item mean over all users)."""
    return _center(_matrix(spark, base_dir))


CENTER_RATINGS_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
dims AS (SELECT CAST(count(DISTINCT item_id) AS DOUBLE) AS m, CAST(count(DISTINCT user_id) AS DOUBLE) AS u FROM r),
pu AS (SELECT user_id, sum(rating) AS s, avg(rating) AS a FROM r GROUP BY user_id),
pi AS (SELECT item_id, sum(rating) AS s FROM r GROUP BY item_id)
SELECT r.user_id, r.item_id, r.rating,
       r.rating - pu.s / dims.m AS by_user_all,
       r.rating - pu.a AS by_user_seen,
       r.rating - pi.s / dims.u AS by_item_all
FROM r JOIN pu USING (user_id) JOIN pi USING (item_id), dims
"""


def user_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five users per user by centred cosine over the zero-filled rating matrix."""
    return knn.user_neighbours(_matrix(spark, base_dir), k=5)


USER_NEIGHBORS_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + USER_SIMILARITY_CTE + """
SELECT u AS user_id, v AS neighbor_id, sim AS similarity, CAST(rk AS INTEGER) AS rank FROM nb
"""


def item_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five items per item by cosine of the item columns of the user-centred matrix."""
    return knn.item_neighbours(_matrix(spark, base_dir), k=5)


ITEM_NEIGHBORS_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + ITEM_SIMILARITY_CTE + """
SELECT i AS item_id, j AS neighbor_id, sim AS similarity, CAST(rk AS INTEGER) AS rank FROM nb
"""


def user_knn_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, the five unseen items best predicted from the five nearest user neighbours."""
    matrix = _matrix(spark, base_dir)
    neighbours = knn.user_neighbours(matrix, k=5)
    return knn.recommend_unseen(knn.user_knn_scores(neighbours, matrix), matrix, n=5)


_USER_KNN_BODY = """,
den AS (SELECT u, sum(abs(sim)) AS den FROM nb GROUP BY u),
num AS (
  SELECT nb.u, r.item_id, sum(nb.sim * r.rating) AS num
  FROM nb JOIN r ON r.user_id = nb.v GROUP BY 1, 2
),
pred AS (
  SELECT num.u AS user_id, num.item_id, CASE WHEN den.den <> 0 THEN num.num / den.den ELSE 0.0 END AS score
  FROM num JOIN den USING (u)
  WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x.user_id = num.u AND x.item_id = num.item_id)
)
SELECT user_id, item_id, score, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS INTEGER) AS rank
FROM pred QUALIFY rank <= 5
"""

USER_KNN_RECOMMENDATIONS_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + USER_SIMILARITY_CTE + _USER_KNN_BODY


def item_knn_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, the five unseen items best predicted from each item's five nearest item neighbours."""
    matrix = _matrix(spark, base_dir)
    neighbours = knn.item_neighbours(matrix, k=5)
    return knn.recommend_unseen(knn.item_knn_scores(neighbours, matrix), matrix, n=5)


ITEM_KNN_RECOMMENDATIONS_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + ITEM_SIMILARITY_CTE + """,
den AS (SELECT i, sum(abs(sim)) AS den FROM nb GROUP BY i),
num AS (
  SELECT r.user_id, nb.i AS item_id, sum(nb.sim * r.rating) AS num
  FROM r JOIN nb ON nb.j = r.item_id GROUP BY 1, 2
),
pred AS (
  SELECT num.user_id, num.item_id, CASE WHEN den.den <> 0 THEN num.num / den.den ELSE 0.0 END AS score
  FROM num JOIN den ON den.i = num.item_id
  WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x.user_id = num.user_id AND x.item_id = num.item_id)
)
SELECT user_id, item_id, score, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS INTEGER) AS rank
FROM pred QUALIFY rank <= 5
"""


def compare_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-based and item-based predictions side by side for the (user, item) pairs named in feedback."""
    matrix = _matrix(spark, base_dir)
    requests = (
        read_table(spark, base_dir, "feedback")
        .select("user_id", "item_id")
        .filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .distinct()
    )
    user_scores = knn.user_knn_scores(knn.user_neighbours(matrix, k=5), matrix).withColumnRenamed("score", "user_score")
    item_scores = knn.item_knn_scores(knn.item_neighbours(matrix, k=5), matrix).withColumnRenamed("score", "item_score")
    return (
        requests.join(user_scores, ["user_id", "item_id"], "left")
        .join(item_scores, ["user_id", "item_id"], "left")
        .select(
            "user_id",
            "item_id",
            F.coalesce("user_score", F.lit(0.0)).alias("user_score"),
            F.coalesce("item_score", F.lit(0.0)).alias("item_score"),
        )
    )


COMPARE_KNN_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + user_similarity_cte("u_") + "," + item_similarity_cte("i_") + """,
req AS (SELECT DISTINCT user_id, item_id FROM feedback WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
uden AS (SELECT u, sum(abs(sim)) AS den FROM u_nb GROUP BY u),
unum AS (SELECT u_nb.u AS user_id, r.item_id, sum(u_nb.sim * r.rating) AS num FROM u_nb JOIN r ON r.user_id = u_nb.v GROUP BY 1, 2),
uscore AS (SELECT unum.user_id, unum.item_id, CASE WHEN uden.den <> 0 THEN unum.num / uden.den ELSE 0.0 END AS s
           FROM unum JOIN uden ON uden.u = unum.user_id),
iden AS (SELECT i, sum(abs(sim)) AS den FROM i_nb GROUP BY i),
inum AS (SELECT r.user_id, i_nb.i AS item_id, sum(i_nb.sim * r.rating) AS num FROM r JOIN i_nb ON i_nb.j = r.item_id GROUP BY 1, 2),
iscore AS (SELECT inum.user_id, inum.item_id, CASE WHEN iden.den <> 0 THEN inum.num / iden.den ELSE 0.0 END AS s
           FROM inum JOIN iden ON iden.i = inum.item_id)
SELECT req.user_id, req.item_id, coalesce(uscore.s, 0.0) AS user_score, coalesce(iscore.s, 0.0) AS item_score
FROM req LEFT JOIN uscore USING (user_id, item_id) LEFT JOIN iscore USING (user_id, item_id)
"""


def recommend_popular(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity fallback: for every shopper, the five most-rated items they have not rated."""
    matrix = _matrix(spark, base_dir)
    shoppers = read_table(spark, base_dir, "shoppers").select("user_id")
    return knn.recommend_popular(matrix, shoppers, n=5)


RECOMMEND_POPULAR_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
pop AS (SELECT item_id, count(DISTINCT user_id) AS popularity FROM r GROUP BY item_id),
cand AS (
  SELECT s.user_id, pop.item_id, pop.popularity FROM (SELECT DISTINCT user_id FROM shoppers) s CROSS JOIN pop
  WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x.user_id = s.user_id AND x.item_id = pop.item_id)
)
SELECT user_id, item_id, popularity,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, item_id) AS INTEGER) AS rank
FROM cand QUALIFY rank <= 5
"""


def bias_adjusted_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-neighbour recommendations on ratings with user and item biases removed."""
    adjusted = remove_biases(_matrix(spark, base_dir))
    neighbours = knn.user_neighbours(adjusted, k=5)
    return knn.recommend_unseen(knn.user_knn_scores(neighbours, adjusted), adjusted, n=5)


BIAS_ADJUSTED_KNN_SQL = "WITH " + CURRENT_RATINGS_CTE.replace("r AS (", "r0 AS (", 1) + """,
dims AS (SELECT CAST(count(DISTINCT item_id) AS DOUBLE) AS m, CAST(count(DISTINCT user_id) AS DOUBLE) AS u,
                avg(rating) AS mu FROM r0),
pu AS (SELECT user_id, sum(rating) AS s FROM r0 GROUP BY user_id),
pi AS (SELECT item_id, sum(rating) AS s FROM r0 GROUP BY item_id),
r AS (
  SELECT r0.user_id, r0.item_id, r0.rating - pu.s / dims.m - pi.s / dims.u + dims.mu AS rating
  FROM r0 JOIN pu USING (user_id) JOIN pi USING (item_id), dims
),""" + USER_SIMILARITY_CTE + _USER_KNN_BODY


def min_support_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of users and items that each have at least five current ratings."""
    return min_support(_matrix(spark, base_dir), min_count=5)


MIN_SUPPORT_FILTER_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT user_id, item_id, rating FROM r
WHERE user_id IN (SELECT user_id FROM r GROUP BY user_id HAVING count(*) >= 5)
  AND item_id IN (SELECT item_id FROM r GROUP BY item_id HAVING count(*) >= 5)
"""


def cold_start_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For shoppers without any rating, up to ten items rated above the global mean, best first.

    Every cold user receives the same list, so the list is computed once (a
    top-10, bounded) and broadcast to the cold users.
    """
    matrix = _matrix(spark, base_dir)
    mu = matrix.agg(F.avg("rating").alias("_mu"))
    items = matrix.groupBy("item_id").agg(F.avg("rating").alias("score"), F.count(F.lit(1)).alias("_raters"))
    above = items.crossJoin(F.broadcast(mu)).filter(F.col("score") > F.col("_mu"))
    best = top_k(above, [], [F.col("score").desc(), F.col("_raters").desc(), F.col("item_id").asc()], 10)
    cold = read_table(spark, base_dir, "shoppers").select("user_id").distinct().join(
        matrix.select("user_id").distinct(), "user_id", "left_anti"
    )
    return cold.crossJoin(F.broadcast(best.select("item_id", "score", "rank"))).select(
        "user_id", "item_id", "score", F.col("rank").cast("int").alias("rank")
    )


COLD_START_RECOMMENDATIONS_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
items AS (SELECT item_id, avg(rating) AS score, count(*) AS raters FROM r GROUP BY item_id),
best AS (
  SELECT item_id, score, row_number() OVER (ORDER BY score DESC, raters DESC, item_id) AS rank
  FROM items WHERE score > (SELECT avg(rating) FROM r)
  QUALIFY rank <= 10
),
cold AS (SELECT DISTINCT user_id FROM shoppers WHERE user_id NOT IN (SELECT user_id FROM r))
SELECT cold.user_id, best.item_id, best.score, CAST(best.rank AS INTEGER) AS rank FROM cold CROSS JOIN best
"""


def item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raters per item in the current rating matrix."""
    return knn.item_popularity(_matrix(spark, base_dir))


ITEM_POPULARITY_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT item_id, count(DISTINCT user_id) AS popularity FROM r GROUP BY item_id
"""


def user_knn_all_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five unseen items per user from the five most similar users among all users, negative similarities included."""
    matrix = _matrix(spark, base_dir)
    neighbours = knn.user_neighbours(matrix, k=5, candidates="all")
    return knn.recommend_unseen(knn.user_knn_scores(neighbours, matrix), matrix, n=5)


USER_KNN_ALL_CANDIDATES_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
mm AS (SELECT CAST(count(DISTINCT item_id) AS DOUBLE) AS m FROM r),
us AS (SELECT user_id, sum(rating) / (SELECT m FROM mm) AS mu, sum(rating * rating) AS sq FROM r GROUP BY user_id),
un AS (SELECT us.user_id, us.mu, us.sq - mm.m * us.mu * us.mu AS g FROM us, mm WHERE us.sq - mm.m * us.mu * us.mu > 0),
dots AS (
  SELECT a.user_id AS u, b.user_id AS v, sum(a.rating * b.rating) AS dot
  FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY 1, 2
),
sims AS (
  SELECT x.user_id AS u, y.user_id AS v, (coalesce(d.dot, 0) - mm.m * x.mu * y.mu) / sqrt(x.g * y.g) AS sim
  FROM un x JOIN un y ON x.user_id <> y.user_id CROSS JOIN mm LEFT JOIN dots d ON d.u = x.user_id AND d.v = y.user_id
),
nb AS (
  SELECT u, v, sim, row_number() OVER (PARTITION BY u ORDER BY round(sim, 12) DESC, v) AS rk FROM sims QUALIFY rk <= 5
)""" + _USER_KNN_BODY
