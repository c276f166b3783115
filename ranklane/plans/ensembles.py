"""Ensemble and hybrid ranking queries over the per-source candidate lists."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import top_k
from ranklane.operators import ensemble as ens
from ranklane.operators import knn
from ranklane.operators.ratings import current_ratings
from ranklane.operators.timeseries import threshold_flags
from ranklane.plans.sqlparts import CURRENT_LISTS_CTE
from ranklane.sources import read_table

# Source order used to break equal confidences and to prioritise sources.
SOURCE_ORDER = ("cf", "mf", "dl")
# Blend weights per source.
BLEND_WEIGHTS = {"cf": 0.4, "mf": 0.3, "dl": 0.3}
ROLLBACK_VERSION = "v1.4.0"


def _lists(spark: SparkSession, base_dir: str, keep_blank: bool = False) -> DataFrame:
    return ens.current_lists(read_table(spark, base_dir, "candidate_scores"), keep_blank)


def combine_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the current cf, mf and neural lists, labelled by algorithm."""
    return _lists(spark, base_dir).select("user_id", "source", "item_id", "score", "rank")


COMBINE_SOURCES_SQL = "WITH " + CURRENT_LISTS_CTE + """
SELECT user_id, source, item_id, score, rank FROM lists
"""


def rank_by_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's lists merged in order of source confidence, repeated items skipped, best ten."""
    return ens.merge_by_confidence(_lists(spark, base_dir), SOURCE_ORDER, 10)


RANK_BY_CONFIDENCE_SQL = "WITH " + CURRENT_LISTS_CTE + """,
so AS (
  SELECT user_id, source,
         row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC,
                            CASE source WHEN 'cf' THEN 1 WHEN 'mf' THEN 2 WHEN 'dl' THEN 3 ELSE 4 END) AS spos
  FROM (SELECT DISTINCT user_id, source, confidence FROM lists)
),
it AS (SELECT l.user_id, l.item_id, l.source, so.spos, l.rank AS lrank FROM lists l JOIN so USING (user_id, source)),
fst AS (SELECT * FROM it QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY spos, lrank) = 1)
SELECT user_id, item_id, source, CAST(row_number() OVER (PARTITION BY user_id ORDER BY spos, lrank, item_id) AS INTEGER) AS rank
FROM fst QUALIFY rank <= 10
"""


def blend_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted blend (cf 0.4, mf 0.3, dl 0.3) of per-list min-max scaled scores, best ten per user."""
    return ens.blend_weighted(_lists(spark, base_dir), BLEND_WEIGHTS, 10)


BLEND_WEIGHTED_SQL = "WITH " + CURRENT_LISTS_CTE + """,
n AS (
  SELECT user_id, item_id, source,
         CASE WHEN max(score) OVER w <> min(score) OVER w THEN (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w)
              ELSE 0.0 END AS norm
  FROM lists WINDOW w AS (PARTITION BY user_id, source)
),
b AS (
  SELECT user_id, item_id,
         sum(CASE source WHEN 'cf' THEN 0.4 WHEN 'mf' THEN 0.3 WHEN 'dl' THEN 0.3 ELSE 0.0 END * norm) AS blended
  FROM n GROUP BY 1, 2
)
SELECT user_id, item_id, blended,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(blended, 12) DESC, item_id) AS INTEGER) AS rank
FROM b QUALIFY rank <= 10
"""


def select_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served lists of one named model version, for rollback (a pushed-down filter on model_version)."""
    return read_table(spark, base_dir, "recommendations").filter(F.col("model_version") == ROLLBACK_VERSION)


SELECT_VERSION_SQL = """
SELECT recommendation_id, user_id, recommended_items, generated_at, model_version, algorithm
FROM recommendations WHERE model_version = 'v1.4.0'
"""


def popular_fallback(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n items with most distinct raters among in-range rating rows (ties by lower item id)."""
    ratings = read_table(spark, base_dir, "ratings").filter(F.col("rating").between(1, 5))
    pop = ratings.groupBy("item_id").agg(F.countDistinct("user_id").alias("_raters"))
    return top_k(pop, [], [F.col("_raters").desc(), F.col("item_id").asc()], n).select("item_id", "rank")


def ensemble_serving_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's cf, mf and neural lists merged by source priority; popular items when all lists are empty.

    The fallback list is the same for every user, so it is computed once (ten
    rows) and broadcast to the users that need it.
    """
    candidates = read_table(spark, base_dir, "candidate_scores")
    users = candidates.select("user_id").distinct()
    lists = ens.current_lists(candidates).withColumn("_prio", ens.source_priority(SOURCE_ORDER))
    merged = ens.merge_in_order(
        lists.select("user_id", "item_id", "source", "_prio", F.col("rank").alias("_lrank")), ["_prio", "_lrank"], 10
    ).select("user_id", "item_id", "source", F.col("rank").cast("int"))
    uncovered = users.join(merged.select("user_id").distinct(), "user_id", "left_anti")
    fallback = uncovered.crossJoin(F.broadcast(popular_fallback(spark, base_dir, 10))).select(
        "user_id", "item_id", F.lit("fallback").alias("source"), F.col("rank").cast("int")
    )
    return merged.unionByName(fallback)


ENSEMBLE_SERVING_BATCH_SQL = "WITH " + CURRENT_LISTS_CTE + """,
users AS (SELECT DISTINCT user_id FROM candidate_scores),
it AS (
  SELECT user_id, item_id, source, rank AS lrank, CASE source WHEN 'cf' THEN 1 WHEN 'mf' THEN 2 WHEN 'dl' THEN 3 ELSE 4 END AS prio
  FROM lists
),
fst AS (SELECT * FROM it QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY prio, lrank) = 1),
merged AS (
  SELECT user_id, item_id, source, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prio, lrank, item_id) AS INTEGER) AS rank
  FROM fst QUALIFY rank <= 10
),
pop AS (
  SELECT item_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, item_id) AS rank
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id QUALIFY rank <= 10
)
SELECT * FROM merged
UNION ALL
SELECT u.user_id, pop.item_id, 'fallback' AS source, CAST(pop.rank AS INTEGER) AS rank
FROM users u CROSS JOIN pop WHERE u.user_id NOT IN (SELECT user_id FROM merged)
"""


def item_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (item_id, tag) pairs: comma-split tags, untrimmed and case-sensitive, empty tokens dropped."""
    products = read_table(spark, base_dir, "products").select("item_id", "tags").filter(F.col("tags").isNotNull())
    return (
        products.select("item_id", F.explode(F.split("tags", ",")).alias("tag"))
        .filter(F.col("tag") != "")
        .distinct()
    )


def tag_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item, its ten most similar other items by Jaccard similarity of tag sets."""
    return knn.tag_jaccard_neighbours(item_tags(spark, base_dir), k=10)


_TAG_SIMILARITY_CTE = """
t AS (SELECT DISTINCT item_id, unnest(string_split(tags, ',')) AS tag FROM products WHERE tags IS NOT NULL),
tg AS (SELECT DISTINCT item_id, tag FROM t WHERE tag <> ''),
sz AS (SELECT item_id, count(*) AS n FROM tg GROUP BY item_id),
co AS (SELECT a.item_id AS i, b.item_id AS j, count(*) AS c FROM tg a JOIN tg b ON a.tag = b.tag AND a.item_id <> b.item_id GROUP BY 1, 2),
js AS (SELECT co.i, co.j, co.c / (x.n + y.n - co.c) AS s FROM co JOIN sz x ON x.item_id = co.i JOIN sz y ON y.item_id = co.j),
ts AS (
  SELECT i AS item_id, j AS other_item_id, s AS similarity,
         CAST(row_number() OVER (PARTITION BY i ORDER BY round(s, 12) DESC, j) AS INTEGER) AS rank
  FROM js WHERE s > 0 QUALIFY rank <= 10
)"""

TAG_SIMILARITY_SQL = "WITH " + _TAG_SIMILARITY_CTE + """
SELECT * FROM ts
"""


def hybrid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaborative prediction of a seed item plus its tag similarity to another item; best ten per user."""
    cf = _lists(spark, base_dir).filter(F.col("source") == "cf").select("user_id", F.col("item_id").alias("_seed"), "score")
    sims = tag_similarity(spark, base_dir).select(F.col("item_id").alias("_seed"), F.col("other_item_id").alias("item_id"), "similarity")
    hybrid = cf.join(sims, "_seed").groupBy("user_id", "item_id").agg(F.max(F.col("score") + F.col("similarity")).alias("hybrid_score"))
    ranked = top_k(hybrid, ["user_id"], [F.round("hybrid_score", ens.TIE_DIGITS).desc(), F.col("item_id").asc()], 10)
    return ranked.select("user_id", "item_id", "hybrid_score", F.col("rank").cast("int"))


HYBRID_SCORES_SQL = "WITH " + CURRENT_LISTS_CTE + "," + _TAG_SIMILARITY_CTE + """,
h AS (
  SELECT l.user_id, ts.other_item_id AS item_id, max(l.score + ts.similarity) AS hybrid_score
  FROM lists l JOIN ts ON ts.item_id = l.item_id WHERE l.source = 'cf' GROUP BY 1, 2
)
SELECT user_id, item_id, hybrid_score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(hybrid_score, 12) DESC, item_id) AS INTEGER) AS rank
FROM h QUALIFY rank <= 10
"""


def prediction_range_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating-scale source scores (cf, mf; all versions) outside the valid range 0..5."""
    cs = read_table(spark, base_dir, "candidate_scores").filter(F.col("source").isin("cf", "mf") & F.col("score").isNotNull())
    return threshold_flags(cs, "score", 0.0, 5.0).select("user_id", "item_id", "source", "model_version", "score")


PREDICTION_RANGE_ANOMALIES_SQL = """
SELECT user_id, item_id, source, model_version, score FROM candidate_scores
WHERE source IN ('cf', 'mf') AND score IS NOT NULL AND (score < 0 OR score > 5)
"""


def blend_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked ensemble: a linear model of held-out ratings on the three sources' scores ranks the candidates.

    Scores of the current lists are pivoted to one row per (user, item) with a
    column per source (0 where a source did not list the item). Pairs with a
    current rating are split by a seeded hash of (user, item); the model is
    fitted on 80 % of them and its held-out RMSE is attached to every row. Every
    candidate pair is then scored and the best ten per user are returned.
    """
    lists = _lists(spark, base_dir)
    wide = lists.groupBy("user_id", "item_id").pivot("source", list(SOURCE_ORDER)).agg(F.max("score")).fillna(0.0, list(SOURCE_ORDER))
    truth = current_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "item_id", F.col("rating").alias("label"))
    assembler = VectorAssembler(inputCols=list(SOURCE_ORDER), outputCol="features")
    labelled = assembler.transform(wide.join(truth, ["user_id", "item_id"]))
    fold = F.pmod(F.xxhash64("user_id", "item_id", F.lit(42)), F.lit(10))
    train = labelled.filter(fold < 8)
    held = labelled.filter(fold >= 8)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
    rmse = model.evaluate(held).rootMeanSquaredError if held.limit(1).count() else None
    scored = model.transform(assembler.transform(wide)).withColumnRenamed("prediction", "score")
    ranked = top_k(scored, ["user_id"], [F.round("score", ens.TIE_DIGITS).desc(), F.col("item_id").asc()], 10)
    return ranked.select(
        "user_id", "item_id", "score", F.col("rank").cast("int"),
        F.lit(rmse).cast("double").alias("heldout_rmse"),
    )
