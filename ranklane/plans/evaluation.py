"""Evaluation queries: scored candidate lists against the current rating matrix."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklane.functions.exprs import safe_div
from ranklane.functions.frames import descending_prefix_sums
from ranklane.operators import evaluation as ev
from ranklane.operators.ratings import current_ratings
from ranklane.plans.sqlparts import CF_PAIRS_CTE, CURRENT_RATINGS_CTE, DL_PAIRS_CTE
from ranklane.session import checkpoint_root
from ranklane.sources import read_table

CHAMPION_VERSION = "v1.4.0"
CHALLENGER_VERSION = "v1.5.0"
LIKE_THRESHOLD = 4.0


def scored_pairs(spark: SparkSession, base_dir: str, source: str, version: str = CHALLENGER_VERSION) -> DataFrame:
    """(user_id, item_id, y, p): one source's non-null scores of a version joined to the current ratings."""
    truth = current_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "item_id", F.col("rating").alias("y"))
    scores = (
        read_table(spark, base_dir, "candidate_scores")
        .filter((F.col("source") == source) & (F.col("model_version") == version) & F.col("score").isNotNull())
        .select("user_id", "item_id", F.col("score").alias("p"))
    )
    return scores.join(truth, ["user_id", "item_id"])


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R^2 and explained variance of the collaborative source's predictions."""
    return ev.regression_metrics(scored_pairs(spark, base_dir, "cf"))


REGRESSION_METRICS_SQL = "WITH " + CF_PAIRS_CTE + """
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN count(*) > 0 AND var_pop(y) <> 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       CASE WHEN count(*) > 0 AND var_pop(y) <> 0 THEN 1 - var_pop(y - p) / var_pop(y) END AS explained_variance
FROM pairs
"""


def per_user_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over users of each user's RMSE for the collaborative source."""
    return ev.per_user_rmse(scored_pairs(spark, base_dir, "cf"))


PER_USER_RMSE_SQL = "WITH " + CF_PAIRS_CTE + """
SELECT count(*) AS users, avg(rmse) AS mean_user_rmse
FROM (SELECT user_id, sqrt(avg((y - p) * (y - p))) AS rmse FROM pairs GROUP BY user_id)
"""


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The neural source as a like classifier (rating >= 4) at threshold 0.5."""
    pairs = scored_pairs(spark, base_dir, "dl").withColumn("label", (F.col("y") >= LIKE_THRESHOLD).cast("int"))
    return ev.binary_metrics(pairs)


BINARY_METRICS_SQL = "WITH " + DL_PAIRS_CTE + """,
l AS (SELECT CAST(y >= 4 AS INTEGER) AS label, p, p >= 0.5 AS pred, greatest(1e-15, least(1 - 1e-15, p)) AS q FROM pairs),
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND pred) AS tp, count(*) FILTER (WHERE label = 0 AND pred) AS fp,
         count(*) FILTER (WHERE label = 0 AND NOT pred) AS tn, count(*) FILTER (WHERE label = 1 AND NOT pred) AS fn,
         avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS log_loss
  FROM l
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c
)
SELECT tp, fp, tn, fn, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, log_loss
FROM m
"""


def weighted_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted multiclass metrics with rounded ratings as classes (predictions clamped to 1..5)."""
    pairs = scored_pairs(spark, base_dir, "cf").select(
        F.round("y").cast("int").alias("label"),
        F.least(F.lit(5), F.greatest(F.lit(1), F.round("p").cast("int"))).alias("prediction"),
    )
    return ev.weighted_class_metrics(pairs)


WEIGHTED_CLASS_METRICS_SQL = "WITH " + CF_PAIRS_CTE + """,
l AS (SELECT CAST(round(y) AS INTEGER) AS label, least(5, greatest(1, CAST(round(p) AS INTEGER))) AS prediction FROM pairs),
cls AS (
  SELECT label AS c, count(*) AS support, count(*) FILTER (WHERE label = prediction) AS correct,
         (SELECT count(*) FROM l x WHERE x.prediction = l.label) AS predicted
  FROM l GROUP BY label
),
pc AS (
  SELECT support, correct, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS p, correct / support AS r FROM cls
),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM pc)
SELECT CAST(sum(support) AS BIGINT) AS n, sum(correct) / sum(support) AS accuracy, sum(p * support) / sum(support) AS precision,
       sum(r * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
FROM f
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC points and AUC of the neural score as a predictor of liked items."""
    pairs = scored_pairs(spark, base_dir, "dl").withColumn("label", (F.col("y") >= LIKE_THRESHOLD).cast("int"))
    return ev.roc_curve(pairs)


ROC_CURVE_SQL = "WITH " + DL_PAIRS_CTE + """,
l AS (SELECT CAST(y >= 4 AS INTEGER) AS label, p FROM pairs),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS pp, count(*) FILTER (WHERE label = 0) AS nn FROM l),
s AS (SELECT p AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM l GROUP BY p),
c AS (
  SELECT threshold, pos, neg,
         sum(pos) OVER (ORDER BY threshold DESC) AS cpos, sum(neg) OVER (ORDER BY threshold DESC) AS cneg
  FROM s
),
a AS (SELECT sum(pos * ((SELECT nn FROM t) - cneg + 0.5 * neg)) AS num FROM c)
SELECT threshold,
       CASE WHEN t.pp > 0 AND t.nn > 0 THEN cneg / t.nn END AS fpr,
       CASE WHEN t.pp > 0 AND t.nn > 0 THEN cpos / t.pp END AS tpr,
       CASE WHEN t.pp > 0 AND t.nn > 0 THEN a.num / (t.pp * t.nn) END AS auc
FROM c, t, a
"""


def _liked(spark: SparkSession, base_dir: str) -> DataFrame:
    truth = current_ratings(read_table(spark, base_dir, "ratings"))
    return truth.filter(F.col("rating") >= LIKE_THRESHOLD).select("user_id", "item_id")


def served_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation lists with the JSON item array parsed: recommendation_id, user_id, items ARRAY<BIGINT>."""
    recs = read_table(spark, base_dir, "recommendations")
    return recs.select("recommendation_id", "user_id", F.from_json("recommended_items", "array<bigint>").alias("items"))


def ranking_metrics_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, average precision and reciprocal rank at 10 for every served list."""
    lists = served_lists(spark, base_dir).withColumn("items", F.coalesce("items", F.array().cast("array<bigint>")))
    return ev.ranking_metrics(lists, _liked(spark, base_dir), k=10)


RANKING_METRICS_AT_K_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
rel AS (SELECT user_id, item_id FROM r WHERE rating >= 4),
nrel AS (SELECT user_id, count(*) AS n FROM rel GROUP BY user_id),
l AS (SELECT recommendation_id, user_id, CAST(recommended_items AS BIGINT[]) AS items FROM recommendations),
e AS (SELECT recommendation_id, user_id, unnest(items) AS item_id, unnest(range(1, len(items) + 1)) AS pos FROM l),
f AS (SELECT recommendation_id, user_id, item_id, min(pos) AS r FROM e GROUP BY 1, 2, 3 HAVING min(pos) <= 10),
h AS (
  SELECT f.recommendation_id, count(*) AS hits, min(f.r) AS first_hit,
         sum((SELECT sum(1.0 / i) FROM range(f.r, 11) t(i))) AS ap
  FROM f JOIN rel USING (user_id, item_id) GROUP BY f.recommendation_id
)
SELECT l.recommendation_id, l.user_id, CAST(coalesce(h.hits, 0) AS INTEGER) AS hits,
       coalesce(h.hits, 0) / 10.0 AS precision_at_k,
       CASE WHEN nrel.n > 0 THEN coalesce(h.hits, 0) / nrel.n END AS recall_at_k,
       coalesce(h.ap, 0.0) / 10.0 AS average_precision,
       coalesce(1.0 / h.first_hit, 0.0) AS reciprocal_rank
FROM l LEFT JOIN h USING (recommendation_id) LEFT JOIN nrel ON nrel.user_id = l.user_id
"""


def global_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the ten highest collaborative predictions over all users together."""
    pairs = scored_pairs(spark, base_dir, "cf").withColumn("_rel", F.col("y") >= LIKE_THRESHOLD)
    top = pairs.orderBy(F.col("p").desc(), "user_id", "item_id").limit(10)
    hits = top.agg(F.count_if("_rel").alias("hits"))
    total = pairs.agg(F.count_if("_rel").alias("_all"))
    return hits.crossJoin(total).select(
        "hits",
        (F.col("hits") / F.lit(10.0)).alias("precision"),
        F.when(F.col("_all") > 0, F.col("hits") / F.col("_all")).alias("recall"),
    )


GLOBAL_PRECISION_RECALL_SQL = "WITH " + CF_PAIRS_CTE + """,
top AS (SELECT * FROM pairs ORDER BY p DESC, user_id, item_id LIMIT 10),
h AS (SELECT count(*) FILTER (WHERE y >= 4) AS hits FROM top),
a AS (SELECT count(*) FILTER (WHERE y >= 4) AS total FROM pairs)
SELECT hits, hits / 10.0 AS precision, CASE WHEN total > 0 THEN hits / total END AS recall FROM h, a
"""


def prediction_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin histogram of collaborative predictions with the mean residual per bin."""
    return ev.histogram_with_residuals(scored_pairs(spark, base_dir, "cf"), 50)


PREDICTION_DIAGNOSTICS_SQL = "WITH " + CF_PAIRS_CTE + """,
s AS (SELECT min(p) AS lo, max(p) AS hi FROM pairs HAVING count(*) > 0),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(50, CAST(floor((p - s.lo) / ((s.hi - s.lo) / 50.0)) AS INTEGER) + 1) END AS bin,
         y - p AS res
  FROM pairs, s
),
c AS (SELECT bin, count(*) AS cnt, avg(res) AS mean_residual FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 50.0) AS bin_lower,
       s.lo + g.bin * ((s.hi - s.lo) / 50.0) AS bin_upper, coalesce(c.cnt, 0) AS count, c.mean_residual
FROM range(1, 51) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champion versus challenger RMSE on the pairs both versions scored; the challenger must be strictly better."""
    champ = scored_pairs(spark, base_dir, "cf", CHAMPION_VERSION)
    chall = scored_pairs(spark, base_dir, "cf", CHALLENGER_VERSION)
    shared = champ.select("user_id", "item_id").intersect(chall.select("user_id", "item_id"))
    both = champ.withColumn("model_version", F.lit(CHAMPION_VERSION)).unionByName(
        chall.withColumn("model_version", F.lit(CHALLENGER_VERSION))
    ).join(shared, ["user_id", "item_id"], "left_semi")
    err = F.col("y") - F.col("p")
    versions = spark.createDataFrame([(CHAMPION_VERSION,), (CHALLENGER_VERSION,)], "model_version string")
    per = both.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
    per = versions.join(per, "model_version", "left").fillna(0, ["n"])
    both_rows = Window.partitionBy()  # the two version rows
    ch_rmse = F.max(F.when(F.col("model_version") == CHALLENGER_VERSION, F.col("rmse"))).over(both_rows)
    cp_rmse = F.max(F.when(F.col("model_version") == CHAMPION_VERSION, F.col("rmse"))).over(both_rows)
    challenger_wins = F.coalesce(ch_rmse < cp_rmse, F.lit(False))
    return per.select(
        "model_version",
        F.col("n").cast("long"),
        "rmse",
        F.coalesce(F.col("rmse") > 1.0, F.lit(False)).alias("needs_tuning"),
        F.when(F.col("model_version") == CHALLENGER_VERSION, challenger_wins).otherwise(~challenger_wins).alias("is_winner"),
    )


COMPARE_MODELS_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
v AS (
  SELECT c.model_version, c.user_id, c.item_id, r.rating AS y, c.score AS p
  FROM candidate_scores c JOIN r USING (user_id, item_id)
  WHERE c.source = 'cf' AND c.model_version IN ('v1.4.0', 'v1.5.0') AND c.score IS NOT NULL
),
shared AS (
  SELECT user_id, item_id FROM v WHERE model_version = 'v1.4.0'
  INTERSECT SELECT user_id, item_id FROM v WHERE model_version = 'v1.5.0'
),
m AS (
  SELECT model_version, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse
  FROM v WHERE (user_id, item_id) IN (SELECT (user_id, item_id) FROM shared) GROUP BY model_version
),
all_v AS (SELECT * FROM (VALUES ('v1.4.0'), ('v1.5.0')) t(model_version)),
j AS (SELECT all_v.model_version, coalesce(m.n, 0) AS n, m.rmse FROM all_v LEFT JOIN m USING (model_version)),
w AS (
  SELECT coalesce((SELECT rmse FROM j WHERE model_version = 'v1.5.0') < (SELECT rmse FROM j WHERE model_version = 'v1.4.0'), false) AS ch
)
SELECT model_version, n, rmse, coalesce(rmse > 1.0, false) AS needs_tuning,
       CASE WHEN model_version = 'v1.5.0' THEN w.ch ELSE NOT w.ch END AS is_winner
FROM j, w
"""


def evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report row per (source, model version): regression metrics always, binary and ROC metrics with two labels.

    Sources on the rating scale are compared with the rating and call an item
    liked from 4 on. The neural source gives probabilities: it is compared with
    the liked label and calls an item liked from one half on.

    The rows are appended to a history table under the session's shared folder
    (one history per data location) and this run's rows are returned.
    """
    run_id = uuid.uuid4().hex
    truth = current_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "item_id", F.col("rating").alias("y"))
    scores = read_table(spark, base_dir, "candidate_scores").filter(F.col("score").isNotNull())
    pairs = scores.select("source", "model_version", "user_id", "item_id", F.col("score").alias("p")).join(
        truth, ["user_id", "item_id"]
    ).withColumn("label", (F.col("y") >= LIKE_THRESHOLD).cast("int"))
    probability = F.col("source") == "dl"
    pairs = pairs.withColumn("target", F.when(probability, F.col("label")).otherwise(F.col("y")))
    err = F.col("target") - F.col("p")
    keys = ["source", "model_version"]
    reg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (1 - safe_div(F.sum(err * err), F.var_pop("target") * F.count(F.lit(1)))).alias("r2"),
        (1 - safe_div(F.var_pop(err), F.var_pop("target"))).alias("explained_variance"),
        F.countDistinct("label").alias("_labels"),
    )
    pred = F.col("p") >= F.when(probability, 0.5).otherwise(LIKE_THRESHOLD)
    pos = F.col("label") == 1
    conf = pairs.groupBy(*keys).agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(pos & ~pred).alias("fn"),
    )
    # AUC: each positive counts the negatives scored above it as losses, ties one half.
    per_score = pairs.groupBy(*keys, "p").agg(F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"))
    cum = descending_prefix_sums(per_score, "p", ["_neg"], keys)
    auc = cum.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("cum__neg") - 0.5 * F.col("_neg"))).alias("_lost"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    ).withColumn("_num", F.col("_P") * F.col("_N") - F.col("_lost"))
    report = reg.join(conf, keys).join(auc, keys)
    two = F.col("_labels") == 2
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    out = report.select(
        *keys,
        "n",
        "rmse",
        "mae",
        "r2",
        "explained_variance",
        F.when(two, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        F.when(two & (tp + fp > 0), tp / (tp + fp)).alias("precision"),
        F.when(two & (tp + fn > 0), tp / (tp + fn)).alias("recall"),
        F.when(two & (2 * tp + fp + fn > 0), 2 * tp / (2 * tp + fp + fn)).alias("f1"),
        F.when(two, F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"),
        F.current_timestamp().alias("evaluated_at"),
        F.lit(run_id).alias("run_id"),
    )
    history = f"{checkpoint_root(spark)}/ranklane/history/evaluation_report/{hashlib.sha1(base_dir.encode()).hexdigest()[:16]}"
    out.write.mode("append").parquet(history)
    return spark.read.parquet(history).filter(F.col("run_id") == run_id)
