"""Evaluation metrics as aggregates over (truth, prediction) tables.

Each metric family is one ``agg`` (plus a grouped pre-aggregate where the metric
is per class, per user or per score), so Spark computes partial aggregates on
every task and only a handful of rows reach the final stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.functions.exprs import safe_div
from ranklane.functions.frames import descending_prefix_sums


def regression_metrics(pairs: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """n, MSE, RMSE, MAE, R^2 and explained variance (population variances), null when undefined."""
    err = F.col(y) - F.col(p)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(y)).alias("_vy"),
        F.var_pop(err).alias("_ve"),
        F.avg(F.col(y)).alias("_my"),
        F.count(F.col(y)).alias("_ny"),
    )
    sst = F.col("_vy") * F.col("_ny")
    return stats.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("n") > 0, F.lit(1.0) - safe_div(F.col("_sse"), sst)).alias("r2"),
        F.when(F.col("n") > 0, F.lit(1.0) - safe_div(F.col("_ve"), F.col("_vy"))).alias("explained_variance"),
    )


def per_user_rmse(pairs: DataFrame, user_col: str = "user_id", y: str = "y", p: str = "p") -> DataFrame:
    """Mean over users of each user's own RMSE (not pooled)."""
    err = F.col(y) - F.col(p)
    per_user = pairs.groupBy(user_col).agg(F.sqrt(F.avg(err * err)).alias("_rmse"))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("_rmse").alias("mean_user_rmse"))


def binary_metrics(pairs: DataFrame, label: str = "label", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and clipped log loss."""
    pred = F.col(score) >= threshold
    pos = F.col(label) == 1
    q = F.least(F.greatest(F.col(score), F.lit(1e-15)), F.lit(1.0 - 1e-15))
    loss = -(F.col(label) * F.log(q) + (F.lit(1) - F.col(label)) * F.log(F.lit(1.0) - q))
    c = pairs.agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(pos & ~pred).alias("fn"),
        F.avg(loss).alias("log_loss"),
    )
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    return c.select(
        "tp",
        "fp",
        "tn",
        "fn",
        safe_div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_div(2 * precision * recall, precision + recall).alias("f1"),
        "log_loss",
    )


def weighted_class_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted precision, recall and F1 over the classes that occur as labels, with accuracy."""
    cells = pairs.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("_n"))
    per_label = cells.groupBy(F.col(label).alias("_c")).agg(
        F.sum("_n").alias("_support"), F.sum(F.when(F.col(label) == F.col(prediction), F.col("_n")).otherwise(0)).alias("_correct")
    )
    per_pred = cells.groupBy(F.col(prediction).alias("_c")).agg(F.sum("_n").alias("_predicted"))
    classes = per_label.join(per_pred, "_c", "left").fillna(0, ["_predicted"])
    prec = F.when(F.col("_predicted") > 0, F.col("_correct") / F.col("_predicted")).otherwise(F.lit(0.0))
    rec = F.col("_correct") / F.col("_support")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    scored = classes.select("_support", "_correct", prec.alias("_p"), rec.alias("_r"), f1.alias("_f"))
    n = F.sum("_support")
    return scored.agg(
        n.alias("n"),
        safe_div(F.sum("_correct").cast("double"), n.cast("double")).alias("accuracy"),
        safe_div(F.sum(F.col("_p") * F.col("_support")), n.cast("double")).alias("precision"),
        safe_div(F.sum(F.col("_r") * F.col("_support")), n.cast("double")).alias("recall"),
        safe_div(F.sum(F.col("_f") * F.col("_support")), n.cast("double")).alias("f1"),
    ).select(F.col("n").cast("long"), "accuracy", "precision", "recall", "f1")


def roc_curve(pairs: DataFrame, label: str = "label", score: str = "p") -> DataFrame:
    """Exact ROC points at every distinct score and the exact AUC (ties count one half).

    Counts per distinct score are running-summed from the highest score down
    with a distributed prefix sum; AUC sums, over scores, positives at the score
    times negatives strictly below plus half the negatives at the same score.
    """
    per_score = pairs.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    cum = descending_prefix_sums(per_score, "threshold", ["pos", "neg"])
    totals = per_score.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    with_totals = cum.crossJoin(F.broadcast(totals))
    auc_part = F.col("pos") * (F.col("_N") - F.col("cum_neg") + 0.5 * F.col("neg"))
    auc = with_totals.agg(F.sum(auc_part).alias("_num"), F.first("_P").alias("_P2"), F.first("_N").alias("_N2")).select(
        F.when((F.col("_P2") > 0) & (F.col("_N2") > 0), F.col("_num") / (F.col("_P2") * F.col("_N2"))).alias("auc")
    )
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return with_totals.crossJoin(F.broadcast(auc)).select(
        F.col("threshold").cast("double"),
        F.when(both, F.col("cum_neg") / F.col("_N")).alias("fpr"),
        F.when(both, F.col("cum_pos") / F.col("_P")).alias("tpr"),
        F.when(both, F.col("auc")).alias("auc"),
    )


def harmonic_tail(r: F.Column, k: int) -> F.Column:
    """sum_{i=r}^{k} 1/i for 1 <= r <= k."""
    return F.aggregate(F.sequence(r, F.lit(k)), F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / i)


def ranking_metrics(
    lists: DataFrame,
    relevant: DataFrame,
    k: int = 10,
    list_id: str = "recommendation_id",
    user_col: str = "user_id",
    items_col: str = "items",
    item_col: str = "item_id",
) -> DataFrame:
    """Precision, recall, average precision (mean over every cut-off 1..k) and reciprocal rank at k per list.

    ``lists`` holds one array of item ids per list in served order; an item
    repeated in a list counts only at its first position. ``relevant`` holds
    (user, item) pairs.
    """
    exploded = lists.select(list_id, user_col, F.posexplode(items_col).alias("_pos", item_col))
    first = exploded.groupBy(list_id, user_col, item_col).agg((F.min("_pos") + 1).alias("_r")).filter(F.col("_r") <= k)
    rel = relevant.select(user_col, item_col, F.lit(True).alias("_rel"))
    hits = first.join(rel, [user_col, item_col]).groupBy(list_id).agg(
        F.count(F.lit(1)).alias("_hits"),
        F.sum(harmonic_tail(F.col("_r").cast("int"), k)).alias("_ap"),
        F.min("_r").alias("_first"),
    )
    rel_count = relevant.groupBy(user_col).agg(F.count(F.lit(1)).alias("_nrel"))
    out = lists.select(list_id, user_col).join(hits, list_id, "left").join(rel_count, user_col, "left")
    h = F.coalesce(F.col("_hits"), F.lit(0))
    return out.select(
        list_id,
        user_col,
        h.cast("int").alias("hits"),
        (h / F.lit(float(k))).alias("precision_at_k"),
        F.when(F.col("_nrel") > 0, h / F.col("_nrel")).alias("recall_at_k"),
        (F.coalesce(F.col("_ap"), F.lit(0.0)) / F.lit(float(k))).alias("average_precision"),
        F.coalesce(F.lit(1.0) / F.col("_first"), F.lit(0.0)).alias("reciprocal_rank"),
    )


def histogram_with_residuals(pairs: DataFrame, bins: int = 50, y: str = "y", p: str = "p") -> DataFrame:
    """Equal-width bins of predictions over [min, max] (left-closed, last holds the max), with residual means."""
    spark = pairs.sparkSession
    stats = pairs.agg(F.min(p).alias("_lo"), F.max(p).alias("_hi")).filter(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((F.col(p) - F.col("_lo")) / width) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.lit(bins), raw.cast("int")))
    counted = (
        pairs.crossJoin(F.broadcast(stats))
        .withColumn("bin", b.cast("int"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(F.col(y) - F.col(p)).alias("mean_residual"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return grid.join(counted, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lower"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean_residual",
    )
