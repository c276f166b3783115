"""Neural ranking jobs: like classifier, rating regressor and triplet embeddings, trained data-parallel on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.operators import factors as fx
from ranklane.operators import neural
from ranklane.plans.exports import assign_split
from ranklane.plans.models import rating_matrix

LIKE_THRESHOLD = 4.0


def _examples(spark: SparkSession, base_dir: str, label: F.Column) -> tuple[DataFrame, DataFrame]:
    matrix = rating_matrix(spark, base_dir).select(F.col("user_id").alias("u"), F.col("item_id").alias("i"), "rating")
    split = assign_split(matrix.withColumn("_pair", F.concat_ws(":", "u", "i")), "_pair", (("train", 0.9), ("validation", 0.1)))
    rows = split.select("u", "i", label.alias("y"), "split")
    return rows.filter(F.col("split") == "train").drop("split"), rows.filter(F.col("split") == "validation").drop("split")


def neural_classifier_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-tower 50-d embeddings -> ReLU 128/64/32 (dropout 0.2, batch normalisation) -> sigmoid on liked labels; early stopping.

    Returns the per-epoch training and validation loss, validation accuracy and the best epoch; epoch -1 answers the average label.
    """
    train, valid = _examples(spark, base_dir, (F.col("rating") >= LIKE_THRESHOLD).cast("double"))
    cfg = neural.MlpConfig(hidden=(128, 64, 32), dropout=0.2, output="sigmoid", epochs=5, patience=2, normalise=True)
    _, _, history, _ = neural.train_mlp(train, valid, cfg)
    return history


def neural_regressor_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings -> ReLU 128/64 (dropout 0.3) -> linear rating prediction under squared error; early stopping."""
    train, valid = _examples(spark, base_dir, F.col("rating"))
    cfg = neural.MlpConfig(hidden=(128, 64), dropout=0.3, output="linear", epochs=5, patience=2, lr=0.005)
    _, _, history, _ = neural.train_mlp(train, valid, cfg)
    return history.drop("validation_accuracy")


def _triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, liked item, other item): each liked rating paired with one hashed other item (never the liked one)."""
    matrix = rating_matrix(spark, base_dir)
    codes = fx.dense_index(matrix, "item_id", "code")
    n_items = codes.agg(F.max("code").alias("_m")).select((F.col("_m") + 1).alias("_n"))
    liked = matrix.filter(F.col("rating") >= LIKE_THRESHOLD).select(F.col("user_id").alias("u"), F.col("item_id").alias("pos"))
    liked = liked.join(codes.withColumnRenamed("item_id", "pos").withColumnRenamed("code", "_pos_code"), "pos").crossJoin(F.broadcast(n_items))
    pick = F.pmod(F.xxhash64("u", "pos", F.lit(42)), F.col("_n") - 1)
    neg_code = F.when(pick >= F.col("_pos_code"), pick + 1).otherwise(pick).cast("int")
    with_neg = liked.withColumn("_neg_code", neg_code).filter(F.col("_n") > 1)
    return with_neg.join(codes.withColumnRenamed("code", "_neg_code").withColumnRenamed("item_id", "neg"), "_neg_code").select("u", "pos", "neg")


def triplet_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and item embeddings from margin-1 triplet loss; the trained embeddings are scored on held-out triples.

    Returns the training history with the held-out share of triples where the
    liked item is closer to the user than the other item, before and after training.
    """
    triples = _triples(spark, base_dir)
    split = assign_split(triples.withColumn("_k", F.concat_ws(":", "u", "pos")), "_k", (("train", 0.8), ("test", 0.2))).drop("_k")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    users = fx.init_factors(triples, "u", 16, 42, "normal")
    items = fx.init_factors(triples.select(F.col("pos").alias("i")).unionByName(triples.select(F.col("neg").alias("i"))), "i", 16, 43, "normal")
    before = _closer_share(test, users, items)
    users2, items2, history = neural.triplet_train(train, users, items, epochs=5, lr=0.5)
    after = _closer_share(test, users2, items2)
    return history.withColumn("heldout_closer_share_before", F.lit(before)).withColumn("heldout_closer_share_after", F.lit(after))


def _closer_share(triples: DataFrame, users: DataFrame, items: DataFrame) -> float | None:
    j = (
        triples.join(users.withColumnRenamed("features", "_u"), "u")
        .join(items.withColumnRenamed("i", "pos").withColumnRenamed("features", "_p"), "pos")
        .join(items.withColumnRenamed("i", "neg").withColumnRenamed("features", "_n"), "neg")
    )
    dp = F.zip_with("_u", "_p", lambda a, b: a - b)
    dn = F.zip_with("_u", "_n", lambda a, b: a - b)
    row = j.agg(F.avg((fx.dot(dp, dp) < fx.dot(dn, dn)).cast("double")).alias("s")).first()
    return float(row["s"]) if row["s"] is not None else None
