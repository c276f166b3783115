"""Latent-factor model jobs: ALS personalisation, implicit ALS, gradient-trained factors and factor-space ranking."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import spread_rows, top_k
from ranklane.operators import factors as fx
from ranklane.operators.cleaning import standardize_text
from ranklane.operators.ratings import current_ratings
from ranklane.operators.vectors import indexed_neighbours
from ranklane.operators.warehouse import latest_row_per_key
from ranklane.plans.exports import assign_split
from ranklane.session import materialize, new_output_path
from ranklane.sources import read_table

TOP_N = 10
AUDIENCE = 100  # users returned for each new item
RMSE_TUNING_THRESHOLD = 1.0


def rating_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings (in range, latest per pair) as ``user_id, item_id, rating``."""
    return current_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "item_id", "rating")


def _rank_recommendations(recs: DataFrame, users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """ALS recommendation arrays mapped back to source ids and ranked (score desc, item id asc)."""
    flat = recs.select("uidx", F.explode("recommendations").alias("_r")).select("uidx", "_r.iidx", F.col("_r.rating").cast("double").alias("score"))
    mapped = flat.join(users, "uidx").join(items, "iidx").select("user_id", "item_id", "score")
    ranked = top_k(mapped, ["user_id"], [F.round("score", fx.TIE_DIGITS).desc(), F.col("item_id").asc()], n)
    return ranked.select("user_id", "item_id", "score", F.col("rank").cast("int"))


def als_personalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personalisation job: explicit ALS (rank 10, 20 iterations, reg 0.1) on catalogue-backed ratings.

    Steps: whole-row de-duplication, null and out-of-range ratings dropped,
    latest rating per pair, items restricted to the catalogue, seeded 80/20
    split, fit, test RMSE with a tuning flag above 1.0, factor tables and top-10
    recommendations per training user written as Parquet.
    """
    raw = read_table(spark, base_dir, "ratings").dropDuplicates(["rating_id"]).filter(F.col("rating").isNotNull())
    matrix = current_ratings(raw).select("user_id", "item_id", "rating")
    catalog = read_table(spark, base_dir, "products").select("item_id").distinct()
    matrix = matrix.join(catalog, "item_id", "left_semi")
    split = assign_split(matrix.withColumn("_pair", F.concat_ws(":", "user_id", "item_id")), "_pair", (("train", 0.8), ("test", 0.2)))
    train = split.filter(F.col("split") == "train").drop("split", "_pair")
    test = split.filter(F.col("split") == "test").drop("split", "_pair")
    model, users, items = fx.fit_als(train, rank=10, max_iter=20, reg=0.1)
    coded_test = test.join(users, "user_id").join(items, "item_id")
    predictions = model.transform(coded_test.select("uidx", "iidx", F.col("rating").cast("float").alias("r")))
    rmse = RegressionEvaluator(metricName="rmse", labelCol="r", predictionCol="prediction").evaluate(predictions) if predictions.limit(1).count() else None
    out = new_output_path(spark, "als_personalization")
    user_factors, item_factors = fx.als_factor_tables(model, users, items)
    user_factors.write.mode("errorifexists").parquet(f"{out}/model/user_factors")
    item_factors.write.mode("errorifexists").parquet(f"{out}/model/item_factors")
    spark.createDataFrame(
        [(rmse, rmse is not None and rmse > RMSE_TUNING_THRESHOLD)], "test_rmse double, needs_tuning boolean"
    ).write.mode("errorifexists").parquet(f"{out}/report")
    recs = _rank_recommendations(model.recommendForAllUsers(TOP_N), users, items, TOP_N)
    recs.write.mode("errorifexists").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def implicit_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction counts per (user, item) from parseable interaction envelopes, each event id once."""
    msgs = spread_rows(read_table(spark, base_dir, "bus_messages")).filter(F.col("topic") == "interaction-topic")
    v = F.try_parse_json(F.col("payload"))
    parsed = msgs.select(
        F.variant_get(v, "$.event_id", "string").alias("event_id"),
        F.variant_get(v, "$.event_type", "string").alias("event_type"),
        F.try_variant_get(v, "$.user_id", "string").try_cast("bigint").alias("user_id"),
        F.try_variant_get(v, "$.metadata.item_id", "string").try_cast("bigint").alias("item_id"),
        F.try_variant_get(v, "$.metadata.interaction_type", "string").alias("interaction_type"),
    ).filter(
        F.col("event_id").isNotNull() & (F.col("event_type") == "interaction")
        & F.col("interaction_type").isin("click", "view", "like") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )
    once = parsed.dropDuplicates(["event_id"])
    return once.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("double").alias("strength"))


def als_implicit_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implicit-feedback ALS (rank 15, 25 iterations, reg 0.2) on interaction counts; top 10 per user."""
    signals = implicit_signals(spark, base_dir)
    model, users, items = fx.fit_als(signals, rank=15, max_iter=25, reg=0.2, implicit=True, rating_col="strength")
    out = new_output_path(spark, "als_implicit")
    user_factors, item_factors = fx.als_factor_tables(model, users, items)
    user_factors.write.mode("errorifexists").parquet(f"{out}/model/user_factors")
    item_factors.write.mode("errorifexists").parquet(f"{out}/model/item_factors")
    recs = _rank_recommendations(model.recommendForAllUsers(TOP_N), users, items, TOP_N)
    recs.write.mode("errorifexists").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def _als_factors(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    matrix = rating_matrix(spark, base_dir)
    model, users, items = fx.fit_als(matrix, rank=10, max_iter=10, reg=0.1)
    uf, itf = fx.als_factor_tables(model, users, items)
    return matrix, uf, itf


def init_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded initial factor vectors for every rated user and item: uniform [0, 1) and normal with deviation 1/rank."""
    matrix = rating_matrix(spark, base_dir)
    parts = []
    for entity, col in (("user", "user_id"), ("item", "item_id")):
        uni = fx.init_factors(matrix, col, 10, 42, "uniform").withColumnRenamed("features", "uniform")
        nor = fx.init_factors(matrix, col, 10, 42, "normal").withColumnRenamed("features", "normal")
        parts.append(uni.join(nor, col).select(F.lit(entity).alias("entity"), F.col(col).alias("id"), "uniform", "normal"))
    return parts[0].unionByName(parts[1])


def mf_sgd_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss history of five factor trainers: mini-batch SGD, full-batch GD, confidence-weighted, scheduled, and one that updates per rating."""
    matrix = rating_matrix(spark, base_dir).withColumn("confidence", F.when(F.col("rating") >= 4, 1.5).otherwise(1.0))
    runs = {
        "sgd": (fx.SgdConfig(epochs=5, batches=2), None),
        "full_batch_gd": (fx.SgdConfig(epochs=5, mode="gd", lr=0.01, reg=0.001), None),
        "confidence_weighted": (fx.SgdConfig(epochs=5), "confidence"),
        "scheduled": (fx.SgdConfig(epochs=8, lr_decay=0.1, reg_final=0.05, tolerance=1e-3, patience=2), None),
        "per_rating": (fx.SgdConfig(epochs=5, mode="per_rating"), None),
    }
    parts = []
    for name, (cfg, weight) in runs.items():
        _, _, hist = fx.train_factors(matrix, cfg, weight_col=weight)
        parts.append(hist.withColumn("variant", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("variant", "epoch", "learning_rate", "regularization", "loss", "rmse")


def mf_loss_and_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dot-product and biased scores of every rated pair from trained factors, with the model's loss attached."""
    matrix = rating_matrix(spark, base_dir)
    users, items, _ = fx.train_factors(matrix, fx.SgdConfig(epochs=5))
    loss = fx.factor_loss(matrix, users, items, reg=0.02).select(
        F.col("sse").alias("squared_error"), F.col("loss").alias("regularized_loss"), "rmse"
    )
    scored = fx.biased_scores(matrix, matrix, users, items)
    return scored.crossJoin(F.broadcast(loss)).select(
        "user_id", "item_id", "rating", "score", "biased_score", "squared_error", "regularized_loss", "rmse"
    )


def mf_recommend_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 items per user by factor dot product, excluding items the user already rated."""
    matrix, uf, itf = _als_factors(spark, base_dir)
    return fx.blocked_top_k(uf, itf, TOP_N, "user_id", "item_id", "user_id", "item_id", exclude=matrix.select("user_id", "item_id"))


def mf_recommend_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 users per item by factor dot product."""
    _, uf, itf = _als_factors(spark, base_dir)
    return fx.blocked_top_k(itf, uf, TOP_N, "item_id", "user_id", "item_id", "user_id")


def similar_items_by_embedding(spark: SparkSession, base_dir: str, exact: bool = False) -> DataFrame:
    """Top 10 most similar other items per item by cosine of the learned item vectors.

    Searched through an index of cells that finds nine in ten of the nearest items or more; ``exact`` compares all pairs.
    """
    _, _, itf = _als_factors(spark, base_dir)
    unit = materialize(fx.normalise(itf), "item_vectors")
    if not exact:
        return indexed_neighbours(unit, TOP_N, "item_id", "similar_item_id")
    return fx.blocked_top_k(unit, unit.withColumnRenamed("item_id", "other_id"), TOP_N, "item_id", "other_id",
                            "item_id", "similar_item_id", include_self=False)


def recommend_from_similar_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items scored by the ratings of the 10 nearest users in factor space (cosine), top 10 per user.

    score(u, i) = sum s(u,v) r_vi / sum s(u,v) over neighbours v who rated i,
    kept only where that weight sum is positive; items the user rated stay.
    """
    matrix, uf, _ = _als_factors(spark, base_dir)
    unit = fx.normalise(uf)
    neighbours = fx.blocked_top_k(unit, unit.withColumnRenamed("user_id", "other_id"), TOP_N, "user_id", "other_id",
                                  "user_id", "neighbor_id", include_self=False)
    rated = matrix.select(F.col("user_id").alias("neighbor_id"), "item_id", "rating")
    agg = neighbours.join(rated, "neighbor_id").groupBy("user_id", "item_id").agg(
        F.sum(F.col("score") * F.col("rating")).alias("_num"), F.sum("score").alias("_den")
    ).filter(F.col("_den") > 0).withColumn("score", F.col("_num") / F.col("_den"))
    ranked = top_k(agg, ["user_id"], [F.round("score", fx.TIE_DIGITS).desc(), F.col("item_id").asc()], TOP_N)
    return ranked.select("user_id", "item_id", "score", F.col("rank").cast("int"))


def maintain_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply change tables to trained user and item factors; each vector that is left, with its last change.

    Factors are trained on four fifths of the ratings. The others continue the
    training: ids they add are inserted, ids they rate again get their new
    vectors. Banned shoppers and discontinued items are deleted. Each change is
    checked against the rank, and a delete wins over other changes to its id.
    """
    matrix = rating_matrix(spark, base_dir)
    split = assign_split(matrix.withColumn("_pair", F.concat_ws(":", "user_id", "item_id")), "_pair", (("train", 0.8), ("test", 0.2)))
    train, later = (split.filter(F.col("split") == part).select("user_id", "item_id", "rating") for part in ("train", "test"))
    old = fx.als_factor_tables(*fx.fit_als(train, rank=10, max_iter=10, reg=0.1))
    new = fx.train_factors(later, fx.SgdConfig(epochs=1), users=old[0], items=old[1])[:2]
    gone = (
        read_table(spark, base_dir, "shoppers").filter(standardize_text("status") == "banned"),
        read_table(spark, base_dir, "products").filter(standardize_text("status") == "discontinued"),
    )
    parts = []
    for entity, key, before, after, deleted in zip(("user", "item"), ("user_id", "item_id"), old, new, gone):
        known = before.select(key, F.lit("replace").alias("op"))
        changed = after.join(later.select(key).distinct(), key, "left_semi").join(known, key, "left").fillna("insert", ["op"])
        present = before.select(key).unionByName(after.select(key)).distinct()
        deletes = deleted.select(key).distinct().join(present, key, "left_semi").select(key, F.lit(None).cast("array<double>").alias("features"), F.lit("delete").alias("op"))
        changes = changed.join(deletes.select(key), key, "left_anti").unionByName(deletes)
        kept, rejects = fx.apply_factor_changes(before, changes, key, 10)
        applied = changes.join(rejects.select(key), key, "left_anti").select(key, "op")
        parts.append(kept.join(applied, key, "left").select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), "features", F.coalesce("op", F.lit("unchanged")).alias("last_change"), F.size("features").alias("rank")
        ))
    return parts[0].unionByName(parts[1])


def export_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned user and item vectors written as tables keyed by the source ids, and read back."""
    _, uf, itf = _als_factors(spark, base_dir)
    out = new_output_path(spark, "embeddings")
    uf.write.mode("errorifexists").parquet(f"{out}/user_embeddings")
    itf.write.mode("errorifexists").parquet(f"{out}/item_embeddings")
    users = spark.read.parquet(f"{out}/user_embeddings").select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "features")
    items = spark.read.parquet(f"{out}/item_embeddings").select(F.lit("item").alias("entity"), F.col("item_id").alias("id"), "features")
    return users.unionByName(items)


def _mean_vector(rank: int) -> list:
    """Aggregates averaging each position of ``features`` into ``_f0`` .. ``_f<rank-1>``."""
    return [F.avg(F.col("features")[k]).alias(f"_f{k}") for k in range(rank)]


def _vector(rank: int):
    return F.array(*[F.col(f"_f{k}") for k in range(rank)])


def cold_start_new_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """For catalogue items nobody has rated, up to ``AUDIENCE`` users whose predicted rating is highest and above the mean.

    A new item gets the mean learned vector of the rated items in its category
    (the mean of all item vectors when its category has none). All users are
    scored, in blocks; each item keeps its best ones.
    """
    matrix, uf, itf = _als_factors(spark, base_dir)
    catalog = latest_row_per_key(read_table(spark, base_dir, "products").select("item_id", "category_id", "updated_at"), "item_id", ["updated_at"])
    new_items = catalog.join(matrix.select("item_id").distinct(), "item_id", "left_anti")
    rated = itf.join(catalog, "item_id")
    rank = 10
    by_cat = rated.groupBy("category_id").agg(*_mean_vector(rank)).select("category_id", _vector(rank).alias("_cat"))
    overall = itf.agg(*_mean_vector(rank)).select(_vector(rank).alias("_all"))
    vectors = new_items.join(by_cat, "category_id", "left").crossJoin(F.broadcast(overall)).select(
        "item_id", F.coalesce("_cat", "_all").alias("features")
    )
    mu = float(matrix.agg(F.avg("rating")).first()[0])
    pairs = fx.blocked_top_k(vectors, uf, AUDIENCE, "item_id", "user_id", "item_id", "user_id", threshold=mu)
    return pairs.select("item_id", "user_id", F.col("score").alias("predicted_rating"))
