"""Model lifecycle jobs: validation, tuning, training with reuse, promotion, warm starts and scoring."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import latest_by
from ranklane.operators import factors as fx
from ranklane.operators import knn
from ranklane.operators import neural
from ranklane.operators.events import first_copies, valid_events
from ranklane.operators.ratings import current_ratings
from ranklane.operators.warehouse import latest_row_per_key
from ranklane.plans.exports import assign_split, split_unit
from ranklane.plans.models import rating_matrix
from ranklane.session import checkpoint_root, materialize, new_output_path
from ranklane.sources import read_table
from ranklane.streaming import bus

FOLDS = 5
SEED = 42
#: Trials of a settings search that run side by side, so that their small steps fill the cluster.
TRIALS_AT_ONCE = 4


def _fit(ratings: DataFrame, rank: int = 10, reg: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """User and item factors of explicit ALS, keyed by the source ids."""
    return fx.als_factor_tables(*fx.fit_als(ratings.select("user_id", "item_id", "rating"), rank=rank, max_iter=10, reg=reg))


def _held_out_rmse(test: DataFrame, users: DataFrame, items: DataFrame) -> tuple[int, float | None]:
    """Pairs that both factor tables know, and the root mean squared error on them."""
    row = fx.score_pairs(test, users, items).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("rating") - F.col("score")) ** 2)).alias("rmse")).first()
    return int(row["n"]), row["rmse"]


def _save_factors(users: DataFrame, items: DataFrame, path: str) -> None:
    users.write.mode("errorifexists").parquet(f"{path}/users")
    items.write.mode("errorifexists").parquet(f"{path}/items")


def _load_factors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")


def _rows_so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An appended table, or no rows where nothing has been written yet."""
    return spark.read.schema(schema).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], schema)


def _saved_or_new(spark: SparkSession, home: str, key: str, fit: Callable[[], tuple[DataFrame, DataFrame]]) -> tuple[str, bool]:
    """The path of the factors registered under ``key``, fitted and saved first if there are none, and whether they were there.

    A model is registered after all its tables are written, so a run that stops halfway leaves nothing that is reused.
    """
    registry, schema = f"{home}/registry", "key string, path string"
    found = _rows_so_far(spark, registry, schema).filter(F.col("key") == key).agg(F.min("path")).first()[0]
    if found:
        return found, True
    path = new_output_path(spark, "models")
    _save_factors(*fit(), path)
    spark.createDataFrame([(key, path)], schema).write.mode("append").parquet(registry)
    return path, False


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out RMSE of explicit ALS over five rating-level folds, each fitted fresh, with the mean over folds."""
    matrix = rating_matrix(spark, base_dir)
    fold = (split_unit(F.concat_ws(":", "user_id", "item_id"), SEED) * FOLDS).cast("int")
    data = materialize(matrix.withColumn("fold", fold), "cv_folds")
    rows = []
    for k in range(FOLDS):
        n, rmse = _held_out_rmse(data.filter(F.col("fold") == k), *_fit(data.filter(F.col("fold") != k)))
        rows.append((k, n, rmse))
    folds = spark.createDataFrame(rows, "fold int, n_test long, rmse double")
    return folds.crossJoin(folds.agg(F.avg("rmse").alias("mean_rmse")))


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of ALS, gradient-trained factors and embedding networks over a grid of settings.

    ALS varies rank and regularisation; factors the learning rate and batches per epoch; networks the embedding size,
    dropout, batch size and epochs. One row per trial, with ``is_best`` on the lowest error.
    """
    matrix = rating_matrix(spark, base_dir)
    split = materialize(assign_split(matrix.withColumn("_pair", F.concat_ws(":", "user_id", "item_id")), "_pair").drop("_pair"), "grid_split")
    train = split.filter(F.col("split") == "train").drop("split")
    valid = split.filter(F.col("split") == "validation").drop("split")
    examples, checks = (rows.select(F.col("user_id").alias("u"), F.col("item_id").alias("i"), F.col("rating").alias("y")) for rows in (train, valid))

    def als(rank: int, reg: float) -> list[dict]:
        rmse = _held_out_rmse(valid, *_fit(train, rank, reg))[1]
        return [{"model": "als", "rank": rank, "regularization": reg, "epochs": 10, "validation_rmse": rmse}]

    def sgd(lr: float, batches: int) -> list[dict]:
        users, items, _ = fx.train_factors(train, fx.SgdConfig(rank=10, epochs=3, lr=lr, reg=0.02, batches=batches))
        rmse = _held_out_rmse(valid, users, items)[1]
        return [{"model": "sgd", "rank": 10, "learning_rate": lr, "regularization": 0.02, "batches": batches, "epochs": 3, "validation_rmse": rmse}]

    def network(size: int, dropout: float, batch: int) -> list[dict]:
        cfg = neural.MlpConfig(hidden=(32,), embedding_dim=size, dropout=dropout, batch_size=batch, output="linear", lr=0.005, epochs=2)
        return [{
            "model": "network", "learning_rate": cfg.lr, "regularization": cfg.l2, "embedding_size": size, "dropout": dropout,
            "batch_size": batch, "epochs": epoch["epoch"] + 1, "validation_rmse": epoch["validation_loss"] ** 0.5,
        } for epoch in neural.train_mlp(examples, checks, cfg)[2].filter("epoch >= 0").collect()]  # one row per epoch

    grid = [
        *(partial(als, *x) for x in itertools.product((5, 10), (0.05, 0.1))),
        *(partial(sgd, *x) for x in itertools.product((0.05, 0.5), (1, 2))),
        *(partial(network, *x) for x in itertools.product((8, 16), (0.0, 0.2), (32, 128))),
    ]
    with ThreadPoolExecutor(TRIALS_AT_ONCE) as pool:
        done = [pool.submit(inheritable_thread_target(trial)) for trial in grid]
        trials = [row for trial in done for row in trial.result()]
    table = spark.createDataFrame(
        trials, "model string, rank int, learning_rate double, regularization double, batches int, embedding_size int, "
        "dropout double, batch_size int, epochs int, validation_rmse double"
    )
    best = table.agg(F.min("validation_rmse").alias("_best"))
    return table.crossJoin(best).withColumn("is_best", F.col("validation_rmse") == F.col("_best")).drop("_best")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def training_job(spark: SparkSession, base_dir: str, home: str | None = None) -> DataFrame:
    """Load, preprocess, split, reuse the saved model or train one, save it, evaluate it, append the report.

    Preprocessing keeps current ratings of known shoppers and catalogue items.
    Models live under ``home`` (in the shared folder unless given), keyed by a
    checksum of their training rows: the same data reuses the model, changed
    data trains a new one.
    """
    matrix = rating_matrix(spark, base_dir)
    matrix = matrix.join(read_table(spark, base_dir, "shoppers").select("user_id"), "user_id", "left_semi")
    matrix = matrix.join(read_table(spark, base_dir, "products").select("item_id"), "item_id", "left_semi")
    split = assign_split(matrix.withColumn("_pair", F.concat_ws(":", "user_id", "item_id")), "_pair").drop("_pair")
    split = materialize(split, "training_split")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    home = home or f"{checkpoint_root(spark)}/ranklane/training_job"
    checksum = F.sum(F.xxhash64("user_id", "item_id", "rating").cast("decimal(38,0)"))
    rows = train.agg(F.count(F.lit(1)).alias("n"), checksum.alias("sum")).first()
    path, reused = _saved_or_new(spark, home, f"{rows['n']}:{rows['sum']}", lambda: _fit(train))
    n, rmse = _held_out_rmse(test, *_load_factors(spark, path))
    report = spark.createDataFrame([(path, reused, n, rmse)], "model_path string, reused boolean, n_test long, test_rmse double")
    report = report.withColumn("needs_tuning", F.coalesce(F.col("test_rmse") > 1.0, F.lit(False))).withColumn("evaluated_at", F.current_timestamp())
    report.write.mode("append").parquet(f"{home}/history")
    return report


def _feedback_ratings(feedback: DataFrame) -> DataFrame:
    """Feedback rows usable as ratings: item and rating present, rating in [1, 5]."""
    return feedback.filter(F.col("item_id").isNotNull() & F.col("rating").between(1.0, 5.0)).select(
        "user_id", "item_id", F.col("rating").cast("double"), F.col("feedback_date").alias("updated_at"), F.col("feedback_id").alias("write_id")
    )


_DECISIONS = (
    "batch_id long, shared_pairs long, champion_rmse double, challenger_rmse double, promoted boolean, "
    "champion_path string, challenger_path string"
)
_DECISION_VALUES = ["shared_pairs", "champion_rmse", "challenger_rmse", "promoted", "champion_path", "challenger_path"]


def retrain_on_feedback(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Refit on training ratings plus streamed feedback; promote the new model only on strictly lower held-out RMSE.

    Every micro-batch adds its ratings to those of all earlier ones (last write
    wins per pair), refits, and compares the new model with the present champion
    on held-out pairs that both know. A promoted model is the champion of the
    next batch. A later call with the same ``out`` folder goes on from there.
    """
    out = out or new_output_path(spark, "retrain_on_feedback")
    base = current_ratings_with_ids(spark, base_dir)
    split = assign_split(base.withColumn("_pair", F.concat_ws(":", "user_id", "item_id")), "_pair", (("train", 0.8), ("test", 0.2))).drop("_pair")
    split = materialize(split, "retrain_split")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").select("user_id", "item_id", "rating")
    first, _ = _saved_or_new(spark, out, "first", lambda: _fit(train))

    def retrain(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a failure adds equal rows, which the choice of the latest write ignores.
        _feedback_ratings(batch).write.mode("append").parquet(f"{out}/feedback")
        feedback = spark.read.parquet(f"{out}/feedback")
        merged = latest_by(train.unionByName(feedback), ["user_id", "item_id"], ["updated_at", "write_id"], ["rating", "updated_at", "write_id"])
        merged = merged.join(test, ["user_id", "item_id"], "left_anti")
        earlier = _rows_so_far(spark, f"{out}/decisions", _DECISIONS).filter(F.col("promoted") & (F.col("batch_id") < batch_id))
        champion = earlier.agg(F.max_by("challenger_path", "batch_id")).first()[0] or first
        challenger = new_output_path(spark, "models")
        _save_factors(*_fit(merged), challenger)
        (old_users, old_items), (users, items) = _load_factors(spark, champion), _load_factors(spark, challenger)
        shared = test.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")
        shared = shared.join(old_users, "user_id", "left_semi").join(old_items, "item_id", "left_semi")
        n, old = _held_out_rmse(shared, old_users, old_items)
        _, new = _held_out_rmse(shared, users, items)
        decision = (batch_id, n, old, new, n > 0 and new < old, champion, challenger)
        spark.createDataFrame([decision], _DECISIONS).write.mode("append").parquet(f"{out}/decisions")

    stream = bus.stream_table(spark, base_dir, "feedback", files_per_batch)
    query = stream.writeStream.foreachBatch(retrain).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return latest_by(_rows_so_far(spark, f"{out}/decisions", _DECISIONS), ["batch_id"], ["challenger_path"], _DECISION_VALUES)


def current_ratings_with_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings with their write time and id: ``user_id, item_id, rating, updated_at, write_id``."""
    return current_ratings(read_table(spark, base_dir, "ratings")).select(
        "user_id", "item_id", "rating", F.col("rating_date").alias("updated_at"), F.col("rating_id").alias("write_id")
    )


_PHASES = "batch_id long, model_path string, phase string, epoch int, learning_rate double, regularization double, loss double, rmse double"


def continue_training(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Warm-start saved factors on new data, in batch and per stream micro-batch; returns every phase's loss history.

    Users and items that the saved factors lack start from seeded vectors. Each
    phase starts from the factors of the one before it. A later call with the
    same ``out`` folder goes on from the last of them, with new feedback files only.
    """
    out = out or new_output_path(spark, "continue_training")

    def train(batch_id: int, phase: str, rows: DataFrame, epochs: int) -> None:
        earlier = _rows_so_far(spark, f"{out}/phases", _PHASES).filter(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max_by("model_path", F.struct("batch_id", "model_path"))).first()[0]
        users, items = _load_factors(spark, last) if last else (None, None)
        users, items, history = fx.train_factors(rows, fx.SgdConfig(epochs=epochs), users=users, items=items)
        path = new_output_path(spark, "models")
        _save_factors(users, items, path)
        told = history.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(path).alias("model_path"), F.lit(phase).alias("phase"), "epoch", "learning_rate", "regularization", "loss", "rmse")
        told.coalesce(1).write.mode("append").parquet(f"{out}/phases")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = _feedback_ratings(batch).select("user_id", "item_id", "rating")
        if not rows.isEmpty():
            train(batch_id, f"stream_batch_{batch_id}", rows, 1)

    done = {r["batch_id"] for r in _rows_so_far(spark, f"{out}/phases", _PHASES).filter("batch_id < 0").select("batch_id").distinct().collect()}
    if done != {-2, -1}:
        split = assign_split(rating_matrix(spark, base_dir).withColumn("_pair", F.concat_ws(":", "user_id", "item_id")), "_pair", (("old", 0.8), ("new", 0.2))).drop("_pair")
        for batch_id, phase, part, epochs in ((-2, "initial", "old", 3), (-1, "batch_warm_start", "new", 2)):
            if batch_id not in done:
                train(batch_id, phase, split.filter(F.col("split") == part).drop("split"), epochs)
    stream = bus.stream_table(spark, base_dir, "feedback", files_per_batch)
    stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    # A batch that was repeated after a failure counts once, with the model that later phases built on.
    return latest_by(_rows_so_far(spark, f"{out}/phases", _PHASES), ["phase", "epoch"], ["model_path"], ["learning_rate", "regularization", "loss", "rmse"])


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every scoring request's user against the items listed for them, with one model.

    A request asks for each distinct item that any source lists for its user, or
    for one null item. Pairs with a null or negative id are rejected. Users or
    items without ratings get the item's mean rating, or else the mean of all.
    """
    matrix = rating_matrix(spark, base_dir)
    uf, itf = _fit(matrix)
    requests = read_table(spark, base_dir, "request_log").filter(F.col("endpoint").isin("/predict", "/batch_predict"))
    listed = read_table(spark, base_dir, "candidate_scores").filter(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    accepted = F.coalesce((F.col("user_id") >= 0) & (F.col("item_id") >= 0), F.lit(False))
    known = fx.score_pairs(listed.filter(accepted), uf, itf).select("user_id", "item_id", F.col("score").alias("known"))
    means = matrix.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    overall = matrix.agg(F.coalesce(F.avg("rating"), F.lit(0.0)).alias("overall"))
    priced = listed.join(known, ["user_id", "item_id"], "left").join(means, "item_id", "left").crossJoin(F.broadcast(overall))
    priced = priced.select("user_id", "item_id", F.coalesce("known", "item_mean", "overall").cast("double").alias("predicted"))
    return requests.select("request_id", "user_id", "endpoint", F.col("ts").alias("request_ts")).join(priced, "user_id", "left").select(
        "request_id", "user_id", "item_id", "endpoint", "request_ts", F.when(accepted, "scored").otherwise("rejected").alias("status"),
        F.when(accepted, F.col("predicted")).alias("score"), F.when(accepted, "als-rank10-reg0.1").alias("model_version"),
    )


def rank_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 active catalogue items per user by factor-model score, with the score to four decimals as explanation."""
    matrix = rating_matrix(spark, base_dir)
    uf, itf = _fit(matrix)
    products = read_table(spark, base_dir, "products")
    catalog = latest_row_per_key(products.select("item_id", "is_active", "updated_at"), "item_id", ["updated_at"])
    listed = itf.join(catalog.filter(F.col("is_active") == F.lit(True)).select("item_id"), "item_id", "left_semi")
    best = fx.blocked_top_k(uf, listed, 10, "user_id", "item_id", "user_id", "item_id")
    return best.withColumn("explanation", F.format_string("%.4f", F.col("score")))


def interaction_stream_scoring(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream interaction events, join them to the catalogue and the saved factors, and append scored rows.

    The log holds every copy of a message exactly once; the result has each
    event once, by its first copy. A later call with the same ``out`` folder
    keeps the model and reads only new files.
    """
    out = out or new_output_path(spark, "interaction_scoring")
    path, _ = _saved_or_new(spark, out, "scoring", lambda: _fit(rating_matrix(spark, base_dir)))
    saved_u, saved_i = (table.withColumnRenamed("features", vec) for table, vec in zip(_load_factors(spark, path), ("_p", "_q")))
    catalog = latest_row_per_key(read_table(spark, base_dir, "products").select("item_id", "category", "price", "updated_at"), "item_id", ["updated_at"])
    events = valid_events(bus.stream_table(spark, base_dir, "bus_messages", files_per_batch)).filter(F.col("event_type") == "interaction").select(
        "event_id", F.col("user_id_text").try_cast("bigint").alias("user_id"), F.col("item_id_text").try_cast("bigint").alias("item_id"),
        "interaction_type", "event_ts", "broker_ts", "topic", "kafka_partition", "kafka_offset",
    )
    scored = (
        events.join(catalog.select("item_id", "category", F.col("price").cast("double")), "item_id")
        .join(saved_u, "user_id", "left").join(saved_i, "item_id", "left")
        .withColumn("score", F.when(F.col("_p").isNotNull() & F.col("_q").isNotNull(), fx.dot(F.col("_p"), F.col("_q"))))
        .drop("_p", "_q")
    )
    query = scored.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/scored")
    query.awaitTermination()
    return first_copies(spark.read.parquet(f"{out}/scored"))


def recommend_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-neighbour predictions times the user's smoothed preference for the item's category; best five unseen.

    weight(u, c) = (u's ratings in category c + 1) / (u's ratings + number of categories).
    """
    matrix = rating_matrix(spark, base_dir)
    catalog = latest_row_per_key(read_table(spark, base_dir, "products").select("item_id", "category_id", "updated_at"), "item_id", ["updated_at"])
    scores = knn.user_knn_scores(knn.user_neighbours(matrix, k=5), matrix)
    n_cat = catalog.agg(F.countDistinct("category_id").alias("_c"))
    per_cat = matrix.join(catalog, "item_id").groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("_uc"))
    per_user = matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u"))
    weighted = (
        scores.join(catalog.select("item_id", "category_id"), "item_id", "left")
        .join(per_cat, ["user_id", "category_id"], "left").join(per_user, "user_id", "left").crossJoin(F.broadcast(n_cat))
        .withColumn("weight", (F.coalesce("_uc", F.lit(0)) + 1) / (F.coalesce("_u", F.lit(0)) + F.col("_c")))
        .withColumn("weighted_score", F.col("score") * F.col("weight"))
    )
    recs = knn.recommend_unseen(weighted.select("user_id", "item_id", "weighted_score"), matrix, n=5, score_col="weighted_score")
    return recs


def model_tables_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour, factor and embedding tables saved under a version folder, reloaded and compared row for row."""
    matrix = rating_matrix(spark, base_dir)
    tables = {
        "user_neighbors": knn.user_neighbours(matrix, k=5),
        "user_factors": fx.init_factors(matrix, "user_id", 10, SEED, "normal"),
        "item_embeddings": fx.normalise(fx.init_factors(matrix, "item_id", 10, SEED, "uniform")),
    }
    version = new_output_path(spark, "model_versions")
    rows = []
    for name, table in tables.items():
        table = materialize(table, name)  # the search for neighbours runs once, not again for every comparison
        table.write.mode("errorifexists").parquet(f"{version}/{name}")
        back = spark.read.parquet(f"{version}/{name}")
        diff = back.exceptAll(table).count() + table.exceptAll(back).count()
        rows.append((name, f"{version}/{name}", back.count(), diff == 0))
    return spark.createDataFrame(rows, "table_name string, path string, rows long, unchanged boolean")
