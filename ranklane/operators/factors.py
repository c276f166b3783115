"""Latent-factor models kept in DataFrames: ID dictionaries, initialisation, synchronous SGD, scoring and top-N.

Factor tables are ``(id, features ARRAY<DOUBLE>)``. Training steps are joins and
grouped sums, so they run distributed; each iteration's factors are
written as tables in the shared folder, which cuts the lineage. All-pairs scoring (top-N items
per user, similar items) multiplies blocks of factors in NumPy inside
``applyInPandas`` and keeps only a top-k per block, never materialising every
pair as a row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.functions.arrays import best_per_row
from ranklane.functions.frames import top_k
from ranklane.operators.strata import block_count, update_per_rating
from ranklane.session import ensure_checkpoint_dir, materialize

TIE_DIGITS = 12
_TWO_53 = float(2**53)


def dense_index(ids: DataFrame, col: str, out: str = "idx", buckets: int = 64) -> DataFrame:
    """Dictionary from distinct non-null ``col`` values to dense int codes 0..n-1.

    Distinct ids are hashed into buckets; bucket sizes give each bucket an
    offset, and a window inside each bucket numbers its ids. No task ever sees
    more than one bucket, unlike a global ``row_number``.
    """
    d = ids.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    sizes = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    numbered = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    return numbered.join(F.broadcast(offsets), "_b").select(col, (F.col("_off") + F.col("_rn") - 1).cast("int").alias(out))


def _unit(id_col: Column, k: Column, seed: int, salt: int) -> Column:
    """A uniform [0, 1) number from a hash of (id, k, seed, salt)."""
    h = F.xxhash64(id_col, k, F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def init_factors(ids: DataFrame, col: str, rank: int, seed: int = 42, distribution: str = "uniform") -> DataFrame:
    """Deterministic factor vectors per distinct id: uniform [0, 1) or normal with deviation 1/rank.

    Every value is a hash of (id, position, seed), so the same id always gets
    the same vector regardless of partitioning.
    """
    idc = F.col(col)
    ks = F.sequence(F.lit(0), F.lit(rank - 1))
    if distribution == "uniform":
        vec = F.transform(ks, lambda k: _unit(idc, k, seed, 0))
    elif distribution == "normal":
        vec = F.transform(
            ks,
            lambda k: F.sqrt(-2.0 * F.log(F.lit(1.0) - _unit(idc, k, seed, 1))) * F.cos(2 * math.pi * _unit(idc, k, seed, 2)) / F.lit(float(rank)),
        )
    else:
        raise ValueError(f"unknown distribution {distribution!r}")
    return ids.select(col).filter(idc.isNotNull()).distinct().select(col, vec.alias("features"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def by_shuffle(table: DataFrame) -> DataFrame:
    """``table``, to be joined where its rows lie: training joins a table per entity in every step, and a broadcast would send each through the driver."""
    return table.hint("merge")


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """p . q for each (user, item) pair with both vectors; adds ``score``."""
    u = users.select(user_col, F.col("features").alias("_p"))
    i = items.select(item_col, F.col("features").alias("_q"))
    return pairs.join(by_shuffle(u), user_col).join(by_shuffle(i), item_col).withColumn("score", dot(F.col("_p"), F.col("_q"))).drop("_p", "_q")


def factor_loss(ratings: DataFrame, users: DataFrame, items: DataFrame, reg: float = 0.0,
                user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating") -> DataFrame:
    """One row: squared error sum, RMSE over scored ratings, and the loss with reg * (|P|^2 + |Q|^2)."""
    scored = score_pairs(ratings, users, items, user_col, item_col)
    err = F.col(rating_col) - F.col("score")
    sse = scored.agg(F.sum(err * err).alias("sse"), F.count(F.lit(1)).alias("n"))
    norms = users.agg(F.sum(dot(F.col("features"), F.col("features"))).alias("_pu")).crossJoin(
        items.agg(F.sum(dot(F.col("features"), F.col("features"))).alias("_qi"))
    )
    return sse.crossJoin(norms).select(
        "sse", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sse") + F.lit(reg) * (F.coalesce("_pu", F.lit(0.0)) + F.coalesce("_qi", F.lit(0.0)))).alias("loss"),
    )


def biased_scores(pairs: DataFrame, ratings: DataFrame, users: DataFrame, items: DataFrame,
                  user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating") -> DataFrame:
    """mu + b_u + b_i + p . q with b_u, b_i the observed user and item means minus mu."""
    mu = ratings.agg(F.avg(rating_col).alias("_mu"))
    bu = ratings.groupBy(user_col).agg(F.avg(rating_col).alias("_bu"))
    bi = ratings.groupBy(item_col).agg(F.avg(rating_col).alias("_bi"))
    scored = score_pairs(pairs, users, items, user_col, item_col).crossJoin(F.broadcast(mu))
    scored = scored.join(bu, user_col, "left").join(bi, item_col, "left")
    return scored.withColumn(
        "biased_score",
        F.col("_mu") + F.coalesce(F.col("_bu") - F.col("_mu"), F.lit(0.0)) + F.coalesce(F.col("_bi") - F.col("_mu"), F.lit(0.0)) + F.col("score"),
    ).drop("_mu", "_bu", "_bi")


def sum_vectors(rows: DataFrame, key: str, vec: str, rank: int, weight: str | None = None, count: str | None = None) -> DataFrame:
    """Per key, the element-wise sum of ``weight * vec`` as ``_g`` and the number of rows (or the sum of ``count``) as ``_n``.

    One sum per vector position, so every task adds up its own rows before the shuffle.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    sums = rows.groupBy(key).agg(
        F.sum(F.col(count)).alias("_n") if count else F.count(F.lit(1)).alias("_n"),
        *[F.sum(w * F.col(vec)[k]).alias(f"_s{k}") for k in range(rank)],
    )
    return sums.select(key, F.array(*[F.col(f"_s{k}") for k in range(rank)]).alias("_g"), "_n")


@dataclass
class SgdConfig:
    """Options of the synchronous factor trainer.

    ``mode``: "sgd" applies p += lr * (sum e q - reg n p) per step (per-rating
    updates summed over a batch); "gd" applies the full-batch gradient 2 sum e q
    without reg, then shrinks every vector by (1 - reg); "per_rating" moves both
    vectors after every single rating, in blocks that share no user or item.
    ``average`` divides each entity's summed update by its number of ratings in
    the batch, which keeps hot items from diverging.
    ``lr_decay``: lr_t = lr_{t-1} / (1 + lr_decay * t), compounding.
    ``reg_final``: reg ramps linearly from ``reg`` to ``reg_final`` over the epochs.
    Early stopping: stop after ``patience`` consecutive epochs whose loss changed by less than ``tolerance``.
    """

    rank: int = 10
    epochs: int = 10
    lr: float = 0.05
    reg: float = 0.02
    mode: str = "sgd"
    average: bool = True
    batches: int = 1
    lr_decay: float = 0.0
    reg_final: float | None = None
    tolerance: float | None = None
    patience: int = 5
    seed: int = 42
    init: str = "normal"
    history: list = field(default_factory=list)


def train_factors(ratings: DataFrame, cfg: SgdConfig, weight_col: str | None = None,
                  user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating",
                  users: DataFrame | None = None, items: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Synchronous distributed gradient training of user and item factors.

    Returns (user factors, item factors, loss history). Each step joins the
    batch's ratings with both factor tables, computes errors, sums the gradient
    vectors per entity and writes the updated tables through a reliable
    table write. Pass ``users``/``items`` to warm-start from saved factors; ids
    they lack start from seeded vectors.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    data = ratings.select(
        F.col(user_col).alias("u"), F.col(item_col).alias("i"), F.col(rating_col).cast("double").alias("r"),
        (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("w"),
    ).withColumn("_batch", F.pmod(F.xxhash64("u", "i", F.lit(cfg.seed)), F.lit(cfg.batches)))
    data = materialize(data, "sgd_ratings")
    P = _starting_factors(data, "u", users, user_col, cfg, cfg.seed)
    Q = _starting_factors(data, "i", items, item_col, cfg, cfg.seed + 1)
    blocks = block_count(data) if cfg.mode == "per_rating" else 0
    lr = cfg.lr
    history = []
    small = 0
    previous = None
    for epoch in range(cfg.epochs):
        if epoch > 0 and cfg.lr_decay:
            lr = lr / (1.0 + cfg.lr_decay * epoch)
        reg = cfg.reg if cfg.reg_final is None else cfg.reg + (cfg.reg_final - cfg.reg) * epoch / max(1, cfg.epochs - 1)
        if blocks:
            P, Q = update_per_rating(data, P, Q, lr, reg, blocks, cfg.seed + epoch)
        for b in range(0 if blocks else cfg.batches):
            batch = data.filter(F.col("_batch") == b) if cfg.batches > 1 else data
            P, Q = _step(batch, P, Q, lr, reg, cfg)
        loss_row = factor_loss(data.select(F.col("u").alias("user_id"), F.col("i").alias("item_id"), F.col("r").alias("rating")),
                               P.withColumnRenamed("u", "user_id"), Q.withColumnRenamed("i", "item_id"), reg).first()
        loss = float(loss_row["loss"])
        history.append((epoch, lr, reg, loss, float(loss_row["rmse"])))
        if cfg.tolerance is not None and previous is not None and abs(previous - loss) < cfg.tolerance:
            small += 1
            if small >= cfg.patience:
                break
        else:
            small = 0
        previous = loss
    hist = spark.createDataFrame(history, "epoch int, learning_rate double, regularization double, loss double, rmse double")
    return P.withColumnRenamed("u", user_col), Q.withColumnRenamed("i", item_col), hist


def _starting_factors(data: DataFrame, key: str, saved: DataFrame | None, saved_key: str, cfg: SgdConfig, seed: int) -> DataFrame:
    """Saved vectors where there are any, and seeded ones for the other ids of ``data``."""
    if saved is None:
        return materialize(init_factors(data, key, cfg.rank, seed, cfg.init), "sgd_start")
    known = saved.select(F.col(saved_key).alias(key), "features")
    new = data.select(key).distinct().join(known.select(key), key, "left_anti")
    return materialize(known.unionByName(init_factors(new, key, cfg.rank, seed, cfg.init)), "sgd_start")


def _step(batch: DataFrame, P: DataFrame, Q: DataFrame, lr: float, reg: float, cfg: SgdConfig) -> tuple[DataFrame, DataFrame]:
    j = batch.join(by_shuffle(P.withColumnRenamed("features", "_p")), "u").join(by_shuffle(Q.withColumnRenamed("features", "_q")), "i")
    e = (F.col("r") - dot(F.col("_p"), F.col("_q"))) * F.col("w")
    j = j.withColumn("_e", e)
    gu = sum_vectors(j, "u", "_q", cfg.rank, weight="_e")
    gi = sum_vectors(j, "i", "_p", cfg.rank, weight="_e")
    # Both tables are written in one job (tagged rows), then split again.
    newP = _apply(P, gu, "u", lr, reg, cfg).select(F.lit("u").alias("_side"), F.col("u").alias("_id"), "features")
    newQ = _apply(Q, gi, "i", lr, reg, cfg).select(F.lit("i").alias("_side"), F.col("i").alias("_id"), "features")
    both = materialize(newP.unionByName(newQ), "sgd_factors")
    return (
        both.filter(F.col("_side") == "u").select(F.col("_id").alias("u"), "features"),
        both.filter(F.col("_side") == "i").select(F.col("_id").alias("i"), "features"),
    )


def _apply(table: DataFrame, grads: DataFrame, key: str, lr: float, reg: float, cfg: SgdConfig) -> DataFrame:
    joined = table.join(by_shuffle(grads), key, "left")
    scale = F.when(F.lit(cfg.average), F.lit(1.0) / F.col("_n")).otherwise(F.lit(1.0))
    if cfg.mode == "gd":
        moved = F.zip_with("features", "_g", lambda p, g: (p + F.lit(2.0 * lr) * scale * g) * F.lit(1.0 - reg))
    else:
        moved = F.zip_with("features", "_g", lambda p, g: p + F.lit(lr) * scale * (g - F.lit(reg) * F.col("_n") * p))
    return joined.select(key, F.when(F.col("_g").isNull(), F.col("features")).otherwise(moved).alias("features"))


def normalise(vectors: DataFrame) -> DataFrame:
    """Scale each vector to unit length (zero vectors stay zero)."""
    norm = F.sqrt(dot(F.col("features"), F.col("features")))
    return vectors.withColumn("features", F.when(norm > 0, F.transform("features", lambda x: x / norm)).otherwise(F.col("features")))


def _block_top_k(pdf: pd.DataFrame, k: int | None, include_self: bool, threshold: float | None = None) -> pd.DataFrame:
    left = pdf[pdf["side"] == "L"]
    right = pdf[pdf["side"] == "R"]
    empty = pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64"), "s": pd.Series(dtype="float64")})
    if left.empty or right.empty:
        return empty
    right = right.sort_values("a")
    la = left["a"].to_numpy()
    ra = right["a"].to_numpy()
    lv = np.stack(left["vec"].to_numpy())
    rv = np.stack(right["vec"].to_numpy())
    scores = lv @ rv.T
    mask = np.ones(scores.shape, dtype=bool)
    excluded = pdf[pdf["side"] == "X"]
    if not excluded.empty:
        lpos = pd.Series(np.arange(len(la)), index=la)
        rpos = pd.Series(np.arange(len(ra)), index=ra)
        ex = excluded[excluded["a"].isin(lpos.index) & excluded["b"].isin(rpos.index)]
        mask[lpos[ex["a"]].to_numpy(), rpos[ex["b"]].to_numpy()] = False
    if not include_self:
        mask &= la[:, None] != ra[None, :]
    if threshold is not None:
        mask &= scores > threshold
    rows, cols = np.nonzero(mask) if k is None else best_per_row(scores, mask, k, TIE_DIGITS)
    return pd.DataFrame({"a": la[rows], "b": ra[cols], "s": scores[rows, cols]})


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_id: str,
    right_id: str,
    out_left: str,
    out_right: str,
    exclude: DataFrame | None = None,
    include_self: bool = True,
    rows_per_block: int = 2_000,
    threshold: float | None = None,
) -> DataFrame:
    """Top-k right rows per left row by dot product of their ``features`` vectors.

    With a ``threshold`` only pairs scoring above it count; with ``k=None`` all
    of those are returned (``rank`` is then null).

    Both sides are hashed into blocks; every (left block, right block) pair is
    multiplied in NumPy and keeps its own top-k per left row, and a final
    ``WindowGroupLimit`` merges the per-block winners. ``exclude`` holds
    (left_id, right_id) pairs that may not be returned (each pair travels only
    to the one block pair that needs it). Ties go to the lower right id. A task
    holds one score matrix of ``rows_per_block`` squared and never lists all pairs.
    """
    counts = left.agg(F.count(F.lit(1)).alias("n")).crossJoin(right.agg(F.count(F.lit(1)).alias("m"))).first()
    nl = max(1, math.ceil(int(counts["n"]) / rows_per_block))
    nr = max(1, math.ceil(int(counts["m"]) / rows_per_block))
    cores = left.sparkSession.sparkContext.defaultParallelism
    # enough block pairs to occupy every core: split the larger side further
    while nl * nr < cores and (nl < int(counts["n"]) or nr < int(counts["m"])):
        if int(counts["n"]) / nl >= int(counts["m"]) / nr:
            nl += 1
        else:
            nr += 1
    schema = "side string, a long, b long, vec array<double>, lb int, rb int"
    lrows = left.select(
        F.lit("L").alias("side"), F.col(left_id).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
        F.col("features").alias("vec"), F.pmod(F.xxhash64(left_id), F.lit(nl)).cast("int").alias("lb"),
        F.explode(F.sequence(F.lit(0), F.lit(nr - 1))).alias("rb"),
    )
    rrows = right.select(
        F.lit("R").alias("side"), F.col(right_id).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
        F.col("features").alias("vec"), F.explode(F.sequence(F.lit(0), F.lit(nl - 1))).alias("lb"),
        F.pmod(F.xxhash64(right_id), F.lit(nr)).cast("int").alias("rb"),
    ).select("side", "a", "b", "vec", "lb", "rb")
    rows = lrows.unionByName(rrows)
    if exclude is not None:
        xrows = exclude.select(
            F.lit("X").alias("side"), F.col(left_id).cast("long").alias("a"), F.col(right_id).cast("long").alias("b"),
            F.lit(None).cast("array<double>").alias("vec"),
            F.pmod(F.xxhash64(F.col(left_id).cast("long")), F.lit(nl)).cast("int").alias("lb"),
            F.pmod(F.xxhash64(F.col(right_id).cast("long")), F.lit(nr)).cast("int").alias("rb"),
        )
        rows = rows.unionByName(xrows)
    out_schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("s", T.DoubleType())])
    partial = rows.groupBy("lb", "rb").applyInPandas(lambda pdf: _block_top_k(pdf, k, include_self, threshold), out_schema)
    if k is None:
        return partial.select(F.col("a").alias(out_left), F.col("b").alias(out_right), F.col("s").alias("score"),
                              F.lit(None).cast("int").alias("rank"))
    best = top_k(partial, ["a"], [F.round("s", TIE_DIGITS).desc(), F.col("b").asc()], k)
    return best.select(F.col("a").alias(out_left), F.col("b").alias(out_right), F.col("s").alias("score"), F.col("rank").cast("int"))


def fit_als(ratings: DataFrame, rank: int, max_iter: int, reg: float, implicit: bool = False, alpha: float = 1.0,
            seed: int = 42, user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating") -> tuple[ALSModel, DataFrame, DataFrame]:
    """Spark ALS on 64-bit ids: ids are mapped to dense int codes first.

    Returns (model, user dictionary, item dictionary); dictionaries map the
    source ids to the ``uidx`` / ``iidx`` codes the model uses.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    ratings = materialize(ratings.select(user_col, item_col, rating_col), "als_ratings")
    users = materialize(dense_index(ratings, user_col, "uidx"), "als_users")
    items = materialize(dense_index(ratings, item_col, "iidx"), "als_items")
    coded = ratings.join(users, user_col).join(items, item_col).select("uidx", "iidx", F.col(rating_col).cast("float").alias("r"))
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, alpha=alpha, seed=seed,
        userCol="uidx", itemCol="iidx", ratingCol="r", coldStartStrategy="drop", nonnegative=False,
        checkpointInterval=5,
    )
    return als.fit(coded), users, items


def als_factor_tables(model: ALSModel, users: DataFrame, items: DataFrame, user_col: str = "user_id",
                      item_col: str = "item_id") -> tuple[DataFrame, DataFrame]:
    """The model's factors keyed by the source ids: ``(user_id, features)`` and ``(item_id, features)``."""
    uf = model.userFactors.join(users, F.col("id") == F.col("uidx")).select(user_col, F.col("features").cast("array<double>").alias("features"))
    itf = model.itemFactors.join(items, F.col("id") == F.col("iidx")).select(item_col, F.col("features").cast("array<double>").alias("features"))
    return uf, itf


def apply_factor_changes(factors: DataFrame, changes: DataFrame, id_col: str, rank: int) -> tuple[DataFrame, DataFrame]:
    """Insert, replace or delete vectors from a change table ``(op, id, features)``.

    ``op`` is 'insert' (only for new ids), 'replace' (only for existing ids) or
    'delete'. Changes whose vector length is not ``rank`` or whose op does not
    fit are returned as rejects with a reason. Ids are never renumbered. Of
    several changes to one id a delete wins over a replacement, and one row is left.
    """
    existing = factors.select(id_col).withColumn("_exists", F.lit(True))
    c = changes.join(existing, id_col, "left")
    reason = (
        F.when(~F.col("op").isin("insert", "replace", "delete"), "unknown_op")
        .when((F.col("op") != "delete") & (F.coalesce(F.size("features"), F.lit(-1)) != rank), "wrong_length")
        .when((F.col("op") == "insert") & F.col("_exists").isNotNull(), "already_exists")
        .when((F.col("op").isin("replace", "delete")) & F.col("_exists").isNull(), "not_found")
    )
    checked = c.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull())
    rejects = checked.filter(F.col("reason").isNotNull()).select("op", id_col, "features", "reason")
    kept = factors.join(good.select(id_col), id_col, "left_anti")
    last = good.groupBy(id_col).agg(F.min_by(F.struct("op", "features"), F.struct("op", "features")).alias("_last"))
    added = last.select(id_col, "_last.*").filter(F.col("op") != "delete").select(id_col, "features")
    return kept.unionByName(added), rejects
