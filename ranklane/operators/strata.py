"""Factor updates per rating, in strata of rating blocks that share no user and no item.

Users and items are dealt into as many blocks each. A stratum pairs every user
block with another item block, so its tasks never touch the same vector: each
updates the two vectors of a rating at once, before it looks at the next. After
as many strata as blocks, every rating has been seen.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.session import materialize

#: Ratings that a task works on at once.
RATINGS_PER_TASK = 200_000


def block_count(ratings: DataFrame, per_task: int = RATINGS_PER_TASK) -> int:
    """Blocks of users and of items, so many that neither all ratings nor those of the busiest user or item overfill a task."""
    busiest = [ratings.groupBy(c).count().agg(F.max("count"), F.sum("count")).first() for c in ("u", "i")]
    return max(2, math.ceil(max(most or 0 for most, _ in busiest) / per_task), math.ceil(math.sqrt((busiest[0][1] or 0) / per_task)))


def _update(ratings: pd.DataFrame, vectors: pd.DataFrame, lr: float, reg: float, seed: int) -> pd.DataFrame:
    """One pass over a block's ratings in random order."""
    if not len(vectors):
        return vectors[["side", "id", "features"]]
    table = np.stack(vectors["features"].to_numpy())
    place = {key: k for k, key in enumerate(zip(vectors["side"], vectors["id"]))}
    ratings = ratings.sort_values(["u", "i"])
    order = np.random.default_rng(seed).permutation(len(ratings))
    rows = zip(*(ratings[c].to_numpy()[order].tolist() for c in ("u", "i", "r", "w")))
    for u, i, r, w in rows:
        p, q = table[place["u", u]], table[place["i", i]]
        step = lr * w * (r - float(p @ q))
        p[:], q[:] = p + step * q - lr * reg * p, q + step * p - lr * reg * q
    return pd.DataFrame({"side": vectors["side"], "id": vectors["id"], "features": list(table)})


def update_per_rating(ratings: DataFrame, users: DataFrame, items: DataFrame, lr: float, reg: float, blocks: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """One epoch over ``ratings`` (u, i, r, w): the moved vectors of ``users`` (u, features) and ``items`` (i, features)."""
    block = lambda c: F.pmod(F.xxhash64(c, F.lit(seed)), F.lit(blocks)).cast("int")
    placed = ratings.select("u", "i", "r", "w", block("u").alias("ub"), block("i").alias("ib"))
    both = users.select(F.lit("u").alias("side"), F.col("u").alias("id"), "features").unionByName(items.select(F.lit("i").alias("side"), F.col("i").alias("id"), "features"))
    schema = "side string, id long, features array<double>"
    for stratum in range(blocks):
        mine = placed.filter(F.pmod(F.col("ub") + stratum, F.lit(blocks)) == F.col("ib"))
        # A stratum's item block goes to the task of the user block it is paired with.
        home = F.when(F.col("side") == "u", block("id")).otherwise(F.pmod(block("id") - stratum, F.lit(blocks)))
        step = partial(_update, lr=lr, reg=reg, seed=seed + stratum)
        both = materialize(mine.groupBy("ub").cogroup(both.withColumn("ub", home).groupBy("ub")).applyInPandas(step, schema), "strata")
    return tuple(both.filter(F.col("side") == c).select(F.col("id").alias(c), "features") for c in ("u", "i"))
