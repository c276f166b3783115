"""Connected components of a graph given as links, in a few rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.session import materialize


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking items ``a[i]`` and ``b[i]``: items of one component share the smallest label."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every linked node but the roots.

    ``links`` has two columns of one type. Rounds alternate between hanging every
    node's larger neighbours and its smaller neighbours on the smallest one
    near it, which ends in one star per component after a logarithmic number
    of rounds. Each round is written as a table; no link reaches the driver.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = hung.groupBy("u").agg(F.min("v").alias("m"))
        pairs = hung.join(near, "u")
        edges = materialize(pairs.select("u", F.col("m").alias("v")).union(pairs.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.countDistinct("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state and now[0] == now[1]:
            return edges.toDF("node", "root")
        state = now
