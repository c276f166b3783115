"""Uniform random shards of exact size.

A global shuffle without a global sort: how many rows each input partition gives
to each shard is drawn first, from the multivariate hypergeometric law that a
uniform shuffle obeys. Each partition then permutes its rows and deals them out
by those counts; each shard permutes what it received. The result has the law of
one big shuffle, and shard sizes differ by at most one row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklane.session import materialize
from ranklane.sources.tables import read_table

#: Rows that one task orders at a time within a shard.
ROWS_PER_BLOCK = 100_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement are good, for tables of any size.

    NumPy's own draw stops at 10**9 rows. Beyond that, taking each row with
    probability n / total gives a uniform subset of about the right size, which
    a draw of the few rows still missing or in excess makes exact.
    """
    total = good + bad
    if n == 0 or good == 0 or bad == 0:
        return n if good and not bad else 0
    if total < 10**9:
        return int(rng.hypergeometric(good, bad, n))
    if n <= 64:
        taken = 0
        for k in range(n):
            taken += int(rng.integers(total - k) < good - taken)
        return taken
    x, y = int(rng.binomial(good, n / total)), int(rng.binomial(bad, n / total))
    if x + y <= n:
        return x + hypergeometric(rng, good - x, bad - y, n - x - y)
    return x - hypergeometric(rng, x, y, x + y - n)


def communication_matrix(rows: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition to each shard: row sums are ``rows``, column sums differ by at most one."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(rows), shards), np.int64)
    for p, n in enumerate(rows):
        for s in range(shards):
            out[p, s] = hypergeometric(rng, left[s], sum(left[s + 1 :]), n)
            n -= int(out[p, s])
            left[s] -= int(out[p, s])
    return out


def _lookup(spark: SparkSession, pairs: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(pairs, schema))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 7, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The rows of ``df`` with ``shard`` (0 to shards - 1) and ``slot`` (the place in the shard, gapless from 0).

    Every placement of rows is equally likely. Nulls, repeated rows and long
    texts are rows like any other; an empty table stays empty. Columns that are
    already called shard or slot are replaced. Random numbers
    are written with the rows once, so a lost task can't deal rows anew. Only
    one count per partition and per block of a shard reaches the driver.
    """
    spark = df.sparkSession
    own = [c for c in df.columns if c not in ("shard", "slot")]
    dealt = materialize(df.select(F.struct(*own).alias("row"), F.spark_partition_id().alias("part"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("second"), F.monotonically_increasing_id().alias("tie")), "shards")
    counts = {r["part"]: r["count"] for r in dealt.groupBy("part").count().collect()}
    parts = sorted(counts)
    ends = np.cumsum(communication_matrix([counts[p] for p in parts], shards, seed), axis=1).tolist()
    shares = _lookup(spark, list(zip(parts, ends)), "part int, ends array<bigint>")
    place = F.row_number().over(Window.partitionBy("part").orderBy("first", "tie"))
    blocks = max(1, -(-sum(counts.values()) // (shards * rows_per_block)))
    sent = (
        dealt.select("part", "first", "second", "tie").withColumn("place", place).join(shares, "part")
        .select("tie", "second", F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard"), F.floor(F.col("second") * blocks).cast("int").alias("block"))
    )
    sent = materialize(sent, "shard_blocks")
    sizes = {(r["shard"], r["block"]): r["count"] for r in sent.groupBy("shard", "block").count().collect()}
    begins, seen = [], {}
    for (shard, block), n in sorted(sizes.items()):
        begins.append((shard, block, seen.get(shard, 0)))
        seen[shard] = seen.get(shard, 0) + n
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("second", "tie"))
    slots = sent.withColumn("inside", inside).join(_lookup(spark, begins, "shard int, block int, begin bigint"), ["shard", "block"])
    slots = slots.select("tie", "shard", (F.col("begin") + F.col("inside") - 1).alias("slot"))
    return dealt.select("tie", "row").join(slots, "tie").select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in eight uniform random shards, with the size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
