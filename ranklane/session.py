"""Session helpers: a local session for development and a shared work folder for written tables."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ranklane") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ranklane jobs on a cluster")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app_id] = tempfile.mkdtemp(prefix="ranklane-")
    root = _LOCAL_WORK_DIRS[app_id]
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder, for one job's written tables."""
    root = checkpoint_root(spark)
    return f"{root}/ranklane/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table under the shared folder and return the table read back.

    Cuts the lineage like a reliable checkpoint, but computes the plan once,
    stores columns, and gives later joins real table statistics. Used for
    intermediates that a job reads several times and for iterative state.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recommended_conf(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``executors`` x ``executor_cores``.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each
    (so a task's share fits comfortably in executor memory), with at least three
    tasks per core so stragglers and skew even out. AQE coalesces partitions that
    come out small and splits skewed join partitions at run time.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(3 * cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
