"""Session helpers: the shared work folder and a default session builder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must survive lost executors write intermediate tables and
    streaming checkpoints below it. The setting is read from the session;
    an unset value is an error rather than a silent local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) have no RDD checkpoint dir
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_spark_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder.

    Cuts the lineage so the plan above it is computed once, and survives
    lost executors (unlike a cache).
    """
    ensure_spark_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/storelens/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "storelens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; the session time zone is UTC so naive timestamps keep the
    written wall-clock time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
