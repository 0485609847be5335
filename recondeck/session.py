"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "recondeck") -> SparkSession:
    """A local session with the settings this library expects: UTC clock,
    adaptive execution with skew-join splitting, and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory) and
    makes sure ``DataFrame.checkpoint`` writes there. Raises when neither is
    set, because jobs that cut lineage or stage writes need shared storage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current and conf_dir:
        sc.setCheckpointDir(conf_dir)
        current = sc.getCheckpointDir()
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    # The context appends a random sub-folder; work folders sit beside it.
    return conf_dir or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/recondeck/{name}-{uuid.uuid4().hex[:12]}"
