"""Session helpers: checkpoint folder lookup and a local session builder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a session on one machine gets a new one where none is configured."""
    found = checkpoint_dir(spark)
    if not found and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on the cluster's distributed file system)."
        )
    return found


def local_session(scratch_dir: str, cores: int = 8, shuffle_partitions: int = 8, app_name: str = "orderlake") -> SparkSession:
    """A local session for tests and timing runs; checkpoints go under ``scratch_dir``."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch_dir}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch_dir}/checkpoints")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    return spark
