"""Session helpers: a configured local session and shared work folders.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced.  Only a local session without one gets a
fresh temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None, app_name: str = "trafficlens",
                  driver_memory: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI).

    ``master=None`` keeps the master given by ``spark-submit``, and then also the
    submitted shuffle partitions and driver memory unless they are given here.
    With a local master they default to 8 and 8g: the driver JVM runs every
    task, so its memory is that of the whole engine.  It only applies when this
    call starts the JVM.
    """
    sizes = {"spark.sql.shuffle.partitions": shuffle_partitions or (8 if master else None),
             "spark.driver.memory": driver_memory or ("8g" if master else None)}
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in ({k: str(v) for k, v in sizes.items() if v} | (extra or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the context (``spark.checkpoint.dir`` or
    ``setCheckpointDir``).  A local session without one gets a new temporary
    folder; any other session must be configured, because executors need a
    shared file system to read checkpoints back.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so iterative and streaming jobs can checkpoint reliably"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trafficlens-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder below the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


