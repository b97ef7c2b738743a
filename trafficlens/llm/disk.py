"""Keeping the disk use of jobs with several steps down."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from trafficlens.session import new_run_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed_after_each_step(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes a query's shuffle files as soon as its result is checkpointed or written.

    Otherwise they stay until the driver's garbage collection finds them.
    """
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a DataFrame as Parquet to shared storage and reads it back; all of it is deleted at the end.

    For large intermediate results: unlike checkpoints they are compressed, and
    unlike cached ones they survive the loss of an executor.
    """
    folder = new_run_dir(spark, label)
    numbers = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}.parquet"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        root = spark._jvm.org.apache.hadoop.fs.Path(folder)
        root.getFileSystem(spark._jsc.hadoopConfiguration()).delete(root, True)
