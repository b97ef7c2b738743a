"""Readers for the Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from trafficlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Declaring the schema skips inference and pins the column types the jobs
    rely on (zone-less timestamps, ``long`` ids); Catalyst still prunes columns
    and pushes filters into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
