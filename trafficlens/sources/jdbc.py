"""Database tables over JDBC: partitioned parallel reads and insert-if-absent appends.

The log and normalised tables can live in a relational database instead of
Parquet.  Reads are split into ``num_partitions`` ranges of a numeric key
(the table's ``id``), whose bounds are asked of the database first, so each
executor reads its own slice.  Appends skip keys the table already holds;
they are at-least-once if a write task is retried, so keep a primary key on
the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def table_exists(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    """Whether the database has ``table`` (probed with a query that returns no rows)."""
    try:
        _reader(spark, url, properties).option("query", f"SELECT 1 AS one FROM {table} WHERE 1 = 0").load().collect()
        return True
    except Exception as exc:
        if "does not exist" in str(exc).lower() or "not found" in str(exc).lower():
            return False
        raise


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str = "id",
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    The key's bounds come from a MIN/MAX aggregate pushed down to the database.
    """
    whole = _reader(spark, url, properties).option("dbtable", table).option("pushDownAggregate", "true").load()
    bounds = whole.agg(F.min(partition_column), F.max(partition_column)).first()
    reader = _reader(spark, url, properties).option("dbtable", table)
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1] + 1)).option("numPartitions", str(num_partitions)).load())


def insert_if_absent_jdbc(spark: SparkSession, rows: DataFrame, url: str, table: str,
                          key: Sequence[str] = ("id",), properties: dict | None = None) -> None:
    """Append ``rows`` to ``table``, skipping keys it already holds; creates the table when absent.

    Only the key columns of the existing table are read (Spark prunes the
    JDBC query to them).
    """
    key = list(key)
    rows = rows.dropDuplicates(key)
    if table_exists(spark, url, table, properties):
        existing = _reader(spark, url, properties).option("dbtable", table).load().select(*key)
        rows = rows.join(existing, key, "left_anti")
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
