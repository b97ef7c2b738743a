"""Whole request job in batch: raw requests -> request log, error log, alerts, severity records.

The classified requests are computed once and staged in the output folder;
the four outputs are derived from that table.  Every output is appended
insert-if-absent on the request id, so re-running the job on the same input
changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trafficlens.functions.requests import DENYLIST
from trafficlens.operators import requests as rq
from trafficlens.schemas import ERROR_LOGS, REQUEST_LOGS
from trafficlens.sources.sinks import insert_if_absent, read_table_at

ALERTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("payload", T.StringType())])
SEVERITY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("severity", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("requested_file", T.StringType()),
])


def write_request_outputs(spark: SparkSession, classified: DataFrame, out_dir: str) -> None:
    """Append the four outputs of classified requests below ``out_dir``, insert-if-absent.

    Classified requests hold one row per id already, so no output needs a
    de-duplication pass of its own.
    """
    out = out_dir.rstrip("/")
    insert_if_absent(spark, rq.request_log_rows(classified), f"{out}/request_logs", REQUEST_LOGS, unique=True)
    insert_if_absent(spark, rq.error_log_rows(classified), f"{out}/error_logs", ERROR_LOGS, unique=True)
    insert_if_absent(spark, rq.forbidden_events(classified).select("id", "payload"), f"{out}/alerts", ALERTS,
                     unique=True)
    insert_if_absent(spark, rq.severity_records(classified), f"{out}/severity_logs", SEVERITY, unique=True)


def run_request_logging(spark: SparkSession, raw: DataFrame, objects: DataFrame, out_dir: str,
                        denylist: Iterable[str] = DENYLIST) -> DataFrame:
    """Run the job and return the request log table read back."""
    out = out_dir.rstrip("/")
    staged = f"{out}/_staging/classified"
    rq.classified_requests(raw, objects, denylist).write.mode("overwrite").parquet(staged)
    write_request_outputs(spark, spark.read.parquet(staged), out)
    return read_table_at(spark, f"{out}/request_logs", REQUEST_LOGS)
