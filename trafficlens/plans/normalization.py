"""Whole migration job: request log -> ``ip_addresses`` dimension and ``requests`` fact table.

Both tables are loaded insert-if-absent: existing dimension rows win, fact
ids already present are skipped and facts need a dimension IP, so running
the job again on the same input changes neither table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import normalize
from trafficlens.schemas import FACT_REQUESTS, KNOWN_IPS
from trafficlens.sources.keyed import KeyedTable


def _tables(spark: SparkSession, out_dir: str) -> tuple[KeyedTable, KeyedTable]:
    out = out_dir.rstrip("/")
    return KeyedTable(spark, f"{out}/ip_addresses", KNOWN_IPS, "client_ip"), KeyedTable(spark, f"{out}/requests", FACT_REQUESTS)


def run_log_normalization(spark: SparkSession, log: DataFrame, known_ips: DataFrame, out_dir: str) -> DataFrame:
    """Load both tables below ``out_dir`` and return the fact table read back.

    ``known_ips`` seeds the dimension when the table does not exist yet.  Of
    both tables only the parts that can hold the log's keys are read.
    """
    dimension, facts = _tables(spark, out_dir)
    if not dimension.exists():
        dimension.insert(known_ips)
    firsts = normalize.first_countries(log)
    dimension.insert(firsts, unique=True)
    facts.insert(normalize.load_requests(log, dimension.near(firsts)), unique=True)
    return facts.read()


def read_normalized(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(dimension, facts) as written by :func:`run_log_normalization`."""
    dimension, facts = _tables(spark, out_dir)
    return dimension.read(), facts.read()
