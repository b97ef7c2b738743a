"""JDBC tables against an embedded in-memory Derby database (inside the JVM, no server)."""

import os
import uuid

from trafficlens.sources.jdbc import insert_if_absent_jdbc, read_jdbc_table
from trafficlens.sources.tables import read_table


def test_log_round_trip_partitioned_and_idempotent(spark, data_root):
    url = f"jdbc:derby:memory:trafficlens_{uuid.uuid4().hex[:8]};create=true"
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "logged_requests")
    for _ in range(2):
        insert_if_absent_jdbc(spark, log, url, "REQUEST_LOGS")
    back = read_jdbc_table(spark, url, "REQUEST_LOGS", partition_column="id", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    back = back.select(*log.columns)
    assert back.count() == log.count()
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
