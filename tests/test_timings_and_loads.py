"""Stage timings, insert-if-absent loads and the seeded split."""

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import normalize, timings
from trafficlens.schemas import REQUEST_LOGS, STAGE_TIMINGS


def _timings(spark, rows):
    return spark.createDataFrame(rows, STAGE_TIMINGS)


def test_skipped_stages_pull_the_mean_down(spark):
    t = _timings(spark, [(1, 10, 0.1, 0.4, 0.0, 1.0), (2, 11, 0.3, None, None, 2.0)])
    got = {r.stage: (r.request_count, r.total_seconds, r.mean_seconds) for r in timings.timing_summary(t).collect()}
    assert got["gcs_read"] == (2, pytest.approx(0.4), pytest.approx(0.2))
    assert got["response_send"] == (2, 0.0, 0.0)
    assert timings.timing_summary(t.limit(0)).count() == 0


def test_checkpoints_every_n_and_at_the_end(spark):
    rows = [(s, s, 1.0, None, 0.5, float(s)) for s in range(1, 2501)]
    got = timings.timing_checkpoints(_timings(spark, rows), every=1000).where(F.col("stage") == "db_insert") \
        .orderBy("requests_seen").collect()
    assert [r.requests_seen for r in got] == [1000, 2000, 2500]
    assert [r.total_seconds for r in got] == [500500.0, 2001000.0, 3126250.0]
    assert got[-1].mean_seconds == pytest.approx(3126250.0 / 2500)
    small = timings.timing_checkpoints(_timings(spark, rows[:3]), every=1).where(F.col("stage") == "header_extract")
    assert sorted((r.requests_seen, r.total_seconds) for r in small.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_running_sums_cross_block_boundaries(spark):
    from trafficlens.operators.stats import running_sums
    df = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    got = sorted((r.k, r.cum_v) for r in running_sums(df, "k", ["v"], block_size=7).collect())
    assert got == [(k, k * (k + 1)) for k in range(50)]


def _log(spark, rows):
    full = [(i, c, ip, "g", "30", "inc", False, None, "night", "f", 200) for i, ip, c in rows]
    return spark.createDataFrame(full, REQUEST_LOGS)


def test_dimension_load_keeps_first_country_and_existing_rows(spark):
    log = _log(spark, [(1, "a", "X"), (2, "a", "Y"), (3, "b", "Z"), (4, None, None)])
    known = spark.createDataFrame([("b", "stale")], "client_ip string, country string")
    dim = {r.client_ip: r.country for r in normalize.load_ip_addresses(log, known).collect()}
    assert dim == {"a": "X", "b": "stale", "": ""}
    facts = normalize.load_requests(log, normalize.load_ip_addresses(log, known))
    assert facts.count() == 4
    again = normalize.load_requests(log, normalize.load_ip_addresses(log, known), existing=facts)
    assert again.count() == 0


@pytest.mark.parametrize("text,age", [("25", 25), (" +7 ", 7), ("-3", -3), ("25-34", None), ("unknown", None),
                                      ("4.5e1", None), ("", None), ("٣٥", None), ("99999999999", None)])
def test_age_parsing(spark, text, age):
    log = spark.createDataFrame([(1, "c", "ip", "g", text, "i", False, None, "night", "f", 200)], REQUEST_LOGS)
    assert normalize.fact_rows(log).first().age == age


def _training(spark, sizes):
    rows, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, f"10.0.0.{i % 7}", "c", "g", 30, label, False, "night", "f", None))
            i += 1
    return spark.createDataFrame(rows, "id bigint, client_ip string, country string, gender string, age int, "
                                       "income string, is_banned boolean, time_of_day string, "
                                       "requested_file string, request_time timestamp_ntz")
