"""Cases at the edges of the inputs: odd file layouts, JSON payloads, blanks in exports, tiny training sets, other time zones."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import graph
from trafficlens.operators.alerts import audit_lines
from trafficlens.operators.requests import iso_utc
from trafficlens.operators.timings import slow_requests
from trafficlens.session import build_session
from trafficlens.sources.files import scan_pages
from trafficlens.sources.generate import generate_corpus


def test_pages_keep_their_text_beside_a_folder_named_like_a_partition(spark, scratch):
    os.makedirs(f"{scratch}/site/lang=de")
    for name, text in (("1.html", "one"), ("2.html", ""), ("lang=de/9.html", "nine")):
        with open(f"{scratch}/site/{name}", "w") as file:
            file.write(text)
    assert {tuple(r) for r in scan_pages(spark, f"{scratch}/site").collect()} == {(1, "one"), (2, "")}


@pytest.mark.parametrize("payload, country", [
    ('{"country":"a"} trailing', "?"), ('{"country":1e20}', "1e+20"), ('{"country":0.00001}', "1e-05"),
    ('{"country":0.0005}', "0.0005"), ('{"country":12345678901234567890}', "12345678901234567890"), ('{"country":2.5}', "2.5"),
    ('{"country":12345678.5}', "12345678.5")])
def test_audit_lines_print_values_as_written(spark, payload, country):  # payloads made up for the test
    messages = spark.createDataFrame([("1", bytearray(payload.encode()))], "message_id string, data binary")
    assert audit_lines(spark, messages).first().line.startswith(f"Forbidden request from country={country} path=")


def test_alert_time_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 0, 500),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert times.select(iso_utc(F.col("t"))).first()[0] == "2026-03-08T02:30:00.000500+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_external_links_of_a_hot_target(spark):
    links = spark.createDataFrame([(i % 7, 99) for i in range(50)] + [(1, 2), (2, 98)], "page_id long, target long")
    pages = spark.createDataFrame([(1, ""), (2, "")], "page_id long, html string")
    assert {tuple(r) for r in graph.external_links(links, pages).collect()} == {(99, 50, 7), (98, 1, 1)}


def test_slow_requests_exceed_the_exact_limit(spark):
    rows = [(i, i, float(i), None, None, 0.0) for i in range(1, 201)]
    timings = spark.createDataFrame(rows, "seq long, request_id long, header_extract_seconds double, gcs_read_seconds double,"
                                          " response_send_seconds double, db_insert_seconds double")
    classified = spark.createDataFrame([(200, 404, "a.html")], "id long, status_code int, requested_file string")
    got = {(r.seq, r.total_seconds, r.status_code, r.requested_file) for r in slow_requests(timings, classified).collect()}
    assert got == {(199, 199.0, None, None), (200, 200.0, 404, "a.html")}
    assert slow_requests(timings.limit(0), classified).count() == 0


def test_generated_pages_have_parsable_links(spark):
    pages = generate_corpus(spark, num_pages=50, max_links=9)
    links = graph.extract_links(pages)
    assert pages.count() == 50 and 0 < links.count() < 50 * 9
    assert links.where("target < 0 OR target >= 50").count() == 0


def test_a_submitted_session_keeps_its_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "333")
    try:
        build_session(master=None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "333"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
