"""Physical-plan properties the jobs rely on at scale: pruned scans, one pass, hash aggregation."""

import contextlib
import io
import os
import re

import pytest

from trafficlens.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_object_lookup_never_reads_object_contents(spark, folder):
    plan = _plan(q.classify_requests(spark, folder))
    object_scans = [s for s in _read_schemas(plan) if "object_name" in s]
    assert object_scans and all("content" not in s for s in object_scans)


def test_degree_statistics_scan_only_page_ids_and_html(spark, folder):
    plan = _plan(q.degree_summary(spark, folder))
    assert set(_read_schemas(plan)) <= {"struct<page_id:bigint,html:string>", "struct<page_id:bigint>"}


def test_links_are_counted_before_they_meet_the_page_ids(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (q.edge_weights, q.backlinks, q.external_links):
            nodes = re.findall(r"^\((\d+)\) (\w+)", _plan(fn(spark, folder)), re.M)
            joins = [int(n) for n, name in nodes if name.endswith("Join")]
            counts = [int(n) for n, name in nodes if name.endswith("Aggregate")]
            assert len(joins) == 1 and counts and max(counts) < joins[0], fn.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
