"""Sketch-based queries stay within their error bounds of the exact answers."""

import os

import duckdb
import pytest

from trafficlens.operators.requests import REQUEST_METADATA_SQL
from trafficlens.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(folder):
    con = duckdb.connect()
    for t in ["http_requests", "site_objects", "stage_timings", "web_pages"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_distinct_ips_within_five_percent(spark, folder):
    exact = dict(_duck(folder).execute(
        f"SELECT min(country), count(DISTINCT client_ip) FROM ({REQUEST_METADATA_SQL}) "
        f"GROUP BY lower(strip_accents(country))").fetchall())
    got = {r.country: r.distinct_ips for r in q.approx_distinct_ips(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_countries_are_exact(spark, folder):
    exact = _duck(folder).execute(
        f"SELECT min(country) AS c, count(*) AS n FROM ({REQUEST_METADATA_SQL}) "
        f"GROUP BY lower(strip_accents(country)) ORDER BY n DESC, c NULLS FIRST LIMIT 5").fetchall()
    got = [(r.country, r.request_count) for r in q.approx_top_countries(spark, folder).orderBy("place").collect()]
    assert got == exact


def _rank_ok(values, cut, p):
    values = sorted(values)
    n = len(values)
    assert cut in values
    lo = sum(v < cut for v in values)
    hi = sum(v <= cut for v in values)
    target = p * n
    assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stage_quantiles_rank_within_one_percent(spark, folder):
    con = _duck(folder)
    rows = q.approx_stage_quantiles(spark, folder).collect()
    assert {r.stage for r in rows} == {"header_extract", "gcs_read", "response_send", "db_insert"}
    for r in rows:
        col = f"{r.stage}_seconds"
        values = [v for (v,) in con.execute(f"SELECT {col} FROM stage_timings WHERE {col} IS NOT NULL").fetchall()]
        _rank_ok(values, r.seconds, r.quantile)


def test_degree_quintiles_rank_within_one_percent(spark, folder):
    degrees = q.degrees(spark, folder).collect()
    for r in q.approx_degree_quintiles(spark, folder).collect():
        values = [d.out_degree if r.direction == "out" else d.in_degree for d in degrees]
        _rank_ok(values, r.cut, r.quintile / 5)
