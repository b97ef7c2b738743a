"""Visits, click depth, folder scans with unusual names, alert delivery and logs of two layouts, on small made-up inputs."""

import datetime
import os

import pytest

from trafficlens.operators import normalize, site_audit
from trafficlens.plans.model_training import income_feature_study
from trafficlens.schemas import REQUEST_LOGS
from trafficlens.sources import scan_objects, scan_pages


def _log(spark, rows):
    """A request log from (id, client_ip, minutes after 23:00, file, status)."""
    start = datetime.datetime(2026, 3, 7, 23)
    return spark.createDataFrame(
        [(i, "x", ip, "F", "30", "low", False, start + datetime.timedelta(minutes=m), "night", f, s) for i, ip, m, f, s in rows], REQUEST_LOGS)


def test_click_depth_follows_long_paths(spark):
    pages = spark.createDataFrame([(i,) for i in range(24)], "page_id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(5, 0), (3, 3), (22, 0)], "src long, dst long")
    got = {r.page_id: r.clicks for r in site_audit.click_depth(edges, pages).collect()}
    assert got == {i: i if i <= 20 else None for i in range(24)}
    assert site_audit.click_depth(edges.limit(0), pages.limit(0)).count() == 0


def test_scans_keep_files_with_unusual_names(spark, scratch):
    for name in ("1.html", "lang=de/9.html", "_private/b.html", ".well-known/c.txt", "web/_d.html", "web/a b%20c+d.html"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as file:
            file.write(name)
    got = {r.object_name: bytes(r.content).decode() for r in scan_objects(spark, scratch).collect()}
    assert len(got) == 6 and all(name == text for name, text in got.items())
    assert [tuple(r) for r in scan_pages(spark, "file:" + scratch).collect()] == [(1, "1.html")]
    open(f"{scratch}/_index.html", "w").close()
    with pytest.raises(Exception, match="_index.html"):
        scan_pages(spark, scratch).collect()


def test_two_log_layouts_load_like_one(spark):
    log = _log(spark, [(i, f"ip{i % 3}", i, "x", 200) for i in range(9)])
    other = log.where("id % 2 = 0").selectExpr("*", "30 AS age", "income_group AS income").drop("age_group", "income_group")
    merged = normalize.merge_logs(log.where("id % 2 = 1"), other)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, log.collect()))


def test_leaving_out_the_deciding_feature_costs_accuracy(spark, scratch):
    rows = [(i, "a", "x", "F", 20 if i % 2 else 60, "low" if i % 2 else "high", False, "night", "f") for i in range(100)]
    training = spark.createDataFrame(rows, "id long, client_ip string, country string, gender string, age int, income string, "
                                           "is_banned boolean, time_of_day string, requested_file string")
    lists = {"(none)": ["age", "gender"], "age": ["gender"], "gender": ["age"]}
    got = {r.left_out: (r.test_rows, r.accuracy) for r in income_feature_study(spark, training, scratch, lists).collect()}
    assert got == {"(none)": (20, 1.0), "age": (20, 0.5), "gender": (20, 1.0)}
