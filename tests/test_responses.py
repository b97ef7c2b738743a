"""Answers to requests: bodies, missing methods, and which objects are opened."""

import datetime as dt
import os

from pyspark.sql import functions as F

from trafficlens.operators import requests as rq
from trafficlens.operators import responses
from trafficlens.schemas import HTTP_REQUESTS
from trafficlens.sources.files import list_objects

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
FILES = {"web/1.html": b"one", "web/café page.html": b"\xff\x00", "web/empty.html": b"", "web/unasked.html": b"never sent"}


def requests_for(spark, *rows):
    return spark.createDataFrame([(i, T0, method, path, headers, error) for i, (method, path, headers, error) in enumerate(rows)], HTTP_REQUESTS)


def test_only_served_files_are_opened(spark, scratch):
    for name, data in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    raw = requests_for(spark, ("GET", "/web/1.html", [], None), ("GET", "/web/1.html?x=1", [], None), ("GET", "/web/café page.html", [], None),
                       ("GET", "/web/empty.html", [], None), ("HEAD", "/web/unasked.html", [], None), ("GET", "/web/unasked.html", [], "disk on fire"),
                       ("GET", "/web/2.html", [], None), ("GET", "/web/unasked.html", [{"name": "X-Country", "value": "Cuba"}], None),
                       (None, "/web/1.html", [], None))
    classified = rq.classified_requests(raw, list_objects(spark, scratch)).checkpoint()
    os.remove(f"{scratch}/web/unasked.html")  # opening it would fail from here on
    got = {r.id: (r.status_code, bytes(r.body), r.content_length, r.content_type)
           for r in responses.responses(classified, responses.from_folder(spark, scratch)).collect()}
    want = {0: (200, b"one"), 1: (200, b"one"), 2: (200, b"\xff\x00"), 3: (200, b""), 4: (501, b"Method HEAD not implemented"),
            5: (500, b"Internal Server Error"), 6: (404, b"Not Found"), 7: (400, b"Permission denied"), 8: (501, b"Method  not implemented")}
    assert got == {i: (code, body, len(body), "text/html" if code == 200 else "text/plain") for i, (code, body) in want.items()}


def test_names_are_matched_without_content(spark, scratch):
    objects = spark.createDataFrame([(n, len(c), c) for n, c in FILES.items()], "object_name string, length long, content binary")
    objects.write.parquet(f"{scratch}/objects")
    objects = spark.read.parquet(f"{scratch}/objects")
    raw = requests_for(spark, ("GET", "/web/1.html", [], None), ("GET", "/none", [], None), (None, "/web/1.html", [], None))
    classified = rq.classified_requests(raw, objects)
    assert "content" not in classified._jdf.queryExecution().executedPlan().toString()
    resolved = responses.add_object_content(classified.checkpoint(), responses.from_table(objects))
    assert {r.id: r.object_content and bytes(r.object_content) for r in resolved.collect()} == {0: b"one", 1: None, 2: b"one"}
    fetched = responses.from_table(objects)(spark.createDataFrame([("web/1.html", 3)], "object_name string, length long"))
    assert fetched.count() == 1 and "LeftSemi" in fetched._jdf.queryExecution().optimizedPlan().toString()


def test_a_missing_method_is_refused_everywhere(spark):
    objects = spark.createDataFrame([("x", 1)], "object_name string, length long")
    classified = rq.classified_requests(requests_for(spark, (None, "/x", [{"name": "X-Country", "value": "Iran"}], None)), objects)
    assert classified.first().status_code == 501
    assert rq.severity_records(classified).first().message == "Request method not implemented: "
    assert rq.error_log_rows(classified).first().error_code == 501 and rq.forbidden_events(classified).where(F.col("id") == 0).count() == 0
