"""What is sent back for every request: status, content type and the bytes of the body.

Stored objects can be large, and most requests name a few of them or none.  So
names are matched first, without any content.  Only then are the bytes of the
objects that are really served read, once for each object, by a function that
takes their names: from a table of objects or from the folder that holds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.requests import CLASSIFIED_REQUESTS_SQL, outcomes
from trafficlens.session import checkpoint_root
from trafficlens.sources.files import read_named_objects

#: Takes distinct (object_name, length) and returns (object_name, content).
Fetch = Callable[[DataFrame], DataFrame]


def from_table(objects: DataFrame) -> Fetch:
    """Contents out of a table of objects; those of other objects don't leave the scan's tasks."""
    return lambda names: objects.select("object_name", "content").join(names, "object_name", "left_semi")


def from_folder(spark: SparkSession, root: str) -> Fetch:
    """Contents out of the files below ``root``; no other file is opened."""
    return lambda names: read_named_objects(spark, root, names)


def add_object_content(resolved: DataFrame, fetch: Fetch, wanted: Column | None = None) -> DataFrame:
    """Add ``object_content`` to requests matched by ``resolve_objects``: the object's bytes, null where none matches.

    With ``wanted``, only requests for which it holds get their content.  Rows
    without content take no part in the join, so they can't crowd one task;
    requests for a very popular object are split by adaptive execution.
    ``resolved`` is read twice and should be stored.
    """
    wanted = F.coalesce(F.col("found") if wanted is None else F.col("found") & wanted, F.lit(False))
    served = resolved.where(wanted)
    contents = fetch(served.select(F.col("requested_file").alias("object_name"), F.col("object_length").alias("length")).distinct())
    contents = contents.select(F.col("object_name").alias("_served_name"), F.col("content").alias("object_content"))
    with_content = served.join(contents, F.col("requested_file") == F.col("_served_name"), "left").drop("_served_name")
    return with_content.unionByName(resolved.where(~wanted).withColumn("object_content", F.lit(None).cast("binary")))


def refusal_text(code: Column, method: Column) -> Column:
    """The body of an answer that isn't an object."""
    return (F.when(code == 501, F.concat(F.lit("Method "), F.coalesce(method, F.lit("")), F.lit(" not implemented")))
            .when(code == 400, "Permission denied").when(code == 404, "Not Found").when(code == 500, "Internal Server Error"))


def responses(classified: DataFrame, fetch: Fetch) -> DataFrame:
    """``(id, status_code, status_text, content_type, content_length, body)`` for every classified request.

    A 200 sends the object's bytes as they are, any other status a short text.
    An object without content is sent as an empty body.
    """
    checkpoint_root(classified.sparkSession)
    narrow = classified.select("id", "method", "requested_file", "found", "object_length", "status_code").checkpoint()
    answered = add_object_content(narrow, fetch, wanted=F.col("status_code") == 200)
    text = refusal_text(F.col("status_code"), F.col("method")).cast("binary")
    body = F.coalesce("object_content", text, F.lit(b""))
    return outcomes(answered, body.alias("body")).select(
        "id", "status_code", "status_text", "content_type", F.octet_length("body").cast("long").alias("content_length"), "body")


# DuckDB SQL over ``http_requests`` and ``site_objects``.
SERVE_REQUESTS_SQL = f"""
WITH classified AS ({CLASSIFIED_REQUESTS_SQL}),
answers AS (
  SELECT c.id, c.status_code,
         CASE c.status_code WHEN 200 THEN o.content WHEN 501 THEN encode('Method ' || coalesce(c.method, '') || ' not implemented')
                            WHEN 400 THEN encode('Permission denied') WHEN 404 THEN encode('Not Found')
                            WHEN 500 THEN encode('Internal Server Error') END AS body
  FROM classified c LEFT JOIN site_objects o ON c.status_code = 200 AND o.object_name = c.requested_file)
SELECT id, status_code,
       CASE status_code WHEN 200 THEN 'OK' WHEN 400 THEN 'Bad Request' WHEN 404 THEN 'Not Found'
                        WHEN 500 THEN 'Internal Server Error' WHEN 501 THEN 'Not Implemented' END AS status_text,
       CASE WHEN status_code = 200 THEN 'text/html' ELSE 'text/plain' END AS content_type,
       octet_length(body) AS content_length, body
FROM answers
"""
