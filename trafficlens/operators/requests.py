"""Raw requests -> metadata, outcome, request log, error log, severity records and alerts.

The service's per-request decisions become one projection over the request
table.  Redelivered copies (same id, same row) are removed after projecting
to the columns that a job asks for, so the shuffle carries small rows instead
of header arrays, and the partial aggregate drops most copies before it.  The object lookup is a left join on the object
name; the object table is small and fixed, so Spark broadcasts it by its
measured size (and falls back to a shuffle join, with AQE splitting hot names,
when it is not).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.requests import (
    DENYLIST,
    ROOT_OBJECT,
    is_banned,
    object_name,
    path_without_query,
    request_time,
    time_of_day,
)
from trafficlens.functions.text import SQL_WHITESPACE_CLASS as _WS
from trafficlens.functions.text import header_lookup, header_names

LOG_COLUMNS = [
    "id", "country", "client_ip", "gender", "age_group", "income_group", "is_banned",
    "request_time", "time_of_day", "requested_file", "status_code",
]
METADATA_COLUMNS = LOG_COLUMNS[:-1]
OUTCOME_INPUTS = ["method", "is_banned", "invalid_name", "storage_error", "requested_file"]

_HEADERS = {
    "country": "X-country",
    "client_ip": "X-client-IP",
    "gender": "X-gender",
    "age_group": "X-age",
    "income_group": "X-income",
}

STATUS_TEXT = {200: "OK", 400: "Bad Request", 404: "Not Found", 500: "Internal Server Error",
               501: "Not Implemented"}


def request_metadata(raw: DataFrame, denylist: Iterable[str] = DENYLIST,
                     dedupe_delay: str | None = None, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct id with the stored metadata and the inputs of the outcome.

    Columns: the metadata record (id, country, client_ip, gender, age_group,
    income_group, is_banned, request_time, time_of_day, requested_file) plus
    method, path, received_at, storage_error and invalid_name.  With
    ``columns``, only id and these are worked out and shuffled.

    Header values and the object name are projected once into columns before
    the expressions that read them several times, so each is computed once
    per row.  On a stream, copies are dropped with keyed state: every id seen
    is kept by default; ``dedupe_delay`` (e.g. ``"1 hour"``) keeps ids only
    while copies can still arrive that late after their arrival time, which
    bounds the state.
    """
    names = raw.select("*", header_names("headers").alias("_names"))
    values = names.select(
        "id", "method", "path", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "storage_error",
        *[header_lookup("headers", "_names", h).alias(c) for c, h in _HEADERS.items()],
        header_lookup("headers", "_names", "X-time").alias("_x_time"),
        object_name(F.col("path")).alias("_name"),
    )
    name = F.col("_name")
    parsed = values.select(
        "id", *_HEADERS.keys(),
        request_time(F.col("_x_time"), F.col("received_at")).alias("request_time"),
        F.when(name == "", F.lit(ROOT_OBJECT)).otherwise(name).alias("requested_file"),
        ((name == "") | name.contains("..")).alias("invalid_name"),
        "method", "path", "received_at", "storage_error",
    )
    projected = (parsed
                 .withColumn("is_banned", is_banned(F.col("country"), denylist))
                 .withColumn("time_of_day", time_of_day(F.col("request_time"))))
    wanted = projected.columns if columns is None else [*dict.fromkeys(["id", *columns])]
    # Copies of a request are identical, so deduplicating on all wanted
    # columns is deduplicating on id, and runs as a hash aggregate.  A stream
    # keeps only the ids seen so far as state.
    if not raw.isStreaming:
        return projected.select(wanted).distinct()
    if dedupe_delay:
        # Watermarks need a zone-aware event time; it only decides when state expires.
        unique = (projected.withColumn("_event_time", F.col("received_at").cast("timestamp"))
                  .withWatermark("_event_time", dedupe_delay).dropDuplicatesWithinWatermark(["id"]))
    else:
        unique = projected.dropDuplicates(["id"])
    return unique.select(wanted)


def enrich_requests(raw: DataFrame, denylist: Iterable[str] = DENYLIST) -> DataFrame:
    """The stored metadata record of every distinct request."""
    return request_metadata(raw, denylist, columns=METADATA_COLUMNS).select(*METADATA_COLUMNS)


def resolve_objects(meta: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``found`` and ``object_length``: case-sensitive match of the object name.

    Invalid names (empty or containing '..', which includes '(root)') never match.
    """
    obj = objects.select(F.col("object_name").alias("_obj_name"), F.col("length").alias("object_length"))
    key = F.when(~F.col("invalid_name"), F.col("requested_file"))
    joined = meta.join(obj, key == F.col("_obj_name"), "left")
    return joined.withColumn("found", F.col("_obj_name").isNotNull()).drop("_obj_name")


def status_code(method: Column, banned: Column, invalid: Column, storage_error: Column, found: Column) -> Column:
    """Outcome by the service's precedence: 501 (also without a method), 400, 404 (invalid), 500, 404 (absent), 200."""
    return (
        F.when(~method.eqNullSafe("GET"), 501)
        .when(banned, 400)
        .when(invalid, 404)
        .when(storage_error.isNotNull(), 500)
        .when(~found, 404)
        .otherwise(200)
    ).cast("int")


def classified_requests(raw: DataFrame, objects: DataFrame, denylist: Iterable[str] = DENYLIST,
                        dedupe_delay: str | None = None, columns: Iterable[str] | None = None) -> DataFrame:
    """Request metadata with ``found``, ``object_length`` and ``status_code``.

    ``columns`` names the metadata that the caller reads beside id and the
    inputs of the outcome; everything else is then left out.
    """
    needed = None if columns is None else [*OUTCOME_INPUTS, *columns]
    resolved = resolve_objects(request_metadata(raw, denylist, dedupe_delay, needed), objects)
    return resolved.withColumn("status_code", status_code(
        F.col("method"), F.col("is_banned"), F.col("invalid_name"), F.col("storage_error"), F.col("found")))


def status_text(code: Column) -> Column:
    """The reason phrase of a status code (OK, Bad Request, ...)."""
    expr = None
    for c, text in STATUS_TEXT.items():
        expr = (F.when(code == c, text) if expr is None else expr.when(code == c, text))
    return expr


def outcomes(classified: DataFrame, *more: Column) -> DataFrame:
    """``(id, status_code, status_text, content_type)`` and any other columns."""
    return classified.select(
        "id", "status_code", status_text(F.col("status_code")).alias("status_text"),
        F.when(F.col("status_code") == 200, "text/html").otherwise("text/plain").alias("content_type"), *more)


def request_log_rows(classified: DataFrame) -> DataFrame:
    """Rows of the request log table."""
    return classified.select(*LOG_COLUMNS)


def error_log_rows(classified: DataFrame) -> DataFrame:
    """``(id, request_time, requested_file, error_code)`` for every request that did not succeed."""
    return classified.where(F.col("status_code") != 200).select(
        "id", "request_time", "requested_file", F.col("status_code").alias("error_code"))


def severity_records(classified: DataFrame) -> DataFrame:
    """One structured record per failed request, with the level and message the service logs."""
    code = F.col("status_code")
    severity = (F.when(code == 501, "WARNING").when(code == 400, "CRITICAL")
                .when(code == 404, "WARNING").when(code == 500, "ERROR"))
    message = (F.when(code == 501, F.concat(F.lit("Request method not implemented: "), F.coalesce("method", F.lit(""))))
               .when(code == 400, "Forbidden request from restricted country")
               .when(code == 404, "File not found")
               .when(code == 500, F.col("storage_error")))
    return classified.where(code != 200).select(
        "id", "status_code", severity.alias("severity"), message.alias("message"), "country", "requested_file")


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a zone-less UTC wall time, with an explicit +00:00 offset."""
    text = ts.cast("timestamp_ntz").cast("string")  # not date_format, which goes through the session's time zone
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction, F.lit("+00:00"))


def forbidden_events(classified: DataFrame) -> DataFrame:
    """``(id, country, path, object_name, timestamp, payload)`` for requests refused for their country.

    Only status-400 requests raise an alert; a banned request with another
    method is refused with 501 and raises none.
    """
    fields = [
        F.lower(F.col("country")).alias("country"),
        path_without_query(F.col("path")).alias("path"),
        F.col("requested_file").alias("object_name"),
        iso_utc(F.col("received_at")).alias("timestamp"),
    ]
    events = classified.where(F.col("status_code") == 400).select("id", *fields)
    return events.withColumn(
        "payload", F.to_json(F.struct("country", "path", "object_name", "timestamp")))


def alert_messages(classified: DataFrame) -> DataFrame:
    """The events as messages for consumers: ``message_id``, ``publish_time`` and ``data``, the payload's bytes.

    A time without a fraction of a second is written without one.
    """
    events = forbidden_events(classified)
    time = F.regexp_replace("timestamp", r"\.0+\+", "+")
    return events.select(
        F.col("id").cast("string").alias("message_id"), F.substring("timestamp", 1, 26).cast("timestamp_ntz").alias("publish_time"),
        F.to_json(F.struct("country", "path", "object_name", time.alias("timestamp"))).cast("binary").alias("data"))


# ---------------------------------------------------------------- SQL statements of the request job
# DuckDB SQL over tables named ``http_requests`` and ``site_objects``.

def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_header(name: str) -> str:
    first = f"list_filter(headers, lambda h: lower(h.name) = '{name.lower()}')[1].value"
    return _sql_trim(f"coalesce({first}, '')")


_DENYLIST_SQL = ", ".join(f"'{c}'" for c in DENYLIST)
_TIME_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

REQUEST_METADATA_SQL = f"""
WITH raw AS (SELECT DISTINCT id, received_at, method, path, headers, storage_error FROM http_requests),
h AS (
  SELECT id, received_at, method, path, storage_error,
         {_sql_header('X-country')} AS country, {_sql_header('X-client-IP')} AS client_ip,
         {_sql_header('X-gender')} AS gender, {_sql_header('X-age')} AS age_group,
         {_sql_header('X-income')} AS income_group, {_sql_header('X-time')} AS x_time,
         regexp_replace({_sql_trim("split_part(coalesce(path, ''), '?', 1)")}, '^/+', '') AS name
  FROM raw),
m AS (
  SELECT *,
         coalesce(CASE WHEN regexp_full_match(x_time, '{_TIME_PATTERN}')
                       THEN try_strptime(x_time, '%Y-%m-%d %H:%M:%S') END, received_at) AS request_time,
         CASE WHEN name = '' THEN '(root)' ELSE name END AS requested_file,
         (name = '' OR contains(name, '..')) AS invalid_name,
         coalesce(lower(country) IN ({_DENYLIST_SQL}), false) AS is_banned
  FROM h)
SELECT *, CASE WHEN hour(request_time) >= 5 AND hour(request_time) < 12 THEN 'morning'
               WHEN hour(request_time) >= 12 AND hour(request_time) < 17 THEN 'afternoon'
               WHEN hour(request_time) >= 17 AND hour(request_time) < 21 THEN 'evening'
               ELSE 'night' END AS time_of_day
FROM m
"""

CLASSIFIED_REQUESTS_SQL = f"""
WITH meta AS ({REQUEST_METADATA_SQL}),
r AS (SELECT meta.*, o.object_name IS NOT NULL AS found, o.length AS object_length
      FROM meta LEFT JOIN site_objects o ON NOT meta.invalid_name AND o.object_name = meta.requested_file)
SELECT *, CAST(CASE WHEN method IS DISTINCT FROM 'GET' THEN 501 WHEN is_banned THEN 400 WHEN invalid_name THEN 404
                    WHEN storage_error IS NOT NULL THEN 500 WHEN NOT found THEN 404 ELSE 200 END AS INTEGER)
          AS status_code
FROM r
"""

ENRICH_REQUESTS_SQL = (f"SELECT {', '.join(METADATA_COLUMNS)} FROM ({REQUEST_METADATA_SQL})")
NORMALIZE_PATHS_SQL = f"SELECT id, requested_file, invalid_name FROM ({REQUEST_METADATA_SQL})"
PARSE_REQUEST_TIMES_SQL = f"SELECT id, request_time FROM ({REQUEST_METADATA_SQL})"
BUCKET_TIME_OF_DAY_SQL = f"SELECT id, time_of_day FROM ({REQUEST_METADATA_SQL})"
FLAG_BANNED_SQL = f"SELECT id, country, is_banned FROM ({REQUEST_METADATA_SQL})"
RESOLVE_OBJECTS_SQL = f"SELECT id, requested_file, found, object_length FROM ({CLASSIFIED_REQUESTS_SQL})"
CLASSIFY_REQUESTS_SQL = f"""
SELECT id, status_code,
       CASE status_code WHEN 200 THEN 'OK' WHEN 400 THEN 'Bad Request' WHEN 404 THEN 'Not Found'
                        WHEN 500 THEN 'Internal Server Error' WHEN 501 THEN 'Not Implemented' END AS status_text,
       CASE WHEN status_code = 200 THEN 'text/html' ELSE 'text/plain' END AS content_type
FROM ({CLASSIFIED_REQUESTS_SQL})
"""
REQUEST_LOG_SQL = f"SELECT {', '.join(LOG_COLUMNS)} FROM ({CLASSIFIED_REQUESTS_SQL})"
ERROR_LOGS_SQL = (f"SELECT id, request_time, requested_file, status_code AS error_code "
                  f"FROM ({CLASSIFIED_REQUESTS_SQL}) WHERE status_code <> 200")
SEVERITY_LOGS_SQL = f"""
SELECT id, status_code,
       CASE status_code WHEN 501 THEN 'WARNING' WHEN 400 THEN 'CRITICAL' WHEN 404 THEN 'WARNING'
                        WHEN 500 THEN 'ERROR' END AS severity,
       CASE status_code WHEN 501 THEN 'Request method not implemented: ' || coalesce(method, '')
                        WHEN 400 THEN 'Forbidden request from restricted country'
                        WHEN 404 THEN 'File not found' WHEN 500 THEN storage_error END AS message,
       country, requested_file
FROM ({CLASSIFIED_REQUESTS_SQL}) WHERE status_code <> 200
"""
FORBIDDEN_EVENT_FIELDS_SQL = f"""
SELECT id, lower(country) AS country, {_sql_trim("split_part(coalesce(path, ''), '?', 1)")} AS path,
       requested_file AS object_name, strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS timestamp
FROM ({CLASSIFIED_REQUESTS_SQL}) WHERE status_code = 400
"""
REQUEST_STATUS_COUNTS_SQL = (f"SELECT status_code, count(*) AS request_count FROM ({CLASSIFIED_REQUESTS_SQL}) "
                             f"GROUP BY status_code")

FORBIDDEN_EVENTS_SQL = f"""
SELECT id, country, path, object_name, timestamp,
       CAST(to_json({{'country': country, 'path': path, 'object_name': object_name, 'timestamp': timestamp}})
            AS VARCHAR) AS payload
FROM ({FORBIDDEN_EVENT_FIELDS_SQL})
"""
FORBIDDEN_ALERT_MESSAGES_SQL = f"SELECT country, path, object_name, timestamp FROM ({FORBIDDEN_EVENT_FIELDS_SQL})"
