"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

_s, _l, _i, _b, _d = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
_ntz, _ts, _bin = T.TimestampNTZType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HEADER = _struct(("name", _s), ("value", _s))

HTTP_REQUESTS = _struct(
    ("id", _l), ("received_at", _ntz), ("method", _s), ("path", _s),
    ("headers", T.ArrayType(HEADER, True)), ("storage_error", _s),
)

REQUEST_LOGS = _struct(
    ("id", _l), ("country", _s), ("client_ip", _s), ("gender", _s), ("age_group", _s),
    ("income_group", _s), ("is_banned", _b), ("request_time", _ntz), ("time_of_day", _s),
    ("requested_file", _s), ("status_code", _i),
)

ERROR_LOGS = _struct(("id", _l), ("request_time", _ntz), ("requested_file", _s), ("error_code", _i))

KNOWN_IPS = _struct(("client_ip", _s), ("country", _s))

FACT_REQUESTS = _struct(
    ("id", _l), ("client_ip", _s), ("gender", _s), ("age", _i), ("income", _s), ("is_banned", _b),
    ("time_of_day", _s), ("requested_file", _s), ("request_time", _ntz),
)

WEB_PAGES = _struct(("page_id", _l), ("html", _s))

SITE_OBJECTS = _struct(("object_name", _s), ("length", _l), ("content", _bin), ("updated_at", _ts))

ALERT_MESSAGES = _struct(("message_id", _s), ("publish_time", _ts), ("data", _bin))

STAGE_TIMINGS = _struct(
    ("seq", _l), ("request_id", _l), ("header_extract_seconds", _d), ("gcs_read_seconds", _d),
    ("response_send_seconds", _d), ("db_insert_seconds", _d),
)

# Table name -> schema, for readers that take a table name.
TABLES = {
    "http_requests": HTTP_REQUESTS,
    "logged_requests": REQUEST_LOGS,
    "known_ips": KNOWN_IPS,
    "web_pages": WEB_PAGES,
    "site_objects": SITE_OBJECTS,
    "alert_messages": ALERT_MESSAGES,
    "stage_timings": STAGE_TIMINGS,
}

# The four request stages, as (stage name, timing column).
STAGES = [
    ("header_extract", "header_extract_seconds"),
    ("gcs_read", "gcs_read_seconds"),
    ("response_send", "response_send_seconds"),
    ("db_insert", "db_insert_seconds"),
]
