"""Column expressions shared by the jobs; all run inside the JVM."""

from trafficlens.functions.links import link_targets
from trafficlens.functions.requests import (
    DENYLIST,
    invalid_name,
    is_banned,
    object_name,
    path_without_query,
    request_time,
    requested_file,
    time_of_day,
)
from trafficlens.functions.text import grouping_key, header_value, parse_ascii_int, rtrim_ws, trim_ws

__all__ = [
    "DENYLIST",
    "grouping_key",
    "header_value",
    "invalid_name",
    "is_banned",
    "link_targets",
    "object_name",
    "parse_ascii_int",
    "path_without_query",
    "request_time",
    "requested_file",
    "rtrim_ws",
    "time_of_day",
    "trim_ws",
]
