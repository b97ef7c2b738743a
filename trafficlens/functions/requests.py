"""Per-request expressions: object names from paths, client times, time of day, ban flag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.text import trim_ws

# Countries whose requests the service refuses, lower-cased.
DENYLIST = ("north korea", "iran", "cuba", "myanmar", "iraq", "libya", "sudan", "zimbabwe", "syria")

ROOT_OBJECT = "(root)"

# Strict client time: 4-digit year, then 1-2 digit month, day, hour, minute, second.
_CLIENT_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def path_without_query(path: Column) -> Column:
    """Raw path (null as '') cut at the first '?' and trimmed of Unicode white space."""
    return trim_ws(F.substring_index(F.coalesce(path, F.lit("")), "?", 1))


def object_name(path: Column) -> Column:
    """Object name of a path: query dropped, trimmed, leading slashes removed."""
    return F.regexp_replace(path_without_query(path), r"^/+", "")


def requested_file(path: Column) -> Column:
    """Object name, or '(root)' when it is empty."""
    name = object_name(path)
    return F.when(name == "", F.lit(ROOT_OBJECT)).otherwise(name)


def invalid_name(path: Column) -> Column:
    """Names that may not be served: empty ones and ones containing '..'."""
    name = object_name(path)
    return (name == "") | name.contains("..")


def parse_client_time(value: Column) -> Column:
    """Wall time written as 'yyyy-M-d H:m:s' naming a real date and time, else null.

    The pattern is checked once; the six numbers then come from one split.
    """
    part = F.split(value, "[- :]")
    num = [F.try_element_at(part, F.lit(i)).try_cast("int") for i in range(1, 7)]
    stamp = F.try_make_timestamp_ntz(
        years=num[0], months=num[1], days=num[2], hours=num[3], mins=num[4], secs=num[5].cast("decimal(8,6)")
    )
    # make_timestamp turns second 60 into the next minute; a real clock time stops at 59.
    return F.when(value.rlike(_CLIENT_TIME) & (num[5] <= 59), stamp)


def request_time(client_time: Column, received_at: Column) -> Column:
    """Client time when it parses, else the arrival time."""
    return F.coalesce(parse_client_time(client_time), received_at.cast("timestamp_ntz"))


def time_of_day(ts: Column) -> Column:
    """morning [5,12), afternoon [12,17), evening [17,21), night otherwise."""
    h = F.hour(ts)
    return (
        F.when((h >= 5) & (h < 12), "morning")
        .when((h >= 12) & (h < 17), "afternoon")
        .when((h >= 17) & (h < 21), "evening")
        .otherwise("night")
    )


def is_banned(country: Column, denylist: Iterable[str] = DENYLIST) -> Column:
    """Lower-cased country is exactly one of the denylisted names."""
    return F.coalesce(F.lower(country).isin(list(denylist)), F.lit(False))
