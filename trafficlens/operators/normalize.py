"""Request log -> IP dimension and request fact table, insert-if-absent.

Existing dimension rows always win.  A new IP takes the country of its
log row with the smallest id; nulls in the log's key and text columns
count as ''.  Fact rows skip ids already present and rows whose IP is not in
the dimension, so a second load adds nothing and both keys hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import SQL_WHITESPACE_CLASS, parse_ascii_int
from trafficlens.schemas import REQUEST_LOGS

FACT_COLUMNS = ["id", "client_ip", "gender", "age", "income", "is_banned", "time_of_day",
                "requested_file", "request_time"]


def _blank(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(""))


def merge_logs(*logs: DataFrame) -> DataFrame:
    """Request logs of either column layout as one log.

    A log may have the columns ``age`` (a number) and ``income`` where others
    have ``age_group`` and ``income_group``.
    """
    merged = None
    for log in logs:
        for old, new in (("age", "age_group"), ("income", "income_group")):
            if new not in log.columns:
                log = log.withColumn(new, F.col(old).cast("string"))
        log = log.select(*REQUEST_LOGS.fieldNames())
        merged = log if merged is None else merged.unionByName(log)
    return merged


def ip_country_conflicts(log: DataFrame) -> DataFrame:
    """``(client_ip, country_count, countries, first_country)`` for IPs logged with
    two or more distinct countries (compared exactly; null IPs or countries ignored).

    The per-IP set of countries is small (bounded by the number of country
    spellings) and is built by a partial aggregate, so a crawler IP holding
    a large share of the log costs no more than any other.
    """
    rows = log.where(F.col("client_ip").isNotNull() & F.col("country").isNotNull())
    per_ip = rows.groupBy("client_ip").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.min_by("country", "id").alias("first_country"))
    return per_ip.select("client_ip", F.size("countries").cast("long").alias("country_count"),
                         "countries", "first_country").where(F.col("country_count") >= 2)


def first_countries(log: DataFrame) -> DataFrame:
    """``(client_ip, country)``: each log IP with the country of its row with the smallest id.

    The log is first reduced to the smallest id per IP and country, which needs
    no sorting; the first country is then picked from that small table.
    """
    pairs = log.groupBy(_blank("client_ip").alias("client_ip"), _blank("country").alias("country")).agg(F.min("id").alias("id"))
    return pairs.groupBy("client_ip").agg(F.min_by("country", "id").alias("country"))


def new_dimension_rows(log: DataFrame, dimension: DataFrame) -> DataFrame:
    """``(client_ip, country)`` for log IPs missing from ``dimension``."""
    return first_countries(log).join(dimension.select("client_ip"), "client_ip", "left_anti")


def load_ip_addresses(log: DataFrame, dimension: DataFrame) -> DataFrame:
    """The dimension after the load: existing rows unchanged plus one row per new IP."""
    return dimension.select("client_ip", "country").unionByName(new_dimension_rows(log, dimension))


def fact_rows(log: DataFrame) -> DataFrame:
    """Log rows in the fact table's shape: age parsed from age_group, nulls as ''."""
    return log.select(
        "id",
        _blank("client_ip").alias("client_ip"),
        _blank("gender").alias("gender"),
        parse_ascii_int(F.col("age_group"), "int").alias("age"),
        _blank("income_group").alias("income"),
        "is_banned", "time_of_day", "requested_file",
        F.col("request_time").cast("timestamp_ntz").alias("request_time"),
    )


def load_requests(log: DataFrame, dimension: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New fact rows: ids not yet in ``existing`` whose IP is in ``dimension``.

    ``id`` is the log's key, so each log row gives at most one fact row; a
    request logged twice under two ids gives two rows.
    """
    facts = fact_rows(log).join(dimension.select("client_ip"), "client_ip", "left_semi")
    if existing is not None:
        facts = facts.join(existing.select("id"), "id", "left_anti")
    return facts.select(*FACT_COLUMNS)


def training_set(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows with their IP's dimension country; rows whose IP is not in the dimension are left out."""
    return facts.join(dimension.select("client_ip", "country"), "client_ip", "inner").select(
        "id", "client_ip", "country", "gender", "age", "income", "is_banned", "time_of_day",
        "requested_file", "request_time")


# ---------------------------------------------------------------- SQL statements of the loads
# DuckDB SQL over tables named ``logged_requests`` and ``known_ips``.

_WS_CLASS = SQL_WHITESPACE_CLASS

IP_COUNTRY_CONFLICTS_SQL = """
SELECT client_ip, count(DISTINCT country) AS country_count, list_sort(list(DISTINCT country)) AS countries,
       arg_min(country, id) AS first_country
FROM logged_requests WHERE client_ip IS NOT NULL AND country IS NOT NULL
GROUP BY client_ip HAVING count(DISTINCT country) >= 2
"""

LOAD_IP_ADDRESSES_SQL = """
WITH firsts AS (
  SELECT coalesce(client_ip, '') AS client_ip, arg_min(coalesce(country, ''), id) AS country
  FROM logged_requests GROUP BY 1)
SELECT client_ip, country FROM known_ips
UNION ALL
SELECT f.client_ip, f.country FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM known_ips k WHERE k.client_ip = f.client_ip)
"""

LOAD_REQUESTS_SQL = f"""
WITH dim AS ({LOAD_IP_ADDRESSES_SQL}),
t AS (SELECT *, regexp_replace(age_group, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS age_text FROM logged_requests)
SELECT id, coalesce(client_ip, '') AS client_ip, coalesce(gender, '') AS gender,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age,
       coalesce(income_group, '') AS income, is_banned, time_of_day, requested_file, request_time
FROM t WHERE coalesce(client_ip, '') IN (SELECT client_ip FROM dim)
"""

TRAINING_SET_SQL = f"""
WITH dim AS ({LOAD_IP_ADDRESSES_SQL}), facts AS ({LOAD_REQUESTS_SQL})
SELECT f.id, f.client_ip, d.country, f.gender, f.age, f.income, f.is_banned, f.time_of_day,
       f.requested_file, f.request_time
FROM facts f JOIN dim d ON f.client_ip = d.client_ip
"""

# The whole migration job returns the fact table; rows equal the fact load.
LOG_NORMALIZATION_SQL = LOAD_REQUESTS_SQL
