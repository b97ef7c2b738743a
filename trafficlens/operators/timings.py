"""Stage-timing summaries: totals and means per stage, running checkpoints, breakdowns.

A null timing means the stage was skipped; it adds nothing to the total but
the request still counts, so means divide by all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.requests import CLASSIFIED_REQUESTS_SQL
from trafficlens.operators.stats import running_sums
from trafficlens.schemas import STAGES


def _long_format(df: DataFrame, keys: list[str], count_col: str, total_prefix: str) -> DataFrame:
    """Wide per-stage totals -> one row per key and stage with the mean."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(f"{total_prefix}{col}").alias("total_seconds"))
        for stage, col in STAGES
    ])).alias("s")
    out = df.select(*keys, F.col(count_col).alias("request_count"), rows)
    return out.select(*keys, "s.stage", "request_count",
                      F.coalesce(F.col("s.total_seconds"), F.lit(0.0)).alias("total_seconds")) \
        .withColumn("mean_seconds", F.col("total_seconds") / F.col("request_count"))


def _stage_totals() -> list[Column]:
    return [F.coalesce(F.sum(col), F.lit(0.0)).alias(f"t_{col}") for _, col in STAGES]


def timing_summary(timings: DataFrame) -> DataFrame:
    """``(stage, request_count, total_seconds, mean_seconds)``; no rows when empty."""
    agg = timings.agg(F.count(F.lit(1)).alias("n"), *_stage_totals()).where(F.col("n") > 0)
    return _long_format(agg, [], "n", "t_")


def timing_checkpoints(timings: DataFrame, every: int = 1000) -> DataFrame:
    """``(requests_seen, stage, total_seconds, mean_seconds)`` after every ``every``-th
    request and after the last one, as cumulative totals over ``seq``.

    Rows are summed per block of ``every`` requests; a distributed prefix sum
    over the block table gives the running totals.
    """
    every = max(1, int(every))
    blocks = timings.groupBy(F.floor((F.col("seq") - 1) / every).alias("block")).agg(
        F.max("seq").alias("requests_seen"),
        *[F.coalesce(F.sum(col), F.lit(0.0)).alias(col) for _, col in STAGES])
    cum = running_sums(blocks, "block", [col for _, col in STAGES])
    return _long_format(cum, ["requests_seen"], "requests_seen", "cum_").drop("request_count").select(
        "requests_seen", "stage", "total_seconds", "mean_seconds")


def slow_requests(timings: DataFrame, classified: DataFrame, share: float = 0.99) -> DataFrame:
    """Timing rows whose total exceeds that of ``share`` of all rows, with each request's outcome and file.

    The limit is exact: a sketch brackets it closely, and only the totals inside
    the bracket are put in order.
    """
    seconds = [F.coalesce(F.col(c), F.lit(0.0)) for c in (
        "header_extract_seconds", "gcs_read_seconds", "response_send_seconds", "db_insert_seconds")]
    rows = timings.select("seq", "request_id", (seconds[0] + seconds[1] + seconds[2] + seconds[3]).alias("total_seconds"), "db_insert_seconds")
    wanted = -(-int(round(share * 10**9)) * rows.count() // 10**9)
    low, high = rows.agg(F.percentile_approx("total_seconds", [max(share - 5e-5, 0.0), min(share + 5e-5, 1.0)], 100_000)).first()[0] or (0.0, 0.0)
    below = rows.where(F.col("total_seconds") < low).count()
    totals = rows.where(F.col("total_seconds").between(low, high)).groupBy("total_seconds").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.orderBy("total_seconds")) + below
    limit = totals.withColumn("reached", reached).where(F.col("reached") >= wanted).agg(F.min("total_seconds")).first()[0]
    slow = rows.where(F.col("total_seconds") > F.lit(limit))
    outcome = classified.select(F.col("id").alias("request_id"), "status_code", "requested_file")
    return slow.join(outcome, "request_id", "left").select(
        "seq", "request_id", "total_seconds", "db_insert_seconds", "status_code", "requested_file")


def timing_by_status(timings: DataFrame, statuses: DataFrame) -> DataFrame:
    """``(status_code, stage, request_count, total_seconds, mean_seconds)``.

    ``statuses`` holds ``(id, status_code)`` with one row per request; timing
    rows whose request is unknown form the null-status group.
    """
    joined = timings.join(statuses.withColumnRenamed("id", "request_id"), "request_id", "left")
    agg = joined.groupBy("status_code").agg(F.count(F.lit(1)).alias("n"), *_stage_totals())
    return _long_format(agg, ["status_code"], "n", "t_")


def approx_stage_quantiles(timings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """``(stage, quantile, seconds)`` from mergeable sketches of the non-null values.

    One pass builds a sketch per stage and partition; seconds is a value
    present for that stage whose rank is within about n/accuracy of p n.
    """
    qs = list(quantiles)
    agg = timings.agg(*[F.percentile_approx(col, qs, accuracy).alias(stage) for stage, col in STAGES])
    rows = F.explode(F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("v")) for stage, _ in STAGES]))
    per_stage = agg.select(rows.alias("r")).select("r.stage", "r.v").where(F.col("v").isNotNull())
    return per_stage.select("stage", F.posexplode("v").alias("i", "seconds")).select(
        "stage", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"), "seconds")


# ---------------------------------------------------------------- SQL statements of the summaries
# DuckDB SQL over a table named ``stage_timings``.

def _unpivot_sql(source: str, keys: str, count: str, prefix: str) -> str:
    parts = [f"SELECT {keys}'{stage}' AS stage, {count} AS request_count, {prefix}{col} AS total_seconds, "
             f"{prefix}{col} / {count} AS mean_seconds FROM {source}" for stage, col in STAGES]
    return " UNION ALL ".join(parts)


_TOTALS = ", ".join(f"coalesce(sum({col}), 0.0) AS t_{col}" for _, col in STAGES)

TIMING_SUMMARY_SQL = (f"WITH a AS (SELECT count(*) AS n, {_TOTALS} FROM stage_timings HAVING count(*) > 0) "
                      + _unpivot_sql("a", "", "n", "t_"))

TIMING_CHECKPOINTS_SQL = (
    "WITH b AS (SELECT (seq - 1) // 1000 AS block, max(seq) AS requests_seen, "
    + ", ".join(f"coalesce(sum({col}), 0.0) AS {col}" for _, col in STAGES)
    + " FROM stage_timings GROUP BY 1), c AS (SELECT requests_seen, "
    + ", ".join(f"sum({col}) OVER (ORDER BY block) AS c_{col}" for _, col in STAGES)
    + " FROM b) "
    + " UNION ALL ".join(f"SELECT requests_seen, '{stage}' AS stage, c_{col} AS total_seconds, "
                         f"c_{col} / requests_seen AS mean_seconds FROM c" for stage, col in STAGES))


def timing_by_status_sql(classified_sql: str) -> str:
    """SQL of :func:`timing_by_status` given SQL of the classified requests (``id, status_code``)."""
    return (f"WITH s AS (SELECT id, status_code FROM ({classified_sql})), "
            f"j AS (SELECT t.*, s.status_code FROM stage_timings t LEFT JOIN s ON s.id = t.request_id), "
            f"a AS (SELECT status_code, count(*) AS n, {_TOTALS} FROM j GROUP BY status_code) "
            + _unpivot_sql("a", "status_code, ", "n", "t_"))


TIMING_BY_STATUS_SQL = timing_by_status_sql(CLASSIFIED_REQUESTS_SQL)
