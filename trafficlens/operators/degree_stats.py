"""Degree statistics per direction: mean, median, extremes and quintile cut points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.stats import exclusive_quantile_positions, histogram, value_at, with_cumulative

DIRECTIONS = ("out", "in")


def degree_values(degree_table: DataFrame) -> DataFrame:
    """``(direction, degree)``: one row per page and direction."""
    return degree_table.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
    )).alias("d")).select("d.*")


def _cumulative(degree_table: DataFrame) -> DataFrame:
    return with_cumulative(histogram(degree_values(degree_table), "direction", "degree"), "direction", "degree")


def degree_summary(spark: SparkSession, degree_table: DataFrame) -> DataFrame:
    """``(direction, mean_degree, median_degree, max_degree, min_degree)``.

    The median is the middle value, or the mean of the two middle values, read
    off the degree histogram.  With no pages both rows hold zeros.
    """
    cum = _cumulative(degree_table)
    n = F.col("n")
    stats = cum.groupBy("direction").agg(
        (F.sum(F.col("degree") * F.col("cnt")) / F.max(n)).alias("mean_degree"),
        ((value_at(F.floor((n + 1) / 2), "degree") + value_at(F.floor(n / 2) + 1, "degree")) / 2).alias("median_degree"),
        F.max("degree").alias("max_degree"),
        F.min("degree").alias("min_degree"),
    )
    directions = spark.createDataFrame([(d, i) for i, d in enumerate(DIRECTIONS)], "direction string, ord int")
    return (directions.join(stats, "direction", "left").orderBy("ord").select(
        "direction",
        F.coalesce(F.col("mean_degree").cast("double"), F.lit(0.0)).alias("mean_degree"),
        F.coalesce(F.col("median_degree").cast("double"), F.lit(0.0)).alias("median_degree"),
        F.coalesce(F.col("max_degree").cast("long"), F.lit(0)).alias("max_degree"),
        F.coalesce(F.col("min_degree").cast("long"), F.lit(0)).alias("min_degree"),
    ))


def degree_quintiles(degree_table: DataFrame) -> DataFrame:
    """``(direction, quintile, cut)`` by the exclusive method; no rows without pages.

    For sorted x[1..n] and i in 1..4: m = i(n+1), j = floor(m/5) clamped to
    [1, n-1], d = m - 5j, cut = (x[j](5-d) + x[j+1]d)/5; cuts may fall outside
    the data range.
    """
    cum = _cumulative(degree_table)
    n = F.col("n")
    aggs = []
    for i, (j, j1, d) in enumerate(exclusive_quantile_positions(n), start=1):
        aggs += [value_at(j, "degree").alias(f"lo{i}"), value_at(j1, "degree").alias(f"hi{i}"),
                 F.max(d).alias(f"d{i}")]
    per_direction = cum.groupBy("direction").agg(*aggs)
    cuts = F.array(*[
        F.struct(F.lit(i).alias("quintile"),
                 ((F.col(f"lo{i}") * (5 - F.col(f"d{i}")) + F.col(f"hi{i}") * F.col(f"d{i}")) / 5)
                 .cast("double").alias("cut"))
        for i in range(1, 5)
    ])
    return per_direction.select("direction", F.explode(cuts).alias("c")).select("direction", "c.quintile", "c.cut")


def approx_degree_quintiles(degree_table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(direction, quintile, cut)`` from a mergeable quantile sketch.

    Each cut is a degree that occurs in the data, ranked within about
    n/accuracy of i n/5; the sketch is built partially per partition, so no
    sort or shuffle of the degrees is needed.
    """
    per_direction = degree_values(degree_table).groupBy("direction").agg(
        F.percentile_approx("degree", [0.2, 0.4, 0.6, 0.8], accuracy).alias("cuts"))
    return per_direction.select("direction", F.posexplode("cuts").alias("pos", "cut")).select(
        "direction", (F.col("pos") + 1).cast("int").alias("quintile"), F.col("cut").cast("long").alias("cut"))
