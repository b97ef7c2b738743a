"""Order statistics and running totals that stay distributed.

Exact medians and quantiles are taken from a value histogram (one row per
distinct value and group), never by sorting or collecting all values of a
group into one task.  Running totals over long sequences use a two-level
prefix sum: block totals, a prefix over the (few) blocks, then a prefix
within each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, cnt)``: how often each value occurs per group."""
    return df.groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt"))


def with_cumulative(hist: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``cum`` (rows with a value up to this one) and ``n`` (group size).

    The window runs over the histogram, whose size is the number of distinct
    values, not the number of rows.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (hist.withColumn("cum", F.sum("cnt").over(ordered))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy(group))))


def value_at(position: Column, value: str = "value") -> Column:
    """Aggregate expression: the ``position``-th smallest value (1-based) of a
    cumulative histogram group (see :func:`with_cumulative`)."""
    return F.min(F.when(F.col("cum") >= position, F.col(value)))


def exclusive_quantile_positions(n: Column, parts: int = 5) -> list[tuple[Column, Column, Column]]:
    """For i in 1..parts-1: (j, j+1, d) of the exclusive method, 1-based.

    m = i(n+1); j = floor(m/parts) clamped to [1, n-1]; d = m - parts*j.
    One value gives j = 1 and j+1 = 1, so every cut equals it.
    """
    out = []
    for i in range(1, parts):
        m = F.lit(i) * (n + 1)
        j = F.least(F.greatest(F.floor(m / parts), F.lit(1)), F.greatest(n - 1, F.lit(1)))
        d = m - F.lit(parts) * j
        out.append((j, F.least(j + 1, n), d))
    return out


def running_sums(df: DataFrame, order: str, columns: Sequence[str], block_size: int = 4096) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows with ``order`` up to this row.

    ``order`` must hold distinct integers.  Rows are cut into blocks of
    ``block_size`` consecutive order values; block totals get a prefix over
    the (small) block table, and each block its own prefix in parallel, so no
    single task sees the whole sequence.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size))
    totals = blocked.groupBy("_block").agg(*[F.sum(c).alias(f"_tot_{c}") for c in columns])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                        for c in columns])
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.select("*", *[F.sum(c).over(within).alias(f"_loc_{c}") for c in columns])
    joined = local.join(offsets, "_block")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"cum_{c}") for c in columns],
    )
