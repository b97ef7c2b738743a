"""Synthetic page corpus for exercising the link job at a chosen size.

Page p gets k links, k uniform in [0, max_links), each to a page uniform in
[0, num_pages).  A page is a title and a list of its links.  Choices come from a seeded 64-bit hash
of (seed, page, slot), so the corpus is the same for a seed however Spark
partitions it, and every page is generated by its own row in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def generate_corpus(spark: SparkSession, num_pages: int = 10000, max_links: int = 250, seed: int = 0,
                    num_partitions: int | None = None) -> DataFrame:
    """``(page_id, html)`` for ``num_pages`` generated pages."""
    if num_pages <= 0:
        return spark.createDataFrame([], "page_id bigint, html string")
    pages = spark.range(0, num_pages, numPartitions=num_partitions).select(F.col("id").alias("page_id"))
    count = F.pmod(F.xxhash64(F.lit(seed), F.col("page_id"), F.lit(-1)), F.lit(max(1, max_links)))
    # sequence(1, 0) would count down, so pages without links get an empty array.
    slots = F.when(count > 0, F.sequence(F.lit(1).cast("bigint"), count)).otherwise(
        F.array().cast("array<bigint>"))
    targets = F.transform(slots, lambda i: F.pmod(F.xxhash64(F.lit(seed), F.col("page_id"), i), F.lit(num_pages)))
    items = F.transform(targets, lambda t: F.format_string('<li><a href="%d.html">page %d</a></li>', t, t))
    html = F.concat(F.format_string("<title>page %d</title><ul>", "page_id"), F.array_join(items, ""), F.lit("</ul>"))
    return pages.select("page_id", html.alias("html"))


def generated_targets(spark: SparkSession, num_pages: int, max_links: int = 250, seed: int = 0) -> DataFrame:
    """``(page_id, position, target)``: the links :func:`generate_corpus` writes, in page order."""
    pages = spark.range(0, num_pages).select(F.col("id").alias("page_id"))
    count = F.pmod(F.xxhash64(F.lit(seed), F.col("page_id"), F.lit(-1)), F.lit(max(1, max_links)))
    slots = F.when(count > 0, F.sequence(F.lit(1).cast("bigint"), count)).otherwise(
        F.array().cast("array<bigint>"))
    return pages.select("page_id", F.explode(slots).alias("slot")).select(
        "page_id", F.col("slot").cast("int").alias("position"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("page_id"), F.col("slot")), F.lit(num_pages)).alias("target"))
