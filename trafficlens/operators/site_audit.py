"""How visitors reach pages: clicks from the start page, and an audit of every page's links, file and traffic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.graph import BUILD_EDGES_SQL, DEGREES_SQL
from trafficlens.operators.pagerank import pagerank
from trafficlens.session import checkpoint_root

_STEPS_PER_LAYOUT = 8


def click_depth(edges: DataFrame, pages: DataFrame, start: int | None = None) -> DataFrame:
    """``(page_id, clicks)``: fewest links to follow from ``start`` (by default the smallest page id), null where none lead.

    Breadth first: every step follows the links of the pages found last.  The
    links are laid out by source page once, and each step's pages are
    checkpointed, so a step costs one pass over the links and one over what was
    found before.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    ids = pages.select("page_id")
    if start is None:
        start = ids.agg(F.min("page_id")).first()[0]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.where("src != dst").distinct().repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    newest = found = ids.where(F.col("page_id") == F.lit(start)).select("page_id", F.lit(0).alias("clicks")).checkpoint()
    step = 0
    try:
        while not newest.isEmpty():
            step += 1
            reached = links.join(newest, F.col("src") == F.col("page_id")).select(F.col("dst").alias("page_id")).distinct()
            newest = reached.join(found, "page_id", "left_anti").withColumn("clicks", F.lit(step)).checkpoint()
            found = found.unionByName(newest)
            if step % _STEPS_PER_LAYOUT == 0:
                found = found.coalesce(parts).checkpoint()
    finally:
        links.unpersist()
    return ids.join(found, "page_id", "left")


def page_audit(edges: DataFrame, pages: DataFrame, objects: DataFrame, log: DataFrame) -> DataFrame:
    """One row per page: page_id, stored, clicks, in_degree, rank, request_count and error_count.

    Page 7 is served as the object ``web/7.html``.  Links and requests are
    counted per page before they are joined, so a hot page is one row.
    """
    spark = pages.sparkSession
    stored = objects.select(F.col("object_name").alias("file"), F.lit(True).alias("stored")).distinct()
    traffic = log.groupBy(F.col("requested_file").alias("file")).agg(
        F.count(F.lit(1)).alias("request_count"), F.count_if(F.col("status_code") != 200).alias("error_count"))
    incoming = edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    rows = (click_depth(edges, pages).join(pagerank(spark, edges, pages, convergence="l1").ranks, "page_id")
            .join(incoming, "page_id", "left").withColumn("file", F.concat(F.lit("web/"), F.col("page_id").cast("string"), F.lit(".html")))
            .join(stored, "file", "left").join(traffic, "file", "left"))
    zero = F.lit(0).cast("long")
    return rows.select("page_id", F.coalesce("stored", F.lit(False)).alias("stored"), "clicks", F.coalesce("in_degree", zero).alias("in_degree"),
                       "rank", F.coalesce("request_count", zero).alias("request_count"), F.coalesce("error_count", zero).alias("error_count"))


# DuckDB SQL over tables named ``web_pages``, ``site_objects`` and ``logged_requests``.
CLICK_DEPTH_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (SELECT DISTINCT src, dst FROM ({BUILD_EDGES_SQL})),
d(page_id, clicks) AS (
  SELECT min(page_id), 0 FROM web_pages
  UNION
  SELECT e.dst, d.clicks + 1 FROM d JOIN e ON e.src = d.page_id WHERE d.clicks < (SELECT least(count(*), 40) FROM web_pages))
SELECT p.page_id, CAST(min(d.clicks) AS INTEGER) AS clicks FROM web_pages p LEFT JOIN d ON d.page_id = p.page_id GROUP BY p.page_id
"""

#: All columns of the audit but the rank.
PAGE_AUDIT_COUNTS_SQL = f"""
SELECT g.page_id, 'web/' || g.page_id || '.html' IN (SELECT object_name FROM site_objects) AS stored, c.clicks, g.in_degree,
       (SELECT count(*) FROM logged_requests WHERE requested_file = 'web/' || g.page_id || '.html') AS request_count,
       (SELECT count(*) FROM logged_requests WHERE requested_file = 'web/' || g.page_id || '.html' AND status_code != 200) AS error_count
FROM ({DEGREES_SQL}) g JOIN ({CLICK_DEPTH_SQL}) c ON c.page_id = g.page_id
"""
