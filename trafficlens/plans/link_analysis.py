"""Whole link job: pages -> links -> edges -> degrees and statistics -> PageRank -> top pages.

Each intermediate table is written to the output folder and read back.  The
written edge table is what the degree job and every PageRank step read, so
the HTML is parsed exactly once and lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import degree_stats, graph
from trafficlens.operators.pagerank import PageRankResult, pagerank, top_pages


@dataclass
class LinkAnalysis:
    edges: DataFrame
    degrees: DataFrame
    summary: DataFrame
    quintiles: DataFrame
    ranks: DataFrame
    top: DataFrame
    pagerank: PageRankResult


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_link_analysis(spark: SparkSession, pages: DataFrame, out_dir: str, damping: float = 0.85,
                      threshold: float = 0.005, max_iter: int = 100, convergence: str = "mass") -> LinkAnalysis:
    """Run the job over ``pages`` (``page_id, html``), writing every table below ``out_dir``.

    Written: ``edges``, ``degrees``, ``degree_summary``, ``degree_quintiles``,
    ``ranks`` and ``top_pages``.
    """
    out = out_dir.rstrip("/")
    page_ids = pages.select("page_id")
    links = graph.extract_links(pages)
    edges = _write_and_read(spark, graph.build_edges(links, page_ids), f"{out}/edges")
    degrees = _write_and_read(spark, graph.degrees(edges, page_ids), f"{out}/degrees")
    summary = _write_and_read(spark, degree_stats.degree_summary(spark, degrees), f"{out}/degree_summary")
    quintiles = _write_and_read(spark, degree_stats.degree_quintiles(degrees), f"{out}/degree_quintiles")
    result = pagerank(spark, edges, page_ids, damping=damping, threshold=threshold, max_iter=max_iter,
                      convergence=convergence)
    ranks = _write_and_read(spark, result.ranks, f"{out}/ranks")
    top = _write_and_read(spark, top_pages(ranks), f"{out}/top_pages")
    return LinkAnalysis(edges, degrees, summary, quintiles, ranks, top.orderBy("place"), result)
