"""Link graph: links, edges, weights, degrees, backlinks, dangling pages, external links.

Vertices are the pages of the corpus; every kept link is one edge, so the
graph is a multigraph with self-loops.  Aggregations run partial-then-final,
so hot targets (a tenth of all links may point at a handful of pages) are
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.links import link_targets
from trafficlens.functions.text import SQL_WHITESPACE_CLASS


def extract_links(pages: DataFrame) -> DataFrame:
    """``(page_id, position, target)``: every numeric link target of each page, in text order."""
    return pages.select(
        "page_id", F.posexplode(link_targets(F.col("html"))).alias("position", "target")
    ).select("page_id", (F.col("position") + 1).cast("int").alias("position"), "target")


def vertices(pages: DataFrame) -> DataFrame:
    """``(id)``: one row per page of the corpus."""
    return pages.select(F.col("page_id").alias("id"))


def build_edges(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``(src, dst)``: links whose target is a page of the corpus (repeats and self-links kept)."""
    ids = vertices(pages).withColumnRenamed("id", "target")
    return (links.join(ids, "target", "left_semi")
            .select(F.col("page_id").alias("src"), F.col("target").alias("dst")))


def _counted_links(links: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: one row per page and link target, which need not be a page."""
    return (links.groupBy(F.col("page_id").alias("src"), F.col("target").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def edge_weights(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: one row per ordered pair of pages with its number of edges.

    Links are counted before they meet the page ids, and nothing is grouped
    after that join, so Spark can split it where one target has very many links.
    """
    return _counted_links(links).join(vertices(pages).withColumnRenamed("id", "dst"), "dst", "left_semi").select(
        "src", "dst", "weight")


def degrees(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``(page_id, out_degree, in_degree)`` for every page, zeros included.

    Each edge is emitted once as an out-edge of ``src`` and once as an in-edge
    of ``dst``; together with one zero row per page this is a single
    aggregation, one shuffle, instead of two counts and two joins.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("page_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("page_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e")).select("e.*")
    zeros = pages.select("page_id", F.lit(0).alias("o"), F.lit(0).alias("i"))
    return (ends.unionByName(zeros).groupBy("page_id")
            .agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")))


def backlinks(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``(page_id, sources)``: sorted sources of every edge into the page, repeats kept, [] when none.

    Repeated links are first collapsed to (source, count) pairs and those to one
    list per target, so a target meets the page ids as a single row.  That row
    must fit into a task's memory: it holds every source of the page.
    """
    lists = (_counted_links(links).groupBy(F.col("dst").alias("page_id"))
             .agg(F.collect_list(F.struct("src", "weight")).alias("pairs")))
    expanded = F.flatten(F.transform(
        F.array_sort(F.col("pairs")),
        lambda p: F.array_repeat(p["src"], p["weight"].cast("int")),
    ))
    return pages.select("page_id").join(lists, "page_id", "left").select(
        "page_id", F.coalesce(expanded, F.array().cast("array<bigint>")).alias("sources"))


def dangling_pages(degree_table: DataFrame) -> DataFrame:
    """``(page_id, in_degree)`` of pages with no out-edge: they leak PageRank mass."""
    return degree_table.where(F.col("out_degree") == 0).select("page_id", "in_degree")


def external_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``(target, link_count, source_pages)`` for link targets that are not pages.

    Links are first counted per (target, page) and then per target, so a target
    with very many links meets the page ids as a single row.
    """
    ids = vertices(pages).withColumnRenamed("id", "target")
    per_page = links.groupBy("target", "page_id").agg(F.count(F.lit(1)).alias("n"))
    per_target = per_page.groupBy("target").agg(
        F.sum("n").cast("long").alias("link_count"), F.count(F.lit(1)).alias("source_pages"))
    return per_target.join(ids, "target", "left_anti")


# ---------------------------------------------------------------- SQL statements of the graph
# DuckDB SQL over a table named ``web_pages``.  The link pattern spells out
# Python's white space set, which RE2's \s does not cover.

_HREF_SQL = ("(?i)href" + SQL_WHITESPACE_CLASS + "*=" + SQL_WHITESPACE_CLASS + "*[\"']?([^\"'>"
             + SQL_WHITESPACE_CLASS[1:-1] + "]+)")

EXTRACT_LINKS_SQL = f"""
WITH m AS (SELECT page_id, regexp_extract_all(coalesce(html, ''), '{_HREF_SQL.replace("'", "''")}', 1) AS vals
           FROM web_pages),
t AS (SELECT page_id, [try_cast(split_part(v, '.', 1) AS BIGINT) FOR v IN vals
                       IF regexp_full_match(split_part(v, '.', 1), '[+-]?[0-9]+')
                          AND try_cast(split_part(v, '.', 1) AS BIGINT) IS NOT NULL] AS targets
      FROM m)
SELECT page_id, CAST(generate_subscripts(targets, 1) AS INTEGER) AS position, unnest(targets) AS target FROM t
"""

BUILD_EDGES_SQL = f"""
SELECT l.page_id AS src, l.target AS dst FROM ({EXTRACT_LINKS_SQL}) l
WHERE l.target IN (SELECT page_id FROM web_pages)
"""

EDGE_WEIGHTS_SQL = f"SELECT src, dst, count(*) AS weight FROM ({BUILD_EDGES_SQL}) GROUP BY src, dst"

DEGREES_SQL = f"""
WITH e AS ({BUILD_EDGES_SQL})
SELECT p.page_id,
       (SELECT count(*) FROM e WHERE e.src = p.page_id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = p.page_id) AS in_degree
FROM web_pages p
"""

BACKLINKS_SQL = f"""
WITH e AS ({BUILD_EDGES_SQL})
SELECT p.page_id, coalesce((SELECT list_sort(list(e.src)) FROM e WHERE e.dst = p.page_id), []) AS sources
FROM web_pages p
"""

DANGLING_PAGES_SQL = f"SELECT page_id, in_degree FROM ({DEGREES_SQL}) WHERE out_degree = 0"

EXTERNAL_LINKS_SQL = f"""
SELECT target, count(*) AS link_count, count(DISTINCT page_id) AS source_pages
FROM ({EXTRACT_LINKS_SQL}) WHERE target NOT IN (SELECT page_id FROM web_pages) GROUP BY target
"""

_DEGREE_VALUES_SQL = f"""
SELECT 'out' AS direction, out_degree AS degree FROM ({DEGREES_SQL})
UNION ALL SELECT 'in', in_degree FROM ({DEGREES_SQL})
"""

DEGREE_SUMMARY_SQL = f"""
WITH v AS ({_DEGREE_VALUES_SQL}), d(direction) AS (VALUES ('out'), ('in'))
SELECT d.direction, coalesce(avg(v.degree), 0.0) AS mean_degree, coalesce(median(v.degree), 0.0) AS median_degree,
       coalesce(max(v.degree), 0) AS max_degree, coalesce(min(v.degree), 0) AS min_degree
FROM d LEFT JOIN v ON v.direction = d.direction GROUP BY d.direction
"""

DEGREE_QUINTILES_SQL = f"""
WITH v AS (SELECT direction, degree, row_number() OVER (PARTITION BY direction ORDER BY degree) AS pos,
                  count(*) OVER (PARTITION BY direction) AS n FROM ({_DEGREE_VALUES_SQL})),
q AS (SELECT DISTINCT direction, n, i FROM v, range(1, 5) r(i)),
j AS (SELECT direction, n, i, least(greatest(i * (n + 1) // 5, 1), greatest(n - 1, 1)) AS j FROM q)
SELECT j.direction, CAST(j.i AS INTEGER) AS quintile,
       (lo.degree * (5 - (j.i * (j.n + 1) - 5 * j.j)) + hi.degree * (j.i * (j.n + 1) - 5 * j.j)) / 5.0 AS cut
FROM j JOIN v lo ON lo.direction = j.direction AND lo.pos = j.j
       JOIN v hi ON hi.direction = j.direction AND hi.pos = least(j.j + 1, j.n)
"""

# Power iteration unrolled to 100 steps; the stopping rules then pick the iterate.
PAGERANK_ITERATES_SQL = f"""
WITH RECURSIVE
v AS (SELECT page_id AS id FROM web_pages),
n AS (SELECT count(*) AS n FROM v),
w AS (SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS coef
      FROM ({BUILD_EDGES_SQL}) GROUP BY src, dst),
it(step, id, rank) AS (
  SELECT 0, id, 1.0 / n FROM v, n
  UNION ALL
  SELECT it.step + 1, v.id,
         0.15 / (SELECT n FROM n) + 0.85 * coalesce((SELECT sum(p.rank * w.coef) FROM it p JOIN w ON w.src = p.id
                                                       WHERE w.dst = v.id AND p.step = it.step), 0)
  FROM (SELECT DISTINCT step FROM it WHERE step < 100) it, v)
SELECT * FROM it
"""

PAGERANK_TRACE_SQL = f"""
WITH i AS ({PAGERANK_ITERATES_SQL}),
s AS (SELECT step, sum(rank) AS total_mass FROM i GROUP BY step),
l AS (SELECT a.step, sum(abs(a.rank - b.rank)) AS l1_change FROM i a JOIN i b ON a.id = b.id AND b.step = a.step - 1
      GROUP BY a.step),
t AS (SELECT s.step, s.total_mass, abs(s.total_mass - p.total_mass) / p.total_mass AS mass_change, l.l1_change
      FROM s JOIN s p ON p.step = s.step - 1 JOIN l ON l.step = s.step),
stop AS (SELECT coalesce(min(step) FILTER (WHERE mass_change <= 0.005), 100) AS k FROM t)
SELECT CAST(step AS INTEGER) AS step, total_mass, mass_change, l1_change FROM t, stop WHERE step <= stop.k
"""

PAGERANK_SQL = f"""
WITH i AS ({PAGERANK_ITERATES_SQL}),
s AS (SELECT step, sum(rank) AS total_mass FROM i GROUP BY step),
t AS (SELECT s.step, abs(s.total_mass - p.total_mass) / p.total_mass AS mass_change FROM s JOIN s p ON p.step = s.step - 1),
stop AS (SELECT coalesce(min(step) FILTER (WHERE mass_change <= 0.005) - 1, 100) AS k FROM t)
SELECT id AS page_id, rank FROM i, stop WHERE i.step = stop.k
"""

PAGERANK_L1_SQL = f"""
WITH i AS ({PAGERANK_ITERATES_SQL}),
l AS (SELECT a.step, sum(abs(a.rank - b.rank)) AS l1 FROM i a JOIN i b ON a.id = b.id AND b.step = a.step - 1
      GROUP BY a.step),
stop AS (SELECT coalesce(min(step) FILTER (WHERE l1 <= 0.005), 100) AS k FROM l)
SELECT id AS page_id, rank FROM i, stop WHERE i.step = stop.k
"""

TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(rank, 9) DESC, page_id) AS INTEGER) AS place, page_id, rank
FROM ({PAGERANK_SQL}) ORDER BY round(rank, 9) DESC, page_id LIMIT 5
"""


def reciprocal_links(links: DataFrame) -> DataFrame:
    """``(page_a, page_b, weight_ab, weight_ba)``: page pairs (a < b) linking each other.

    The counted links are joined with themselves on the reversed pair, an
    equi-join on (src, dst) keys, so no pairs are generated beyond the links.
    A target that links back is a page, so the page ids aren't needed.
    """
    w = _counted_links(links)
    back = w.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("weight").alias("weight_ba"))
    both = w.where(F.col("src") < F.col("dst")).join(back, ["src", "dst"])
    return both.select(F.col("src").alias("page_a"), F.col("dst").alias("page_b"),
                       F.col("weight").alias("weight_ab"), "weight_ba")


RECIPROCAL_LINKS_SQL = f"""
WITH w AS ({EDGE_WEIGHTS_SQL})
SELECT a.src AS page_a, a.dst AS page_b, a.weight AS weight_ab, b.weight AS weight_ba
FROM w a JOIN w b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""
