"""Link parsing, graph building, degree statistics and PageRank on small hand-made corpora."""

import math

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import degree_stats, graph
from trafficlens.operators.pagerank import pagerank, top_pages, weighted_links


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, html string")


def _graph_pages(spark, n, edges):
    """Pages 0..n-1 whose html links exactly the given edges."""
    html = {i: "" for i in range(n)}
    for s, d in edges:
        html[s] += f'<a HREF="{d}.html">x</a> '
    return _pages(spark, sorted(html.items()))


def _edges_of(spark, pages):
    return graph.build_edges(graph.extract_links(pages), pages)


def _ranks(spark, pages, **kw):
    res = pagerank(spark, _edges_of(spark, pages), pages, **kw)
    return dict(res.ranks.collect()), res


def test_link_values_follow_the_parsing_rule(spark):
    html = ('<a HREF="1.html"> <a href=\'2.html\'> <a href = 3> <a href="007.x.y"> <a href="5.html#t"> '
            '<a href="10.0.0.1/x"> <a href="-8.html"> <a href="+9"> <b data-href="11.css"> '
            '<a href="/4.html"> <a href="6#t"> <a href="http://x.com/1.html"> <a href=""> '
            '<a href="99999999999999999999.html"> <a\thref =　"12">')
    rows = graph.extract_links(_pages(spark, [(1, html), (2, ""), (3, None)])).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.target) for r in rows] == [
        (1, i + 1, t) for i, t in enumerate([1, 2, 3, 7, 5, 10, -8, 9, 11, 12])]


def test_edges_keep_repeats_and_self_links_and_drop_outside_targets(spark):
    pages = _pages(spark, [(0, '<a href="1.html"><a href="1.html"><a href="0.html"><a href="7.html">'), (1, "")])
    edges = sorted(tuple(r) for r in _edges_of(spark, pages).collect())
    assert edges == [(0, 0), (0, 1), (0, 1)]
    ext = graph.external_links(graph.extract_links(pages), pages).collect()
    assert [tuple(r) for r in ext] == [(7, 1, 1)]
    weights = sorted(tuple(r) for r in graph.edge_weights(graph.extract_links(pages), pages).collect())
    assert weights == [(0, 0, 1), (0, 1, 2)]


def test_degrees_backlinks_and_dangling_pages(spark):
    edges = [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2), (2, 0), (2, 3)]
    pages = _graph_pages(spark, 4, edges)
    e = _edges_of(spark, pages)
    deg = {r.page_id: (r.out_degree, r.in_degree) for r in graph.degrees(e, pages).collect()}
    assert deg == {0: (3, 1), 1: (2, 3), 2: (2, 2), 3: (0, 1)}
    back = {r.page_id: r.sources for r in graph.backlinks(graph.extract_links(pages), pages).collect()}
    assert back == {0: [2], 1: [0, 0, 1], 2: [0, 1], 3: [2]}
    dangling = [tuple(r) for r in graph.dangling_pages(graph.degrees(e, pages)).collect()]
    assert dangling == [(3, 1)]


def test_backlinks_of_an_unlinked_page_is_empty(spark):
    pages = _graph_pages(spark, 2, [(0, 0)])
    back = {r.page_id: r.sources for r in graph.backlinks(graph.extract_links(pages), pages).collect()}
    assert back == {0: [0], 1: []}


def _quintiles(spark, values):
    deg = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "page_id bigint, out_degree bigint, in_degree bigint")
    rows = degree_stats.degree_quintiles(deg).where(F.col("direction") == "out").orderBy("quintile").collect()
    return [r.cut for r in rows]


@pytest.mark.parametrize("values,expected", [
    (list(range(1, 11)), [2.2, 4.4, 6.6, 8.8]),
    ([0, 10], [-4.0, 2.0, 8.0, 14.0]),
    ([3, 2, 2, 0], [0.0, 2.0, 2.0, 3.0]),
    ([1, 3, 2, 1], [1.0, 1.0, 2.0, 3.0]),
    ([7], [7.0, 7.0, 7.0, 7.0]),
])
def test_exclusive_quintiles(spark, values, expected):
    assert _quintiles(spark, values) == pytest.approx(expected)


def test_degree_summary_and_empty_corpus(spark):
    deg = spark.createDataFrame([(0, 3, 1), (1, 2, 3), (2, 2, 2), (3, 0, 1)],
                                "page_id bigint, out_degree bigint, in_degree bigint")
    rows = {r.direction: tuple(r)[1:] for r in degree_stats.degree_summary(spark, deg).collect()}
    assert rows == {"out": (1.75, 2.0, 3, 0), "in": (1.75, 1.5, 3, 1)}
    empty = deg.limit(0)
    rows = {r.direction: tuple(r)[1:] for r in degree_stats.degree_summary(spark, empty).collect()}
    assert rows == {"out": (0.0, 0.0, 0, 0), "in": (0.0, 0.0, 0, 0)}
    assert degree_stats.degree_quintiles(empty).count() == 0


@pytest.mark.parametrize("n,edges,steps,expected", [
    (3, [(0, 1), (1, 2), (2, 0)], 1, [1 / 3, 1 / 3, 1 / 3]),
    (3, [(0, 1), (1, 0), (2, 0)], 1, [1 / 3, 1 / 3, 1 / 3]),
    (3, [(0, 1), (1, 2)], 4, [0.05, 0.0925, 0.128625]),
    (4, [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2), (2, 0), (2, 3)], 13, [0.094095, 0.159163, 0.132365, 0.094095]),
])
def test_pagerank_mass_rule(spark, n, edges, steps, expected):
    ranks, res = _ranks(spark, _graph_pages(spark, n, edges))
    assert res.steps == steps
    assert [ranks[i] for i in range(n)] == pytest.approx(expected, abs=1e-6)
    assert res.trace[-1][2] <= 0.005 and all(t[2] > 0.005 for t in res.trace[:-1])


def test_pagerank_l1_returns_newest_iterate(spark):
    pages = _graph_pages(spark, 3, [(0, 1), (1, 2)])
    ranks, res = _ranks(spark, pages, convergence="l1")
    # r1 = (0.05, 0.05 + 0.85/3, 0.05 + 0.85/3); r2 = (0.05, 0.0925, 0.05 + 0.85*(0.05+0.85/3)); ...
    assert res.trace[-1][3] <= 0.005
    assert ranks[0] == pytest.approx(0.05)
    assert ranks[1] == pytest.approx(0.0925)
    assert ranks[2] == pytest.approx(0.128625)


def test_pagerank_matches_a_dense_power_iteration(spark):
    import random
    rng = random.Random(7)
    n = 30
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(120) if rng.random() < 0.9]
    edges = [(s, d) for s, d in edges if s % 7 != 0]  # some dangling pages
    out = [0] * n
    for s, _ in edges:
        out[s] += 1
    r = [1 / n] * n
    for _ in range(100):
        new = [0.15 / n] * n
        for s, d in edges:
            new[d] += 0.85 * r[s] / out[s]
        if abs(sum(new) - sum(r)) / sum(r) <= 0.005:
            break
        r = new
    ranks, _ = _ranks(spark, _graph_pages(spark, n, edges))
    assert [ranks[i] for i in range(n)] == pytest.approx(r, abs=1e-12)


def test_pagerank_of_no_pages_is_empty(spark):
    pages = _pages(spark, []).limit(0)
    res = pagerank(spark, _edges_of(spark, pages), pages)
    assert res.ranks.count() == 0 and res.trace == []


def test_top_pages_rounds_before_ranking_and_breaks_ties_by_id(spark):
    ranks = spark.createDataFrame([(5, 0.3), (2, 0.3 + 1e-12), (9, 0.1), (1, 0.2), (3, 0.05), (4, 0.01)],
                                  "page_id bigint, rank double")
    rows = top_pages(ranks).collect()
    assert [(r.place, r.page_id) for r in rows] == [(1, 2), (2, 5), (3, 1), (4, 9), (5, 3)]
    assert rows[0].rank == 0.3 + 1e-12
    assert math.isclose(rows[1].rank, 0.3)


def test_reciprocal_links(spark):
    pages = _graph_pages(spark, 4, [(0, 1), (0, 1), (1, 0), (1, 2), (2, 2), (3, 0), (0, 3), (2, 3)])
    got = sorted(tuple(r) for r in graph.reciprocal_links(graph.extract_links(pages)).collect())
    assert got == [(0, 1, 2, 1), (0, 3, 1, 1)]


def test_generated_corpus_round_trips_through_link_parsing(spark):
    from trafficlens.sources.generate import generate_corpus, generated_targets
    pages = generate_corpus(spark, num_pages=300, max_links=20, seed=3, num_partitions=7)
    links = graph.extract_links(pages)
    want = generated_targets(spark, 300, 20, seed=3)
    assert links.exceptAll(want).count() == 0 and want.exceptAll(links).count() == 0
    per_page = {r.page_id: r.n for r in links.groupBy("page_id").agg(F.count("*").alias("n")).collect()}
    assert max(per_page.values()) <= 19 and len(per_page) < 300  # some pages have no links
    again = generate_corpus(spark, num_pages=300, max_links=20, seed=3, num_partitions=2)
    assert again.exceptAll(pages).count() == 0


def test_links_of_a_hub_are_spread_without_changing_ranks(spark):
    n = 60
    edges = [(0, d) for d in range(1, n)] + [(0, 5)] * 3 + [(s, 0) for s in range(1, n, 2)] + [(7, 8), (8, 7)]
    pages = _graph_pages(spark, n, edges)
    table = _edges_of(spark, pages)
    links, hubs = weighted_links(table, block_links=10)
    sizes = {(r.src, r.block): r["count"] for r in links.groupBy("src", "block").count().collect()}
    assert [tuple(r) for r in hubs.collect()] == [(0, 6)] and len([k for k in sizes if k[0] == 0]) > 3 and sum(sizes.values()) == len(set(edges))
    ids = pages.select("page_id")
    one, many = (pagerank(spark, table, ids, convergence="l1", block_links=b) for b in (1000, 10))
    assert {r.page_id: pytest.approx(r["rank"], abs=1e-12) for r in one.ranks.collect()} == {r.page_id: r["rank"] for r in many.ranks.collect()}
