"""More operators against direct Python implementations on random inputs."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.requests import invalid_name, requested_file
from trafficlens.functions.text import header_value
from trafficlens.operators import degree_stats
from trafficlens.plans.model_training import four_decimals

SPACES = [" ", "\t", "\xa0", "　"]


def test_paths_match_python(spark):
    rng = random.Random(3)
    parts = ["/", "//", "web", "/1.html", "?", "x=1", "..", ".", " ", "　", "Café", "a b", "#"]
    paths = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 7))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, p string")
    got = {r.i: (r.f, r.bad) for r in df.select(
        "i", requested_file(F.col("p")).alias("f"), invalid_name(F.col("p")).alias("bad")).collect()}
    for i, p in enumerate(paths):
        name = (p or "").split("?", 1)[0].strip().lstrip("/")
        assert got[i] == (name or "(root)", name == "" or ".." in name), p


def test_header_lookup_matches_python(spark):
    rng = random.Random(4)
    names = ["X-country", "x-COUNTRY", "X-Country ", "Host", "X-countries"]
    rows = []
    for i in range(1500):
        headers = [{"name": rng.choice(names), "value": rng.choice([None, "", " Iran", "cuba" + rng.choice(SPACES), "x"])}
                   for _ in range(rng.randrange(0, 5))]
        rows.append((i, headers))
    df = spark.createDataFrame(rows, "i int, headers array<struct<name:string,value:string>>")
    got = {r.i: r.v for r in df.select("i", header_value("headers", "X-country").alias("v")).collect()}
    for i, headers in rows:
        match = [h for h in headers if h["name"].lower() == "x-country"]
        want = (match[0]["value"] or "").strip() if match else ""
        assert got[i] == want


def test_four_decimals_match_python_formatting(spark):
    rng = random.Random(6)
    pairs = [(rng.randrange(0, t + 1), t) for t in (rng.randrange(1, 5000) for _ in range(3000))]
    pairs += [(1, 32), (3, 32), (5, 32), (1, 160000), (3, 160000)]
    df = spark.createDataFrame(pairs, "c bigint, t bigint")
    got = [r.s for r in df.select(four_decimals(F.col("c"), F.col("t")).alias("s")).collect()]
    assert got == [f"{c / t:.4f}" for c, t in pairs]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_median_and_quintiles_match_statistics(spark, seed):
    rng = random.Random(seed)
    out = [rng.randrange(0, rng.choice([3, 10, 300])) for _ in range(rng.randrange(2, 60))]
    inn = [rng.randrange(0, 50) for _ in range(len(out))]
    deg = spark.createDataFrame([(i, o, n) for i, (o, n) in enumerate(zip(out, inn))],
                                "page_id bigint, out_degree bigint, in_degree bigint")
    summary = {r.direction: r for r in degree_stats.degree_summary(spark, deg).collect()}
    cuts = {}
    for r in degree_stats.degree_quintiles(deg).collect():
        cuts.setdefault(r.direction, {})[r.quintile] = r.cut
    for name, values in (("out", out), ("in", inn)):
        assert summary[name].median_degree == pytest.approx(statistics.median(values))
        assert summary[name].mean_degree == pytest.approx(statistics.mean(values))
        want = statistics.quantiles(values, n=5)
        assert [cuts[name][i] for i in range(1, 5)] == pytest.approx(want)


def _quotas(sizes):
    n = sum(sizes.values())
    t = -(-n // 5)
    if min(sizes.values()) < 2:
        return None, t
    base = {k: t * c // n for k, c in sizes.items()}
    rem = sorted(sizes, key=lambda k: (-(t * sizes[k] - base[k] * n), k))
    for k in rem[: t - sum(base.values())]:
        base[k] += 1
    return base, t
