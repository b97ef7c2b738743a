"""PageRank by power iteration, with the total-mass and L1 stopping rules.

r0(p) = 1/n and rk(a) = (1-d)/n + d * sum over edges t->a of r(k-1)(t)/outdeg(t).
Repeated edges count each time; pages without out-edges pass nothing on, so
the total mass can shrink.

* ``convergence="mass"`` stops after step k when |S(rk) - S(r(k-1))| / S(r(k-1))
  <= threshold and returns r(k-1), the iterate before that step.
* ``convergence="l1"`` stops when sum |rk - r(k-1)| <= threshold and returns rk.
* Without a stop, r(max_iter) is returned.

Plan per step: the loop-invariant weighted edge table (one row per distinct
ordered pair, with weight/outdeg) is computed once and cached, partitioned by
source page; the links of a page with very many are dealt over several blocks,
so no task has to hold them all.  A step joins it with the current ranks and
runs one partial-then-final aggregation by destination; the
previous rank rides along in the same aggregation, so the change of every
page is known without another join.  Each iterate is checkpointed to the
session's checkpoint folder, which cuts the lineage (and the plan) and
survives lost executors; only three sums per step return to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root


LINKS_PER_BLOCK = 250_000


@dataclass
class PageRankResult:
    ranks: DataFrame  # (page_id, rank)
    steps: int  # steps run
    trace: list[tuple[int, float, float, float]] = field(default_factory=list)
    # (step, total_mass, mass_change, l1_change) for every step run


def weighted_links(edges: DataFrame, block_links: int = LINKS_PER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Links in blocks, and the pages that have several.

    Links: ``(src, block, dst, coef)``, coef = edges src->dst / out-degree of src.
    A page with more than ``block_links`` distinct targets has its links dealt
    over several blocks by target.  Hubs: ``(src, blocks)`` for those pages.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    totals = pairs.groupBy("src").agg(F.sum("w").alias("outdeg"), F.ceil(F.count("*") / block_links).cast("int").alias("blocks"))
    links = pairs.join(totals, "src").select(
        "src", F.pmod(F.xxhash64("dst"), "blocks").cast("int").alias("block"), "dst", (F.col("w") / F.col("outdeg")).alias("coef"))
    return links, totals.where("blocks > 1").select("src", "blocks").checkpoint()


def pagerank(spark: SparkSession, edges: DataFrame, pages: DataFrame, damping: float = 0.85,
             threshold: float = 0.005, max_iter: int = 100, convergence: str = "mass",
             stop_on: str | None = None, checkpoint_interval: int = 1, block_links: int = LINKS_PER_BLOCK) -> PageRankResult:
    """Run the iteration; see the module docstring for the rules.

    ``stop_on`` picks the rule that ends the loop (default: ``convergence``);
    the trace of per-step diagnostics is always recorded.  Each iterate is
    cached and materialised by the job that computes its three sums, then
    checkpointed reliably every ``checkpoint_interval`` steps (and for the
    returned ranks).  A step reads the previous iterate twice (contributions
    and the carried previous rank), so an un-checkpointed plan doubles in size
    per step: keep the interval small (every step by default).
    """
    if convergence not in ("mass", "l1"):
        raise ValueError("convergence must be 'mass' or 'l1'")
    stop_on = stop_on or convergence
    checkpoint_root(spark)
    ids = pages.select(F.col("page_id").alias("id"))
    n = ids.count()
    if n == 0:
        return PageRankResult(spark.createDataFrame([], "page_id bigint, rank double"), 0, [])

    # Laid out by source page and block once, so that no step shuffles the links again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links, hubs = weighted_links(edges, block_links)
    links = links.repartition(parts, "src", "block").persist(StorageLevel.MEMORY_AND_DISK)
    has_hubs = not hubs.isEmpty()
    base = (1.0 - damping) / n
    ranks = ids.select("id", F.lit(1.0 / n).alias("rank"))
    cached: list[DataFrame] = []
    trace: list[tuple[int, float, float, float]] = []
    result = None
    step = 0
    try:
        for step in range(1, max_iter + 1):
            senders = ranks.select(F.col("id").alias("src"), "rank")
            if has_hubs:  # a hub's rank goes to each of its blocks
                blocks = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
                senders = senders.join(hubs, "src", "left").select("src", "rank", F.explode(blocks).alias("block"))
            else:
                senders = senders.withColumn("block", F.lit(0))
            contrib = links.join(senders, ["src", "block"]).select(
                F.col("dst").alias("id"), (F.col("rank") * F.col("coef")).alias("c"), F.lit(0.0).alias("prev"))
            keep = ranks.select("id", F.lit(0.0).alias("c"), F.col("rank").alias("prev"))
            new = (contrib.unionByName(keep).groupBy("id")
                   .agg(F.sum("c").alias("c"), F.sum("prev").alias("prev"))
                   .select("id", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"), "prev")
                   .persist(StorageLevel.MEMORY_AND_DISK))
            cached.append(new)
            s_new, s_old, l1 = new.agg(
                F.sum("rank"), F.sum("prev"), F.sum(F.abs(F.col("rank") - F.col("prev")))).first()
            if step % checkpoint_interval == 0:
                new = new.checkpoint()
                for df in cached:
                    df.unpersist()
                cached = []
            mass_change = abs(s_new - s_old) / s_old
            trace.append((step, float(s_new), float(mass_change), float(l1)))
            if stop_on == "mass" and mass_change <= threshold:
                result = new.select(F.col("id").alias("page_id"), F.col("prev").alias("rank"))
                break
            if stop_on == "l1" and l1 <= threshold:
                result = new.select(F.col("id").alias("page_id"), "rank")
                break
            ranks = new
        if result is None:
            result = ranks.select(F.col("id").alias("page_id"), "rank")
        result = result.checkpoint()
    finally:
        for df in cached:
            df.unpersist()
        links.unpersist()
    return PageRankResult(result, step, trace)


def top_pages(ranks: DataFrame, k: int = 5) -> DataFrame:
    """``(place, page_id, rank)``: the k best ranks, compared after rounding to 9
    decimals, ties to the smaller page id; the rank itself is unrounded."""
    order = [F.round("rank", 9).desc(), F.col("page_id").asc()]
    best = ranks.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"), "page_id", "rank")
