"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted per cell, a combination of source, language and topic.  The
expected number of kept tokens per cell is scaled to the targets of one margin
after the other until all of them hold, without asking a cell for more than it
has.  Each document is then kept with its cell's probability, decided by a hash
of its id.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root


def fit_cells(cells: DataFrame, margins: tuple[str, ...], share: float, targets: Mapping[str, Mapping[str, float]] | None = None,
              evenness: float = 0.5, tolerance: float = 0.002, max_rounds: int = 25) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``keep``, the probability of keeping a document of the cell.

    ``share`` is the part of all tokens to keep.  ``targets`` gives the wanted
    shares of a margin's values; a margin without an entry gets the shares it
    has, raised to the power 1 - ``evenness`` and normalised, which lifts small
    values.  A value that has too few tokens for its target keeps them all, and
    the others make up for it in proportion to their targets.
    """
    checkpoint_root(cells.sparkSession)
    cells = cells.checkpoint()
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    for margin in margins:
        cells = cells.withColumn(f"_has_{margin}", F.sum("tokens").over(Window.partitionBy(margin)) / total)
        wanted = (targets or {}).get(margin)
        if wanted:
            pairs = [F.lit(x) for value, part in wanted.items() for x in (value, part / sum(wanted.values()))]
            goal = F.coalesce(F.create_map(*pairs)[F.col(margin)], F.lit(0.0))
        else:
            goal = F.pow(f"_has_{margin}", F.lit(1 - evenness))
        cells = cells.withColumn(f"_goal_{margin}", goal)
    cells = cells.withColumn("_kept", F.col("tokens") * F.lit(share)).checkpoint()
    raised = _reachable(cells, margins, share, total)
    goals = {m: F.least(F.col(f"_has_{m}"), F.col(f"_goal_{m}") * raised[m]) * total for m in margins}
    for _ in range(max_rounds):
        cells = cells.withColumn("_before", F.col("_kept"))
        for margin in margins:
            now = F.sum("_kept").over(Window.partitionBy(margin))
            cells = cells.withColumn("_kept", F.when(now > 0, F.least(
                F.col("tokens").cast("double"), F.col("_kept") * goals[margin] / now)).otherwise(0.0))
        cells = cells.checkpoint()
        moved = cells.agg(F.sum(F.abs(F.col("_kept") - F.col("_before")))).first()[0] or 0
        if moved <= tolerance * share * total:
            break
    else:
        warnings.warn(f"after {max_rounds} rounds, {moved / total:.2%} of all tokens still move: the targets may not hold")
    return cells.select(*margins, "tokens", F.when(F.col("tokens") > 0, F.col("_kept") / F.col("tokens")).otherwise(1.0).alias("keep"))


def _reachable(cells: DataFrame, margins: tuple[str, ...], share: float, total: float) -> dict[str, float]:
    """For each margin, the factor on its goals with which they, limited by what there is, sum to ``share``."""
    factors = dict.fromkeys(margins, 0.0)
    for _ in range(50):
        sums = []
        for m in margins:
            has, goal = F.col(f"_has_{m}"), F.col(f"_goal_{m}")
            once = F.col("tokens") / total / has  # sums to 1 over the cells of a value
            full = (goal * factors[m] >= has) & (goal > 0)
            sums += [F.sum(F.when(full, once * has)), F.sum(F.when(~full, once * goal))]
        found = cells.where("tokens > 0").agg(*sums).first()
        new = {m: max(factors[m], (share - (found[2 * i] or 0)) / found[2 * i + 1]) if found[2 * i + 1] else factors[m]
               for i, m in enumerate(margins)}
        if all(abs(new[m] - factors[m]) <= 1e-9 * new[m] for m in margins):
            break
        factors = new
    return factors


def mix_documents(docs: DataFrame, margins: Mapping[str, Column], tokens: Column | None = None, share: float = 0.7,
                  targets: Mapping[str, Mapping[str, float]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  seed: int = 17) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``: whether the document is in the mixture.

    ``margins`` names the expressions to balance.  ``tokens`` is the length of a
    document; by default a token is four bytes, and a null text has none.  A
    null value of a margin is a value of its own.  Rows that repeat an id share
    its fate; documents without tokens are always kept.
    """
    names = tuple(f"_m_{name}" for name in margins)
    size = tokens if tokens is not None else F.ceil(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) / 4)
    rows = docs.drop("probability", "sampled").withColumns(
        dict(zip(names, (F.coalesce(m.cast("string"), F.lit("")) for m in margins.values()))))
    cells = rows.groupBy(*names).agg(F.sum(size).alias("tokens"))
    named = {f"_m_{name}": wanted for name, wanted in (targets or {}).items()}
    cells = fit_cells(cells, names, share, named).select(*names, F.col("keep").alias("probability"))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return rows.join(cells, list(names)).drop(*names).withColumn("sampled", draw < F.col("probability"))


def topic_of(text: Column) -> Column:
    """A coarse topic by the form of a text: licence notes, tables, contact details, or plain prose."""
    return (F.when(text.rlike("(?i)licen[sc]"), "licence").when(text.contains(" | "), "table")
            .when(text.rlike(r"@|\+[0-9]"), "contact").otherwise("prose"))
