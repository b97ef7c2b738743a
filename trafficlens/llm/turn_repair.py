"""Conversations brought back into the order system, user, assistant, user, assistant, ... by the cheapest edits.

An LR parser for the grammar of roles tries all edits at once.  Its stacks share
their lower parts, and of stacks with equal tops only the one with the least
(cost, audit) goes on, because what follows depends on the top alone.

That also lets long conversations be parsed in blocks: each block is parsed once
from every top that it may begin with, and the blocks' results are then chained.
Texts take no part in this.  They are put in order once, by a range partitioning
that can split a conversation over many tasks, and meet their edits at the end.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from trafficlens.session import checkpoint_root

# Dialogue -> nothing | system Pairs | Pairs;  Pairs -> user assistant | Pairs user assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 3, (1, "u"): 3, (2, "u"): 5, (4, "u"): 5, (3, "a"): 6, (5, "a"): 7}
REDUCE = {6: 2, 7: 3}  # how many symbols the rule that ends in this state replaces by Pairs
AFTER_PAIRS = {0: 2, 1: 4}
COMPLETE = (0, 2, 4)
BOTTOM = (0, None)
#: A stack for each top that a block of turns may begin with; two more tops allow the same continuations as these.
STACKS = {0: BOTTOM, 1: (1, BOTTOM), 2: (2, BOTTOM), 3: (3, BOTTOM)}
ENTRIES, SAME_FUTURE = tuple(STACKS), {4: 2, 5: 3}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK_ROWS = 256
BLANKS = r"\x20\x09-\x0D"



def _rows_of(**fields: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(name, kind) for name, kind in fields.items()]))


PATHS = _rows_of(entry=IntegerType(), exit=IntegerType(), cost=LongType(), audit=StringType())
CHAIN = StructType([StructField("cost", LongType()), StructField("parts", _rows_of(first=LongType(), entry=IntegerType(), audit=StringType()))])
EDITS = _rows_of(place=LongType(), nth=IntegerType(), role=StringType(), edit=StringType())


def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, or None where the grammar doesn't allow it."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (AFTER_PAIRS[stack[0]], stack)
    return stack


def offer(tops: dict, cost: int, audit: str, stack: tuple | None) -> bool:
    """Keep a stack unless one with the same top is as good."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = cost, audit, stack
    return True


def with_insertions(tops: dict) -> dict:
    """Add what can be reached by inserting turns."""
    waiting = list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for role in "ua":
            after = shift(stack, role)
            if offer(tops, cost + INSERT, audit + "I", after):
                waiting.append(tops[after[0]])
    return tops


@lru_cache(maxsize=100_000)
def parse(signs: str, entry: int = 0) -> dict[int, tuple[int, str]]:
    """Least (cost, audit) for each top that the turns in ``signs`` can lead to from the top ``entry``.

    A turn is two characters: its role's initial (``?`` for other roles) and its
    fault (``b``lank, ``d``uplicate, ``t``runcated or ``-``).  Turns that must go
    are deleted together: what is inserted among them may as well follow them.
    """
    tops = with_insertions({entry: (0, "", STACKS[entry])})
    for doomed, turns in groupby(zip(signs[::2], signs[1::2]), key=lambda turn: turn[1] in "bd"):
        if doomed:
            n = sum(1 for _ in turns)
            tops = with_insertions({top: (cost + n * DELETE, audit + n * "D", stack) for top, (cost, audit, stack) in tops.items()})
            continue
        for role, fault in turns:
            after = {}
            for cost, audit, stack in tops.values():
                offer(after, cost + DELETE, audit + "D", stack)
                cost += TRUNCATED * (fault == "t")
                offer(after, cost, audit + "K", shift(stack, role))
                for other in "ua":
                    offer(after, cost + REROLE, audit + "R", shift(stack, other))
            tops = with_insertions(after)
    return {top: found[:2] for top, found in tops.items()}


def block_paths(signs: str) -> list[tuple[int, int, int, str]]:
    """(entry, exit, cost, audit) for a block that may begin with any top; tops with the same future share one number."""
    best = {}
    for entry in ENTRIES:
        for top, found in parse(signs, entry).items():
            key = entry, SAME_FUTURE.get(top, top)
            best[key] = min(found, best.get(key, found))
    return [(*key, *found) for key, found in best.items()]


def chain_blocks(blocks: list[tuple[int, list]]) -> tuple[int, list[tuple[int, int, str]]]:
    """Least cost of a whole conversation and, for each block (first place, paths), the top it begins with and its audit."""
    tops, steps = {0: (0, "")}, []
    for _, paths in blocks:
        after, came_from = {}, {}
        for entry, end, cost, audit in paths:
            if entry in tops:
                whole = tops[entry][0] + cost, tops[entry][1] + audit
                if end not in after or whole < after[end]:
                    after[end], came_from[end] = whole, (entry, audit)
        tops = after
        steps.append(came_from)
    top = min((t for t in COMPLETE if t in tops), key=tops.get)
    cost, found = tops[top][0], []
    for (first, _), came_from in zip(reversed(blocks), reversed(steps)):
        top, audit = came_from[top]
        found.append((first, top, audit))
    return cost, found[::-1]


def apply_audit(rows: list[tuple[int, str, int]], entry: int, audit: str) -> list[tuple[int, int, str | None, str]]:
    """(place, nth, new role, edit) for each turn that a block has after its edits; ``rows`` has (place, role's initial, copies)."""
    turns = [(place, role) for place, role, copies in rows for _ in range(copies)]
    assistant_next, at, found = entry == 3, 0, []
    for nth, edit in enumerate(audit):
        place, role = turns[min(at, len(turns) - 1)]
        at += edit != "I"
        if edit != "D":
            found.append((place, nth, None if edit == "K" else "assistant" if assistant_next else "user", edit))
            if edit != "K" or role != "s":
                assistant_next = not assistant_next
    return found


@F.pandas_udf(PATHS)
def _paths(signs: pd.Series) -> pd.Series:
    return signs.map(lambda s: [dict(zip(("entry", "exit", "cost", "audit"), p)) for p in block_paths(s)])


@F.pandas_udf(CHAIN)
def _chain(conversations: pd.Series) -> pd.DataFrame:
    found = [chain_blocks([(b["first"], [(p["entry"], p["exit"], p["cost"], p["audit"]) for p in b["paths"]]) for b in blocks])
             for blocks in conversations]
    return pd.DataFrame({"cost": [cost for cost, _ in found],
                         "parts": [[dict(zip(("first", "entry", "audit"), p)) for p in parts] for _, parts in found]})


@F.pandas_udf(EDITS)
def _edits(rows: pd.Series, entry: pd.Series, audit: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("place", "nth", "role", "edit"), e)) for e in apply_audit([(r["place"], r["initial"], r["copies"]) for r in turns], *rest)]
                      for turns, *rest in zip(rows, entry, audit)], dtype=object)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    Turns: conversation, ``place`` and ``nth`` (which order them), turn number,
    role, text and ``edit``: K kept, R given another role, I inserted without text.
    Report: conversation, ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing mark;
    each turn counts once, in this order), ``illegal`` neighbours, the edits'
    ``cost`` and their ``audit``, a letter for each edit with D for deletions.

    Turns are ordered by number, null first; turns of one number by role, then
    by a digest of the text.  Null roles and texts are empty.  Rows without a
    conversation id form one conversation.  Equal rows are counted before they
    are parsed, so a row that is repeated very often costs little.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("said", F.sha2("text", 256))
    order = ["conv", "turn", "role", "said"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()

    again = (rows.groupBy(F.col("conv").alias("c"), F.col("role").alias("r"), F.col("said").alias("s"))
             .agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1"))
    marked = rows.join(again, F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("said") == F.col("s")), "left")
    blank = ~F.col("text").rlike(f"[^{BLANKS}]")
    initial = F.substring("role", 1, 1)
    marked = marked.select(
        "conv", "turn", "place", "copies", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(blank, "b").when(F.col("place") > F.col("earliest"), "d")
        .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "t").otherwise("-").alias("fault"), F.when(blank, "b").otherwise("d").alias("next_fault"))
    signs = F.concat("initial", "fault", F.repeat(F.concat("initial", "next_fault"), (F.col("copies") - 1).cast("int")))
    blocks = (marked.withColumn("signs", signs).groupBy("conv", F.floor(F.col("place") / BLOCK_ROWS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "initial", "copies", "signs"))).alias("rows"),
                   F.min("turn").alias("low"), F.max("turn").alias("high")))
    blocks = blocks.withColumn("first", F.col("rows")[0]["place"]).withColumn("signs", F.array_join("rows.signs", "")).checkpoint()

    whole = (blocks.select("conv", "signs", F.struct("first", _paths("signs").alias("paths")).alias("block"))
             .groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(F.col("block.first").alias("first"), F.col("block.paths").alias("paths"),
                                                                       "signs"))).alias("blocks")))
    whole = whole.select("conv", F.array_join("blocks.signs", "").alias("signs"), _chain("blocks").alias("chain")).checkpoint()
    parts = whole.select(F.explode("chain.parts").alias("p")).select("p.*")
    edits = (blocks.select("first", "rows").join(parts, "first").select(F.explode(_edits("rows", "entry", "audit")).alias("e"))
             .select(F.col("e.place").alias("place"), "e.nth", F.col("e.role").alias("new_role"), "e.edit"))
    repaired = rows.join(edits, "place").select(
        F.col("conv").alias(conv_col), "place", "nth", F.when(F.col("edit") != "I", F.col("turn")).alias(turn_col),
        F.coalesce("new_role", "role").alias(role_col), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias(text_col), "edit")

    def faults(kind: str) -> Column:
        return F.regexp_count("signs", F.lit(f"[sua?]{kind}")).cast("long").alias({"b": "blank", "d": "duplicate", "t": "truncated"}[kind])

    numbers = marked.groupBy(F.col("conv").alias("c")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    legal = F.regexp_count("signs", F.lit("s.(?=u)|u.(?=a)|a.(?=u)"))
    report = whole.join(numbers, F.col("conv").eqNullSafe(F.col("c"))).select(
        F.col("conv").alias(conv_col), "gaps", *map(faults, "bdt"), (F.length("signs") / 2 - 1 - legal).cast("long").alias("illegal"),
        F.col("chain.cost").alias("cost"), F.array_join("chain.parts.audit", "").alias("audit"))
    return repaired, report


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for each ``conv_id`` in ``conversations``, with a digest of its repaired turns; zeros and no text for those without turns."""
    repaired, report = repair_conversations(turns)
    line = F.concat("role", F.lit(":"), "text")

    def joined(df: DataFrame, keys: list[str], order: list[str], text: Column) -> DataFrame:
        return df.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list(F.struct(*order, text.alias("line"))))["line"], "\n").alias("lines"))

    blocks = joined(repaired.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)), ["conv_id", "block"], ["place", "nth"], line)
    texts = joined(blocks, ["conv_id"], ["block"], F.col("lines")).withColumnRenamed("conv_id", "t")
    report = report.withColumnRenamed("conv_id", "r")
    found = (conversations.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("r")), "left")
             .join(texts, F.col("conv_id").eqNullSafe(F.col("t")), "left"))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))
