"""Quality rules kept as a ledger: every rule is evaluated once, its failure is one bit, and policies are bit masks.

The ledger stores the measurements and the failure bits of each document.  A
policy version is a set of rules; applying or comparing versions, or asking
what a rule alone removes, then reads 8 bytes a document and no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted", "n_bars", "n_stutters")

#: Failure conditions over the measurements; a rule's place is its bit, so rules are only ever added at the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "shouting": "2 * n_shouted > n_words",
    "table": "5 * n_bars > n_words",
    "stutter": "3 * n_stutters > n_words",
}

#: Versions of what a corpus accepts, by the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_windows"),
    "2026-03": ("too_short", "repeated_windows", "symbols", "repeated_lines", "shouting", "table", "stutter"),
}

_FACTORS = np.random.default_rng(20260301).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more in ``words``, first occurrences included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        keys += ids[i:i + n] * _FACTORS[i]
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; a null text measures like an empty one."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    shouted = sum(map(bytes.isupper, words))
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_window_words(words), len(lines), shouted, text.count(" |"),
            sum(map(eq, words, words[1:])))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, the bits of the rules it fails.

    Null and empty texts have no words and fail ``too_short``.  Repeated rows
    and null ids are kept as they are; other columns are left out.
    """
    measured = docs.select(F.col(id_col), _measures(F.col(text_col)).alias("_m")).select(id_col, "_m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the named policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    mask = rule_mask(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    patterns = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    return (patterns.select("failed", "n", F.explode(rules).alias("r"))
            .groupBy("r.rule").agg(
                F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this_rule")))
