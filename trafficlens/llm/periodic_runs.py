"""Stretches of a text that repeat the same words over and over, found in its suffix array.

A run of period ``q`` ends with two equal blocks of ``q`` words after which the
text goes on differently.  The suffixes at these two blocks share exactly ``q``
words, so they lie in one interval of the longest-common-prefix array whose
depth is ``q``, but in different children of it.  One of them lies outside the
largest child; from there the inverse suffix array tells whether its partner,
``q`` words before or after, is in the interval too.  Each suffix is outside a
largest child at most log(n) times, which bounds the work.  Moving the blocks
to the left while the words agree gives the whole run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal exactly for equal words."""
    numbers = dict(zip(words, range(len(words))))
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def repeats_stretch(numbers: np.ndarray, length: int) -> bool:
    """Whether some ``length`` words in a row may occur twice; a "no" is certain, and most texts end here."""
    if len(numbers) <= length:
        return False
    with np.errstate(over="ignore"):
        hashes, width = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
        while width < length:
            step = min(width, length - width)
            hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
            width += step
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_order(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and its inverse, by doubling the number of words that are compared."""
    n, width = len(numbers), 1
    rank = np.unique(numbers, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key)
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        width *= 2
        if width >= n or rank[order[-1]] == n - 1:
            return order, rank


def common_prefixes(numbers: np.ndarray, order: np.ndarray, rank: np.ndarray) -> list[int]:
    """For each suffix in order, how many first words it shares with the one before it; 0 for the first."""
    text, before, n = numbers.tolist(), np.concatenate([[-1], order[:-1]])[rank].tolist(), len(numbers)
    shared, found = 0, [0] * n
    for i, j in enumerate(before):
        if j < 0:
            shared = 0
            continue
        most = n - max(i, j)
        while shared < most and text[i + shared] == text[j + shared]:
            shared += 1
        found[i] = shared
        shared -= shared > 0
    return np.array(found)[order].tolist()


def smaller_children(prefixes: list[int], min_length: int, min_exponent: int) -> np.ndarray:
    """Rows (first, last, left, right, depth): the children first..last, but for the largest, of each interval left..right.

    Leaves out intervals with fewer suffixes than a long enough run has blocks.
    """
    rows, n = [], len(prefixes)
    stack = [(0, 0, [0])]  # depth, left end and the first suffix of each child
    for k in range(1, n + 1):
        depth = prefixes[k] if k < n else -1
        left = k - 1
        while stack and stack[-1][0] > depth:
            top, left, firsts = stack.pop()
            if top and k - left >= max(min_exponent, min_length // top) and top * min_exponent <= n:
                ends = [*firsts[1:], k]
                largest = max(range(len(firsts)), key=lambda c: ends[c] - firsts[c])
                rows += [(a, b - 1, left, k - 1, top) for c, (a, b) in enumerate(zip(firsts, ends)) if c != largest]
        if depth < 0:
            break
        if stack and stack[-1][0] == depth:
            stack[-1][2].append(k)
        else:
            stack.append((depth, left, [left, k]))
    return np.array(rows, np.int64).reshape(-1, 5)


def last_squares(numbers: np.ndarray, min_length: int, min_exponent: int, chunk: int = 1 << 20) -> np.ndarray:
    """Distinct (end, period) of equal neighbouring blocks after which the repetition stops, with as many blocks before as asked for."""
    order, rank = suffix_order(numbers)
    children = smaller_children(common_prefixes(numbers, order, rank), min_length, min_exponent)
    sizes, n, found = children[:, 1] - children[:, 0] + 1, len(numbers), [np.zeros((0, 2), np.int64)]
    total = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(total // chunk)) + 1).tolist(), len(children)]
    for a, b in zip(cuts, cuts[1:]):
        first, _, left, right, depth = np.repeat(children[a:b], sizes[a:b], axis=0).T
        place = np.arange(len(first)) - np.repeat(total[a:b] - sizes[a:b] - (total[a - 1] if a else 0), sizes[a:b])
        suffix = order[first + place]
        for start in (suffix, suffix - depth):
            begin, end = start - (min_exponent - 2) * depth, start + 2 * depth
            ok = np.flatnonzero((begin >= 0) & (end <= n))
            for block in (start, start + depth, begin):
                at = rank[block[ok]]
                ok = ok[(at >= left[ok]) & (at <= right[ok])]
            stops = (end[ok] == n) | (numbers[np.minimum(end[ok], n - 1)] != numbers[end[ok] - depth[ok]])
            found.append(np.stack([end[ok], depth[ok]], axis=1)[stops])
    return np.unique(np.concatenate(found), axis=0)


def first_word(numbers: np.ndarray, end: int, period: int) -> int:
    """Where the stretch of ``period`` that stops at ``end`` begins."""
    stop, width = end - period, 4 * period
    while stop > 0:
        begin = max(0, stop - width)
        differs = np.flatnonzero(numbers[begin:stop] != numbers[begin + period:stop + period])
        if len(differs):
            return begin + int(differs[-1]) + 1
        stop, width = begin, 2 * width
    return 0


def find_runs(numbers: np.ndarray, min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch with smallest period ``period``, at least ``min_length``
    words and ``min_exponent`` periods long, which no neighbouring word extends.
    """
    # Two copies of a run, one period apart, share at least this many words.
    if not repeats_stretch(numbers, min_length - min_length // min_exponent):
        return []
    runs = {}
    for end, period in last_squares(numbers, min_length, min_exponent).tolist():
        start = first_word(numbers, end, period)
        if end - start >= max(min_length, min_exponent * period):
            runs[start, end] = min(period, runs.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def find_periodic_runs(docs: DataFrame, text_col: str = "text", min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length, period; counted in words) and ``collapsed``, the text with one period of each run.

    Words are separated by blanks, tabs and line breaks; in ``collapsed`` by
    single spaces.  A word goes if any run contains it after the run's first
    period.  Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Every row is judged by itself, so null and repeated ids don't
    matter.  Existing columns of these names are replaced.
    """
    if min_exponent < 2:
        raise ValueError("a run repeats its period at least twice")

    @F.pandas_udf(StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs, n = find_runs(word_numbers(words), min_length, min_exponent), len(words)
            if runs:
                stays = np.ones(n, bool)
                for start, length, period in runs:
                    stays[start + period:start + length] = False
                words = [w for w, s in zip(words, stays.tolist()) if s]
            rows.append((n, [dict(zip(RUN.names, run)) for run in runs], b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    rest = docs.select(*[docs[c] for c in docs.columns if c not in ("n_words", "runs", "collapsed")], find(docs[text_col]).alias("_found"))
    return rest.select(*[c for c in rest.columns if c != "_found"], "_found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then that of the
    shortest period; without runs its columns are null.
    """
    found = find_periodic_runs(docs.select("doc_id", "text"))
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
                                                          r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("most")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
