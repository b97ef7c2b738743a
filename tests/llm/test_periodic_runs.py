"""Periodic runs against a test of every period at every place."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from trafficlens.llm import periodic_runs


def every_run(words, min_length=24, min_exponent=3):
    """(start, length, period) of all runs, by trying each period in turn."""
    n, found = len(words), {}
    for period in range(1, n // min_exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, min_exponent * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_match_brute_force():
    rng, n_runs = random.Random(1), 0
    for _ in range(1500):
        n, letters = rng.choice([0, 1, 24, 60, 150]), rng.choice([1, 2, 3, 20])
        words = [rng.randrange(letters) for _ in range(n)]
        for _ in range(rng.randrange(3) if n else 0):
            start, period = rng.randrange(n), rng.randint(1, 12)
            for i in range(start + period, min(n, start + rng.randint(1, 100))):
                words[i] = words[i - period]
        limits = rng.choice([(24, 3), (12, 3), (6, 2), (8, 4)])
        want = every_run(words, *limits)
        n_runs += len(want)
        assert periodic_runs.find_runs(np.array(words, np.int64), *limits) == want, (words, limits)
    assert n_runs > 500


def test_long_texts():
    assert periodic_runs.find_runs(np.arange(200_000) % 60_000) == [(0, 200_000, 60_000)]
    assert periodic_runs.find_runs(np.zeros(50_000, np.int64)) == [(0, 50_000, 1)]
    assert periodic_runs.find_runs(np.arange(200_000)) == []
    # Many children and more suffixes than fit in one part of the search.
    words = np.random.default_rng(1).integers(0, 2, 3000)
    assert periodic_runs.find_runs(words, 12, 3) == every_run(words.tolist(), 12, 3)
    order, rank = periodic_runs.suffix_order(words)
    rows = periodic_runs.last_squares(words, 12, 3, chunk=100)
    assert np.array_equal(rows, periodic_runs.last_squares(words, 12, 3)) and np.array_equal(rank[order], np.arange(3000))


def test_documents_and_digests(spark):
    rng = random.Random(4)
    prose = [f"w{rng.randrange(50)}" for _ in range(40)]
    texts = {1: None, 2: "", 3: " \n", 4: "a " * 24, 5: "a " * 23, 6: " ".join(prose), 7: " ".join([*prose, *"a b c d".split() * 9, *prose, *["x"] * 30]),
             8: "x y " * 20 + "z \x1c " * 20, 9: "é\t" * 30 + "e" * 40_000}
    docs = spark.createDataFrame([(i, t, "taken") for i, t in texts.items()], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.find_periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = every_run(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].n_words == len(words) and found[i].collapsed.encode() == left
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        assert tuple(digests[i]) == (i, len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest())
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
