"""Probabilities of texts: all ways to spell a word, sums over documents, held-out texts, odd rows."""

import math
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import likelihood


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def weights(vocabulary):
    return likelihood.piece_weights(vocabulary)


def every_spelling(word, weights):
    """log10 of the summed probability of all cuts, one by one."""
    text, total = "▁" + word, 0.0
    for cuts in product([False, True], repeat=len(text) - 1):
        pieces, begin = [], 0
        for end in [i for i, cut in enumerate(cuts, 1) if cut] + [len(text)]:
            pieces.append(text[begin:end])
            begin = end
        if all(p in weights for p in pieces):
            total += math.exp(sum(weights[p] for p in pieces))
    return math.log10(total)


def test_weights_are_probabilities(weights):
    assert math.isclose(sum(map(math.exp, weights.values())), 1)
    assert not any(c.isascii() and c.isupper() for piece in weights for c in piece)


def test_all_spellings_are_summed(weights):
    finder = likelihood.piece_finder(weights)
    words = ["the", "", "onaterly", "7f3a9c", "é", "a.b.c"]
    got = likelihood.spelling_log10(words, finder)
    assert all(math.isclose(g, every_spelling(w, weights), rel_tol=1e-9) for g, w in zip(got, words))
    # A character without a piece is spelt in bytes; a very long word doesn't underflow.
    odd = likelihood.spelling_log10(["丂", "\U000f0041", "x" * 30_000, "the"], finder)
    assert math.isfinite(odd.sum()) and odd[2] < -10_000 and math.isclose(odd[3], got[0], rel_tol=1e-6)


@pytest.mark.parametrize("share", [likelihood.FREQUENT_SHARE, 20])
def test_scores_match_a_plain_version(spark, vocabulary, weights, monkeypatch, share):
    monkeypatch.setattr(likelihood, "FREQUENT_SHARE", share)  # 20: nearly all words are joined instead of sent
    texts = [(1, "the cat sat. The cat ran"), (2, "the dog\tsat\x0bthe zzyzx zzyzx"), (3, None), (4, ""), (5, "É the \x1c the"), (None, "the cat"),
             (2, "cat"), (2, "cat"), (7, "w " * 3000)]
    docs = spark.createDataFrame([(i, t, "taken") for i, t in texts], "doc_id long, text string, score string")
    training = F.col("doc_id") != 2
    got = likelihood.score_texts(docs, vocabulary, training).collect()
    words = [(i, likelihood.words_of(t) + [b""]) for i, t in texts]
    counts = Counter(w for i, ws in words if i not in (2, None) for w in ws)
    n, v = sum(counts.values()), len(counts)
    finder = likelihood.piece_finder(weights)
    spelt = {w: 10 ** likelihood.spelling_log10([w.decode()], finder)[0] for _, ws in words for w in ws}

    def row(i, ws):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        score = sum(math.log10((max(counts[w] - 0.5, 0) + (0.5 * v + 1) * spelt[w]) / (n + 1)) for w in ws)
        return i or 0, len(ws), sum(counts[w] > 0 for w in ws), n, round(base, 6), round(score, 6)

    assert sorted(row(i, ws) for i, ws in words) == sorted(
        (r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in got)


def test_without_training_texts_and_without_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.score_texts(docs, vocabulary, F.lit(False)).collect()}
    assert got[1].n_known == got[1].train_tokens == 0 and got[1].score < got[2].score < 0 and got[1].base_score == 0
    assert likelihood.score_texts(docs.limit(0), vocabulary, F.lit(True)).count() == 0


def test_real_order_of_letters_is_likelier_than_noise(spark, vocabulary):
    """Made-up held-out texts: words that resemble the vocabulary's pieces score above strings of the same length."""
    docs = spark.createDataFrame([(0, "a text to learn from"), (1, "reading international reports"), (2, "qzxkvjw wqxzjkvbqpwoeiru zxqwvkj")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.score for r in likelihood.score_texts(docs, vocabulary, F.col("doc_id") == 0).collect()}
    assert got[1] > got[2] + 20
