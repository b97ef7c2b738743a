"""Probability of whole texts under a word model that spells unknown words in subword pieces.

An existing subword vocabulary gives every piece a score.  A word can be cut
into pieces in many ways; a forward recursion over its lattice of pieces adds
up all of them, in logarithms, so long words don't underflow.  Pieces never
reach over white space, so the sum for a text is the product over its words.

What the corpus teaches are the words themselves: a word that the training
texts have counts as a piece of its own.  Half a count of each such word is set
aside for spelling, and with it new words get their share.

Word counts grow with the corpus and never leave Spark.  Only words that make
up more than a fixed share of all tokens, of which there can't be many, are
sent to the tasks; all others are joined, and none of them is a hot key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.disk import scratch_tables, shuffles_freed_after_each_step

END = ""  # no word is empty, so this can stand for the end of a text
WORD_START = "▁"
BYTES = 0xF0000  # private characters that stand for the 256 bytes
SET_ASIDE = 0.5
FREQUENT_SHARE, LONGEST_FREQUENT = 100_000, 64
FLUSH_WORDS = 300_000


def piece_weights(vocabulary_file: str) -> dict[str, float]:
    """Log probability of each piece in a SentencePiece BPE vocabulary that lower-cased texts can have.

    Its scores are ranks, which Zipf's law turns into probabilities.  Single
    characters come after all merged pieces there, the most frequent first, and
    have ranks of their own; bytes, for other characters, come last.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_file)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    usable = [piece for piece in sorted(scores, key=scores.get, reverse=True) if piece.lower() == piece and WORD_START not in piece[1:]]
    ranks = {piece: rank for single in (True, False) for rank, piece in enumerate((p for p in usable if (len(p) == 1) == single), 1)}
    ranks |= {chr(BYTES + byte): len(ranks) for byte in range(256)}
    total = sum(1 / rank for rank in ranks.values())
    return {piece: -math.log(rank * total) for piece, rank in ranks.items()}


def piece_finder(weights: dict[str, float]) -> Automaton:
    """Finds all pieces in a text, in the order of their ends."""
    finder = Automaton()
    for piece, weight in weights.items():
        finder.add_word(piece, (len(piece), weight))
    finder.make_automaton()
    return finder


def spelling_log10(words: list[str], finder: Automaton) -> np.ndarray:
    """log10 of the summed probability of all ways to cut each word into pieces.

    One recursion runs over all words in a row.  No piece reaches from one into
    the next, so each word's own sum is what it adds.
    """
    words = [WORD_START + word for word in words]
    other = {ord(c): "".join(chr(BYTES + b) for b in c.encode()) for c in set().union(*words) if c not in finder or ord(c) >= BYTES}
    if other:
        words = [word.translate(other) for word in words]
    text = "".join(words)
    forward = [0.0, *[-math.inf] * len(text)]
    for last, (length, weight) in finder.iter(text):
        more, sum_ = forward[last + 1 - length] + weight, forward[last + 1]
        if sum_ < more:
            more, sum_ = sum_, more
        forward[last + 1] = sum_ + math.log1p(math.exp(more - sum_))
    return np.diff(np.array(forward)[np.cumsum([0, *map(len, words)])]) / math.log(10)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, total, known): how often each word occurs in all and in training texts, in several parts."""
    def rows() -> pa.RecordBatch:
        words = list(total)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array([total[w] for w in words], pa.int64()),
                                           pa.array([known[w] for w in words], pa.int64())], ["word", "total", "known"])

    total, known = Counter(), Counter()
    for batch in batches:
        for text, training in zip(batch.column("text"), batch.column("training")):
            words = [*words_of(text.as_py()), END.encode()]
            total.update(words)
            if training.as_py():
                known.update(words)
            if len(total) > FLUSH_WORDS:
                yield rows()
                total, known = Counter(), Counter()
    yield rows()


def score_texts(docs: DataFrame, vocabulary_file: str, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words of the text, with A to Z in lower case, and one end.
    ``n_known`` counts those that occur in the texts where ``training`` holds,
    which have ``train_tokens`` in all.  ``score`` is the log10 probability of
    the text; ``base_score`` that of a plain word model with half a count added
    to every word.  Null and empty texts are an end alone.  Null and repeated
    ids don't matter: each row is scored by itself.
    """
    spark = docs.sparkSession
    weights = piece_weights(vocabulary_file)

    @F.pandas_udf("double")
    def spelling(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = piece_finder(weights)
        for words in batches:
            yield pd.Series(spelling_log10(words.tolist(), finder))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    with shuffles_freed_after_each_step(spark), scratch_tables(spark, "likelihood") as store:
        counts = (texts.select("text", "training").mapInArrow(_counted, "word string, total long, known long")
                  .groupBy("word").agg(F.sum("total").alias("total"), F.sum("known").alias("known")))
        counts = store(counts.withColumn("spelling", spelling("word")))
        n_all, n, v = (int(x or 0) for x in counts.agg(F.sum("total"), F.sum("known"), F.count_if(F.col("known") > 0)).first())
        spelt = math.log10(SET_ASIDE * v + 1) + F.col("spelling")
        scores = counts.select(
            "word", "total", (F.col("known") > 0).cast("long").alias("known"),
            F.log10((F.col("known") + 0.5) / (n + 0.5 * (v + 1))).alias("base"),
            (F.when(F.col("known") > 0, F.log10(F.col("known") - SET_ASIDE + F.pow(F.lit(10.0), spelt))).otherwise(spelt) - math.log10(n + 1)).alias("score"))
        is_frequent = (F.col("total") * FREQUENT_SHARE > n_all) & (F.length("word") <= LONGEST_FREQUENT)
        frequent = spark.sparkContext.broadcast({r.word.encode(): (r.known, r.base, r.score) for r in scores.where(is_frequent).drop("total").collect()})

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Per text its length, the sums over frequent words, and its other words with their counts."""
            known_words = frequent.value
            for batch in batches:
                sums, rare, times, ends = [], [], [], [0]
                for text in batch.column("text"):
                    words = [*words_of(text.as_py()), END.encode()]
                    known, base, score = 0, 0.0, 0.0
                    for word, count in Counter(words).items():
                        if word in known_words:
                            k, b, s = known_words[word]
                            known, base, score = known + count * k, base + count * b, score + count * s
                        else:
                            rare.append(word)
                            times.append(count)
                    ends.append(len(rare))
                    sums.append((len(words), known, base, score))
                columns = list(zip(*sums)) or [()] * 4
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                     pa.ListArray.from_arrays(offsets, pa.array(rare, pa.binary()).cast(pa.string())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], ["id", "n_tokens", "known", "base", "score", "words", "times"])

        kind = docs.schema[id_col].dataType.simpleString()
        partly = texts.select("id", "text").mapInArrow(
            summed, f"id {kind}, n_tokens long, known long, base double, score double, words array<string>, times array<long>")
        partly = store(partly.withColumn("row", F.monotonically_increasing_id()))
        rest = (partly.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
                .join(scores.where(~is_frequent), "word").groupBy("row")
                .agg(*[F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in ("known", "base", "score")]))
        both = partly.select("row", "id", "n_tokens", "known", "base", "score").join(rest, "row", "left")
        known, base, score = (F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "score"))
        return both.select(F.col("id").alias(id_col), "n_tokens", known.cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                           base.alias("base_score"), score.alias("score")).checkpoint()
