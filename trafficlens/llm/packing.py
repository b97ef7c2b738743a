"""Packing documents into training sequences of fixed length with as little padding as possible.

Documents become token pieces of at most one sequence's length.  How pieces
combine depends only on how many there are of each length, so the plan is made
from that histogram: for every gap, an exact complement is looked up among
single lengths, pairs and triples and used as often as the counts allow; a gap
without one takes the longest piece that fits.  Spark ranks the pieces of each
length and looks up the place that the plan has for each rank.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from trafficlens.session import checkpoint_root


#: How byte-level tokenizers of this family split a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class IdEncoder:
    """Token ids of texts as little-endian 32-bit bytes, for a byte-level tokenizer definition.

    ``tokenizers`` defines the result.  ``tiktoken`` gives the same ids from the
    same vocabulary about three times as fast.  It is used for texts in Latin-1,
    where both libraries know the same letters and digits.
    """

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_str(definition)
        self.slow.no_truncation()
        self.slow.no_padding()
        parts = json.loads(definition)
        # The vocabulary writes each byte as a printable character: itself, or the next free one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in parts["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("documents", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.fast.encode(text, allowed_special="all"), "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> IdEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return IdEncoder(definition)


def add_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens that packing makes of each text, without an end token; a null text has 0."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition.value)
        for texts in batches:
            yield pd.Series([len(encoder.encode(t)) // 4 if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col)))


def cut(ids: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of each piece of a document; only the first may be shorter than ``size``."""
    n = len(ids) // 4
    first = (n - 1) % size + 1
    starts = [0, *range(first, n, size)]
    ends = [*starts[1:], n]
    return [(i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(starts, ends))]


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How to combine pieces: (how often, lengths) with lengths that sum to at most ``size``.

    Every step goes on until some length runs out, so the plan has about as many
    entries as there are lengths.  Where short pieces are scarce, pairs and
    triples can use them up before gaps that nothing else fits.  How many to
    hold back depends on the counts, so three lengths are tried and the
    shortest plan is taken.
    """
    return min((_plan(counts, size, held) for held in (0, size // 128, size * 3 // 16)), key=lambda plan: sum(n for n, _ in plan))


def exact_complement(free: np.ndarray, gap: int, held: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, as few as possible; empty if there are none.

    ``free`` has the number of pieces by length.  Pairs and triples leave the
    pieces shorter than ``held`` alone.
    """
    if free[gap]:
        return (gap,)

    def pair(total: int, longest: int) -> tuple[int, ...]:
        a = np.arange(min(longest, total - held, total - 1), (total - 1) // 2, -1)
        b = total - a
        fits = np.flatnonzero((free[a] > (a == b)) & (free[b] > 0))
        return (int(a[fits[0]]), int(b[fits[0]])) if len(fits) else ()

    if two := pair(gap, gap):
        return two
    for a in np.flatnonzero(free[:max(gap - 1, 0)])[::-1].tolist():
        if 3 * a < gap:
            break
        free[a] -= 1
        two = pair(gap - a, a)
        free[a] += 1
        if two:
            return (a, *two)
    return ()


def _plan(counts: dict[int, int], size: int, held: int) -> list[tuple[int, tuple[int, ...]]]:
    """From the longest piece on, close each gap exactly; where that can't be done, add the longest piece that fits and try again."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[int, tuple[int, ...]]] = []
    for length in range(size, 0, -1):
        while left[length]:
            lengths, gap, free = [length], size - length, left.copy()
            free[length] -= 1
            while gap:
                more = exact_complement(free, gap, held) or tuple(np.flatnonzero(free[:gap + 1])[-1:].tolist())
                if not more:
                    break
                lengths += more
                np.subtract.at(free, list(more), 1)
                gap -= sum(more)
            distinct, times = np.unique(lengths, return_counts=True)
            n = int((left[distinct] // times).min())
            left[distinct] -= n * times
            plan.append((n, tuple(lengths)))
    return plan


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for every place of the plan."""
    used: dict[int, int] = {}
    places, sequence = [], 0
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            places.append((length, rank, rank + n, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", rows_per_group: int = 5_000) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its text's ids and ``end_id``; a null text is empty, so every
    row gives at least one piece.  Documents longer than ``size`` are cut into
    full pieces, of which the first may be shorter.  Sequences are filled from
    offset 0 without gaps.  Repeated rows are packed as often as they occur;
    null ids are kept.  No input gives no rows.

    Pieces of one length are ranked in hashed groups of about
    ``rows_per_group`` rows, so that a length that very many documents share is
    spread over many tasks.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(ArrayType(StructType([StructField("piece", IntegerType()), *[
        StructField(name, LongType()) for name in ("start", "length", "ids_crc32")]])))
    def pieces_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition.value)
        for texts in batches:
            yield pd.Series([cut((encoder.encode(t) if t else b"") + end, size) for t in texts])

    pieces = (docs.select(F.col(id_col).alias("_id"), F.explode(pieces_of(F.col(text_col))).alias("_p"))
              .select("_id", "_p.*").withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(_places(plan_sequences(counts, size)),
                                   "_length long, _first long, _end long, _sequence long, offset long")

    groups = max(1, sum(counts.values()) // rows_per_group)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    before = (pieces.groupBy("length", "_group").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")).drop("_n"))
    ranked = (pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("_row")) - 1)
              .join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                         & (F.col("_rank") < F.col("_end")))
    return placed.select(F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32",
                         (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")
