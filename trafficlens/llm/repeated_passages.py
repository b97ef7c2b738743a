"""Removal of passages that an earlier document has already, found on a compacted graph of word windows.

Every window of 13 consecutive words is an edge of a De Bruijn graph.  Writing
out all edges would multiply the corpus, so they are compacted on the way:

1. The least hash among a window's 5-word runs is its anchor.  Equal windows
   have equal anchors, and one anchor serves about five windows in a row.  Only
   anchors that several documents have can lead to repeated windows.
2. Consecutive windows with one anchor form a path.  A path that an earlier
   document has too is repeated as a whole, which settles the inside of long
   repeated passages with one row for several windows.
3. The paths that no earlier document has include the ends of passages.  Only
   those are opened again and joined window by window.

The places found are then looked up in the source texts, whose words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from trafficlens.llm.disk import scratch_tables, shuffles_freed_after_each_step
from trafficlens.llm.words import mix, run_hashes, word_hashes
from trafficlens.session import checkpoint_root

WINDOW, ANCHOR = 13, 5


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text, given its word hashes."""
    least, width, spread = run_hashes(hashes, ANCHOR), 1, WINDOW - ANCHOR + 1
    while width < spread:
        step = min(width, spread - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def window_paths(hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Paths of consecutive windows whose anchor is in ``shared``: anchor, key, start, length and all their window hashes."""
    anchors, windows = window_anchors(hashes), run_hashes(hashes, WINDOW)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    lengths = np.diff(np.append(starts, len(anchors)))
    place = np.arange(len(anchors), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
    keys = mix(np.add.reduceat(mix(windows + place * np.uint64(0x9E3779B97F4A7C15)), starts))
    keep = np.isin(anchors[starts], shared)
    return anchors[starts][keep], keys[keep], starts[keep], lengths[keep], windows[np.repeat(keep, lengths)]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, anchor) for the distinct anchors of each text."""
    for batch in batches:
        found = []
        for text in batch.column("text"):
            words = text.as_py().encode().split()
            found.append(np.unique(window_anchors(word_hashes(words))) if len(words) >= WINDOW else np.zeros(0, np.uint64))
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)),
                                          pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["id", "anchor"])


def _path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, anchor, key, start, windows) for each path of each text along its shared anchors."""
    for batch in batches:
        found = []
        for text, shared in zip(batch.column("text"), batch.column("shared")):
            anchors = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
            found.append(window_paths(word_hashes(text.as_py().encode().split()), anchors))
        if not found:
            continue
        anchors, keys, starts, lengths, windows = (np.concatenate(parts) for parts in zip(*found))
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows)), pa.array(anchors.view(np.int64)), pa.array(keys.view(np.int64)),
             pa.array(starts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows.view(np.int64)))],
            ["id", "anchor", "key", "start", "windows"])


def repeated_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, places): for each document with repeated windows, (start, n) of runs of windows that an earlier document has."""
    checkpoint_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    row = StructType([StructField("id", id_type), StructField("anchor", LongType())])

    spark = docs.sparkSession
    with shuffles_freed_after_each_step(spark), scratch_tables(spark, "passages") as store:
        anchors = store(texts.mapInArrow(_anchor_rows, row))
        shared = (anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                  .where("a < b").select("anchor").checkpoint())
        by_document = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("shared")).checkpoint()

        row = row.add("key", LongType()).add("start", LongType()).add("windows", ArrayType(LongType()))
        paths = store(texts.join(by_document, "id").mapInArrow(_path_rows, row))
        first = paths.groupBy("anchor", "key").agg(F.min("id").alias("first")).checkpoint()
        known = store(paths.join(first, ["anchor", "key"])
                      .select("id", "anchor", "start", F.size("windows").cast("long").alias("n"),
                              F.when(F.col("first") == F.col("id"), F.col("windows")).alias("windows")))

        repeated = known.where("windows IS NULL").select("id", "start", "n")
        opened = (known.select("id", "anchor", "start", F.posexplode("windows").alias("i", "window"))
                  .select("id", "anchor", (F.col("start") + F.col("i")).alias("start"), "window"))
        source = (opened.groupBy("anchor", "window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("first < last").drop("last").checkpoint())
        ends = (opened.join(source, ["anchor", "window"]).where("first < id")
                .select("id", "start", F.lit(1).cast("long").alias("n")))
        return (repeated.unionByName(ends).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("places"))
                .checkpoint())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words left, joined by single spaces.

    A word goes if it lies in a window of 13 words that also occurs in a
    document with a smaller id.  All windows are judged on the input, so the
    result doesn't depend on any order.  Null, empty and short texts lose
    nothing.  Rows without an id lose nothing and take nothing from others;
    rows that repeat an id count as one document.
    """
    @F.pandas_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                              StructField("kept_text", StringType())]))
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, places):
            words = (text or "").encode().split()
            removed = 0
            if found is not None:
                edges = np.zeros(len(words) + 1, np.int64)
                start, n = np.array([(p["start"], p["n"]) for p in found], np.int64).T
                np.add.at(edges, start, 1)
                np.subtract.at(edges, start + n + WINDOW - 1, 1)
                stays = np.cumsum(edges[:-1]) == 0
                removed = len(words) - int(stays.sum())
                words = [w for w, s in zip(words, stays.tolist()) if s]
            rows.append((len(words) + removed, removed, b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    places = repeated_places(docs, id_col, text_col).withColumnRenamed("id", "_id")
    joined = docs.drop("n_words", "n_removed", "kept_text").join(places, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn("_cut", cut(F.col(text_col), F.col("places"))).select(
        *[joined[c] for c in joined.columns if c not in ("_id", "places")], "_cut.*")
