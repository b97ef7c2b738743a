"""Near-duplicate documents: fast similarity sketches, banding, and an exact check on whole shingle sets.

A sketch has one coordinate per bin.  In every round each shingle is thrown
into a hashed bin with a value that grows with the round, and bins keep their
least value; after as many rounds as there are bins, every shingle visits each
bin in turn.  So no coordinate stays empty, and one or two rounds suffice for
most texts, whatever the number of coordinates.

Documents that agree on a band of coordinates form families of candidates.
Inside a family, sets are compared exactly, in blocks: only sets of similar
size can be linked, so a block meets those of its own and the next size class.
Comparing two blocks gives one row per document, never one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_128_digest

from trafficlens.llm.components import connected_components
from trafficlens.llm.exact_copies import flag_shared, keep_marked
from trafficlens.llm.words import mix, run_hashes, word_hashes
from trafficlens.session import checkpoint_root

BANDS, ROWS = 25, 5
BINS = BANDS * ROWS
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a text, A-Z in lower case.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(size, len(words))))


def similarity_sketch(elements: np.ndarray) -> np.ndarray:
    """The BINS coordinates of a set that isn't empty; two sets agree on a coordinate with their Jaccard similarity."""
    sketch = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    for round_ in range(2 * BINS):
        values = mix(elements ^ _SEEDS[round_])
        ranked = (np.uint64(round_) << np.uint64(52)) | (values >> np.uint64(12))
        if round_ < BINS:
            bins = ((values & np.uint64(0xFFFFFFFF)) * np.uint64(BINS)) >> np.uint64(32)
            np.minimum.at(sketch, bins.astype(np.intp), ranked)
        else:
            sketch[round_ - BINS] = min(sketch[round_ - BINS], ranked.min())
        if sketch.max() != np.iinfo(np.uint64).max:
            break
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in sketch.reshape(BANDS, ROWS).T:
        keys = mix(keys ^ row) + np.uint64(0x9E3779B97F4A7C15)
    return keys


def linked_within(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the sets of two blocks, joined where |A and B| * 100 >= percent * |A or B|."""
    sets = [*left, *right]
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    frequent = np.bincount(token) > 1
    number = np.cumsum(frequent) - 1
    keep = frequent[token]
    token, owner = number[token[keep]], owner[keep]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(256, 4_000_000 // len(sets))
    for start in range(0, int(frequent.sum()), width):
        a, b = np.searchsorted(token, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], token[a:b] - start] = 1
        common += table[:len(left)] @ table[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - common
    links = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
    rows, columns = np.arange(len(left)), len(left) + np.arange(len(right))
    while True:
        new_columns = np.minimum(columns, np.where(links, rows[:, None], len(sets)).min(0))
        new_rows = np.minimum(rows, np.where(links, new_columns[None], len(sets)).min(1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    block_shingles: int = 250_000, block_documents: int = 1_500) -> DataFrame:
    """One row per document: id, n_shingles, component_id and ``kept``.

    Documents are linked when their sets of 5-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, counted on the full sets.
    ``component_id`` is the smallest id that links lead to, and that document
    is the one kept.  Null, empty and wordless texts have no shingles and stay
    alone.  Rows that repeat an id share its component; rows without an id are
    never linked.  Ids must be integers.

    Sets are compared in blocks of about ``block_shingles`` shingles and
    ``block_documents`` documents at most, which bounds a task's memory.

    A pair is found with a probability of 0.99995 at a similarity of 0.8, and above 0.999999 from 0.85 on.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf(StructType([StructField("n", LongType()), StructField("set_key", BinaryType()),
                              StructField("bands", ArrayType(LongType()))]))
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                elements = shingle_set(text)
                bands = band_keys(similarity_sketch(elements)).view(np.int64) if len(elements) else np.zeros(0, np.int64)
                rows.append((len(elements), xxh3_128_digest(elements.tobytes()), bands))
            yield pd.DataFrame(rows, columns=["n", "set_key", "bands"])

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t).tobytes())

    @F.pandas_udf(ArrayType(ArrayType(LongType())))
    def compare(left_ids: pd.Series, left: pd.Series, right_ids: pd.Series, right: pd.Series) -> pd.Series:
        results = []
        for a_ids, a, b_ids, b in zip(left_ids, left, right_ids, right):
            rows, columns = linked_within([np.frombuffer(s, np.uint64) for s in a], [np.frombuffer(s, np.uint64) for s in b], percent)
            ids, groups = np.concatenate([a_ids, b_ids]), np.concatenate([rows, columns])
            results.append([[int(i), int(ids[g])] for i, g in zip(ids, groups) if i != ids[g]])
        return pd.Series(results)

    sketched = docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col)).alias("s")).select("id", "s.*").checkpoint()
    worded = sketched.where("n > 0 AND id IS NOT NULL")
    first = worded.groupBy("set_key").agg(F.min("id").alias("id"))  # one document stands for all with the same set
    distinct = worded.dropDuplicates(["set_key", "id"]).join(first, ["set_key", "id"])

    banded = distinct.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("k")).where("k > 1").drop("k").checkpoint()
    families = connected_components(banded.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))

    step = math.log(100 / percent)  # sets whose sizes are more than one class apart can't be linked
    members = (families.join(distinct.select(F.col("id").alias("node"), "n"), "node")
               .withColumn("size_class", F.floor(F.log("n") / step)))
    blocks = members.groupBy("root", "size_class").agg(
        F.ceil(F.greatest(F.sum("n") / block_shingles, F.count("*") / block_documents)).alias("blocks")).checkpoint()
    members = (members.join(blocks, ["root", "size_class"])
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).select("node", "root", "size_class", "block"))
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    packed = (texts.join(members, "node").select("root", "size_class", "block", "node", full_set("text").alias("elements"))
              .groupBy("root", "size_class", "block")
              .agg(F.collect_list(F.struct("node", "elements")).alias("m"))
              .select("root", "size_class", "block", F.col("m.node").alias("ids"), F.col("m.elements").alias("sets")).checkpoint())
    other = packed.select("root", F.explode(F.array(F.col("size_class"), F.col("size_class") - 1)).alias("size_class"),
                          F.col("size_class").alias("other_class"), F.col("block").alias("other_block"),
                          F.col("ids").alias("other_ids"), F.col("sets").alias("other_sets"))
    pairs = packed.join(other, ["root", "size_class"]).where("other_class > size_class OR other_block > block OR "
                                                             "(other_block = block AND size(ids) > 1)")
    links = pairs.select(F.explode(compare("ids", "sets", "other_ids", "other_sets")).alias("l")).select(
        F.col("l")[0].alias("a"), F.col("l")[1].alias("b"))
    components = connected_components(links).withColumnRenamed("node", "id")

    classes = (first.join(components, "id", "left")
               .select("set_key", F.coalesce("root", "id").alias("component_id")).checkpoint())
    alone = sketched.where("n = 0 OR id IS NULL").select("id", "n", F.col("id").alias("component_id"))
    found = worded.join(classes, "set_key").select("id", "n", "component_id").unionByName(alone)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                         max_broadcast_keys: int = 500_000) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; all columns stay as they are.

    Rows with a null or repeated id are judged by their own text: they get a
    key made from it, above 2^62, so that a document with an id of its own is
    preferred to them.
    """
    checkpoint_root(docs.sparkSession)
    rows = flag_shared(docs, id_col, F.col(id_col).isNotNull(), max_broadcast_keys)
    from_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 2) + F.lit(1 << 62)
    rows = rows.withColumn("_key", F.when(F.col(id_col).isNull() | F.col("_shared"), from_text).otherwise(F.col(id_col))).drop("_shared")
    return keep_marked(rows, near_duplicates(rows, percent, "_key", text_col)).select(docs.columns)
