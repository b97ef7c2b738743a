"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Only documents that share their length and beginning with another one have
their whole text hashed.  Texts never enter a shuffle; what is grouped and
joined is an id and a hash per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None,
                prefix_chars: int = 256, max_broadcast_keys: int = 500_000) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size`` and ``kept``, plus the columns in ``carry``.

    Of equal texts the row with the largest id stays (``kept``) and names the
    group (``keep_id``).  A null text equals an empty one.  Rows that repeat an
    id share its verdict; a null id stays only in a group without other ids.
    ``carry`` holds narrow expressions over ``docs`` to return beside the marks.

    The keys that several documents share are broadcast while there are at most
    ``max_broadcast_keys`` of them (16 bytes each).  Beyond that, nearly every
    document has company, so the step lets all of them through to the next one.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"),
                       F.struct(*[c.alias(n) for n, c in (carry or {"_none": F.lit(None).cast("int")}).items()]).alias("_carry"))
    rows = rows.withColumn("_length", F.octet_length("_text").cast("long"))
    rows = flag_shared(rows, "_length", F.lit(True), max_broadcast_keys)
    rows = rows.withColumn("_start", F.when(F.col("_shared"), F.xxhash64("_length", F.substring("_text", 1, prefix_chars))))
    rows = flag_shared(rows.drop("_shared"), "_start", F.col("_start").isNotNull(), max_broadcast_keys)
    hashed = rows.select("_id", "_carry", F.when(F.col("_shared"), F.sha2("_text", 256)).alias("_hash")).checkpoint()

    single = hashed.where(F.col("_hash").isNull()).select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "_carry")
    candidates = hashed.where(F.col("_hash").isNotNull())
    # Written out first, so that Spark can split the join where one text has very many copies.
    groups = candidates.groupBy("_hash").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    several = candidates.join(groups, "_hash").select("_id", "keep_id", "group_size", "_carry")
    return single.unionByName(several).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col("_carry")[name].alias(name) for name in carry or {}])


def flag_shared(rows: DataFrame, key: str, eligible: Column, max_keys: int) -> DataFrame:
    """Add ``_shared``: whether another eligible row has the same ``key``."""
    shared = (rows.where(eligible).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
              .select(F.col(key).alias("_key")).checkpoint())
    if shared.count() > max_keys:
        return rows.withColumn("_shared", eligible)
    return (rows.join(F.broadcast(shared), F.col(key) == F.col("_key"), "left")
            .withColumn("_shared", F.col("_key").isNotNull()).drop("_key"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all columns; of equal texts the largest id stays, and one row if it is repeated.

    Rows are told apart by id and text, so null and repeated ids cost no other text.
    """
    rows = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text")))
    return keep_marked(rows, mark_copies(rows, "_key", text_col))


def keep_marked(rows: DataFrame, marks: DataFrame, max_broadcast_keys: int = 500_000) -> DataFrame:
    """``rows`` whose ``_key`` is ``kept`` in ``marks``, one for each key, without that column."""
    counts = marks.groupBy("_key").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    odd = counts.where("NOT kept OR n > 1").select("_key", "kept").checkpoint()
    rest = rows.join(odd, "_key", "left_anti")
    repeated = odd.where("kept").select("_key")
    n = repeated.count()
    if n:
        once = rows.join(F.broadcast(repeated) if n <= max_broadcast_keys else repeated, "_key", "left_semi")
        rest = rest.unionByName(once.dropDuplicates(["_key"]))
    return rest.drop("_key")
