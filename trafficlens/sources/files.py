"""Folder scanners: a page corpus of ``<id>.html`` files and a bucket of stored objects.

Spark's own file readers skip empty files and names that begin with ``_`` or
``.``, and take folders named ``key=value`` for partitions.  A site may have
all of these, so both scanners list the folders themselves: one job per level,
one row per folder.  The listing stays a table; its files are then read in
tasks of even size.  Storage is reached with ``pyarrow.fs``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root

_TASK_BYTES = 128 << 20
_BATCH_BYTES, _BATCH_FILES = 16 << 20, 1_000


def _open(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI; Hadoop writes local ones with a single slash."""
    if location.startswith("file:/") and not location.startswith("file://"):
        location = location[len("file:"):]
    return fs.FileSystem.from_uri(location)


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``(path, length)`` of the files in ``root``, and with ``recursive`` of those in all its subfolders."""
    checkpoint_root(spark)

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = system.get_file_info(fs.FileSelector(folder))
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([i.path for i in found], pa.string()),
                    "length": pa.array([i.size or 0 for i in found], pa.int64()),
                    "is_folder": pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_())})

    folders = spark.createDataFrame([(_open(root)[1].rstrip("/") or "/",)], "path string")
    files = None
    while True:
        found = folders.mapInArrow(children, "path string, length long, is_folder boolean").checkpoint()
        level = found.where("NOT is_folder").select("path", "length")
        files = level if files is None else files.unionByName(level)
        if not recursive or found.where("is_folder").isEmpty():
            return files
        folders = found.where("is_folder").select("path").repartition(spark.sparkContext.defaultParallelism)


def read_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``files`` (path, length) with ``content``, the bytes of each file."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(root)
        rows: list[tuple[str, bytes]] = []

        def batch_of_rows() -> pa.RecordBatch:
            paths, data = zip(*rows)
            return pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "length": pa.array(map(len, data), pa.int64()),
                                               "content": pa.array(data, pa.binary())})

        for batch in batches:
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(path) as stream:
                    rows.append((path, stream.read()))
                if len(rows) >= _BATCH_FILES or sum(len(data) for _, data in rows) >= _BATCH_BYTES:
                    yield batch_of_rows()
                    rows.clear()
        if rows:
            yield batch_of_rows()

    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // _TASK_BYTES + 1)
    return files.repartition(tasks, "path").mapInArrow(contents, "path string, length long, content binary")


def _page_id_from_file_name(name: Column) -> Column:
    """Integer stem of '<id>.html'; a non-integer stem fails the job with the file name."""
    stem = F.regexp_extract(name, r"(?s)^(.*)\.html$", 1)
    page_id = F.when(stem.rlike(r"^[+-]?[0-9]+$"), stem.try_cast("long"))
    return F.when(
        page_id.isNull(),
        F.raise_error(F.concat(F.lit("page file name is not '<integer>.html': "), name)),
    ).otherwise(page_id)


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<id>.html`` files directly inside ``folder`` into ``(page_id, html)``.

    Subfolders and other file names are ignored.  Bytes that are not valid
    UTF-8 become U+FFFD; a zero-byte file gives a page with html ''.  A file
    name whose stem is not an integer fails the job with a clear error.
    """
    files = list_files(spark, folder, recursive=False).where(F.col("path").endswith(".html"))
    return read_files(spark, folder, files).select(
        _page_id_from_file_name(F.substring_index("path", "/", -1)).alias("page_id"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``(object_name, length)`` of every file below ``root``; none is opened."""
    return _named(root, list_files(spark, root)).select("object_name", "length")


def read_named_objects(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """``(object_name, content)`` of the files named in ``names`` (object_name, length); no other file is opened."""
    files = names.select(F.concat(F.lit(_prefix(root)), "object_name").alias("path"), "length")
    return _named(root, read_files(spark, root, files)).select("object_name", "content")


def _prefix(root: str) -> str:
    return _open(root)[1].rstrip("/") + "/"


def _named(root: str, files: DataFrame) -> DataFrame:
    return files.withColumn("object_name", F.substring("path", len(_prefix(root)) + 1, 1 << 30))


def scan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (all subfolders, whatever their names) as ``(object_name, length, content)``.

    ``object_name`` is the path relative to ``root`` with '/' separators, with
    case, spaces and accents kept.  Zero-byte files appear with empty content.
    """
    return _named(root, read_files(spark, root, list_files(spark, root))).select("object_name", "length", "content")
