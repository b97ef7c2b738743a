"""Table readers (Parquet, JDBC), folder scanners, a seeded page-corpus generator and idempotent writers."""

from trafficlens.sources.files import scan_objects, scan_pages
from trafficlens.sources.generate import generate_corpus
from trafficlens.sources.jdbc import insert_if_absent_jdbc, read_jdbc_table
from trafficlens.sources.tables import read_if_exists, read_table, table_path

__all__ = [
    "generate_corpus",
    "insert_if_absent_jdbc",
    "read_if_exists",
    "read_jdbc_table",
    "read_table",
    "scan_objects",
    "scan_pages",
    "table_path",
]
