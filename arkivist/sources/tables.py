"""Declared schemas of the migration's tables and a reader for their Parquet form.

Schemas are declared, never inferred: archive cells are text (``003`` must stay
``003``) and nested report structures must keep their field order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_CELLS = 29

CATALOG_COLUMNS_DDL = (
    "STRUCT<column: ARRAY<STRUCT<name: STRING, type: STRING, typeOriginal: STRING, nullable: STRING>>>"
)
MATCHES_DDL = "ARRAY<STRUCT<id: STRING, format: STRING, basis: STRING>>"
EVENT_SIDE_DDL = "STRUCT<filename: STRING, filesize: STRING, pronom: STRING, pronom_name: STRING>"
RECIPIENTS_DDL = "ARRAY<STRUCT<name: STRING, email: STRING>>"
ATTACHMENTS_DDL = "ARRAY<STRUCT<longFilename: STRING>>"

SCHEMAS: dict[str, str] = {
    "archive_catalog": f"table_pos INT, name STRING, folder STRING, columns {CATALOG_COLUMNS_DDL}",
    "format_policy": "entry_pos INT, code STRING, name STRING, convert STRING",
    "archive_rows": "row_seq BIGINT, folder STRING, "
    + ", ".join(f"c{i} STRING" for i in range(1, ARCHIVE_CELLS + 1)),
    "doc_listing": "path STRING, length BIGINT, mtime TIMESTAMP",
    "ident_reports": f"filename STRING, filesize BIGINT, pass STRING, matches {MATCHES_DDL}",
    "dispatches": "dispatch_id BIGINT, src STRING, dst STRING, code STRING, slot INT, t0 TIMESTAMP",
    "completions": "src STRING, t1 TIMESTAMP",
    "conversion_events": "received_at TIMESTAMP, container STRING, "
    f"input {EVENT_SIDE_DDL}, output {EVENT_SIDE_DDL}",
    "messages": f"path STRING, date STRING, sender STRING, recipients {RECIPIENTS_DDL}, "
    f"attachments {ATTACHMENTS_DDL}, subject STRING, body STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).doc_listing``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
