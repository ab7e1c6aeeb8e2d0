"""Questions on the archive catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arkivist.config import DOCUMENT_TABLE
from arkivist.operators import catalog as cat
from arkivist.sources.tables import Tables


def catalog_table_lookup(spark: SparkSession, root: str, table_name: str = DOCUMENT_TABLE) -> DataFrame:
    """The document table's catalog entry: position, folder, column count, new column name."""
    return cat.table_lookup(Tables(spark, root).archive_catalog, table_name)


def catalog_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names held by several catalog entries, with the folder a lookup by name takes."""
    return cat.name_conflicts(Tables(spark, root).archive_catalog)
