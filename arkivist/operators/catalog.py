"""The archive catalog: find the document table, list name conflicts, append a column definition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arkivist.config import DOCUMENT_TABLE, REFERENCE_COLUMN_NAME, REFERENCE_COLUMN_TYPE


def table_lookup(catalog: DataFrame, name: str = DOCUMENT_TABLE) -> DataFrame:
    """The entry named ``name`` (exact) with the lowest table_pos: folder, column count, new column name.

    Zero rows when no entry has the name.
    """
    n_columns = F.size(F.col("columns.column"))
    return (catalog.filter(F.col("name") == F.lit(name))
            .orderBy("table_pos")
            .limit(1)
            .select("table_pos", "folder",
                    n_columns.cast("int").alias("n_columns"),
                    F.concat(F.lit("c"), (n_columns + 1).cast("string")).alias("new_column")))


@dataclass(frozen=True)
class DocumentTable:
    table_pos: int
    folder: str
    n_columns: int
    new_column: str


def find_document_table(catalog: DataFrame, name: str = DOCUMENT_TABLE) -> DocumentTable | None:
    """Driver-side lookup of the document table (one small row), so later filters on
    ``folder`` are literals that reach the Parquet scan."""
    row = table_lookup(catalog, name).first()
    if row is None:
        return None
    return DocumentTable(int(row["table_pos"]), row["folder"], int(row["n_columns"]), row["new_column"])


def name_conflicts(catalog: DataFrame) -> DataFrame:
    """Names held by two or more entries, with the folder a lookup by name would choose."""
    return (catalog.groupBy("name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.min_by("folder", "table_pos").alias("chosen_folder"),
                 F.sort_array(F.collect_list(F.struct("table_pos", "folder"))).alias("_all"))
            .filter(F.col("entries") >= 2)
            .select("name", "entries", "chosen_folder",
                    F.transform("_all", lambda x: x["folder"]).alias("folders")))


def append_column(catalog: DataFrame, folder: str, column_name: str = REFERENCE_COLUMN_NAME,
                  column_type: str = REFERENCE_COLUMN_TYPE, nullable: str = "true") -> DataFrame:
    """The catalog with one column definition appended to the entry whose folder is ``folder``."""
    new_def = F.struct(F.lit(column_name).alias("name"), F.lit(column_type).alias("type"),
                       F.lit(column_type).alias("typeOriginal"), F.lit(nullable).alias("nullable"))
    appended = F.struct(F.concat(F.col("columns.column"), F.array(new_def)).alias("column"))
    return catalog.withColumn(
        "columns", F.when(F.col("folder") == F.lit(folder), appended).otherwise(F.col("columns")))


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """One row per entry: position, folder, name, column count, last definition's name and type."""
    last = F.try_element_at(F.col("columns.column"), F.lit(-1))
    return catalog.select("table_pos", "folder", "name",
                          F.size("columns.column").cast("int").alias("n_columns"),
                          last["name"].alias("last_name"), last["type"].alias("last_type"))
