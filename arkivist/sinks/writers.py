"""Writers for the run's outputs: tables, XML table and catalog, text logs and reports.

Every writer refuses to overwrite: a run's output folder must not exist yet, and
logs only ever get appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arkivist.config import METADATA_NAMESPACE, TABLE_NAMESPACE, new_work_folder


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result table as Parquet; by default fail when it already exists."""
    df.write.mode(mode).parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a result table to a fresh folder under the shared checkpoint folder; return it read back."""
    path = new_work_folder(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_xml(df: DataFrame, path: str, cells: list[str]) -> None:
    """Write archive rows as XML in the table namespace, cells in the given order.

    Null cells are left out of their row, as an absent element means null. Each
    output part is a complete document with its own root. Nothing is indented: with many short cells the
    white space would take as much room as the text.
    """
    (df.select(*cells).write.mode("errorifexists").format("xml")
     .option("rowTag", "row")
     .option("indent", "")
     .option("rootTag", f'table xmlns="{TABLE_NAMESPACE}"')
     .save(path))


def write_catalog_xml(catalog: DataFrame, path: str) -> None:
    """Write the catalog's table entries (name, folder, columns) in the metadata namespace."""
    (catalog.orderBy("table_pos").select("name", "folder", "columns")
     .coalesce(1)
     .write.mode("errorifexists").format("xml")
     .option("rowTag", "table")
     .option("rootTag", f'tables xmlns="{METADATA_NAMESPACE}"')
     .save(path))


def write_lines(lines: DataFrame, path: str, order: str = "seq", text: str = "line",
                mode: str = "errorifexists", bounded: bool = False) -> None:
    """Write text lines in ``order`` (range-partitioned, so part files follow the order).

    ``bounded``: the lines are known to be few (a report of counters and per-code
    lines), so they go to one file without the sampling pass of a range partitioning.
    """
    placed = lines.coalesce(1) if bounded else lines.repartitionByRange(order)
    placed.sortWithinPartitions(order).select(F.col(text).alias("value")).write.mode(mode).text(path)


class TextLog:
    """An append-only text log in a folder: ``start`` fails when the log already exists."""

    def __init__(self, path: str):
        self.path = path

    def start(self, first_line: DataFrame) -> None:
        first_line.select(F.col(first_line.columns[0]).alias("value")).coalesce(1) \
            .write.mode("errorifexists").text(self.path)

    def append(self, lines: DataFrame, order: str = "seq", text: str = "line") -> None:
        write_lines(lines, self.path, order, text, mode="append")
