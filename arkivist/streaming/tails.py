"""Follow text files while they grow: each complete CSV record appended to a file arrives once.

Spark's file streams read every file once, so lines appended later are lost. This source keeps, per file, the
number of bytes taken up so far as the stream's offset; the query's checkpoint stores it, so a restarted query goes on where it
stopped. A record counts once its line end is written, and a line break inside quotes ends none. To find where the last
complete record ends, new bytes are scanned for quotes and line ends before a batch is planned; the records themselves are read by
the tasks, one per file and batch.
"""

from __future__ import annotations

import csv
import os
import sys
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

_CHUNK = 1 << 20


def complete_until(path: str, start: int) -> int:
    """Where the last complete record ends that begins at or after byte ``start``, a record's start."""
    end, place, quoted = start, start, False
    with open(path, "rb") as file:
        file.seek(start)
        while chunk := file.read(_CHUNK):
            for i, part in enumerate(chunk.split(b'"')):
                if i:
                    quoted, place = not quoted, place + 1
                if not quoted and (line := part.rfind(b"\n")) >= 0:
                    end = place + line + 1
                place += len(part)
    return end


def _lines(file: BinaryIO, end: int) -> Iterator[str]:
    while file.tell() < end:
        yield file.readline().decode("utf-8", "replace")


class _Part(InputPartition):
    def __init__(self, name: str, start: int, end: int):
        self.name, self.start, self.end = name, start, end


class _TailReader(DataSourceStreamReader):
    def __init__(self, folder: str, width: int):
        self.folder, self.width = folder, width
        self.known: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        for entry in os.scandir(self.folder):
            if entry.is_file() and not entry.name.startswith("."):
                self.known[entry.name] = complete_until(entry.path, self.known.get(entry.name, 0))
        return dict(self.known)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.known = {name: max(at, self.known.get(name, 0)) for name, at in end.items()}
        return [_Part(name, start.get(name, 0), at) for name, at in sorted(end.items()) if at > start.get(name, 0)]

    def read(self, part: _Part):
        csv.field_size_limit(sys.maxsize)
        with open(os.path.join(self.folder, part.name), "rb") as file:
            file.seek(part.start)
            records = csv.reader(_lines(file, part.end))
            if part.start == 0:
                next(records, None)  # the header
            for record in records:
                cells = [cell or None for cell in record[:self.width]]
                yield (os.path.splitext(part.name)[0], *cells, *[None] * (self.width - len(cells)))

    def commit(self, end: dict) -> None:
        pass


class GrowingFiles(DataSource):
    """``spark.readStream.format("arkivist_tail").option("columns", "a,b").load(folder)``: file name without suffix, then the columns."""

    @classmethod
    def name(cls) -> str:
        return "arkivist_tail"

    def schema(self) -> str:
        return ", ".join(f"`{c}` STRING" for c in ["file", *self.options["columns"].split(",")])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _TailReader(self.options["path"], len(self.options["columns"].split(",")))


def follow_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Stream the records of all CSV files in a mounted folder as they are appended.

    The first line of a file is its header. Null and empty cells are null; all other text is kept exactly. Quotes in quoted
    cells are doubled.
    """
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("arkivist_tail").option("columns", ",".join(columns)).load(folder)


def collect_results(spark: SparkSession, folder: str, columns: list[str], table: str, checkpoint: str) -> None:
    """Append all records written so far to the Parquet ``table``; a later call with the same checkpoint takes up the new ones."""
    query = follow_csv(spark, folder, columns).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start(table).awaitTermination()
