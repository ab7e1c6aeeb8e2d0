"""Readers for the external tools' files: identification reports, work lists, the policy file.

All with declared schemas. JSON-lines reports split across tasks; a single
multi-line JSON document is read by one task, so prefer JSON lines for large runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the identifier's CSV report, in file order; the name, size, code and
# format name sit at positions 0, 1, 5 and 6.
IDENT_CSV_COLUMNS = ["filename", "filesize", "modified", "errors", "namespace", "id", "format",
                     "version", "mime", "basis", "warning"]
IDENT_JSON_SCHEMA = ("files ARRAY<STRUCT<filename: STRING, filesize: BIGINT, "
                     "matches: ARRAY<STRUCT<id: STRING, format: STRING, basis: STRING>>>>")
IDENT_JSONL_SCHEMA = ("filename STRING, filesize BIGINT, "
                      "matches ARRAY<STRUCT<id: STRING, format: STRING, basis: STRING>>")


# Quotes are doubled inside quoted fields, a backslash is an ordinary character, and outer
# spaces belong to the field. An empty quoted field is an empty text, one without quotes is null.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_ident_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV report -> one row per file and match: filename, filesize, code, format."""
    schema = ", ".join(f"`{c}` STRING" for c in IDENT_CSV_COLUMNS)
    raw = spark.read.option("header", "true").schema(schema).options(**CSV_OPTIONS, nullValue="\0").csv(path)
    return raw.select("filename", F.col("filesize").try_cast("long").alias("filesize"),
                      F.col("id").alias("code"), "format")


def read_ident_json(spark: SparkSession, path: str, lines: bool = True) -> DataFrame:
    """JSON report -> one row per file and match with its position (from 1).

    ``lines``: one file object per line; otherwise one document with a ``files`` array.
    """
    if lines:
        files = spark.read.schema(IDENT_JSONL_SCHEMA).json(path)
    else:
        files = (spark.read.option("multiLine", "true").schema(IDENT_JSON_SCHEMA).json(path)
                 .select(F.explode("files").alias("f")).select("f.*"))
    return (files.select("filename", "filesize", F.posexplode("matches").alias("pos0", "m"))
            .select("filename", "filesize", (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("m.id").alias("code"), F.col("m.format").alias("format")))


def read_ident_json_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON reports, one ``{"files": [...]}`` object a line -> one row per file entry.

    ``filesize`` is the number as text; ``codes`` has the id of every match in report order.
    """
    schema = IDENT_JSON_SCHEMA.replace("filesize: BIGINT", "filesize: STRING")
    files = spark.read.schema(schema).json(path).select(F.explode("files").alias("f")).select("f.*")
    return files.select("filename", "filesize", F.transform("matches", lambda m: m["id"]).alias("codes"))


def read_worklist(spark: SparkSession, path: str) -> DataFrame:
    """A plain work list, one path per line (a path may hold commas)."""
    return spark.read.text(path).select(F.col("value").alias("path")).filter(F.col("value") != "")


def _policy_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for text in files["value"]:
            entries = [(code, *(dict(entry).get(k) for k in ("Name", "convert")))
                       for code, entry in json.loads(text, object_pairs_hook=list)]
            yield pd.DataFrame(entries, columns=["code", "name", "convert"]).rename_axis("entry_pos").reset_index()


def read_policy_json(spark: SparkSession, path: str) -> DataFrame:
    """Policy file (a JSON map code -> {Name, convert}) as rows (entry_pos, code, name, convert).

    A code written twice keeps both entries in file order; ``operators.policy.last_wins`` then keeps the later one.
    """
    text = spark.read.text(path, wholetext=True)
    return text.mapInPandas(_policy_entries, "entry_pos INT, code STRING, name STRING, convert STRING")
