"""Check a table's cells against the types that its catalog entry declares."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER_BITS = {"INTEGER": 31, "BIGINT": 63}


def fits(cell: Column, column_type: str) -> Column:
    """Whether a cell's text is a value of an SQL type; any text fits a type without a rule."""
    name, sizes = re.fullmatch(r"\s*([^(]*?)\s*(?:\(([^)]*)\))?\s*", column_type).groups()
    name, sizes = name.upper(), [int(n) for n in re.findall(r"\d+", sizes or "")]
    if name == "VARCHAR" and sizes:
        return F.length(cell) <= sizes[0]
    if name in WHOLE_NUMBER_BITS:
        most = 1 << WHOLE_NUMBER_BITS[name]
        value = F.when(cell.rlike(r"\A[+-]?0*[0-9]{1,19}\z"), cell).try_cast("decimal(38,0)")
        return F.coalesce(value.between(F.lit(-most).cast("decimal(38,0)"), F.lit(most - 1).cast("decimal(38,0)")), F.lit(False))
    if name == "DECIMAL" and sizes:
        after = sizes[1] if len(sizes) > 1 else 0
        return cell.rlike(rf"\A[+-]?(?=[0-9])0*[0-9]{{0,{sizes[0] - after}}}(\.(?=[0-9])[0-9]{{0,{after}}}0*)?\z")
    if name in ("DATE", "TIMESTAMP"):
        time = r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?Z?" if name == "TIMESTAMP" else ""
        day = F.try_to_date(F.when(cell.rlike(rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time}\z"), F.left(cell, F.lit(10))), "yyyy-MM-dd")
        return day.isNotNull() & ~cell.startswith("0000")
    return F.lit(True)


def column_breaks(rows: DataFrame, columns: list, cells: list[str | None]) -> DataFrame:
    """Per column definition: ``(pos, name, type, filled, null_breaks, value_breaks)``, counted in one pass.

    ``columns`` are definitions with name, type and nullable; ``cells`` names the column of ``rows`` for each, or None if
    the rows have none.
    """
    counts = []
    for column, cell in zip(columns, cells):
        value = F.col(cell) if cell else F.lit(None).cast("string")
        counts.append(F.struct(F.count(value).alias("filled"), F.count_if(value.isNull()).alias("nulls"),
                               F.count_if(value.isNotNull() & ~fits(value, column["type"])).alias("value_breaks")))
    named = [F.struct(F.lit(i).alias("pos"), F.lit(c["name"]).alias("name"), F.lit(c["type"]).alias("type"),
                      F.lit(c["nullable"]).alias("nullable"), F.col(f"n{i}").alias("n")) for i, c in enumerate(columns, 1)]
    totals = rows.agg(*(n.alias(f"n{i}") for i, n in enumerate(counts, 1)))
    return totals.select(F.explode(F.array(*named)).alias("c")).select(
        "c.pos", "c.name", "c.type", "c.n.filled", F.when(F.col("c.nullable") == "false", F.col("c.n.nulls")).otherwise(0)
        .cast("bigint").alias("null_breaks"), "c.n.value_breaks")
