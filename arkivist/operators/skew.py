"""Skew-safe building blocks: hot-key salted joins, bounded ranks and global running sums.

Document tables are heavily skewed: one shared template file can be referenced by a
large share of all rows. A plain shuffle join or a window partitioned by path would
put all of those rows into one task. The helpers here keep every task bounded:

- ``find_hot_keys`` finds the keys holding many rows with one partially aggregated
  pass and keeps them as a table, however many there are.
- ``spread_join`` joins a skewed side to a side with few rows per key, spreading
  each hot key of the skewed side over several salt buckets and copying only the
  hot keys' rows of the other side once per bucket.
- ``bounded_rank`` ranks rows within a key by an ordering column without a window
  over the whole key.
- ``running_sum`` computes a running total over a global order without moving all
  rows into one partition.
- ``next_at_or_after`` finds, per row, the earliest later event of the same key
  (a forward as-of lookup) without pairing every row with every event of its key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arkivist.config import new_work_folder

# A key is hot when it holds at least this many rows.
HOT_MIN_ROWS = 200_000
# Rows of a hot key that one salt bucket should receive.
ROWS_PER_BUCKET = 100_000
# Salt buckets over which rows with a null join key are spread (they match nothing).
NULL_KEY_BUCKETS = 256
# Rows one span of a global running total should hold at most (on a dense order).
ROWS_PER_SPAN = 4_000_000
# Length of the time blocks in which events of one key are ordered.
BLOCK_SECONDS = 6 * 3600

_SALT = "__salt"
_BUCKETS = "__buckets"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, from file sizes (in memory it can be larger; runs no job)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast-join size limit in bytes (negative: broadcasting is off)."""
    conf = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    return int(conf.rstrip("bB")) if conf.rstrip("bB").lstrip("-").isdigit() else 10 << 20


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """``(key, count)`` of all keys with at least ``min_rows`` rows, as a stored table (a null key
    matches nothing in a join, so it is never reported)."""
    hot = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") >= min_rows)
    path = new_work_folder(df.sparkSession, "hot-keys")
    hot.write.parquet(path)
    return df.sparkSession.read.schema(hot.schema).parquet(path)


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                hot: DataFrame | Callable[[], DataFrame] | None = None,
                salt_from: Sequence[str] = (), rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``left.join(right, key, how)`` with the hot keys of ``left`` spread over salt buckets.

    ``right`` must have few rows per key (a lookup side): its rows for hot keys are
    copied once per bucket, all other rows once. ``salt_from`` names deterministic
    columns of ``left`` (a unique row id) that choose a row's bucket, so a retried
    task sends every row to the same place again. Supports inner, left, left_semi
    and left_anti joins.

    ``hot`` is the table of ``find_hot_keys`` or a callable that makes it. When Spark would
    broadcast ``right`` by its own size limit, ``left`` is never shuffled and hot keys cannot
    overload a task, so the callable is not called (no hot-key job runs).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a spread join: {how}")
    limit = broadcast_limit(right)
    if 0 <= estimated_bytes(right) <= limit:
        return left.join(right, key, how)
    if callable(hot):
        hot = hot()
    if hot is None:
        return left.join(right, key, how)
    if not salt_from:
        raise ValueError("salt_from must name a deterministic row id of the left side")
    # Rows without a key match nothing, so they are spread over many buckets (and the
    # lookup side's keyless rows are dropped) instead of all landing in one task.
    sizes = hot.select(key, F.ceil(F.col("count") / rows_per_bucket).alias(_BUCKETS))
    buckets = F.when(F.col(key).isNull(), F.lit(NULL_KEY_BUCKETS)).otherwise(F.coalesce(_BUCKETS, F.lit(1)))
    salted_left = left.join(sizes, key, "left").withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), buckets.cast("long"))).drop(_BUCKETS)
    salted_right = right.filter(F.col(key).isNotNull()).join(sizes, key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), buckets.cast("long") - 1))).drop(_BUCKETS)
    return salted_left.join(salted_right, [key, _SALT], how).drop(_SALT)


def bounded_rank(df: DataFrame, key: str, order: str, out: str = "rank",
                 width: int = 1 << 18, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: 1-based position of each row among rows with its ``key``, by ``order``
    and then ``ties``.

    ``order`` must be an integer column; together with ``ties`` it must be unique within
    a key (a row sequence alone, or a time in microseconds with a unique id). Rows are
    ranked inside (key, order div width) blocks, and each block is offset by the row
    count of the key's earlier blocks, which comes from a small aggregate. No task ever
    holds more than one block.
    """
    block = F.floor(F.col(order) / F.lit(width))
    blocked = df.withColumn("__block", block)
    sizes = blocked.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    within = Window.partitionBy(key, "__block").orderBy(order, *ties)
    return (blocked.withColumn("__pos", F.row_number().over(within))
            .join(offsets, [key, "__block"])
            .withColumn(out, (F.col("__pos") + F.col("__offset")).cast("long"))
            .select(*df.columns, out))


def running_sum(df: DataFrame, order: str, value: str, out: str, blocks: int = 256,
                bounds_from: DataFrame | None = None, rows_per_block: int = ROWS_PER_SPAN) -> DataFrame:
    """Add ``out``: sum of ``value`` over all rows with ``order`` <= this row's (a global running total).

    ``order`` must be a unique integer column. The order range is cut into equal spans:
    ``blocks`` of them, or more when the rows outnumber ``blocks * rows_per_block``, so
    that on a dense order (a row sequence) no span holds more than about
    ``rows_per_block`` rows however large the table grows. Each span sums locally, and
    the span totals (one row per span, a size known before it is broadcast) are
    accumulated and joined back. The range and row count are read from ``bounds_from``
    when given (a cheaper DataFrame whose ``order`` values cover those of ``df``, such as
    the scan ``df`` was derived from), else from ``df`` itself.
    """
    source = df if bounds_from is None else bounds_from
    bounds = source.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    lo, hi, n_rows = bounds[0], bounds[1], bounds[2]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    spans = max(blocks, math.ceil(n_rows / rows_per_block))
    width = max(1, math.ceil((hi - lo + 1) / spans))
    blocked = df.withColumn("__block", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)))
    totals = blocked.groupBy("__block").agg(F.sum(value).alias("__total"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__total").over(before), F.lit(0)))
    upto = Window.partitionBy("__block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (blocked.withColumn("__local", F.sum(value).over(upto))
            .join(F.broadcast(offsets.select("__block", "__offset")), "__block")
            .withColumn(out, (F.col("__local") + F.col("__offset")).cast("long"))
            .drop("__block", "__local", "__offset"))


def next_at_or_after(left: DataFrame, right: DataFrame, key: str, at: str, value: str, out: str,
                     block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``out`` to every row of ``left``: the smallest ``value`` of ``right`` with the
    same ``key`` and ``value >= at`` (null when there is none). ``at`` and ``value`` are
    timestamps.

    A join on the key would pair every left row with every right row of its key, which
    grows with the square of a busy key. Instead both sides go into one stream per key and
    time block, ordered from the latest, and a running minimum over the right rows seen so
    far answers each left row; every row is touched once. A left row that finds nothing in
    its own block takes the earliest right value of the key's later blocks, from a table of
    one row per key and block. So no task holds more of a busy key than one block's events.
    """
    cols = left.columns
    types = {f.name: f.dataType for f in left.schema.fields}
    lhs = left.select(*cols, F.col(key).alias("__k"), F.col(at).alias("__t"), F.lit(0).alias("__kind"))
    rhs = (right.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
           .select(*[F.lit(None).cast(types[c]).alias(c) for c in cols], F.col(key).alias("__k"),
                   F.col(value).alias("__t"), F.lit(1).alias("__kind")))
    block = F.floor(F.unix_micros("__t") / F.lit(block_seconds * 1_000_000))
    events = lhs.unionByName(rhs).withColumn("__blk", F.coalesce(block, F.lit(0)))
    from_latest = (Window.partitionBy("__k", "__blk").orderBy(F.desc("__t"), F.desc("__kind"))
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    right_t = F.when(F.col("__kind") == 1, F.col("__t"))
    rows = events.withColumn("__in", F.min(right_t).over(from_latest)).filter(F.col("__kind") == 0)
    later_blocks = Window.partitionBy("__k").orderBy(F.desc("__blk")).rowsBetween(Window.unboundedPreceding, -1)
    later = (events.filter(F.col("__k").isNotNull()).groupBy("__k", "__blk").agg(F.min(right_t).alias("__bmin"))
             .withColumn("__later", F.min("__bmin").over(later_blocks))
             .filter(F.col("__later").isNotNull()).select("__k", "__blk", "__later"))
    found = F.when(F.col("__k").isNotNull() & F.col("__t").isNotNull(), F.coalesce("__in", "__later"))
    return rows.join(later, ["__k", "__blk"], "left").select(*cols, found.alias(out))
