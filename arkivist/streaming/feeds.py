"""Structured Streaming jobs over the conversion feeds.

- ``pair_dispatch_stream``: dispatches and completions as two event-time streams,
  joined with a left outer stream-stream join under the time limit. A dispatch comes out
  unmatched as soon as its time is up by the feeds' own clock (their watermark), so stale work shows
  while the pool runs. ``close_open_dispatches`` settles the rest in batch: dispatches that are still open or were reported
  stale, and those whose source has several completions, one of which may have come too late for the stream.
- ``ingest_events``: the worker feed appended to a table partitioned by arrival
  day. Each micro-batch drops events already stored (compared by a digest of the
  whole event, looking only at the days the batch touches), so a batch that is
  retried after a failure writes nothing twice and no event is dropped for being
  late.
- ``read_messages``: the same feed as workers send it, one JSON message a line; broken messages are marked.
- ``progress_stream``: files done per kind of handling, updated as events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arkivist.config import POOL_TIME_LIMIT_S, path_exists
from arkivist.operators import feed as fd
from arkivist.operators import pool as pl
from arkivist.sinks.writers import written
from arkivist.sources.tables import SCHEMAS

# How long after a dispatch's time is up the stream still waits for a completion that arrives late.
REPORT_DELAY = "1 minute"
EVENT_COLUMNS = ["received_at", "container", "input", "output"]


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table from ``folder`` with its declared schema: all ``<name>*.parquet``, each a file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}*.parquet")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream worker results from text files in ``folder``, one JSON message a line.

    Columns: those of an event, ``valid``, and ``message`` with the line itself where it is not valid: no JSON,
    or without a container or an input file name.
    """
    event = F.from_json("value", f"{SCHEMAS['conversion_events']}, broken STRING",
                        {**fd.MESSAGE_OPTIONS, "columnNameOfCorruptRecord": "broken"})
    parsed = spark.readStream.text(folder).select("value", event.alias("e")).select("value", "e.*")
    valid = F.col("broken").isNull() & F.col("container").isNotNull() & F.col("input.filename").isNotNull()
    return parsed.select(*EVENT_COLUMNS, F.when(~valid, F.col("value")).alias("message"), valid.alias("valid"))


def pair_dispatch_stream(dispatches: DataFrame, completions: DataFrame,
                         limit_s: int = POOL_TIME_LIMIT_S, lateness: str = REPORT_DELAY) -> DataFrame:
    """Left outer stream-stream join: (dispatch_id, src, t0, t1) with t1 null for unmatched."""
    d = dispatches.select("dispatch_id", "src", "t0").withWatermark("t0", lateness)
    c = completions.select(F.col("src").alias("c_src"), "t1").withWatermark("t1", lateness)
    cond = ((F.col("src") == F.col("c_src")) & (F.col("t1") >= F.col("t0"))
            & (F.col("t1") <= F.col("t0") + F.expr(f"INTERVAL {int(limit_s)} SECONDS")))
    return d.join(c, cond, "leftOuter").select("dispatch_id", "src", "t0", "t1")


def close_open_dispatches(streamed: DataFrame, dispatches: DataFrame, completions: DataFrame,
                          limit_s: int = POOL_TIME_LIMIT_S) -> DataFrame:
    """Final state per dispatch: done_at (earliest qualifying completion) and status.

    A dispatch that the stream matched keeps its match if its source has only one completion time. All others
    are paired again with their sources' completions, however late these arrived.
    """
    matched = (streamed.filter(F.col("t1").isNotNull()).groupBy("dispatch_id")
               .agg(F.min("t1").alias("done_at")))
    several = (completions.groupBy("src").agg(F.min("t1").alias("first"), F.max("t1").alias("last"))
               .filter("first <> last").select("src", F.lit(True).alias("several")))
    known = written(dispatches.join(matched, "dispatch_id", "left").join(several, "src", "left"), "dispatches")
    settled = known.filter("done_at IS NOT NULL AND several IS NULL")
    unsure = known.filter("done_at IS NULL OR several").drop("done_at", "several")
    swept = pl.pair_dispatches(unsure, completions.join(unsure.select("src").distinct(), "src", "left_semi"), limit_s)
    columns = ["dispatch_id", "src", "t0", "done_at"]
    return settled.select(*columns, F.lit("done").alias("status")).unionByName(swept.select(*columns, "status"))


def event_key() -> F.Column:
    """Digest of a whole event, its time to the microsecond: equal events, equal key."""
    return F.sha2(F.to_json(F.struct(F.unix_micros("received_at").alias("at"), *EVENT_COLUMNS[1:])), 256)


def _append_new_events(spark: SparkSession, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = (batch.dropDuplicates(EVENT_COLUMNS)
                 .withColumn("event_key", event_key())
                 .withColumn("received_day", F.to_date("received_at")))
        out = keyed.select(*fd.flat_columns(), "event_key", "received_day")
        if path_exists(spark, sink):
            stored = spark.read.schema(out.schema).parquet(sink)
            # Only the days this batch touches are read back (partition pruning).
            days = [r[0] for r in out.select("received_day").distinct().collect()]
            seen = stored.filter(F.col("received_day").isin(days)).select("event_key")
            out = out.join(seen, "event_key", "left_anti")
        out.write.mode("append").partitionBy("received_day").parquet(sink)
    return write


def ingest_events(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the feed ingest: flattened distinct events appended to ``sink``."""
    spark = events.sparkSession
    writer = events.writeStream.foreachBatch(_append_new_events(spark, sink)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def progress_stream(events: DataFrame) -> DataFrame:
    """Files done per kind ('converted', 'kept', 'failed'), distinct input files counted once."""
    return (events.select(fd.kind().alias("kind"), F.col("input.filename").alias("in_file"))
            .dropDuplicates(["kind", "in_file"])
            .groupBy("kind").agg(F.count(F.lit(1)).alias("done")))
