"""Streaming questions, each run to the end of the available input and returned as its final table.

The streams read the tables' files from ``root``; sinks and checkpoints go to a
fresh folder under the session's shared checkpoint folder, so a stopped run can be
resumed from its checkpoint with the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arkivist.config import ROCKSDB_STATE_STORE, new_work_folder, session_settings
from arkivist.operators.feed import file_states
from arkivist.sinks.writers import write_table
from arkivist.streaming import feeds
from arkivist.sources.tables import Tables


# The progress count's state holds every file seen, so it goes to the RocksDB state store
# (the provider is fixed when the query starts and kept in its checkpoint).
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}


def run_dispatch_pairing(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Stream both tables through the pairing join into ``work``/pairs, then sweep."""
    d = feeds.read_table_stream(spark, root, "dispatches")
    c = feeds.read_table_stream(spark, root, "completions")
    query = (feeds.pair_dispatch_stream(d, c).writeStream.format("parquet")
             .option("path", f"{work}/pairs").option("checkpointLocation", f"{work}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    t = Tables(spark, root)
    return feeds.close_open_dispatches(spark.read.parquet(f"{work}/pairs"), t.dispatches, t.completions)


def stale_dispatches(spark: SparkSession, root: str) -> DataFrame:
    """Each dispatch resolved as done or timed out under the 900 s limit."""
    return run_dispatch_pairing(spark, root, new_work_folder(spark, "dispatch-stream"))


def run_event_ingest(spark: SparkSession, root: str, work: str) -> DataFrame:
    events = feeds.read_table_stream(spark, root, "conversion_events")
    feeds.ingest_events(events, f"{work}/events", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/events")


def event_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The worker feed ingested as a stream: one flat row per distinct event."""
    stored = run_event_ingest(spark, root, new_work_folder(spark, "event-stream"))
    return stored.select("received_at", "container", "in_file", "in_size", "in_code", "out_file",
                         "out_size", "out_code", "converted")


def _start_progress(events: DataFrame, total: int, work: str) -> StreamingQuery:
    """Start the feed's progress counts; each micro-batch replaces the progress table."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.withColumn("total", F.lit(total).cast("long")).write.mode("overwrite").parquet(f"{work}/progress")

    return (feeds.progress_stream(events).writeStream.outputMode("complete")
            .foreachBatch(publish).option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True).start())


def run_progress(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Stream the feed's progress counts to the end; return the last progress table."""
    total = Tables(spark, root).doc_listing.count()
    with session_settings(spark, STATE_ON_DISK):
        _start_progress(feeds.read_table_stream(spark, root, "conversion_events"), total, work).awaitTermination()
    return spark.read.parquet(f"{work}/progress")


def conversion_progress(spark: SparkSession, root: str) -> DataFrame:
    """Files done per kind of handling against the number of listed files."""
    progress = run_progress(spark, root, new_work_folder(spark, "progress-stream"))
    return progress.select("kind", F.col("done").cast("long").alias("done"), "total")


def run_dispatcher(spark: SparkSession, folder: str, listing: DataFrame, work: str, out_dir: str) -> DataFrame:
    """Take in the workers' JSON messages from ``folder``; return the state of every file.

    ``work`` keeps what outlives a stop: ``messages`` (each line once, broken ones under ``valid=false``), the
    ``progress`` of files done against files listed, and the checkpoints. A later call with the same folder
    goes on where the last one ended. ``out_dir`` must be new: ``files`` gets the result and ``worklist`` the
    listed files to hand out again.
    """
    messages = feeds.read_messages(spark, folder)
    with session_settings(spark, STATE_ON_DISK):
        intake = (messages.writeStream.partitionBy("valid").format("parquet").option("path", f"{work}/messages")
                  .option("checkpointLocation", f"{work}/messages-checkpoint").trigger(availableNow=True).start())
        progress = _start_progress(messages.filter("valid"), listing.count(), work)
        intake.awaitTermination()
        progress.awaitTermination()
    events = spark.read.schema(messages.schema).parquet(f"{work}/messages").filter("valid").select(*feeds.EVENT_COLUMNS)
    write_table(file_states(events, listing), f"{out_dir}/files")
    files = spark.read.parquet(f"{out_dir}/files")
    write_table(files.filter(F.col("listed") & F.col("state").isin("failed", "no_result")).select("filename"),
                f"{out_dir}/worklist")
    return files
