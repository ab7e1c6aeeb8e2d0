"""Streaming jobs: restart from the checkpoint without loss or repeats; late data settles right."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from arkivist.operators import pool as pl
from arkivist.sources.tables import SCHEMAS
from arkivist.streaming import feeds


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


T = dt.datetime(2026, 3, 2, 10, 0, 0)


def _event(i, minutes, converted=True, size="10"):
    side_in = (f"a/{i}.doc", size, "fmt/40", "Word")
    side_out = (f"a/{i}.pdf", "99", "fmt/276", "PDF") if converted else side_in
    return (T + dt.timedelta(minutes=minutes), str(i % 3), side_in, side_out)


def _write(spark, rows, folder, name, table):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/_{table}_{name}")
    # Move the single part into the watched folder under the table's file name pattern.
    import glob
    import shutil
    part = glob.glob(f"{folder}/_{table}_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{table}_{name}.parquet")


def test_event_ingest_resumes_without_loss_or_repeats(spark):
    src, work = fresh(), fresh()
    first = [_event(1, 0), _event(2, 5, converted=False), _event(2, 5, converted=False)]
    _write(spark, first, src, "a", "conversion_events")
    events = feeds.read_table_stream(spark, src, "conversion_events")
    feeds.ingest_events(events, f"{work}/sink", f"{work}/ckpt").awaitTermination()
    # Second delivery: a repeat of an event already stored, a late event, a size that is not a number.
    second = [_event(1, 0), _event(3, -600), _event(4, 7, size="12a")]
    _write(spark, second, src, "b", "conversion_events")
    events = feeds.read_table_stream(spark, src, "conversion_events")
    feeds.ingest_events(events, f"{work}/sink", f"{work}/ckpt").awaitTermination()
    stored = spark.read.parquet(f"{work}/sink")
    assert stored.count() == 4
    assert sorted(r["in_file"] for r in stored.collect()) == ["a/1.doc", "a/2.doc", "a/3.doc", "a/4.doc"]
    assert stored.filter(F.col("in_file") == "a/4.doc").first()["in_size"] is None
    assert stored.filter(F.col("in_file") == "a/2.doc").first()["converted"] is False


def test_dispatch_pairing_stream_equals_batch(spark):
    src, work = fresh(), fresh()
    disp = [(1, "a.doc", "a.pdf", "fmt/40", 0, T), (2, "b.doc", "b.pdf", "fmt/40", 1, T),
            (3, "c.doc", "c.pdf", "fmt/40", 2, T), (4, "a.doc", "a.pdf", "fmt/40", 0, T + dt.timedelta(hours=5))]
    comp = [("a.doc", T + dt.timedelta(seconds=899)), ("b.doc", T + dt.timedelta(seconds=901)),
            ("a.doc", T + dt.timedelta(seconds=899))]
    late = [("c.doc", T + dt.timedelta(seconds=30))]  # delivered much later than it happened
    _write(spark, disp, src, "a", "dispatches")
    _write(spark, comp, src, "a", "completions")
    _write(spark, late, src, "b", "completions")
    d = feeds.read_table_stream(spark, src, "dispatches", files_per_batch=1)
    c = feeds.read_table_stream(spark, src, "completions", files_per_batch=1)
    q = (feeds.pair_dispatch_stream(d, c).writeStream.format("parquet").option("path", f"{work}/pairs")
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    dispatches = spark.read.parquet(f"{src}/dispatches_a.parquet")
    completions = spark.read.parquet(f"{src}/completions_*.parquet")
    final = feeds.close_open_dispatches(spark.read.parquet(f"{work}/pairs"), dispatches, completions)
    got = {r["dispatch_id"]: r["status"] for r in final.collect()}
    assert got == {1: "done", 2: "timed_out", 3: "done", 4: "timed_out"}
    batch = {r["dispatch_id"]: r["status"] for r in pl.pair_dispatches(dispatches, completions).collect()}
    assert got == batch


def test_events_a_microsecond_apart_are_both_kept(spark):
    """Two made-up events that differ by 1 microsecond, in two batches."""
    from arkivist.config import new_work_folder
    from arkivist.sources.tables import SCHEMAS
    from arkivist.streaming.feeds import _append_new_events

    sink = new_work_folder(spark, "events")
    file = ("a.doc", "1", "fmt/40", "Word")
    append = _append_new_events(spark, sink)
    for number, micros in enumerate([1, 2, 2]):
        at = dt.datetime(2026, 3, 1, 12, 0, 0, micros, tzinfo=dt.timezone.utc)
        append(spark.createDataFrame([(at, "1", file, file)], SCHEMAS["conversion_events"]), number)
    assert spark.read.parquet(sink).count() == 2


def test_late_completion_counts_after_the_stream_matched_another(spark):
    from arkivist.streaming.feeds import close_open_dispatches

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    after = [t0 + dt.timedelta(seconds=s) for s in (100, 500)]
    dispatches = spark.createDataFrame([(1, "a", "a.pdf", "fmt/40", 0, t0)],
                                       "dispatch_id LONG, src STRING, dst STRING, code STRING, slot INT, t0 TIMESTAMP")
    completions = spark.createDataFrame([("a", t) for t in after], "src STRING, t1 TIMESTAMP")
    streamed = spark.createDataFrame([(1, "a", t0, after[1])], "dispatch_id LONG, src STRING, t0 TIMESTAMP, t1 TIMESTAMP")
    row = close_open_dispatches(streamed, dispatches, completions).first()
    assert (row["status"], row["done_at"].timestamp()) == ("done", after[0].timestamp())


def test_dispatcher_sets_broken_messages_aside_and_resumes(spark):
    """Made-up worker messages in two deliveries, some broken on purpose."""
    import json

    from arkivist.plans.streams import run_dispatcher

    def line(name, out, code, at="2026-03-02T10:00:00.000001Z", container="1"):
        return json.dumps({"received_at": at, "container": container, "input": {"filename": name, "pronom": "fmt/40"},
                           "output": {"filename": out, "pronom": code}})

    def deliver(name, *lines):
        with open(f"{feed}/{name}.json", "w", encoding="utf-8") as file:
            file.write("\n".join(lines))

    feed, work = fresh(), fresh()
    listing = spark.createDataFrame([("a.doc",), ("b.doc",), ("c.doc",), (".d",), ("e.doc",)], "path STRING")
    deliver("1", line("a.doc", "a.pdf", "fmt/95"), line("a.doc", "a.pdf", "fmt/95"), line("b.doc", "b.pdf", None),
            '{"container": "1", "input": {"filename": "e.doc"', line("e.doc", "e.doc", "fmt/1", container=None), line(None, "x", "y"))
    first = run_dispatcher(spark, feed, listing, work, f"{work}/first")
    assert {(r["filename"], r["results"], r["state"]) for r in first.collect()} == {
        ("a.doc", 1, "converted"), ("b.doc", 1, "failed"), ("c.doc", 0, "no_result"), ("e.doc", 0, "no_result")}
    deliver("2", line("a.doc", "a.pdf", "fmt/95", at="2026-03-02T10:00:00.000002Z"), line("b.doc", "b.doc", "fmt/40"),
            line("z.doc", "z.pdf", "fmt/95"))
    second = {r["filename"]: r for r in run_dispatcher(spark, feed, listing, work, f"{work}/second").collect()}
    assert second["a.doc"]["results"] == 2 and second["a.doc"]["last_at"].microsecond == 2
    assert second["b.doc"]["state"] == "kept" and not second["z.doc"]["listed"]
    assert {r[0] for r in spark.read.parquet(f"{work}/second/worklist").collect()} == {"c.doc", "e.doc"}
    assert spark.read.parquet(f"{work}/messages").filter("NOT valid AND message IS NOT NULL").count() == 3
    assert {r["kind"]: r["done"] for r in spark.read.parquet(f"{work}/progress").collect()} == {
        "converted": 2, "failed": 1, "kept": 1}


def test_stale_dispatch_is_reported_while_the_feed_goes_on(spark):
    """Dispatch 1 gets no completion: it comes out once the feeds' clocks pass its 900 seconds, not at their end."""
    src, work = fresh(), fresh()

    def run(name, minute):
        at = T + dt.timedelta(minutes=minute)
        _write(spark, [(minute + 1, f"{name}.doc", f"{name}.pdf", "fmt/40", 0, at)], src, name, "dispatches")
        _write(spark, [("other.doc", at)], src, name, "completions")
        d, c = (feeds.read_table_stream(spark, src, t) for t in ("dispatches", "completions"))
        feeds.pair_dispatch_stream(d, c).writeStream.format("parquet").option("path", f"{work}/pairs").option(
            "checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start().awaitTermination()
        return sorted(r["dispatch_id"] for r in spark.read.schema("dispatch_id LONG, t1 TIMESTAMP").parquet(f"{work}/pairs").filter("t1 IS NULL").collect())

    assert run("a", 0) == [] and run("b", 14) == [] and run("c", 17) == [1]


def test_closing_keeps_the_earliest_completion_however_late_it_arrives(spark):
    dispatches = spark.createDataFrame([(i, s, s, "c", 0, T) for i, s in enumerate("abc")], SCHEMAS["dispatches"])
    completions = spark.createDataFrame([("a", T + dt.timedelta(seconds=s)) for s in (5, 9)] + [("b", T + dt.timedelta(seconds=7))], SCHEMAS["completions"])
    # The stream saw only the later one for a, and none for b.
    streamed = spark.createDataFrame([(0, "a", T, T + dt.timedelta(seconds=9)), (1, "b", T, None)], "dispatch_id LONG, src STRING, t0 TIMESTAMP, t1 TIMESTAMP")
    closed = feeds.close_open_dispatches(streamed, dispatches, completions)
    assert sorted((r["dispatch_id"], r["done_at"] and (r["done_at"] - T).seconds, r["status"]) for r in closed.collect()) == [
        (0, 5, "done"), (1, 7, "done"), (2, None, "timed_out")]


def _write_parts(spark, rows, folder, table):
    """A table as Spark writes it: a folder of part files."""
    spark.createDataFrame(rows, SCHEMAS[table]).repartition(2).write.parquet(f"{folder}/{table}.parquet")


def test_progress_of_a_feed_stored_in_parts(spark):
    from arkivist.plans.streams import conversion_progress

    src = fresh()
    _write_parts(spark, [_event(1, 0), _event(1, 3), _event(2, 5), _event(3, 6, converted=False)], src, "conversion_events")
    _write_parts(spark, [(f"a/{i}.doc", 10, T) for i in range(5)], src, "doc_listing")
    assert sorted(map(tuple, conversion_progress(spark, src).collect())) == [("converted", 2, 5), ("kept", 1, 5)]


def test_ingest_of_a_feed_stored_in_parts(spark):
    from arkivist.plans.streams import event_feed_ingest

    src = fresh()
    _write_parts(spark, [_event(1, 0), _event(1, 0), _event(2, 5)], src, "conversion_events")
    assert sorted(r["in_file"] for r in event_feed_ingest(spark, src).collect()) == ["a/1.doc", "a/2.doc"]


def test_dispatches_stored_in_parts_are_paired(spark):
    from arkivist.plans.streams import stale_dispatches

    src = fresh()
    _write_parts(spark, [(i, f"{i}.doc", f"{i}.pdf", "fmt/40", 0, T) for i in range(3)], src, "dispatches")
    _write_parts(spark, [("0.doc", T + dt.timedelta(seconds=900)), ("1.doc", T + dt.timedelta(seconds=901))], src, "completions")
    assert {r["dispatch_id"]: r["status"] for r in stale_dispatches(spark, src).collect()} == {
        0: "done", 1: "timed_out", 2: "timed_out"}
