"""Pool pairing and retries against brute force on small made-up dispatch logs."""

from __future__ import annotations

import datetime as dt

from arkivist.operators import pool as pl

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _at(seconds: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def _log(spark):
    # Made-up dispatch log: a source tried three times (two dispatches at the same instant),
    # one tried once, one never completed, completions exactly at the limit and after it,
    # and a repeated completion notice.
    dispatches = [
        (1, "a.doc", "a.pdf", "fmt/40", 0, _at(0)),
        (2, "a.doc", "a.pdf", "fmt/40", 1, _at(0)),
        (3, "a.doc", "a.pdf", "fmt/40", 2, _at(5000)),
        (4, "b.doc", "b.pdf", "fmt/40", 0, _at(100)),
        (5, "c.xls", "c.pdf", "fmt/61", 1, _at(200)),
        (6, "c.xls", "c.pdf", "fmt/61", 1, _at(2000)),
    ]
    completions = [("a.doc", _at(900)), ("a.doc", _at(900)), ("a.doc", _at(7000)),
                   ("b.doc", _at(1001)), ("z.doc", _at(50))]
    d = spark.createDataFrame(dispatches, "dispatch_id LONG, src STRING, dst STRING, code STRING, slot INT, "
                                          "t0 TIMESTAMP")
    c = spark.createDataFrame(completions, "src STRING, t1 TIMESTAMP")
    return d, c, dispatches, completions


def _expected_pairs(dispatches, completions, limit_s=900):
    out = {}
    for dispatch_id, src, _dst, _code, _slot, t0 in dispatches:
        later = [t1 for s, t1 in completions if s == src and t1 >= t0]
        first = min(later) if later else None
        done = first if first is not None and first <= t0 + dt.timedelta(seconds=limit_s) else None
        out[dispatch_id] = (done.timestamp() if done else None, "done" if done else "timed_out",
                            first is not None and done is None)
    return out


def test_pairing_equals_brute_force(spark):
    d, c, dispatches, completions = _log(spark)
    got = {r["dispatch_id"]: (r["done_at"].timestamp() if r["done_at"] else None, r["status"], r["late"])
           for r in pl.pair_dispatches(d, c).collect()}
    assert got == _expected_pairs(dispatches, completions)


def test_retries_equal_brute_force(spark):
    d, c, dispatches, completions = _log(spark)
    pairs = _expected_pairs(dispatches, completions)
    by_src = {}
    for row in sorted(dispatches, key=lambda r: (r[5], r[0])):
        by_src.setdefault(row[1], []).append(row)
    expected = set()
    for src, rows in by_src.items():
        if len(rows) < 2:
            continue
        for i, row in enumerate(rows):
            prev = rows[i - 1] if i else None
            expected.add((src, len(rows), i + 1, row[0], pairs[row[0]][1],
                          pairs[prev[0]][1] if prev else None,
                          (row[5] - prev[5]).total_seconds() if prev else None))
    got = {(r["src"], r["n_attempts"], r["attempt"], r["dispatch_id"], r["status"], r["prev_status"], r["gap_s"])
           for r in pl.retries(pl.pair_dispatches(d, c)).collect()}
    assert got == expected
