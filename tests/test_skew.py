"""The skew tools give exactly the plain results, with and without hot keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from arkivist.operators.skew import (bounded_rank, find_hot_keys, next_at_or_after, running_sum,
                                     spread_join)


def _rows(spark):
    # One hot key holding a third of the rows, a few ordinary keys, a key with no lookup row.
    data = [(i, "hot" if i % 3 == 0 else f"k{i % 7}") for i in range(600)] + [(1000, "lonely")]
    return spark.createDataFrame(data, "row_seq LONG, path STRING")


def _lookup(spark):
    data = [("hot", 1), ("hot", 2), ("k0", 3), ("k1", 4), ("k2", 5), ("k3", 6), ("unused", 7)]
    return spark.createDataFrame(data, "path STRING, v INT")


def test_find_hot_keys_finds_all_of_them(spark):
    assert [tuple(r) for r in find_hot_keys(_rows(spark), "path", min_rows=100).collect()] == [("hot", 200)]
    keyless = _rows(spark).unionByName(spark.range(5000, 5300).selectExpr("id AS row_seq", "CAST(NULL AS STRING) AS path"))
    assert [tuple(r) for r in find_hot_keys(keyless, "path", min_rows=100).collect()] == [("hot", 200)]
    many = spark.range(4800).selectExpr("id AS row_seq", "CAST(id % 1600 AS STRING) AS path")
    hot = find_hot_keys(many, "path", min_rows=3)
    assert hot.count() == 1600
    lookup = spark.range(1600).selectExpr("CAST(id AS STRING) AS path", "id AS v")
    no_broadcast(spark)
    spread = spread_join(many, lookup, "path", "inner", hot, salt_from=["row_seq"], rows_per_bucket=1)
    assert spread.count() == 4800 and spread.where("path = CAST(v AS STRING)").count() == 4800
    restore_broadcast(spark)


def no_broadcast(spark):
    """Turn automatic broadcasting off so the salted shuffle path is the one tested."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def restore_broadcast(spark):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_join_equals_plain_join(spark):
    no_broadcast(spark)
    # Keyless rows on both sides: they must match nothing, whichever path they take.
    left = _rows(spark).unionByName(spark.range(7000, 7100).selectExpr("id AS row_seq", "CAST(NULL AS STRING) AS path"))
    right = _lookup(spark).unionByName(spark.createDataFrame([(None, 8)], "path STRING, v INT"))
    hot = find_hot_keys(left, "path", min_rows=50)
    for how in ["inner", "left", "left_semi", "left_anti"]:
        def rows(df):
            return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))

        plain = rows(left.join(right, "path", how))
        spread = rows(spread_join(left, right, "path", how, hot, salt_from=["row_seq"], rows_per_bucket=16))
        assert plain == spread, how
    restore_broadcast(spark)


def test_bounded_rank_equals_row_number(spark):
    df = _rows(spark)
    expected = sorted(df.withColumn("rank", F.row_number().over(
        Window.partitionBy("path").orderBy("row_seq")).cast("long")).collect())
    assert sorted(bounded_rank(df, "path", "row_seq", "rank", width=7).collect()) == expected


def test_bounded_rank_breaks_ties(spark):
    # Several rows share an order value within a key; the tie column decides.
    data = [(i, "hot" if i % 2 else f"k{i % 5}", (i * 7) % 20) for i in range(200)]
    df = spark.createDataFrame(data, "id LONG, path STRING, t LONG")
    expected = sorted(df.withColumn("rank", F.row_number().over(
        Window.partitionBy("path").orderBy("t", "id")).cast("long")).collect())
    got = sorted(bounded_rank(df, "path", "t", "rank", width=3, ties=("id",)).collect())
    assert got == expected


def test_running_sum_equals_cumulative_sum(spark):
    df = _rows(spark).withColumn("k", (F.col("row_seq") % 4).cast("long"))
    total, expected = 0, {}
    for r in sorted(df.collect(), key=lambda r: r["row_seq"]):
        total += r["k"]
        expected[r["row_seq"]] = total
    got = {r["row_seq"]: r["n"] for r in running_sum(df, "row_seq", "k", "n", blocks=9).collect()}
    assert got == expected
    # More rows than blocks * rows_per_block: the spans multiply instead of growing.
    many = {r["row_seq"]: r["n"] for r in running_sum(df, "row_seq", "k", "n", blocks=2, rows_per_block=25).collect()}
    assert many == expected


def test_pipeline_with_hot_paths_equals_plain(spark):
    import os

    from arkivist.operators import reconcile as rc
    from arkivist.plans.archive import ArchiveRun
    from arkivist.plans.report import log_lines

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    no_broadcast(spark)
    plain = ArchiveRun(spark, root, hot_min_rows=10**12)
    spread = ArchiveRun(spark, root, hot_min_rows=3)
    assert spread.hot().count() and not plain.hot().count()
    for run_part in [lambda r: r.missing(), lambda r: r.present(), lambda r: r.outcomes(),
                     lambda r: r.references(),
                     lambda r: rc.repeat_references(r.present(), r.status(), r.hot),
                     lambda r: log_lines(r).drop("ts")]:
        assert sorted(run_part(plain).collect()) == sorted(run_part(spread).collect())
    restore_broadcast(spark)


def _dispatch_like(spark):
    """A source with a third of all dispatches and completions, ties at equal times,
    repeated completions, a source never completed, null keys and a null time."""
    import datetime as dt

    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    left, right = [], []
    for i in range(300):
        src = "hot" if i % 3 == 0 else f"s{i % 11}"
        left.append((i, src, base + dt.timedelta(seconds=(i * 37) % 5000)))
    left += [(900, "never", base), (901, None, base), (902, "hot", None)]
    for j in range(300):
        src = "hot" if j % 3 == 0 else f"s{j % 13}"
        t = base + dt.timedelta(seconds=(j * 53) % 5200)
        right += [(src, t)] * (2 if j % 10 == 0 else 1)
    right += [("hot", base + dt.timedelta(seconds=37 * 3)), (None, base)]
    return (spark.createDataFrame(left, "id LONG, src STRING, t0 TIMESTAMP"),
            spark.createDataFrame(right, "src STRING, t1 TIMESTAMP"))


def test_next_at_or_after_equals_brute_force(spark):
    left, right = _dispatch_like(spark)
    expected = {}
    rights = right.collect()
    for r in left.collect():
        later = [c["t1"] for c in rights
                 if r["src"] is not None and r["t0"] is not None and c["src"] == r["src"] and c["t1"] >= r["t0"]]
        expected[r["id"]] = min(later) if later else None
    for seconds in (10**6, 600, 7):
        got = next_at_or_after(left, right, "src", "t0", "t1", "first", block_seconds=seconds)
        assert got.columns == ["id", "src", "t0", "first"]
        assert {r["id"]: r["first"] for r in got.collect()} == expected, seconds
    default = next_at_or_after(left, right, "src", "t0", "t1", "first")
    assert {r["id"]: r["first"] for r in default.collect()} == expected
    # Many rows without a key never count as a busy key.
    keyless = left.unionByName(spark.range(2000, 2040).selectExpr("id", "CAST(NULL AS STRING) AS src",
                                                                  "TIMESTAMP '2026-03-01 00:00:00' AS t0"))
    got = next_at_or_after(keyless, right, "src", "t0", "t1", "first", block_seconds=60)
    assert {r["id"]: r["first"] for r in got.collect()} == {**expected, **{i: None for i in range(2000, 2040)}}
