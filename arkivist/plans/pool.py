"""The pool job's questions: dispatch/completion pairing, the sweep, durations and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arkivist.config import POOL_TIME_LIMIT_S
from arkivist.operators import pool as pl
from arkivist.sources.tables import Tables


def paired(spark: SparkSession, root: str, limit_s: int = POOL_TIME_LIMIT_S) -> DataFrame:
    t = Tables(spark, root)
    return pl.pair_dispatches(t.dispatches, t.completions, limit_s)


def final_sweep_missing_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Work items whose output file never appeared."""
    t = Tables(spark, root)
    return pl.missing_outputs(t.dispatches, t.ident_reports)


def conversion_durations_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Per code: dispatched, done, timed out and time to completion."""
    return pl.durations_by_code(paired(spark, root))


def dispatch_retries(spark: SparkSession, root: str) -> DataFrame:
    """Sources dispatched more than once: every attempt with its outcome and the gap
    since the previous attempt (retries point at conversions that keep failing)."""
    return pl.retries(paired(spark, root))


def slot_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per pool slot: how many dispatches it took, finished and lost to the time limit."""
    return pl.slot_use(paired(spark, root))
