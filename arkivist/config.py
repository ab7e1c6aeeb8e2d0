"""Session settings, run constants and the shared working folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Name of the document table in the archive catalog.
DOCUMENT_TABLE = "DOKFIL"
# Name of the column definition added to the catalog for the new reference column.
REFERENCE_COLUMN_NAME = "filreferanse"
REFERENCE_COLUMN_TYPE = "VARCHAR(255)"
# Seconds an office conversion may take in the primary job.
OFFICE_TIME_LIMIT_S = 360
# Seconds after which a pool dispatch without completion counts as stale.
POOL_TIME_LIMIT_S = 900
# Seconds a worker that handles single files may take for one office conversion.
WORKER_TIME_LIMIT_S = 180
# Display name and action given to a format code the policy does not know.
UNKNOWN_NAME = "unknown..."
UNKNOWN_ACTION = "skip"
# How the policy file names a code that it gets for the first time; the format's name follows.
NEW_CODE_NAME = "IKKE REGISTERT TIDLIGERE - "
# Zone used for the time stamps written to the conversion log.
LOG_TIME_ZONE = "Europe/Oslo"
# XML namespaces of the archive format.
TABLE_NAMESPACE = "http://www.bar.admin.ch/xmlns/siard/2/table.xsd"
METADATA_NAMESPACE = "http://www.bar.admin.ch/xmlns/siard/2/metadata.xsd"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Spark's RocksDB state store: keeps streaming state off the JVM heap, for state that
# grows with the data (a de-duplication over every file seen).
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Set session SQL settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "arkivist",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Every executor must see this folder, so it is the place for checkpoints and
    intermediate tables. Raises when the session names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise ValueError("spark.checkpoint.dir is not set: name a folder all executors share")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
