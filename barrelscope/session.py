"""Session construction with the settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock, AQE for runtime re-planning and skew,
# and Arrow for the few grouped pandas steps.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "barrelscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured for the library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


# Streams that keep state hold it in RocksDB on executor disk rather than on the JVM heap, with
# changelog checkpoints so each micro-batch uploads only what changed. A provider other than Spark's default is kept; a
# restarted query uses the provider recorded in its checkpoint.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_CONF = {
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if spark.conf.get(STATE_STORE_KEY, None) in (None, _DEFAULT_STATE_STORE):
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)
    return spark


_SHIPPED: set[str] = set()


def package_archive(folder: str) -> str:
    """Write the package's Python and SQL files as ``barrelscope.zip`` in ``folder``; return its path."""
    package = Path(__file__).resolve().parent
    archive = os.path.join(folder, "barrelscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(package.rglob("*")):
            if path.suffix in (".py", ".sql"):
                out.write(path, path.relative_to(package.parent))
    return archive


def ship_library(spark: SparkSession | None = None) -> None:
    """Make the package importable in the Python workers of ``spark``'s application.

    Python steps pickle library functions by reference, so every executor must be able to
    import ``barrelscope``. When the package is loaded from a source folder, it is zipped and
    registered once per application with ``addPyFile``, as ``spark-submit --py-files`` would
    do. A package loaded from a shipped archive or an installed wheel is left as it is.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    try:
        context = spark.sparkContext
    except Exception:
        return
    app = context.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    if package.is_dir() and "site-packages" not in package.parts:
        context.addPyFile(package_archive(tempfile.mkdtemp(prefix="barrelscope-")))
    _SHIPPED.add(app)
