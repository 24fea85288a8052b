"""SparkSession creation and configuration. The library works with any session and leaves its config unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

#: Settings for streams with unbounded state: store it in RocksDB and checkpoint only each micro-batch's changes.
DISK_BACKED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured by ``spark-submit``, or a local session if ``local_cores`` is given."""
    builder = SparkSession.builder.appName("bucketlens")
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            map=_local_settings(local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated copy of ``spark`` with ``settings`` applied, leaving the original session unaffected."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (inherited | dict(settings)).items():
        session.conf.set(name, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # Spark's default of one listing task per path can take longer than reading the files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
