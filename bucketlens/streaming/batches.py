"""Shared streaming helpers for starting queries, accessing result tables and replaying logs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bucketlens.sources.archive import read_archive, stream_archive
from bucketlens.sources.extract import as_delivered_archive
from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.scratch import scratch_scope
from bucketlens.streaming.changes import ChangeLog

RESULT = "result"

_MIN_BATCHES = 3
_BYTES_PER_BATCH = 512 << 20


def stream_writer(
    stream: DataFrame, output_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer triggered at an interval such as ``"10 minutes"``, or ``availableNow`` if None."""
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[int, DataFrame], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch's 1-based number and its new or updated rows.

    After a failure Spark replays the batch with the same number and rows. Scratch tables are deleted after every
    batch, since a stream may run for months.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_id + 1, batch_df)

    return (
        stream_writer(stream, output_dir, trigger_interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def result_table(
    spark: SparkSession, output_dir: str, columns: str, keys: Sequence[str] = ()
) -> ChangeLog:
    """Return the job's result table under ``output_dir``, creating it if it does not exist."""
    return ChangeLog(spark, f"{output_dir}/{RESULT}").create_if_missing(columns, keys)


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current rows of the job's result table under ``output_dir``."""
    return ChangeLog(spark, f"{output_dir}/{RESULT}").read()


def replay_log(
    spark: SparkSession, data_dir: str, name: str, hours_per_batch: int = 72
) -> DataFrame:
    """Replay a log from an extract as a stream in date order, regardless of the number of files per hour.

    Short and high-volume logs use fewer hours per micro-batch than ``hours_per_batch``.
    """
    root = as_delivered_archive(spark, data_dir, name)
    files = read_archive(spark, root).inputFiles()
    num_hours = len({path.rpartition("/")[0] for path in files})
    num_batches = max(
        _MIN_BATCHES,
        num_hours / hours_per_batch,
        FileSystem(spark, root).size(root) / _BYTES_PER_BATCH,
    )
    return stream_archive(
        spark, root, files_per_batch=math.ceil(len(files) / num_batches) or 1
    )
