"""Streaming parsing, deduplication and sessionization of the upload log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bucketlens.functions.digests import row_digest
from bucketlens.functions.times import TEN_MINUTES
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.sessions import merge_sessions
from bucketlens.plans.parsing import parse_uploads
from bucketlens.plans.requests import all_non_empty, is_failure, select_timed_uploads
from bucketlens.schemas import PARTITION_COLUMNS, RECORD, UPLOAD
from bucketlens.sources.scratch import materialize, scratch_path
from bucketlens.streaming.batches import (
    RESULT,
    read_result,
    replay_log,
    result_table,
    start_foreach_batch,
    stream_writer,
)
from bucketlens.streaming.changes import RETRACTED

_UPLOADER_KEYS = ["uid", "x_real_ip"]
_SESSION_KEYS = [*_UPLOADER_KEYS, "start_time", "end_time"]
_SESSION_COLUMNS = (
    "uid STRING, x_real_ip STRING, start_time BIGINT, end_time BIGINT, "
    f"requests BIGINT, failures BIGINT, {RETRACTED} BOOLEAN"
)


def start_parsing(
    upload_log: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Append parsed requests to a table partitioned by archive date. See ``read_parsed_uploads``.

    Spark's file sink tracks the files committed by each batch, which guarantees exactly-once output.
    """
    writer = stream_writer(
        parse_uploads(upload_log, keep=PARTITION_COLUMNS.names), output_dir, every
    )
    return writer.format("parquet").partitionBy("date").start(f"{output_dir}/{RESULT}")


def read_parsed_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows that ``start_parsing`` has written so far."""
    schema = StructType(UPLOAD.fields + PARTITION_COLUMNS.fields)
    return (
        spark.read.schema(schema).parquet(f"{output_dir}/{RESULT}").select(schema.names)
    )


def start_deduplication(
    upload_log: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending each record to a table in the micro-batch where it first appears.

    Keyed state counts deliveries per record digest. A record is new if all its deliveries are in the current
    batch. Both counts use partial aggregation, so a heavily duplicated record does not become a hot key.
    """
    table = result_table(upload_log.sparkSession, output_dir, RECORD.toDDL())
    hashed_records = upload_log.select(
        row_digest(*RECORD.names).alias("digest"),
        F.struct(RECORD.names).alias("record"),
    )
    delivery_counts = hashed_records.groupBy("digest").agg(F.count("*").alias("ever"))

    def append_new_records(batch_id: int, batch_df: DataFrame) -> None:
        is_new = F.count("record") == F.max("ever")
        records = batch_df.groupBy("digest").agg(
            F.any_value("record", True).alias("record"), is_new.alias("is_new")
        )
        table.add(batch_id, records.filter("is_new").select("record.*"))

    return start_foreach_batch(
        hashed_records.unionByName(delivery_counts, allowMissingColumns=True),
        append_new_records,
        output_dir,
        every,
    )


def start_sessions(
    upload_log: DataFrame,
    output_dir: str,
    *,
    idle: int = TEN_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of upload sessions per account and IP address, split on gaps longer than ``idle`` seconds.

    Each micro-batch's sessions are merged with the stored sessions of the same uploaders, so a late row can
    merge two sessions. Only new or changed sessions are written, and the ones they supersede are retracted.
    """
    table = result_table(
        upload_log.sparkSession, output_dir, _SESSION_COLUMNS, _SESSION_KEYS
    )
    start = F.col("start_time")
    end = F.col("end_time")

    def sessionize(spans: DataFrame) -> DataFrame:
        return merge_sessions(
            spans, _UPLOADER_KEYS, idle, sums=["requests", "failures"]
        )

    def upsert_sessions(batch_id: int, batch_df: DataFrame) -> None:
        if batch_id <= table.last_batch():
            return
        new_sessions = materialize(sessionize(batch_df))
        min_time, max_time = new_sessions.agg(
            F.min(start) - idle, F.max(end) + idle
        ).first()
        overlaps_range = (end >= min_time) & (start <= max_time)
        uploaders = new_sessions.select(_UPLOADER_KEYS).distinct()
        existing_sessions = materialize(
            table.read(
                lambda df: lookup_join(
                    df.filter(overlaps_range), uploaders, _UPLOADER_KEYS, "semi"
                )
            )
        )
        table.add(
            batch_id,
            _diff_sessions(
                existing_sessions,
                sessionize(existing_sessions.unionByName(new_sessions)),
            ),
        )

    return start_foreach_batch(
        _to_request_spans(upload_log), upsert_sessions, output_dir, every
    )


def _to_request_spans(upload_log: DataFrame) -> DataFrame:
    return (
        select_timed_uploads(parse_uploads(upload_log), *_UPLOADER_KEYS, "respcode")
        .filter(all_non_empty(*_UPLOADER_KEYS))
        .select(
            *_UPLOADER_KEYS,
            F.col("time").alias("start_time"),
            F.col("time").alias("end_time"),
            F.lit(1).alias("requests"),
            F.when(is_failure(), 1).otherwise(0).alias("failures"),
        )
    )


def _diff_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = after.join(
        before.select(*_SESSION_KEYS, F.col("requests").alias("earlier")),
        _SESSION_KEYS,
        "full",
    )
    changed = joined.filter(~F.col("requests").eqNullSafe(F.col("earlier")))
    return changed.select(*after.columns, F.isnull("requests").alias(RETRACTED))


def query_stream_parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the upload log as a stream and return the parsed uploads."""
    output_dir = scratch_path(spark, "live-uploads")
    start_parsing(
        replay_log(spark, data_dir, "upload_log"), output_dir
    ).awaitTermination()
    return read_parsed_uploads(spark, output_dir)


def query_stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the upload log as a stream and return the deduplicated records."""
    output_dir = scratch_path(spark, "live-records")
    start_deduplication(
        replay_log(spark, data_dir, "upload_log"), output_dir
    ).awaitTermination()
    return read_result(spark, output_dir)


def query_stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the upload log as a stream and return the session table."""
    output_dir = scratch_path(spark, "live-sessions")
    start_sessions(
        replay_log(spark, data_dir, "upload_log"), output_dir
    ).awaitTermination()
    return read_result(spark, output_dir)
