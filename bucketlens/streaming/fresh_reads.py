"""Match the upload and download streams to find objects that are read shortly after upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bucketlens.functions.times import DAY, TEN_MINUTES, floor_to
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.sliding import with_forward_window_aggregates
from bucketlens.plans.enrichment import build_object_timeline, with_bucket
from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.plans.requests import (
    domain,
    all_non_empty,
    is_served,
    get_object_writes,
    select_timed_downloads,
)
from bucketlens.sources.extract import read_table
from bucketlens.sources.scratch import materialize, scratch_path
from bucketlens.streaming.batches import (
    read_result,
    replay_log,
    result_table,
    start_foreach_batch,
)
from bucketlens.streaming.changes import ChangeLog

_OBJECT_KEYS = ["bucket", "key"]
_TIMELINE_COLUMNS = (
    "bucket STRING, key STRING, time BIGINT, reads BIGINT, written BOOLEAN"
)
_RESULT_COLUMNS = (
    "bucket STRING, key STRING, upload_time BIGINT, downloads BIGINT, first_read BIGINT"
)


def start_fresh_reads(
    download_log: DataFrame,
    upload_log: DataFrame,
    domains: DataFrame,
    output_dir: str,
    *,
    within: int = TEN_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of uploads whose object was downloaded at most ``within`` seconds later.

    Either side may arrive first and arbitrarily late, so both are persisted as counts per object and second.
    Each micro-batch looks up history only for its own objects and nearby event times, then upserts
    the uploads it can affect. ``domains`` is a static table.
    """
    spark = download_log.sparkSession
    timeline = ChangeLog(spark, f"{output_dir}/timeline").create_if_missing(
        _TIMELINE_COLUMNS
    )
    result = result_table(
        spark, output_dir, _RESULT_COLUMNS, [*_OBJECT_KEYS, "upload_time"]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        timeline.add(batch_id, _build_timeline(materialize(batch_df), domains))
        history, new_events = timeline.split_at(batch_id)
        result.add(
            batch_id,
            _match_reads_to_uploads(
                _with_adjacent_periods(history, new_events, max(within, 1)), within
            ),
        )

    reads = select_timed_downloads(
        parse_downloads(download_log.filter(is_served())), domain(), "key"
    )
    writes = get_object_writes(parse_uploads(upload_log))
    requests = reads.filter(all_non_empty("key")).unionByName(
        writes, allowMissingColumns=True
    )
    return start_foreach_batch(requests, process_batch, output_dir, every)


def _build_timeline(requests: DataFrame, domains: DataFrame) -> DataFrame:
    is_write = F.col("bucket").isNotNull()
    reads = with_bucket(requests.filter(~is_write).drop("bucket"), domains, stored=True)
    return build_object_timeline(reads, requests.filter(is_write))


def _with_adjacent_periods(
    history: DataFrame, new_events: DataFrame, period_seconds: int
) -> DataFrame:
    """Union ``new_events`` with the ``history`` rows for each event's object in the same or an adjacent period.

    The following period is included only for its reads; its uploads are not marked ``affected``.
    """
    period = floor_to(F.col("time"), period_seconds)
    shift = F.col("shift")
    day = floor_to(F.col("period"), DAY)
    flagged_events = new_events.withColumn("affected", F.lit(True))
    candidate_periods = new_events.withColumn(
        "shift", F.explode(F.lit([-period_seconds, 0, period_seconds]))
    ).withColumn("period", period + shift)
    # The range filter enables file skipping, but one bad timestamp can widen it to years, so also filter by day.
    min_time, max_time, days = candidate_periods.agg(
        F.min("period"), F.max("period") + period_seconds, F.collect_set(day)
    ).first()
    pruned_history = (
        history.filter(F.col("time").between(min_time, max_time))
        .withColumn("period", period)
        .filter(day.isin(days))
    )
    latest_period = pruned_history.agg(F.max("period")).first()[0]
    if latest_period is None:
        return flagged_events

    # Most events are newer than all stored history and need no lookup.
    lookup_periods = materialize(
        candidate_periods.filter(F.col("period") <= latest_period)
        .groupBy(*_OBJECT_KEYS, "period")
        .agg(F.bool_or(shift <= 0).alias("affected"))
    )
    # Each batch stores one row per object and second, regardless of the read count.
    matched_history = lookup_join(
        pruned_history,
        lookup_periods,
        [*_OBJECT_KEYS, "period"],
        stored=True,
        bounded=True,
    )
    return flagged_events.unionByName(matched_history.drop("period"))


def _match_reads_to_uploads(timeline: DataFrame, within: int) -> DataFrame:
    time, reads = F.col("time"), F.col("reads")
    window_aggs = {
        "downloads": F.sum(reads),
        "first_read": F.min(F.when(reads > 0, time)),
    }
    # Several batches may have stored a row for the same second. Those rows get identical aggregates, so deduplicate.
    return (
        with_forward_window_aggregates(timeline, _OBJECT_KEYS, within, **window_aggs)
        .filter(F.col("written") & F.col("affected") & (F.col("downloads") > 0))
        .select(*_OBJECT_KEYS, time.alias("upload_time"), *window_aggs)
        .distinct()
    )


def query_stream_fresh_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs as streams and return the uploads that were read within ten minutes."""
    output_dir = scratch_path(spark, "fresh-reads")
    start_fresh_reads(
        replay_log(spark, data_dir, "download_log"),
        replay_log(spark, data_dir, "upload_log"),
        read_table(spark, data_dir, "bucket_domains"),
        output_dir,
    ).awaitTermination()
    return read_result(spark, output_dir)
