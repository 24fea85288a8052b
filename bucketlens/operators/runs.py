"""Maximal runs of consecutive events with the same state (gaps and islands).

An ordinary key uses a single window. For a hot key, runs are computed within each hour in parallel. One summary
row per hour then gives the number of preceding runs and whether the hour's first run continues the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.functions.times import HOUR, floor_to
from bucketlens.operators.hot_keys import HotKeys
from bucketlens.sources.scratch import materialize


def compute_state_runs(
    events: DataFrame, keys: Sequence[str], ties: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Return one row per run of a key's events with equal ``state``, ordered by ``time`` with ``ties`` as tiebreakers.

    Events that tie on all sort columns must have the same state, and keys must not be null. Each row has the
    key, state and tiebreaker columns of the run's last event, and:

    - ``run``: the 1-based run number
    - ``events``: the number of events in the run
    - ``start_time`` and ``end_time``: the times of its first and last events
    - ``next_time``: the time of the key's next event, if any
    """
    detail_cols = list(dict.fromkeys([*state, *ties]))
    events = materialize(events.select(*keys, "time", *detail_cols))
    hot_keys = HotKeys.of(events, keys)
    runs = _compute_runs_in_window(
        events.filter(~hot_keys.is_hot()).withColumn("count", F.lit(1)),
        keys,
        ties,
        state,
    )
    output_cols = [
        *keys,
        *detail_cols,
        "run",
        "events",
        "start_time",
        "end_time",
        "next_time",
    ]
    if not hot_keys:
        return runs.select(output_cols)

    event_counts = events.filter(hot_keys.is_hot()).groupBy(events.columns).count()
    counts_with_hour = event_counts.withColumn("_hour", floor_to(F.col("time"), HOUR))
    hourly_runs = materialize(
        _compute_runs_in_window(counts_with_hour, [*keys, "_hour"], ties, state)
    )
    return runs.select(output_cols).union(
        _merge_hourly_runs(hourly_runs, keys, state, detail_cols).select(output_cols)
    )


def _compute_runs_in_window(
    events: DataFrame, keys: Sequence[str], ties: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Keep the last event of each run, and derive the run's start and length from the previous run's last event."""
    time_window = Window.partitionBy(*keys).orderBy("time", *ties)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_continues = (
        F.lead(F.struct(*state)).over(time_window).eqNullSafe(F.struct(*state))
    )
    last_events = events.withColumns(
        {
            "_goes_on": run_continues,
            "_events_so_far": F.sum("count").over(running_window),
            "_first_time": F.min("time").over(running_window),
            "next_time": F.lead("time").over(time_window),
        }
    ).filter(~F.col("_goes_on"))
    return last_events.withColumns(
        {
            "run": F.count("*").over(running_window),
            "events": F.col("_events_so_far")
            - F.lag("_events_so_far", default=0).over(time_window),
            "start_time": F.coalesce(
                F.lag("next_time").over(time_window), "_first_time"
            ),
            "end_time": F.col("time"),
        }
    ).drop("time", "count", "_goes_on", "_events_so_far", "_first_time")


def _merge_hourly_runs(
    hourly_runs: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    detail_cols: list[str],
) -> DataFrame:
    """Merge ``hourly_runs`` across hour boundaries into complete runs."""
    next_time = F.coalesce("next_time", "_next_hour_starts").alias("next_time")
    return (
        hourly_runs.join(_link_hourly_runs(hourly_runs, keys, state), [*keys, "_hour"])
        .groupBy(*keys, (F.col("_runs_before") + F.col("run")).alias("run"))
        .agg(
            F.sum("events").alias("events"),
            F.min("start_time").alias("start_time"),
            F.max_by(F.struct(*detail_cols, "end_time", next_time), "_hour").alias(
                "_end"
            ),
        )
        .select("*", "_end.*")
    )


def _link_hourly_runs(
    hourly_runs: DataFrame, keys: Sequence[str], state: Sequence[str]
) -> DataFrame:
    hourly_summary = hourly_runs.groupBy(*keys, "_hour").agg(
        F.count("*").alias("pieces"),
        F.min("start_time").alias("start_time"),
        F.min_by(F.struct(*state), "run").alias("opening"),
        F.max_by(F.struct(*state), "run").alias("closing"),
    )
    time_window = Window.partitionBy(*keys).orderBy("_hour")
    continues_previous = F.lag("closing").over(time_window).eqNullSafe(F.col("opening"))
    return hourly_summary.withColumn(
        "new_runs", F.col("pieces") - continues_previous.cast("int")
    ).select(
        *keys,
        "_hour",
        (F.sum("new_runs").over(time_window) - F.col("pieces")).alias("_runs_before"),
        F.lead("start_time").over(time_window).alias("_next_hour_starts"),
    )
