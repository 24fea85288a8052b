"""Root cause analysis that attributes each slow period to a few traffic segments.

A request's shortfall is the baseline log speed minus its own. A segment filters on any subset of account,
CDN, carrier, storage class and size. The best cause is the segment whose mean shortfall reduces squared
error the most, minus a complexity penalty per attribute, so that it matches the scope of the slowdown.
Selection is greedy: the segment's requests are excluded, and the search repeats on the remainder.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import floor_power_of_ten
from bucketlens.operators.lookup import lookup_join
from bucketlens.plans.enrichment import with_network
from bucketlens.plans.parsing import parse_downloads, read_downloads
from bucketlens.plans.requests import client
from bucketlens.reports.speed.timeline import find_slow_slots, get_ten_minute_speeds
from bucketlens.schemas import PARTITION_COLUMNS
from bucketlens.sources.extract import read_table
from bucketlens.sources.scratch import materialize

ATTRIBUTES = ("uid", "x_from_cdn", "carrier", "file_type", "size_from")

#: Minimum gain required for each additional attribute or cause, in multiples of the baseline log speed variance.
COMPLEXITY_PENALTY = 8.0

_MIN_VARIANCE = 0.01
_PERIOD_KEYS = ["start_time", "end_time"]


def slowdown_root_causes(
    downloads: DataFrame,
    networks: DataFrame,
    *,
    max_causes: int = 3,
    below: float = 0.5,
) -> DataFrame:
    """Return up to ``max_causes`` rows for each period in the ``slow_periods`` report, numbered by ``cause``.

    A null attribute matches any value, so a cause with all-null attributes indicates a service-wide slowdown.
    ``speed`` is the segment's geometric mean during the period and ``usual_speed`` is its geometric mean
    outside all slow periods. If the two are similar, the segment did not slow down but its traffic share grew.
    ``explained_share`` is the segment's share of the period's shortfall. Negative response times are clock
    errors and are excluded, so a period that has only those gets one row with a null ``cause``.
    """
    speeds = materialize(
        get_ten_minute_speeds(downloads, "uid", "x_from_cdn", "file_type", client())
    )
    slow_slots = materialize(
        find_slow_slots(speeds, below).select("slot_start", *_PERIOD_KEYS)
    )
    requests = lookup_join(
        speeds.filter(F.col("speed") > 0), slow_slots, ["slot_start"], "left"
    )
    cells, variance = _aggregate_cells(with_network(requests, networks))
    slow_cells = cells.filter(F.col("start_time").isNotNull())
    causes = _select_root_causes(slow_cells, COMPLEXITY_PENALTY * variance, max_causes)

    totals = slow_cells.groupBy(_PERIOD_KEYS).agg(
        F.sum("requests").alias("all"), F.sum("loss").alias("all_loss")
    )
    baselines = _baseline_speeds(
        cells.filter(F.col("start_time").isNull()), causes.select("segment").distinct()
    )
    cause_stats = causes.join(totals, _PERIOD_KEYS).join(baselines, "segment", "left")
    return (
        slow_slots.select(_PERIOD_KEYS)
        .distinct()
        .join(cause_stats, _PERIOD_KEYS, "left")
        .select(
            *_PERIOD_KEYS,
            "cause",
            *[
                F.col("segment")[index].alias(name)
                for index, name in enumerate(ATTRIBUTES)
            ],
            "requests",
            (F.col("requests") / F.col("all")).alias("request_share"),
            F.exp(F.col("log_speed") / F.col("requests")).alias("speed"),
            "usual_speed",
            F.try_divide("loss", "all_loss").alias("explained_share"),
        )
        .withColumn("size_from", F.col("size_from").cast("long"))
    )


def _aggregate_cells(requests: DataFrame) -> tuple[DataFrame, float]:
    """Return aggregates by period (null outside slow periods) and attributes, and the baseline variance."""
    log_speed = F.ln("speed")
    cells = materialize(
        requests.withColumn(
            "size_from", floor_power_of_ten(F.col("fsize")).cast("string")
        )
        .groupBy(*_PERIOD_KEYS, *ATTRIBUTES)
        .agg(
            F.count("*").alias("requests"),
            F.sum(log_speed).alias("log_speed"),
            F.sum(log_speed * log_speed).alias("squares"),
        )
    )
    moments = [
        F.zeroifnull(F.sum(name) / F.sum("requests"))
        for name in ("log_speed", "squares")
    ]
    mean, mean_square = cells.filter(F.col("start_time").isNull()).agg(*moments).first()
    shortfall = mean * F.col("requests") - F.col("log_speed")
    with_shortfall = cells.withColumns(
        {"shortfall": shortfall, "loss": F.greatest(shortfall, F.lit(0.0))}
    )
    return with_shortfall, max(mean_square - mean**2, _MIN_VARIANCE)


def _select_root_causes(cells: DataFrame, penalty: float, max_causes: int) -> DataFrame:
    causes = []
    for rank in range(1, max_causes + 1):
        top_segments = materialize(_best_segments(cells, penalty, is_first=rank == 1))
        causes.append(top_segments.withColumn("cause", F.lit(rank)))
        if rank == max_causes or top_segments.isEmpty():
            break
        cells_with_segment = lookup_join(
            cells, top_segments.select(*_PERIOD_KEYS, "segment"), _PERIOD_KEYS
        )
        cells = cells_with_segment.filter(~_is_in_segment()).drop("segment")
    return reduce(lambda acc, df: acc.union(df), causes)


def _best_segments(cells: DataFrame, penalty: float, *, is_first: bool) -> DataFrame:
    """Return the top-scoring segment per period. Except for the first cause, its score must exceed ``penalty``."""
    shortfall = F.col("shortfall")
    gain = shortfall * F.abs(shortfall) / F.col("requests")
    score = gain - penalty * F.size(F.array_compact("segment"))
    top_segments = (
        _explode_segments(cells)
        .groupBy(*_PERIOD_KEYS, "segment")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("requests", "log_speed", "shortfall", "loss")
            ]
        )
        .groupBy(_PERIOD_KEYS)
        .agg(
            F.max(
                F.struct(
                    score.alias("merit"), "segment", "requests", "log_speed", "loss"
                )
            ).alias("best")
        )
        .select(*_PERIOD_KEYS, "best.*")
    )
    return top_segments if is_first else top_segments.filter(F.col("merit") > penalty)


def _baseline_speeds(cells: DataFrame, segments: DataFrame) -> DataFrame:
    segment_cells = _explode_segments(cells).select("segment", "log_speed", "requests")
    return (
        lookup_join(segment_cells, segments, ["segment"], "semi")
        .groupBy("segment")
        .agg(F.exp(F.sum("log_speed") / F.sum("requests")).alias("usual_speed"))
    )


def _explode_segments(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per matching ``segment``, an attribute array with nulls as wildcards."""
    segments = [
        F.array(
            *[
                F.col(name) if name in grouping_set else F.lit(None).cast("string")
                for name in ATTRIBUTES
            ]
        )
        for size in range(len(ATTRIBUTES) + 1)
        for grouping_set in combinations(ATTRIBUTES, size)
    ]
    return cells.withColumn("segment", F.explode(F.array(*segments)))


def _is_in_segment() -> Column:
    segment = F.col("segment")
    conditions = [
        segment[i].isNull() | (segment[i] == F.col(name))
        for i, name in enumerate(ATTRIBUTES)
    ]
    return reduce(operator.and_, conditions)


def query_slowdown_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the traffic segments that explain each slow period."""
    return slowdown_root_causes(
        read_downloads(spark, data_dir), read_table(spark, data_dir, "ip_networks")
    )


def query_regional_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slowdown root causes in a second region, where most slow periods affect only part of the traffic."""
    downloads = parse_downloads(
        read_table(spark, data_dir, "regional_log"), keep=PARTITION_COLUMNS.names
    )
    return slowdown_root_causes(downloads, read_table(spark, data_dir, "ip_networks"))
