"""Next-day demand forecasts: object re-read probability and request volume per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.times import DAY, HOUR, floor_to, utc_hour
from bucketlens.models.learning import holdout_start, with_probability
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import all_non_empty, is_served, select_timed_downloads
from bucketlens.sources.hours import get_archive_span
from bucketlens.sources.scratch import materialize

HOURS_PER_DAY = 24


def object_reread_model(downloads: DataFrame, *, training_days: int = 3) -> DataFrame:
    """Predict the probability that each previously read object is read again on the last archive date.

    A classifier is trained on frequency and recency features from snapshots taken at each of the
    ``training_days`` preceding midnights, for which the log already provides labels.
    """
    cutoff = holdout_start(get_archive_span(downloads))
    snapshot_times = [cutoff - days * DAY for days in range(training_days + 1)]
    midnight = F.col("midnight")
    day = F.col("day")
    count = F.col("count")
    is_past = day < midnight
    features = {
        "log_requests": F.sum(F.when(is_past, count)),
        "log_recent_requests": F.sum(
            F.when(is_past, count * F.pow(0.5, (midnight - day) / DAY - 1))
        ),
        "log_active_days": F.count_if(is_past),
        "log_idle_hours": F.floor(
            (midnight - F.max(F.when(is_past, F.col("last")))) / HOUR
        ),
    }
    snapshots = materialize(
        select_timed_downloads(downloads.filter(is_served()), "uid", "key")
        .filter(all_non_empty("uid", "key"))
        .groupBy("uid", "key", floor_to(F.col("time"), DAY).alias("day"))
        .agg(F.count("*").alias("count"), F.max("time").alias("last"))
        .withColumn("midnight", F.explode(F.lit(snapshot_times)))
        .groupBy("uid", "key", "midnight")
        .agg(
            F.sum(F.when(is_past, count)).alias("past_requests"),
            F.bool_or(day == midnight).alias("read_again"),
            *[F.log1p(feature).alias(name) for name, feature in features.items()],
        )
        .filter(F.col("past_requests") > 0)
    )
    train_df = snapshots.filter(midnight < cutoff)
    holdout_df = snapshots.filter(midnight == cutoff)
    predictions = with_probability(
        train_df, holdout_df, "read_again", numbers=list(features)
    )
    return predictions.select(
        "uid", "key", "past_requests", "read_again", "probability"
    )


def account_traffic_forecast(
    downloads: DataFrame, *, daily_decay: float = 0.9, rhythm_prior: float = 500.0
) -> DataFrame:
    """Return forecast and actual requests per account for each hour of the last archive date.

    The daily total is an exponentially weighted mean of earlier days with decay factor ``daily_decay``.
    It is distributed over the hours by blending the account's hourly seasonality with the service-wide
    profile, weighted as ``rhythm_prior`` requests. Low-volume accounts therefore shrink towards the
    service-wide profile, while high-volume accounts keep their own.
    """
    span = get_archive_span(downloads)
    cutoff = holdout_start(span)
    training_hours = range(span.start, cutoff, HOUR)
    weighted_days = (
        sum(daily_decay ** ((cutoff - 1 - hour) // DAY) for hour in training_hours)
        / HOURS_PER_DAY
    )

    time, hour = F.col("time"), F.col("hour")
    hourly_counts = materialize(
        select_timed_downloads(downloads, "uid")
        .filter(all_non_empty("uid") & (time < cutoff + DAY))
        .groupBy("uid", utc_hour(time).alias("hour"))
        .agg(
            F.sum(
                F.when(
                    time < cutoff,
                    F.pow(daily_decay, F.floor((cutoff - 1 - time) / DAY)),
                )
            ).alias("past"),
            F.count_if(time >= cutoff).alias("actual"),
        )
    )
    hour_stats = F.try_element_at("hours", hour)
    smoothed = (
        F.zeroifnull(hour_stats["past"])
        + rhythm_prior * F.lit(_hourly_seasonality(hourly_counts))[hour]
    )
    forecast = (
        F.col("past")
        / max(weighted_days, 1 / HOURS_PER_DAY)
        * smoothed
        / (F.col("past") + rhythm_prior)
    )
    return (
        hourly_counts.groupBy("uid")
        .agg(
            F.sum("past").alias("past"),
            F.map_from_entries(
                F.collect_list(F.struct(hour, F.struct("past", "actual")))
            ).alias("hours"),
        )
        .filter(F.col("past").isNotNull())
        .withColumn("hour", F.explode(F.lit(list(range(HOURS_PER_DAY)))))
        .select(
            "uid",
            (hour.cast("long") * HOUR + cutoff).alias("hour_start"),
            F.zeroifnull(hour_stats["actual"]).alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _hourly_seasonality(hourly_counts: DataFrame) -> list[float]:
    """Return the share of decay-weighted past requests in each of the 24 hours of the day."""
    requests_by_hour = dict(
        hourly_counts.groupBy("hour").agg(F.zeroifnull(F.sum("past"))).collect()
    )
    total = sum(requests_by_hour.values()) or 1.0
    return [requests_by_hour.get(hour, 0.0) / total for hour in range(HOURS_PER_DAY)]


def query_object_reread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each known object is read on the last archive date."""
    return object_reread_model(read_downloads(spark, data_dir))


def query_account_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly requests per account for the last archive date."""
    return account_traffic_forecast(read_downloads(spark, data_dir))
