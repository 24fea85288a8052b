"""Storage usage metering for billing, computed from the upload log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.headers import nested_field
from bucketlens.functions.numbers import narrow_to_long, widen_to_decimal
from bucketlens.functions.times import DAY, floor_to, utc_date
from bucketlens.operators.running import preceding_maxima
from bucketlens.plans.parsing import parse_uploads
from bucketlens.plans.requests import get_object_writes
from bucketlens.sources.extract import read_table
from bucketlens.sources.hours import get_archive_span


def bucket_storage_usage(upload_log: DataFrame) -> DataFrame:
    """Compute the closing, peak and time-weighted mean bytes stored per bucket and UTC day.

    A write replaces the object's previous size, and nothing is deleted. Each bucket has a row for every archive date
    from its first write onward. Size deltas are pre-aggregated per second, capping window partitions at 86,400 rows.
    """
    span = get_archive_span(upload_log.select("date"), step=DAY)
    time = F.col("time")
    midnight = F.col("midnight")
    change = F.col("change")
    per_second = (
        _size_changes(upload_log)
        .filter(time < span.stop)
        .groupBy("bucket", F.greatest(time, F.lit(span.start)).alias("time"))
        .agg(F.sum(widen_to_decimal(change)).alias("change"))
        .withColumn("midnight", floor_to(time, DAY))
    )
    per_day = (
        per_second.withColumn(
            "so_far",
            F.sum(change).over(Window.partitionBy("bucket", midnight).orderBy(time)),
        )
        .groupBy("bucket", midnight)
        .agg(
            F.sum(change).alias("growth"),
            # The opening total counts towards the peak only if there is no write in the day's first second.
            F.greatest(F.max("so_far"), F.when(F.min(time) > midnight, 0)).alias(
                "peak_growth"
            ),
            F.sum(change * (time - midnight)).alias("byte_seconds_short"),
        )
    )

    bucket_window = Window.partitionBy("bucket").orderBy(midnight)
    valid_until = F.coalesce(F.lead(midnight).over(bucket_window), F.lit(span.stop))
    closing = F.col("closing")
    has_writes = F.col("day") == midnight
    peak = closing + F.when(
        has_writes, F.col("peak_growth") - F.col("growth")
    ).otherwise(0)
    byte_seconds = closing * DAY - F.when(
        has_writes, F.col("byte_seconds_short")
    ).otherwise(0)
    return (
        per_day.withColumns(
            {"closing": F.sum("growth").over(bucket_window), "until": valid_until}
        )
        .withColumn(
            "day", F.explode(F.sequence(midnight, F.col("until") - DAY, F.lit(DAY)))
        )
        .select(
            "bucket",
            utc_date(F.col("day")).alias("day"),
            narrow_to_long(closing).alias("closing_bytes"),
            narrow_to_long(peak).alias("peak_bytes"),
            (byte_seconds.cast("double") / DAY).alias("mean_bytes"),
        )
    )


def _size_changes(upload_log: DataFrame) -> DataFrame:
    """Compute the size delta per object and second, using the largest write in each second."""
    fsize_col = nested_field(F.col("respheader"), "rs-info", "fsize").alias("fsize")
    writes = (
        get_object_writes(parse_uploads(upload_log, keep=[fsize_col]), "fsize")
        .filter(F.col("fsize").rlike(r"\A\d{1,18}\z"))
        .groupBy("bucket", "key", "time")
        .agg(F.max(F.col("fsize").cast("long")).alias("size"))
    )
    day = floor_to(F.col("time"), DAY)
    with_previous = preceding_maxima(
        writes, ["bucket", "key"], day, ["time"], previous=F.struct("time", "size")
    )
    return with_previous.select(
        "bucket",
        "time",
        (F.col("size") - F.zeroifnull("previous.size")).alias("change"),
    )


def query_bucket_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily storage usage per bucket from the upload log."""
    return bucket_storage_usage(read_table(spark, data_dir, "upload_log"))
