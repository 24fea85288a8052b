"""Model the effects of object size, route, account and client on download latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.times import utc_hour
from bucketlens.models.learning import is_held_out
from bucketlens.operators.effects import fit_crossed_effects
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import (
    client,
    all_non_empty,
    has_client,
    is_full_download,
)
from bucketlens.plans.throughput import STANDARD_FILTER
from bucketlens.sources.scratch import materialize

#: Parameters of the baseline prediction that the model corrects: fixed latency (ms) and transfer speed (bytes/ms).
TYPICAL_LATENCY_MS = 25
TYPICAL_SPEED = 1_500


def speed_effects(
    downloads: DataFrame, *, penalty: float = 10.0, tolerance: float = 0.004
) -> DataFrame:
    """Estimate a multiplicative speed ``factor`` for each account and each client, controlling for the other.

    This distinguishes a slow account from one that only has slow clients. ``penalty`` shrinks factors
    based on few requests towards 1, and ``tolerance`` bounds each factor's relative error.
    """
    log_speed = F.ln(F.col("fsize") / F.col("resptime"))
    pair_stats = materialize(
        select_with_pushdown_barrier(
            _timed_whole_downloads(downloads), "uid", client(), "fsize", "resptime"
        )
        .filter(STANDARD_FILTER.is_large() & all_non_empty("uid") & has_client())
        .groupBy(F.col("uid").alias("left"), F.col("client").alias("right"))
        .agg(F.count("*").alias("weight"), F.sum(log_speed).alias("total"))
    )
    global_mean = pair_stats.agg(F.sum("total") / F.sum("weight")).scalar()
    centred_stats = pair_stats.withColumn(
        "total", F.col("total") - F.col("weight") * global_mean
    )
    account_effects, client_effects = fit_crossed_effects(
        centred_stats, penalty, tolerance
    )
    return (
        account_effects.select(F.lit("account"), "left", "weight", F.exp("effect"))
        .union(
            client_effects.select(F.lit("client"), "right", "weight", F.exp("effect"))
        )
        .toDF("kind", "name", "requests", "factor")
    )


def response_time_model(downloads: DataFrame, *, penalty: float = 2.0) -> DataFrame:
    """Return ``predicted_ms`` and the actual ``resptime`` for each full download on the last archive date.

    Log response time is modelled as a sum of effects fitted sequentially: size, route, hour of day,
    account and client. Each is the mean residual of the previous stages, shrunk towards 0 by ``penalty``,
    so rare or unseen values have little or no impact. Effects are kept as DataFrames because there are
    too many clients for one machine. All effects except size apply to the transfer time rather than the
    fixed latency, so they carry less weight for small objects.
    """
    df = materialize(_with_baseline_prediction(downloads))
    transfer_share = 1 - TYPICAL_LATENCY_MS / F.col("guess")
    feature_weights = {
        "size_class": F.lit(1.0),
        **dict.fromkeys(("route", "hour_of_day", "uid", "client"), transfer_share),
    }
    for feature, weight in feature_weights.items():
        residual = F.ln(F.col("resptime") / F.col("predicted_ms"))
        effect = F.sum(weight * residual) / (F.sum(weight * weight) + penalty)
        effects = materialize(
            df.filter(~F.col("held_out")).groupBy(feature).agg(effect.alias("effect"))
        )
        prediction = F.col("predicted_ms") * F.exp(weight * F.zeroifnull("effect"))
        df = (
            lookup_join(df, effects, [feature], "left")
            .withColumn("predicted_ms", prediction)
            .drop("effect")
        )
    return df.filter("held_out").select(
        "datetime", "uid", "key", "fsize", "resptime", "predicted_ms"
    )


def _timed_whole_downloads(downloads: DataFrame) -> DataFrame:
    return downloads.filter(is_full_download() & (F.col("resptime") > 0))


def _with_baseline_prediction(downloads: DataFrame) -> DataFrame:
    in_holdout = is_held_out(downloads)
    baseline_ms = TYPICAL_LATENCY_MS + F.col("fsize") / TYPICAL_SPEED
    df = select_with_pushdown_barrier(
        _timed_whole_downloads(downloads),
        in_holdout.alias("held_out"),
        *[F.when(in_holdout, F.col(name)).alias(name) for name in ("datetime", "key")],
        "uid",
        client(),
        "fsize",
        "resptime",
        F.concat_ws(" ", "x_from_cdn", "file_type", "scheme").alias("route"),
        utc_hour(F.col("timestamp")).alias("hour_of_day"),
    )
    return df.filter(F.col("fsize") > 0).withColumns(
        {
            "size_class": F.floor(F.log2("fsize")),
            "guess": baseline_ms,
            "predicted_ms": baseline_ms,
        }
    )


def query_speed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed factor of every account and every client."""
    return speed_effects(read_downloads(spark, data_dir))


def query_response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict response times for the last archive date."""
    return response_time_model(read_downloads(spark, data_dir))
