"""Score client IP addresses for three types of abuse.

Request volume alone is not a useful signal, since the busiest addresses are gateways shared by many
legitimate users. Each score is therefore based on the share of a client's activity that is suspicious:

- scraping: downloads made in sweeps, i.e. minutes in which one user agent requests many distinct paths
- key guessing: distinct paths that only ever returned 404
- token abuse: denied requests in either log, and uploads whose request and response tokens name different accounts

A score is the amount by which the lower confidence bound of that share exceeds the service-wide baseline: 0 for
a normal or low-volume client, and close to 1 for one whose activity is entirely suspicious.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.addresses import client_address, client_or_null
from bucketlens.functions.times import MINUTE, floor_to
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import parse_uploads, read_downloads, token_uid
from bucketlens.plans.requests import client, domain, all_non_empty, has_client
from bucketlens.sources.extract import read_table
from bucketlens.sources.scratch import materialize

#: Maps each abuse type to its (suspicious count, total count) columns.
SIGNALS = {
    "scraping": ("swept_downloads", "downloads"),
    "key_guessing": ("missing_paths", "paths"),
    "token_abuse": ("bad_tokens", "requests"),
}

#: Z-score for the Wilson bound. Set high to limit false positives across the many clients tested.
CONFIDENCE_Z = 3.0

#: Pseudo-observations at the baseline rate added to each client, so a few errors never flag it.
SMOOTHING_COUNT = 10


def abusive_client_detection(
    downloads: DataFrame,
    upload_log: DataFrame,
    *,
    sweep_paths: int = 15,
    threshold: float = 0.15,
) -> DataFrame:
    """Return activity counts, a score per abuse type, and a ``verdict`` for each client address.

    The verdict lists the abuse types whose score reaches ``threshold``, or is ``ordinary`` if none does.
    """
    clients = materialize(
        _download_behaviour(downloads, sweep_paths)
        .unionByName(_upload_behaviour(upload_log), allowMissingColumns=True)
        .groupBy("client")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (
                    "requests",
                    "downloads",
                    "swept_downloads",
                    "paths",
                    "missing_paths",
                    "bad_tokens",
                )
            ]
        )
    )
    baselines = clients.agg(
        *[F.try_divide(F.sum(hits), F.sum(total)) for hits, total in SIGNALS.values()]
    ).first()
    scores = {
        f"{signal}_score": _wilson_excess_share(
            F.col(hits), F.col(total), baseline_rate or 0.0
        )
        for (signal, (hits, total)), baseline_rate in zip(SIGNALS.items(), baselines)
    }
    flagged_signals = F.concat_ws(
        ",",
        *[F.when(F.col(f"{signal}_score") >= threshold, signal) for signal in SIGNALS],
    )
    return (
        clients.withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .withColumn(
            "verdict",
            F.when(F.col("score") >= threshold, flagged_signals).otherwise("ordinary"),
        )
    )


def _download_behaviour(downloads: DataFrame, sweep_paths: int) -> DataFrame:
    """Return partial counts: one row per (client, user agent, minute) and one per (client, path)."""
    minute = F.when(
        F.col("datetime").isNotNull(), floor_to(F.col("timestamp"), MINUTE)
    ).alias("minute")
    target = F.xxhash64(domain(), F.substring_index("path", "?", 1)).alias("target")
    request_counts = materialize(
        select_with_pushdown_barrier(
            downloads,
            client(),
            F.xxhash64("user_agent").alias("program"),
            minute,
            target,
            "respcode",
        )
        .filter(has_client())
        .groupBy("client", "program", "minute", "target")
        .agg(
            F.count("*").alias("count"),
            F.count_if(_is_denied()).alias("denied"),
            F.bool_and(F.col("respcode").eqNullSafe(404)).alias("missing"),
        )
    )
    is_sweep = F.col("minute").isNotNull() & (F.count("*") >= sweep_paths)
    minute_counts = request_counts.groupBy("client", "program", "minute").agg(
        F.sum("count").alias("requests"),
        F.sum("count").alias("downloads"),
        F.when(is_sweep, F.sum("count")).alias("swept_downloads"),
        F.sum("denied").alias("bad_tokens"),
    )
    path_counts = request_counts.groupBy("client", "target").agg(
        F.lit(1).alias("paths"),
        F.bool_and("missing").cast("int").alias("missing_paths"),
    )
    return minute_counts.unionByName(path_counts, allowMissingColumns=True)


def _upload_behaviour(upload_log: DataFrame) -> DataFrame:
    token_uids = [
        token_uid(F.col("reqheader")).alias("claimed"),
        token_uid(F.col("respheader")).alias("verified"),
    ]
    address = F.coalesce(
        client_or_null(F.trim("x_real_ip")), client_address(F.col("x_forward_for"))
    )
    uploads = parse_uploads(upload_log, keep=token_uids)
    has_uid_mismatch = all_non_empty("claimed", "verified") & (
        F.col("claimed") != F.col("verified")
    )
    return (
        select_with_pushdown_barrier(
            uploads, address.alias("client"), "respcode", "claimed", "verified"
        )
        .filter(has_client())
        .withColumns(
            {
                "requests": F.lit(1),
                "bad_tokens": (_is_denied() | has_uid_mismatch).cast("int"),
            }
        )
        .select("client", "requests", "bad_tokens")
    )


def _is_denied() -> Column:
    return F.col("respcode").isin(401, 403)


def _wilson_excess_share(
    suspicious_count: Column, total_count: Column, baseline_rate: float
) -> Column:
    """Return the Wilson lower bound of the smoothed suspicious share minus ``baseline_rate``, floored at 0."""
    hits = suspicious_count + SMOOTHING_COUNT * baseline_rate
    trials = total_count + SMOOTHING_COUNT
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * F.sqrt(hits * (trials - hits) / trials + z_squared / 4)
    return F.greatest(
        (hits + z_squared / 2 - margin) / (trials + z_squared) - baseline_rate,
        F.lit(0.0),
    )


def query_abusive_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abuse scores for every client address in the download and upload logs."""
    return abusive_client_detection(
        read_downloads(spark, data_dir), read_table(spark, data_dir, "upload_log")
    )
