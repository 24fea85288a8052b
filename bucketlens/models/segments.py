"""Cluster accounts into segments by usage pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.models.learning import HOPELESS_PASSES, check_iteration_limit
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import all_non_empty, is_served, share_of
from bucketlens.sources.scratch import materialize

# Features with a smaller standard deviation are treated as constant, as scaling would amplify floating-point noise.
_MIN_STDDEV = 1e-9


def account_segments(
    downloads: DataFrame, *, segments: int = 5, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each account a k-means ``segment`` based on its volume, object size, CDN use and range requests.

    The features are standardised first. k-means can converge to a poor local optimum, so the model with
    the lowest training cost out of ``restarts`` runs is used.
    """
    features = {
        "log_requests": F.ln(F.count("*")),
        "mean_log_size": F.avg(F.ln("fsize")),
        "cdn_share": share_of(all_non_empty("x_from_cdn")),
        "range_share": share_of(F.col("respcode") == 206),
    }
    accounts = materialize(
        select_with_pushdown_barrier(
            downloads.filter(is_served()), "uid", "fsize", "x_from_cdn", "respcode"
        )
        .filter(all_non_empty("uid") & (F.col("fsize") > 0))
        .groupBy("uid")
        .agg(*[feature.alias(name) for name, feature in features.items()])
    )
    scaled_features = _standardise_columns(accounts, list(features))
    if not scaled_features:
        return accounts.withColumn("segment", F.lit(0))
    vectors = accounts.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = [
        KMeans(
            k=segments,
            seed=seed + run,
            maxIter=HOPELESS_PASSES,
            tol=1e-2,
            predictionCol="segment",
        ).fit(vectors)
        for run in range(restarts)
    ]
    check_iteration_limit(max(model.summary.numIter for model in models), "k-means")
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _standardise_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    """Return ``columns`` scaled to zero mean and unit variance, omitting constant columns."""
    moments = df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(columns, moments)
        if stddev is not None and stddev > _MIN_STDDEV
    ]


def query_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by usage pattern."""
    return account_segments(read_downloads(spark, data_dir))
