"""Holdout split and classifier shared by the predictive models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.functions.times import DAY
from bucketlens.sources.scratch import materialize

#: Number of hash buckets for categorical features, so invalid or unseen values cannot increase model size.
HASHED_FEATURES = 2**14

#: Iteration limit. Fits run to convergence; reaching this limit is treated as non-convergence and raises an error.
HOPELESS_PASSES = 10_000


def check_iteration_limit(iterations: int, model_name: str) -> None:
    if iterations >= HOPELESS_PASSES:
        raise RuntimeError(
            f"{model_name} did not settle within {HOPELESS_PASSES} passes"
        )


def holdout_start(span: range) -> int:
    """Return midnight UTC of the last date in a range from ``get_archive_span``, in epoch seconds."""
    return (span.stop - 1) // DAY * DAY


def is_held_out(log: DataFrame) -> Column:
    """Return a predicate matching rows in the latest ``date`` partition of ``log``."""
    return F.col("date") == F.lit(log.agg(F.max("date")).first()[0])


def with_probability(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    *,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add to ``df`` the ``probability`` that ``label_col`` is true.

    Duplicate training rows are aggregated into one weighted row to speed up each optimizer iteration.
    ``penalty`` is the precision of a normal prior on the coefficients (L2 regularization). If the training
    data does not contain both classes, every row gets the Laplace-smoothed base rate instead.
    """
    weighted_df = materialize(
        train_df.groupBy(
            *numbers, *categories, F.col(label_col).cast("double").alias("label")
        ).count()
    )
    total, positives = (
        weighted_df.agg(F.sum("count"), F.sum(F.col("count") * F.col("label")))
        .fillna(0)
        .first()
    )
    if not 0 < positives < total:
        return df.withColumn("probability", F.lit((positives + 1) / (total + 2)))

    stages, feature_cols = [], list(numbers)
    if categories:
        stages.append(
            FeatureHasher(
                inputCols=list(categories),
                outputCol="hashed",
                numFeatures=HASHED_FEATURES,
            )
        )
        feature_cols.append("hashed")
    classifier = LogisticRegression(
        weightCol="count",
        regParam=penalty / total,
        standardization=False,
        maxIter=HOPELESS_PASSES,
    )
    stages += [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        classifier,
    ]
    model = Pipeline(stages=stages).fit(weighted_df)
    check_iteration_limit(
        model.stages[-1].summary.totalIterations, "the logistic regression"
    )
    predictions = model.transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
