"""Predict upload failures from request features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import content_length
from bucketlens.models.learning import is_held_out, with_probability
from bucketlens.plans.parsing import parse_uploads, token_uid
from bucketlens.plans.requests import is_failure
from bucketlens.sources.extract import read_table

#: Regularization is strong because failures come in bursts of retries, which are not independent observations.
PENALTY = 10.0


def upload_failure_model(upload_log: DataFrame) -> DataFrame:
    """Return the failure probability and ``failed`` label for each upload with a response on the last archive date.

    The features are user agent, host, operation, order of magnitude of the size, and token presence.
    Response fields and client identity are excluded, as the goal is to identify failure-prone client
    software and endpoints.
    """
    request_header = F.col("reqheader")
    features = {
        "operation": F.concat_ws(
            " ", "method", F.regexp_extract("path", r"\A/([a-z]*)", 1)
        ),
        "size_digits": F.length(content_length(request_header).cast("string")).cast(
            "string"
        ),
        "has_token": token_uid(request_header) != "",
    }
    requests = parse_uploads(
        upload_log.filter(F.col("respcode").isNotNull()),
        keep=[
            "date",
            is_failure().alias("failed"),
            *[feature.alias(name) for name, feature in features.items()],
        ],
    )
    in_holdout = is_held_out(upload_log)
    train_df = requests.filter(~in_holdout)
    holdout_df = requests.filter(in_holdout)
    categorical_cols = ["host", "user_agent", *features]
    predictions = with_probability(
        train_df, holdout_df, "failed", categories=categorical_cols, penalty=PENALTY
    )
    return predictions.select(
        "timestamp", "path", "host", "user_agent", "failed", "probability"
    )


def query_upload_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each upload on the last archive date."""
    return upload_failure_model(read_table(spark, data_dir, "upload_log"))
