"""Profile log contents and measure how much data is retained through parsing and filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bucketlens.functions.headers import member_names
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import (
    is_form_upload,
    read_downloads,
    token_uid,
    upload_uid,
)
from bucketlens.plans.requests import union_logs, domain, all_non_empty
from bucketlens.plans.throughput import STANDARD_FILTER, SpeedFilter
from bucketlens.schemas import DOWNLOAD
from bucketlens.sources.extract import read_table

UNREADABLE = "(unreadable)"


def header_key_census(download_log: DataFrame, upload_log: DataFrame) -> DataFrame:
    """List each top-level header key with its share of rows and its first and last partition date.

    A header that is not a single valid JSON object is counted under ``(unreadable)``. Most rows share one
    of a few key arrays, so the arrays are aggregated before they are exploded.
    """
    headers = union_logs(
        download_log,
        upload_log,
        "date",
        F.col("reqheader").alias("request"),
        F.col("respheader").alias("response"),
    ).unpivot(["log_name", "date"], ["request", "response"], "side", "header")
    header_keys = F.coalesce(member_names(F.col("header")), F.lit([UNREADABLE]))
    download_count, upload_count = (
        log.agg(F.count("*")).scalar() for log in (download_log, upload_log)
    )
    log_row_count = F.when(F.col("log_name") == "download", download_count).otherwise(
        upload_count
    )
    return (
        headers.groupBy("log_name", "side", "date", header_keys.alias("names"))
        .count()
        # With plain explode, Spark would push an inferred filter below the aggregation and re-parse every header.
        .withColumn("name", F.explode_outer("names"))
        .filter(F.col("name").isNotNull())
        .groupBy("log_name", "side", "name")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("share", F.col("row_count") / log_row_count)
        .select(
            "log_name", "side", "name", "row_count", "share", "first_date", "last_date"
        )
    )


def parsed_field_completeness(downloads: DataFrame) -> DataFrame:
    """Count nulls, defaults and distinct non-default values per partition date and parsed column."""
    numeric_columns = [
        field.name for field in DOWNLOAD if isinstance(field.dataType, LongType)
    ]
    value, count = F.col("value"), F.col("count")
    default_value = F.when(F.col("column_name").isin(numeric_columns), "0").otherwise(
        ""
    )
    return (
        downloads.select(
            "date", *[F.col(name).cast("string") for name in DOWNLOAD.names]
        )
        .unpivot("date", DOWNLOAD.names, "column_name", "value")
        .groupBy("date", "column_name", "value")
        .count()
        .groupBy("date", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(value == default_value, count).otherwise(0)).alias(
                "default_rows"
            ),
            F.count_if(value != default_value).alias("distinct_values"),
        )
    )


def throughput_filter_funnel(
    downloads: DataFrame, *, speed_filter: SpeedFilter = STANDARD_FILTER
) -> DataFrame:
    """Count downloads per partition date by the first ``speed_filter`` predicate they fail, or as ``qualified``."""
    rejection_reasons = [
        F.when(predicate, None).otherwise(name)
        for name, predicate in speed_filter.tests().items()
    ]
    return (
        downloads.groupBy(
            "date", F.coalesce(*rejection_reasons, F.lit("qualified")).alias("outcome")
        )
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "share",
            F.col("requests") / F.sum("requests").over(Window.partitionBy("date")),
        )
    )


def upload_uid_audit(upload_log: DataFrame) -> DataFrame:
    """Count how often the token used to attribute an upload is missing or conflicts with the other header's token."""
    token_uids = select_with_pushdown_barrier(
        upload_log,
        "date",
        F.when(is_form_upload(), "response").otherwise("request").alias("source"),
        upload_uid().alias("chosen"),
        token_uid(
            F.when(is_form_upload(), F.col("reqheader")).otherwise(F.col("respheader"))
        ).alias("other"),
    )
    chosen_uid = F.col("chosen")
    other_uid = F.col("other")
    state = (
        F.when((chosen_uid == "") & (other_uid == ""), "neither")
        .when(other_uid == "", "chosen_only")
        .when(chosen_uid == "", "other_only")
        .when(chosen_uid == other_uid, "agree")
        .otherwise("conflict")
    )
    return token_uids.groupBy("date", "source", state.alias("state")).agg(
        F.count("*").alias("requests"),
        F.count_distinct(F.nullif(chosen_uid, F.lit(""))).alias("accounts"),
    )


def domain_list_audit(downloads: DataFrame, domains: DataFrame) -> DataFrame:
    """Reconcile the download log against the service's domain list and return the mismatched domains.

    A null ``owner_uid`` means the domain is unlisted, so its requests cannot be attributed to a bucket.
    ``foreign_requests`` counts requests whose token belongs to an account other than the listed owner, for
    example after a domain ownership transfer. These requests are attributed to the wrong bucket.
    """
    counts_by_account = (
        select_with_pushdown_barrier(downloads, domain(), "uid", "date")
        .filter(all_non_empty("domain"))
        .groupBy("domain", "uid")
        .agg(
            F.count("*").alias("count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    is_owner_mismatch = all_non_empty("uid") & (F.col("uid") != F.col("owner_uid"))
    return (
        lookup_join(
            counts_by_account,
            domains.select("domain", F.col("uid").alias("owner_uid")),
            ["domain"],
            "left",
        )
        .groupBy("domain", "owner_uid")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(F.when(is_owner_mismatch, F.col("count")).otherwise(0)).alias(
                "foreign_requests"
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(F.col("owner_uid").isNull() | (F.col("foreign_requests") > 0))
    )


def query_header_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header keys in the download and upload logs, with their first and last seen dates."""
    download_log = read_table(spark, data_dir, "download_log")
    return header_key_census(download_log, read_table(spark, data_dir, "upload_log"))


def query_parsed_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, default and distinct value counts per parsed column and date."""
    return parsed_field_completeness(read_downloads(spark, data_dir))


def query_throughput_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of downloads dropped by each speed filter predicate, per date."""
    return throughput_filter_funnel(read_downloads(spark, data_dir))


def query_upload_uid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an upload's request and response tokens are missing or conflict."""
    return upload_uid_audit(read_table(spark, data_dir, "upload_log"))


def query_domain_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains in the download log that are unlisted or listed under another account."""
    return domain_list_audit(
        read_downloads(spark, data_dir), read_table(spark, data_dir, "bucket_domains")
    )
