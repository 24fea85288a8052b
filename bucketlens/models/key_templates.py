"""Mine each account's object key templates, such as ``img/<date>/<name>-<n>.jpg``.

Dates, identifiers and counters are matched by regex. Other words are classified as literal or variable from the
data: among an account's keys of the same shape, a word is literal if it occurs frequently at that position. This
is frequent-word clustering as used for log messages (Vaarandi, IPOM 2003), and requires only counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import byte_sum, transfer_speed, widen_to_decimal
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import all_non_empty, is_served
from bucketlens.plans.throughput import STANDARD_FILTER
from bucketlens.sources.scratch import materialize

_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_HEX = r"(?=[a-fA-F]*+\d)(?=\d*+[a-fA-F])\p{XDigit}{8,}+"

#: The regex for each wildcard, ordered from most to least specific.
WILDCARDS = {
    "<id>": rf"(?<!\p{{Alnum}})(?:{_UUID}|{_HEX})(?!\p{{Alnum}})",
    "<date>": rf"(?<!\d)(?:19|20)\d\d(?:{_MONTH}{_DAY}|([-/_]){_MONTH}(?:\1{_DAY})?)(?!\d)",
    "<n>": r"\d+",
}

# Wildcards are encoded as control characters during word counting so they are never tokenized as part of a word.
_WILDCARD_MARKERS = {
    wildcard: chr(code_point) for code_point, wildcard in enumerate(WILDCARDS, start=1)
}
_WORD = rf"[^/._\-{''.join(_WILDCARD_MARKERS.values())}]+"
_EXTENSION = r"(?:\.tar)?\.\p{Alpha}\p{Alnum}{0,4}\z"


def key_template_mining(
    downloads: DataFrame, *, min_support: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Aggregate objects, requests, bytes and mean speed by account and key ``template``.

    A word is kept as a literal if it occurs in all keys of that shape, or meets both ``min_support`` and
    ``min_share``. Keys that differ only in wildcard values, such as dates and counters, count once towards
    support. Every served download of a named object maps to exactly one template.
    """
    tokenized_keys = materialize(_tokenize_keys(downloads))
    literal_words = materialize(
        _find_literal_words(tokenized_keys, min_support, min_share)
    )
    return (
        lookup_join(tokenized_keys, literal_words, ["uid", "shape"], "left")
        .groupBy("uid", _build_template().alias("template"))
        .agg(
            F.sum("objects").alias("objects"),
            F.sum("requests").alias("requests"),
            byte_sum(F.col("object_bytes")).alias("object_bytes"),
            F.sum("measured").alias("measured_requests"),
            F.try_divide(F.sum("speed_sum"), F.sum("measured")).alias("mean_speed"),
            F.min("example_key").alias("example_key"),
        )
    )


def _tokenize_keys(downloads: DataFrame) -> DataFrame:
    """Aggregate traffic by wildcard-masked key and split each key into ``words`` and separators (``gaps``)."""
    speed = F.when(
        STANDARD_FILTER.passes(), transfer_speed(F.col("fsize"), F.col("resptime"))
    )
    key_json = F.concat(F.lit('["'), "key", F.lit('"]'))
    stem = F.regexp_replace("decoded", _EXTENSION, "")
    for wildcard, pattern in WILDCARDS.items():
        stem = F.regexp_replace(stem, pattern, _WILDCARD_MARKERS[wildcard])
    return (
        select_with_pushdown_barrier(
            downloads.filter(is_served()), "uid", "key", "fsize", speed.alias("speed")
        )
        .filter(all_non_empty("uid", "key"))
        .groupBy("uid", "key")
        .agg(
            F.count("*").alias("requests"),
            widen_to_decimal(F.max(F.greatest("fsize", F.lit(0)))).alias(
                "object_bytes"
            ),
            F.count("speed").alias("measured"),
            F.sum("speed").alias("speed_sum"),
        )
        .withColumn("decoded", F.coalesce(F.get_json_object(key_json, "$[0]"), "key"))
        .groupBy(
            "uid",
            stem.alias("stem"),
            F.regexp_extract("decoded", _EXTENSION, 0).alias("extension"),
        )
        .agg(
            F.count("*").alias("objects"),
            F.min("key").alias("example_key"),
            *[
                F.sum(name).alias(name)
                for name in ("requests", "object_bytes", "measured", "speed_sum")
            ],
        )
        .withColumns(
            {
                "words": F.regexp_extract_all("stem", F.lit(_WORD), 0),
                "gaps": F.split("stem", _WORD),
            }
        )
        .withColumn("shape", F.xxhash64("gaps", "extension"))
        .drop("stem")
    )


def _find_literal_words(
    tokenized_keys: DataFrame, min_support: int, min_share: float
) -> DataFrame:
    """Return the literal (position, word) pairs per account and shape, at most ``1 / min_share`` per position."""
    word_counts = (
        tokenized_keys.select(
            "uid", "shape", F.posexplode("words").alias("place", "word")
        )
        .groupBy("uid", "shape", "place", "word")
        .count()
    )
    shape_counts = tokenized_keys.groupBy("uid", "shape").agg(
        F.count("*").alias("forms")
    )
    support_threshold = F.least(
        "forms", F.greatest(F.col("forms") * min_share, F.lit(min_support))
    )
    return (
        lookup_join(word_counts, shape_counts, ["uid", "shape"])
        .filter(F.col("count") >= support_threshold)
        .groupBy("uid", "shape")
        .agg(F.collect_list(F.struct("place", "word")).alias("fixed"))
    )


def _build_template() -> Column:
    def render_token(word: Column, position: Column) -> Column:
        is_literal = F.array_contains(
            "fixed", F.struct(position.alias("place"), word.alias("word"))
        )
        return F.concat(
            F.when(is_literal, word).otherwise("<name>"), F.col("gaps")[position + 1]
        )

    template = F.concat(
        F.col("gaps")[0],
        F.array_join(F.transform("words", render_token), ""),
        "extension",
    )
    for wildcard, marker in _WILDCARD_MARKERS.items():
        template = F.replace(template, F.lit(marker), F.lit(wildcard))
    return template


def query_key_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and speed by account and key template."""
    return key_template_mining(read_downloads(spark, data_dir))
