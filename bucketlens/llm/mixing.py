"""Resample sources to target weights by Poisson replication, using only built-in Spark expressions.

A source's *rate* is the expected number of copies per document needed to reach its target weight. Each document's
copy count is sampled from a Poisson distribution with that mean. Sampling is deterministic given the document and
the seed, so task retries produce the same result, and no step requires partitioning documents by source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.llm.rows import ROW_COLUMN, unwrap_columns, wrap_columns
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``source`` with its text ``size`` in bytes, target ``share`` and sampling ``rate``.

    Shares are ``weights`` normalized to sum to 1 over the sources that have text; omitted sources get a share of 0.
    Without ``weights``, shares are proportional to size raised to ``exponent``, which upweights small sources.
    The target mixture size is ``epochs`` times the corpus size. Null is treated as a separate source, and a
    source with no text has rate 0.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, exponent, *(weights or {}).values()]
    ):
        raise ValueError("weights, exponent and epochs must be finite and not negative")
    source, size = F.col("source"), F.col("size")
    if weights is None:
        weight = F.pow(size, exponent)
    else:
        weight_exprs = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_exprs, F.lit(0.0))

    sizes_df = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.zeroifnull(F.sum(F.octet_length(text_column))).alias("size")
    )
    sources_df = materialize(
        sizes_df.withColumn("weight", F.when(size > 0, weight).otherwise(0.0))
    )
    total_weight, total_size = sources_df.agg(F.sum("weight"), F.sum(size)).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(share * epochs * (total_size or 0), size))
    return sources_df.select(source, size, share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    annotate: bool = True,
) -> DataFrame:
    """Replicate rows by Poisson sampling at the ``rates`` from ``source_rates``, in a global random order.

    If ``annotate`` is true, add ``copy`` (zero-based), ``copies``, ``rate`` and the sort key ``shuffle_key``,
    overwriting input columns with the same names. Otherwise, return only the input columns.

    Rows whose source has no rate are dropped. Rows with null ids or null or empty text are sampled normally, and
    rows with the same id and text get the same copy count. Empty input produces an empty result.
    """
    row_hash = F.xxhash64(F.lit(seed), id_column, text_column)
    wrapped_df = wrap_columns(
        docs, source=F.struct(F.col(source_column).alias("source")), ticket=row_hash
    )
    joined_df = lookup_join(
        wrapped_df, rates.select(F.struct("source").alias("source"), "rate"), ["source"]
    )

    uniform_sample = F.shiftrightunsigned("ticket", 11) / float(2**53)
    copy_counts_df = joined_df.withColumn(
        "copies", poisson_quantile(F.col("rate"), uniform_sample)
    )
    explode_expr = F.posexplode(F.array_repeat("copies", F.col("copies"))).alias(
        "copy", "copies"
    )
    copies_df = copy_counts_df.select(ROW_COLUMN, "rate", "ticket", explode_expr)
    # Duplicate rows share shuffle keys. Break ties by input partition ID so the sort can split heavily skewed keys.
    keyed_df = copies_df.withColumns(
        {"shuffle_key": F.xxhash64("ticket", "copy"), "origin": F.spark_partition_id()}
    )
    shuffled_df = keyed_df.orderBy("shuffle_key", "origin")
    return unwrap_columns(
        shuffled_df, *(["copy", "copies", "rate", "shuffle_key"] if annotate else [])
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``, which must be less than 1.

    Terms are computed in log space because ``exp(-mean)`` underflows for a mean above 745. The search is
    truncated where the remaining tail probability is negligible at double precision.
    """

    def build_state(log_term: Column, cumulative: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            cumulative.alias("cumulative"),
            count.alias("count"),
        )

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + F.log(mean / count)
        next_state = build_state(log_term, acc["cumulative"] + F.exp(log_term), count)
        return F.when(acc["cumulative"] > probability, acc).otherwise(next_state)

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))
    return F.aggregate(
        counts, build_state(-mean, F.exp(-mean), F.lit(0)), accumulate_cdf
    )["count"]
