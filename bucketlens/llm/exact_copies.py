"""Streaming exact deduplication of documents against all previously seen documents.

Spark's RocksDB state store keeps one entry per digest: the id of the first document with that digest and a
*locator*, the file path and row index of its text. There is no watermark, so entries never expire. Texts are not
stored in state. When a digest matches, both texts are fetched by locator and compared in full, so a hash collision
cannot cause data loss.

Text comparison ignores whitespace. Source files must not be moved or deleted.
"""

from __future__ import annotations

import re
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bucketlens.llm.rows import nulls_last, split_by_keys
from bucketlens.llm.units import WHITE_SPACE
from bucketlens.operators.lookup import lookup_join
from bucketlens.session import DISK_BACKED_STATE, clone_session
from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.scratch import materialize, scratch_path, scratch_scope

# Without this, the state stores of a terminated stream keep holding memory while later jobs run.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def normalise_text(text: Column | str) -> Column:
    """Remove all ``WHITE_SPACE`` characters from ``text``, treating null as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITE_SPACE,
        F.coalesce(text, F.lit("")),
    )


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def start_deduplication(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bytes_per_batch: int = 64 << 30,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that flags duplicates in the Parquet file or directory ``source``. See ``read_verdicts``.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If None, the stream processes the available data
    and stops. Restarting with the same ``output_dir`` resumes from the checkpoint with exactly-once semantics.
    """
    session = clone_session(
        spark, DISK_BACKED_STATE | (_UNLOAD_STATE_CONF if every is None else {})
    )
    schema = session.read.parquet(source).select(id_column, text_column).schema
    reader = session.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    # The streaming file source treats a plain path as a directory. As a glob, it can also match a single file.
    new_docs = reader.parquet(re.sub(r"([^/]+)/*\Z", r"{\1}", source)).select(
        text_digest(normalise_text(text_column)).alias("digest"),
        F.col(id_column).alias("id"),
        F.zeroifnull(F.length(text_column)).alias("characters"),
        _row_locator(),
    )
    sort_key = F.struct(F.col("batch_time"), *_dedup_sort_keys(), "locator")
    first_seen = (
        new_docs.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
        .select(
            "digest",
            F.col("first.id.value").alias("first_id"),
            F.col("first.locator").alias("first_locator"),
        )
    )
    writer = new_docs.unionByName(
        first_seen, allowMissingColumns=True
    ).writeStream.outputMode("update")
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    process_batch = partial(
        _deduplicate_batch, StructType(schema.fields[1:]), f"{output_dir}/verdicts"
    )
    return (
        writer.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .start()
    )


def read_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each processed document's ``id``, ``locator``, ``characters``, ``digest``, ``batch`` and verdict.

    ``duplicate`` is true if the text equals that of ``first_id``, which arrived no later. Verdicts are never
    updated, so non-duplicate rows can be consumed incrementally. ``variant`` is null except on a hash collision,
    where the text differs from the first one with its digest; it then holds the normalised text.
    """
    return spark.read.parquet(f"{output_dir}/verdicts")


def build_duplicate_groups(verdicts: DataFrame) -> DataFrame:
    """Return ``id``, ``locator``, ``digest``, the group's ``keep_id`` and ``group_size``, and ``kept`` per document.

    Each group of equal texts keeps the longest across all batches, breaking ties by smallest id with nulls last.
    Null, empty and blank texts are equal, and long texts are compared in full. Exactly one of any repeated rows is kept.
    """
    content_key = F.struct("digest", "variant").alias("content")
    best = F.min(F.struct(*_dedup_sort_keys(), "locator")).alias("best")
    groups = verdicts.groupBy(content_key).agg(best, F.count("*").alias("group_size"))
    members = verdicts.select(content_key, "id", "locator")
    grouped = lookup_join(
        members,
        materialize(groups.filter(F.col("group_size") > 1)),
        ["content"],
        "left",
    )
    is_singleton = F.col("best").isNull()
    return grouped.select(
        "id",
        "locator",
        "content.digest",
        F.when(is_singleton, F.col("id"))
        .otherwise(F.col("best.id.value"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_singleton | (F.col("locator") == F.col("best.locator"))).alias("kept"),
    )


def find_exact_duplicates(
    spark: SparkSession,
    source: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Stream all of ``source`` with fresh state and return the result of ``build_duplicate_groups``."""
    output_dir = scratch_path(spark, "copies")
    start_deduplication(
        spark, source, output_dir, id_column=id_column, text_column=text_column
    ).awaitTermination()
    return build_duplicate_groups(read_verdicts(spark, output_dir))


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by ``build_duplicate_groups``, preserving all columns regardless of their names.

    ``docs`` is staged in shared storage first, so that the stream has files to read and each row has a locator.
    Empty input returns no rows.
    """
    spark, columns = docs.sparkSession, docs.columns
    aliases = [f"column{i}" for i in range(len(columns))]
    staging_dir = scratch_path(spark, "documents")
    docs.toDF(*aliases).write.parquet(staging_dir)
    groups = find_exact_duplicates(
        spark,
        staging_dir,
        id_column=aliases[columns.index(id_column)],
        text_column=aliases[columns.index(text_column)],
    )
    duplicates = materialize(groups.filter(~F.col("kept")).select("locator"))
    candidates, unmatched = split_by_keys(
        spark.read.parquet(staging_dir).select(*aliases, _row_locator()),
        duplicates,
        "locator",
    )
    return (
        unmatched.unionByName(candidates.join(duplicates, "locator", "anti"))
        .select(aliases)
        .toDF(*columns)
    )


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _dedup_sort_keys() -> list[Column]:
    return [(-F.col("characters")).alias("shortness"), nulls_last("id").alias("id")]


def _deduplicate_batch(
    text_schema: StructType, folder: str, batch: DataFrame, batch_id: int
) -> None:
    """Write the verdicts for a micro-batch, which contains new documents and the state rows for their digests."""
    spark = batch.sparkSession
    fs = FileSystem(spark, folder)
    output_path = f"{folder}/batch={batch_id}"
    with scratch_scope(spark):
        # A replayed batch must be fully evaluated to commit the state, even if its output was already written.
        batch = materialize(batch)
        if fs.exists(output_path):
            return
        is_state = F.col("locator").isNull()
        first_seen = batch.filter(is_state).select(
            "digest", "first_id", "first_locator"
        )
        new_docs = batch.filter(~is_state).drop("first_id", "first_locator")
        matched = materialize(lookup_join(new_docs, first_seen, ["digest"]))

        is_candidate = F.col("locator") != F.col("first_locator")
        collisions = _find_hash_collisions(
            matched.filter(is_candidate).select("locator", "first_locator"), text_schema
        )
        verdicts = matched.join(collisions, "locator", "left").withColumn(
            "duplicate", is_candidate & F.isnull("variant")
        )
        with fs.new_folder(output_path) as staging_dir:
            verdicts.drop("first_locator").write.parquet(staging_dir)


def _find_hash_collisions(candidates: DataFrame, text_schema: StructType) -> DataFrame:
    """Return candidates whose text differs from the first with their digest, with the normalised text as ``variant``.

    Only files containing one of the texts are read. The collected file list is smaller than the stream's own file log.
    """
    locators = candidates.select(
        F.explode(F.array("locator", "first_locator")).alias("locator")
    )
    uris = [row.file for row in locators.select("locator.file").distinct().collect()]
    if not uris:
        return candidates.select("locator", F.lit(None).cast("string").alias("variant"))
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    source_docs = (
        candidates.sparkSession.read.schema(text_schema)
        .parquet(*paths)
        .select("*", _row_locator())
        .toDF("text", "locator")
    )
    fetched, _ = split_by_keys(source_docs, locators, "locator")
    texts = materialize(
        fetched.select("locator", normalise_text("text").alias("variant"))
    )
    text_pairs = lookup_join(
        candidates.join(texts, "locator"),
        texts.toDF("first_locator", "first_text"),
        ["first_locator"],
    )
    return materialize(
        text_pairs.filter(F.col("variant") != F.col("first_text")).select(
            "locator", "variant"
        )
    )
