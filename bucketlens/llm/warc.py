"""Read and write web archives as seekable Zstandard bundles, with an index that maps record ids to frame offsets.

::

    ARCHIVE/bundles/NAME.warc.zst    multi-record frames followed by a seek table
    ARCHIVE/index/*.parquet          record_id, page_id, record_type, bundle, frame, offset, length

Multi-record frames compress far better than one frame per record, and fetching a record still reads only one frame.
Each task streams its pages into its own bundles. Bundles are content-addressed and renamed only once complete, so
task retries are safe. Only data listed in the index is part of the archive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bucketlens.functions.digests import row_digest
from bucketlens.llm.rows import nulls_last, split_by_keys
from bucketlens.llm.seekable import SeekableReader, SeekableWriter
from bucketlens.llm.tasks import utf8
from bucketlens.llm.warc_records import serialize_capture, parse_record, record_uri
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.filesystem import FileSystem, open_task_filesystem
from bucketlens.sources.scratch import materialize
from bucketlens.sources.shipping import ship_library

_ID_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    _ID_FIELDS
    | {
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    _ID_FIELDS
    | dict.fromkeys(["url", "date", "stated_digest", "original_id"], pa.string())
    | {"payload": pa.binary()}
)
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class BundleConfig:
    """Bundle settings. Frames roll over at ``frame_bytes`` (uncompressed), bundles at ``bundle_bytes`` (compressed)."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    level: int = 3


def write_archive(
    pages_df: DataFrame,
    archive_path: str,
    *,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    bundling: BundleConfig = BundleConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to ``archive_path``, a new directory all executors can access, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisits of it. Records are dated ``fetched_at``, or now if it is omitted or null.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Records are never split
    across frames. Null ids sort last. Exact duplicate rows are all written, as identical records.
    Other columns are ignored regardless of name. Empty input produces an archive with an empty index.
    """
    spark = pages_df.sparkSession
    ship_library(spark)
    fs = FileSystem(spark, archive_path)
    fs.create_folder(f"{archive_path}/bundles")

    fetch_time = F.coalesce(
        F.lit(fetched_at).cast("timestamp"), F.lit(datetime.now(UTC))
    )
    warc_date = F.to_csv(
        F.struct(fetch_time),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX", "timeZone": "UTC"},
    )
    captures_df = (
        pages_df.select(
            F.col(id_column).cast("long"), url_column, warc_date, utf8(html_column)
        )
        .toDF("id", "url", "date", "payload")
        .withColumns({"size": F.length("payload"), "digest": F.sha2("payload", 256)})
        .withColumn("key", row_digest("id", "url", "date", "digest"))
    )
    revisits_df = _find_revisits(
        captures_df.drop("payload").where(F.col("size") >= min_revisit_bytes)
    )
    candidates_df, unmatched_df = split_by_keys(captures_df, revisits_df, "key")
    responses_df = unmatched_df.unionByName(
        candidates_df.join(revisits_df, "key", "anti")
    )
    records_df = responses_df.unionByName(revisits_df, allowMissingColumns=True)

    write_partition = partial(
        _write_bundles, fs.qualified(f"{archive_path}/bundles"), bundling
    )
    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_path}/index")
    return read_index(spark, archive_path)


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the index of each record's ``bundle``, ``frame``, and ``offset`` and ``length`` within that frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_path}/index"
    )


def read_records(
    index_df: DataFrame, archive_path: str, *, frames_per_task: int = 16
) -> DataFrame:
    """Read the records referenced by a full or filtered archive index. Only the required frames are read, once each.

    Revisit records have no ``payload``; their ``original_id`` is the ``record_id`` of the response that stores it.
    """
    spark = index_df.sparkSession
    ship_library(spark)
    # Index rows are much smaller than their records, so partition by frame range instead of relying on Spark's sizing.
    frame_range = F.floor(F.col("frame") / frames_per_task)
    num_partitions = max(index_df.select("bundle", frame_range).distinct().count(), 1)
    sorted_df = index_df.repartition(
        num_partitions, "bundle", frame_range
    ).sortWithinPartitions("bundle", "frame")
    bundles_uri = FileSystem(spark, archive_path).qualified(f"{archive_path}/bundles")
    return sorted_df.mapInArrow(
        partial(_read_frames, bundles_uri), from_arrow_schema(_RECORD_SCHEMA)
    )


def describe_payloads(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and SHA-256 are computed from the bytes actually read. A revisit takes both from its original response,
    whose page id is given in ``refers_to``.
    """
    payload_stats = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ]
    stats_df = materialize(
        records_df.select(*_ID_FIELDS, "original_id", *payload_stats)
    )
    responses_df = stats_df.where(F.col("original_id").isNull())
    originals_df = responses_df.select(
        F.col("record_id").alias("original_id"),
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits_df = stats_df.where(F.col("original_id").isNotNull()).select(
        "page_id", "record_type", "original_id"
    )
    candidates_df, _ = split_by_keys(originals_df, revisits_df, "original_id")
    resolved_df = lookup_join(
        revisits_df, materialize(candidates_df.distinct()), ["original_id"], "left"
    )
    result_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return result_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _find_revisits(captures_df: DataFrame) -> DataFrame:
    """Return the captures with a duplicate payload, each with the ``original`` capture that stores it."""
    captures_df = materialize(captures_df)
    original = F.min(
        F.struct(nulls_last("id").alias("order"), "key", "url", "date")
    ).alias("original")
    payloads_df = captures_df.groupBy("digest").agg(
        original, F.count("*").alias("copies")
    )
    duplicates_df = materialize(payloads_df.where(F.col("copies") > 1).drop("copies"))
    return materialize(
        lookup_join(captures_df, duplicates_df, ["digest"]).where(
            F.col("key") != F.col("original.key")
        )
    )


def _write_bundles(
    uri: str, bundling: BundleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = open_task_filesystem(uri)
    frames = _build_frames(_rows(batches), bundling.frame_bytes)
    for first_frame in frames:
        temp_path = f"{bundles_dir}/_draft-{uuid4().hex}"
        hasher = xxhash.xxh3_128()
        index_batches = []
        with fs.open_output_stream(temp_path) as stream:
            writer = SeekableWriter(stream, bundling.level)
            for content, entries in chain([first_frame], frames):
                location = {"frame": writer.add_frame(content)}
                hasher.update(content)
                index_batches.append(
                    pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], _INDEX_SCHEMA
                    )
                )
                if stream.tell() >= bundling.bundle_bytes:
                    break
            writer.finish()
        bundle_name = f"{hasher.hexdigest()}.warc.zst"
        fs.move(temp_path, f"{bundles_dir}/{bundle_name}")
        for entries in index_batches:
            yield entries.drop_columns("bundle").append_column(
                "bundle", pa.repeat(bundle_name, len(entries))
            )


def _build_frames(
    captures: Iterator[dict], frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Serialize captures into frames, yielding each frame's content and the index entries for its records."""
    content, entries = bytearray(), []
    for capture in captures:
        record = serialize_capture(capture)
        record_type = "revisit" if capture["original"] else "response"
        id_fields = {
            "record_id": record_uri(capture["key"]),
            "record_type": record_type,
            "page_id": capture["id"],
        }
        entries.append(id_fields | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _read_frames(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = open_task_filesystem(uri)
    for bundle_name, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame_index)
                records = [
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_record, records)), _RECORD_SCHEMA
                )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from batch[start : start + _ROW_BATCH_SIZE].to_pylist()
