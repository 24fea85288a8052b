"""The Spark plan that removes every window of units (bytes or words) occurring more than once in a corpus.

The corpus is shuffled once, into shards of a few megabytes, and the shuffle output is read three times:

1. **Probe.** Shards send 32-bit fingerprints of short *anchors* to buckets, which return the anchors that
   occur more than once. Equal windows select equal anchors, so all other windows are unique.
2. **Compare.** Shards extract the *excerpts* around those anchors. The excerpts are deduplicated and partitioned
   by anchor, and a ``RepeatFinder`` finds the windows shared by each anchor's distinct excerpts.
3. **Remove.** The repeated spans are cogrouped with their source shards and removed.

Fingerprints only select candidates; every removal is verified by comparing the text itself. A hot anchor, one too
frequent for a single task, has its distinct excerpts split into windows that are partitioned by content instead.
Rows with the same id and text hash to one shard, so an oversized duplicate group is reduced to two representatives.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bucketlens.llm.arrays import (
    find_in_sorted,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    run_bounds,
    mix64,
    slices_by_weight,
)
from bucketlens.llm.rows import repeat_rows, split_by_keys
from bucketlens.llm.tasks import WORKING_BYTES, rebatch_by_size, utf8
from bucketlens.llm.units import Units
from bucketlens.session import get_shuffle_partitions
from bucketlens.sources.scratch import materialize
from bucketlens.sources.shipping import ship_library

#: Mean bytes of text in a shard. A task needs about twenty times as much memory.
SHARD_BYTES = 4 << 20

#: Anchors with more occurrences than this are spread across tasks to avoid skew. Does not affect results.
HOT_ANCHOR_THRESHOLD = 4_096

_BYTES_PER_ROW = 32
_MAX_REPRESENTATIVES = 2
_SHARDS_PER_BUCKET = 4
_EXCERPT_BATCH_SIZE = 1 << 16

_FINGERPRINT_COUNT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "shard": pa.int32(),
        "prints": pa.binary(),
        "tallies": pa.binary(),
    }
)

# Each row covers units ``start`` to ``stop`` of a shard; ``repeated`` means the whole span is known to repeat.
# ``text`` is null once a row needs no further comparison. ``lead`` is the anchor's offset in the text, in units,
# and ``anchor`` is null for hot anchors.
_EXCERPT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "repeated": pa.bool_(),
        "text": pa.binary(),
        "anchor": pa.int64(),
        "lead": pa.int32(),
    }
)


class Excerpts(NamedTuple):
    """Runs of consecutive windows that share an anchor, with each run's span, anchor hash and anchor position."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    anchor_starts: np.ndarray


class RepeatFinder(ABC):
    """Strategy interface for finding repeats of ``window`` units."""

    window: int
    units: type[Units]

    @abstractmethod
    def probes(self, texts: Units) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all occurrences that probe the index, and the subset that is also indexed."""

    @abstractmethod
    def excerpts(
        self, texts: Units, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> Excerpts:
        """Return excerpts that contain each candidate window once, with the same anchor for equal windows.

        ``lookup_counts`` returns the corpus-wide count of each hash that is indexed and repeated, and 0 otherwise.
        """

    @abstractmethod
    def compare(
        self, excerpts: Units, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of spans that cover exactly the windows repeated in ``excerpts``."""


def remove_repeats(
    docs: DataFrame,
    finder: RepeatFinder,
    id_column: str,
    text_column: str,
    shard_bytes: int,
    common_anchor: int,
) -> DataFrame:
    """Remove repeats, returning each row's ``id``, ``units`` and ``removed`` counts, ``spans`` and ``kept`` bytes."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("id", "text"))
    hash_counts = hashed.groupBy(
        "hash", (F.octet_length("text") + _BYTES_PER_ROW).alias("bytes")
    ).count()
    is_hot_key = (F.col("count") > _MAX_REPRESENTATIVES) & (
        F.col("count") * F.col("bytes") > shard_bytes
    )
    sharded_bytes = F.when(is_hot_key, _MAX_REPRESENTATIVES).otherwise(
        F.col("count")
    ) * F.col("bytes")
    total_bytes, hot_key_count = hash_counts.agg(
        F.sum(sharded_bytes), F.count_if(is_hot_key)
    ).first()
    shard_count = max(
        math.ceil((total_bytes or 0) / shard_bytes), get_shuffle_partitions(spark)
    )
    processor = _ShardProcessor(
        finder,
        max(shard_count // _SHARDS_PER_BUCKET, get_shuffle_partitions(spark)),
        common_anchor,
    )

    id_type = texts.schema["id"].dataType.simpleString()
    result_schema = f"id {id_type}, units long, removed long, spans array<struct<start: long, stop: long>>, kept binary"
    if not hot_key_count:
        return _remove_repeats_sharded(texts, processor, shard_count, result_schema)

    hot_rows, regular_rows = split_by_keys(
        hashed, materialize(hash_counts.where(is_hot_key)), "hash"
    )
    row_counts = materialize(hot_rows.groupBy("id", "text").count())
    representatives = repeat_rows(
        row_counts.withColumn("count", F.least("count", F.lit(_MAX_REPRESENTATIVES))),
        "count",
    )
    surplus = row_counts.withColumn(
        "count", F.col("count") - _MAX_REPRESENTATIVES
    ).where(F.col("count") > 0)
    surplus_results = repeat_rows(
        surplus.mapInArrow(processor.remove_whole, f"{result_schema}, count long"),
        "count",
    )
    return _remove_repeats_sharded(
        regular_rows.drop("hash").unionByName(representatives),
        processor,
        shard_count,
        result_schema,
    ).unionByName(surplus_results)


def _remove_repeats_sharded(
    texts: DataFrame, processor: _ShardProcessor, shard_count: int, result_schema: str
) -> DataFrame:
    spark = texts.sparkSession
    shard_id = F.pmod(F.xxhash64("id", "text"), F.lit(shard_count)).cast("int")
    shards = texts.withColumn("shard", shard_id).repartition("shard").groupBy("shard")
    count_schema = from_arrow_schema(_FINGERPRINT_COUNT_SCHEMA)
    excerpt_schema = from_arrow_schema(_EXCERPT_SCHEMA)

    probes = shards.applyInArrow(
        lambda key, rows: processor.probe(key[0], rows), count_schema
    )
    # Buckets are few and equal-sized, so assign them round-robin; hash partitioning would give some tasks several.
    buckets = probes.repartitionById(get_shuffle_partitions(spark), "bucket").groupBy(
        "bucket"
    )
    hits = buckets.applyInArrow(_find_repeated_fingerprints, count_schema).groupBy(
        "shard"
    )
    excerpts = shards.cogroup(hits).applyInArrow(
        lambda key, rows, shard_hits: processor.cut(key[0], rows, shard_hits),
        excerpt_schema,
    )
    compared = _deduplicate_excerpts(excerpts).mapInArrow(
        processor.compare, excerpt_schema
    )
    spans = (
        _deduplicate_excerpts(compared)
        .where("repeated")
        .select("shard", "start", "stop")
    )
    return shards.cogroup(spans.groupBy("shard")).applyInArrow(
        lambda rows, shard_spans: processor.remove(rows, shard_spans), result_schema
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Mark duplicate excerpts as repeated, keeping the text only on the first. Output is clustered by anchor."""
    text = F.col("text")
    fallback_key = F.when(text.isNull(), F.xxhash64("shard", "start")).otherwise(
        F.xxhash64(text)
    )
    keyed = excerpts.withColumns(
        {"loose": F.isnull("anchor"), "route": F.coalesce("anchor", fallback_key)}
    )
    window_spec = Window.partitionBy("loose", "route").orderBy(text)
    matches_previous, matches_next = (
        F.coalesce(shift(text).over(window_spec) == text, F.lit(False))
        for shift in (F.lag, F.lead)
    )
    marked = keyed.withColumns(
        {
            "repeated": F.col("repeated") | matches_previous | matches_next,
            "text": F.when(~matches_previous, text),
        }
    )
    return marked.select(excerpts.columns)


def _find_repeated_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return each shard's fingerprints that are indexed and occur more than once, with their total counts."""
    fingerprints, lengths = _unpack(bucket["prints"], np.uint32)
    encoded_counts, _ = _unpack(bucket["tallies"], np.uint32)
    index = np.sort(fingerprints[encoded_counts & 1 == 1])
    probe_idx, entry_idx = find_in_sorted(index, fingerprints)
    totals = np.bincount(entry_idx, encoded_counts[probe_idx] >> 1).astype(np.int64)[
        entry_idx
    ]
    hit_idx = probe_idx[totals > 1]
    totals = totals[totals > 1]

    row_idx = np.searchsorted(lengths_to_offsets(lengths), hit_idx, "right") - 1
    bounds = run_bounds(row_idx)
    keys = bucket.select(["bucket", "shard"]).take(row_idx[bounds[:-1]])
    return pa.table(
        [*keys.columns, _pack(fingerprints[hit_idx], bounds), _pack(totals, bounds)],
        schema=_FINGERPRINT_COUNT_SCHEMA,
    )


@dataclass(frozen=True)
class _ShardProcessor:
    """Executor-side operations on one shard or one partition of excerpts."""

    finder: RepeatFinder
    buckets: int
    common_anchor: int

    def probe(self, shard_id: pa.Scalar, shard: pa.Table) -> pa.Table:
        """Return each bucket's distinct fingerprints, with counts encoded as ``2 * count + is_indexed``."""
        probe_hashes, indexed_hashes = self.finder.probes(
            self.finder.units(_sort_shard(shard)["text"])
        )
        keys, counts = np.unique(self._keys(probe_hashes), return_counts=True)
        encoded_counts = counts.astype(np.uint32) << 1
        encoded_counts[np.searchsorted(keys, np.sort(self._keys(indexed_hashes)))] |= 1
        bounds = run_bounds(keys >> 32)
        buckets = keys[bounds[:-1]] >> 32
        packed = _pack(keys.astype(np.uint32), bounds), _pack(encoded_counts, bounds)
        return pa.table(
            [buckets, pa.repeat(shard_id, len(buckets)), *packed],
            schema=_FINGERPRINT_COUNT_SCHEMA,
        )

    def cut(self, shard_id: pa.Scalar, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Extract the shard's excerpts. For local duplicates, emit the text once and the spans of all copies."""
        if not hits.num_rows:
            return _EXCERPT_SCHEMA.empty_table()
        texts = self.finder.units(_sort_shard(shard)["text"])
        lookup_counts = self._occurrences(hits)
        excerpts = self.finder.excerpts(texts, lookup_counts)
        batches = []
        for offset in range(0, len(excerpts.starts), _EXCERPT_BATCH_SIZE):
            starts, stops, anchors, anchor_starts = (
                field[offset : offset + _EXCERPT_BATCH_SIZE] for field in excerpts
            )
            distinct, first_idx, is_repeated = _deduplicate_texts(
                texts.cut(starts, stops)
            )
            is_hot = lookup_counts(anchors[first_idx]) > self.common_anchor
            masked_anchors = pa.array(anchors[first_idx].view(np.int64), mask=is_hot)
            anchor_offsets = anchor_starts[first_idx] - starts[first_idx]
            columns = [
                starts[first_idx],
                stops[first_idx],
                is_repeated[first_idx],
                distinct,
                masked_anchors,
                anchor_offsets,
            ]
            batches.append(
                pa.record_batch(
                    [pa.repeat(shard_id, len(first_idx)), *columns],
                    schema=_EXCERPT_SCHEMA,
                )
            )

            starts, stops = merge_spans(
                starts[is_repeated],
                stops[is_repeated],
                texts.text_of(starts[is_repeated]),
            )
            batches.append(
                _repeated_span_batch(pa.repeat(shard_id, len(starts)), starts, stops)
            )
        return pa.Table.from_batches(batches, _EXCERPT_SCHEMA)

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield confirmed repeated spans, and the individual windows of excerpts with hot anchors."""
        pending = pa.RecordBatch.from_pylist([], _EXCERPT_SCHEMA)
        for batch in batches:
            confirmed = batch.filter(batch["repeated"])
            yield _repeated_span_batch(
                confirmed["shard"], confirmed["start"], confirmed["stop"]
            )

            distinct = batch.filter(batch["text"].is_valid()).cast(_EXCERPT_SCHEMA)
            hot_excerpts = distinct.filter(distinct["anchor"].is_null())
            yield from map(
                self._single_windows,
                rebatch_by_size([hot_excerpts], "text", WORKING_BYTES // 4),
            )

            anchored = pa.concat_batches(
                [pending, distinct.filter(distinct["anchor"].is_valid())]
            )
            last_group_start = (
                run_bounds(anchored["anchor"].to_numpy())[-2]
                if anchored.num_rows
                else 0
            )
            yield from self._shared_spans(anchored[:last_group_start])
            pending = anchored[last_group_start:]
        yield from self._shared_spans(pending)

    def remove(self, shard: pa.Table, spans: pa.Table) -> pa.Table:
        """Remove ``spans`` from the shard's texts."""
        shard = _sort_shard(shard)
        texts = self.finder.units(shard["text"])
        starts = spans["start"].to_numpy()
        starts, stops = merge_spans(
            starts, spans["stop"].to_numpy(), texts.text_of(starts)
        )
        bounds = np.append(np.searchsorted(starts, texts.firsts), len(starts))
        text_starts = np.repeat(texts.firsts, np.diff(bounds))
        relative_spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )

        gap_starts = np.sort(np.append(texts.firsts, stops))
        gap_stops = np.sort(np.append(starts, texts.firsts + texts.lengths))
        gap_starts, gap_stops = (
            gap_starts[gap_starts < gap_stops],
            gap_stops[gap_starts < gap_stops],
        )
        gap_bounds = np.append(
            np.searchsorted(gap_starts, texts.firsts), len(gap_starts)
        )
        gaps = pa.ListArray.from_arrays(
            gap_bounds, pa.array(texts.cut(gap_starts, gap_stops), pa.binary())
        )
        return pa.table(
            {
                "id": shard["id"],
                "units": texts.lengths,
                "removed": np.diff(lengths_to_offsets(stops - starts)[bounds]),
                "spans": pa.ListArray.from_arrays(bounds, relative_spans),
                "kept": pc.binary_join(gaps, texts.joiner),
            }
        )

    def remove_whole(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Apply ``remove`` to texts in which every window is known to repeat, preserving the ``count`` column."""
        for batch in rebatch_by_size(batches, "text"):
            rows = _sort_shard(pa.Table.from_batches([batch]))
            texts = self.finder.units(rows["text"])
            spans = pa.table(
                {"start": texts.firsts, "stop": texts.firsts + texts.lengths}
            )
            cleaned = self.remove(
                rows, spans.filter(texts.lengths >= self.finder.window)
            )
            yield from cleaned.append_column("count", rows["count"]).to_batches()

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each hash's bucket (high 32 bits) and fingerprint (low 32 bits). More buckets retain more hash bits."""
        hashes = mix64(hashes)
        return ((hashes >> 32) * self.buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)

    def _occurrences(self, hits: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        hits = hits.sort_by("bucket")
        fingerprints, lengths = _unpack(hits["prints"], np.uint32)
        totals, _ = _unpack(hits["tallies"], np.int64)
        keys = (
            np.repeat(hits["bucket"].to_numpy().astype(np.uint64) << 32, lengths)
            | fingerprints
        )

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(hashes), np.int64)
            hash_idx, key_idx = find_in_sorted(keys, self._keys(hashes))
            counts[hash_idx] = totals[key_idx]
            return counts

        return lookup_counts

    def _shared_spans(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare excerpts per anchor, skipping anchors with a single excerpt or only confirmed repeats."""
        group_sizes = np.diff(run_bounds(rows["anchor"].to_numpy()))
        confirmed_counts = np.bincount(
            segment_ids(group_sizes),
            rows["repeated"].to_numpy(zero_copy_only=False),
            len(group_sizes),
        )
        rows = rows.filter(
            np.repeat((group_sizes > 1) & (confirmed_counts < group_sizes), group_sizes)
        )
        bounds = run_bounds(rows["anchor"].to_numpy())
        anchor_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())[bounds]
        )
        for anchor_slice in slices_by_weight(anchor_bytes, WORKING_BYTES):
            batch = rows[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
            excerpts = self.finder.units(batch["text"])
            starts, stops = self.finder.compare(
                excerpts, batch["anchor"].to_numpy(), batch["lead"].to_numpy()
            )
            starts, stops = merge_spans(starts, stops, excerpts.text_of(starts))
            row_idx = excerpts.text_of(starts)
            shift = batch["start"].to_numpy()[row_idx] - excerpts.firsts[row_idx]
            yield _repeated_span_batch(
                batch["shard"].take(row_idx), starts + shift, stops + shift
            )

    def _single_windows(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Explode excerpts into windows. A hot anchor has many duplicate windows, so only one copy keeps its text."""
        excerpts = self.finder.units(rows["text"])
        window = self.finder.window
        starts = excerpts.window_starts(window)
        row_idx = excerpts.text_of(starts)
        shard_offsets = (
            starts + rows["start"].to_numpy()[row_idx] - excerpts.firsts[row_idx]
        )
        distinct, first_idx, is_repeated = _deduplicate_texts(
            excerpts.cut(starts, starts + window)
        )
        confirmed = _repeated_span_batch(
            rows["shard"].take(row_idx[is_repeated]),
            shard_offsets[is_repeated],
            shard_offsets[is_repeated] + window,
        )
        spans = [
            rows["shard"].take(row_idx[first_idx]),
            shard_offsets[first_idx],
            shard_offsets[first_idx] + window,
            is_repeated[first_idx],
        ]
        nulls = pa.nulls(len(first_idx))
        return pa.concat_batches(
            [
                confirmed,
                pa.record_batch(
                    [*spans, distinct, nulls, nulls], schema=_EXCERPT_SCHEMA
                ),
            ]
        )


def _deduplicate_texts(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, their first-occurrence indices, and a mask of the inputs that have a duplicate."""
    encoded = pa.array(texts, pa.binary()).dictionary_encode()
    _, first_idx, counts = np.unique(
        encoded.indices, return_index=True, return_counts=True
    )
    return encoded.dictionary, first_idx, counts[encoded.indices] > 1


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort by text so that every read of the shard has the same order; equal texts are interchangeable."""
    return shard.sort_by("text")


def _repeated_span_batch(
    shard_ids: pa.Array, starts: np.ndarray | pa.Array, stops: np.ndarray | pa.Array
) -> pa.RecordBatch:
    nulls = pa.nulls(len(shard_ids))
    return pa.record_batch(
        [
            shard_ids,
            starts,
            stops,
            pa.repeat(True, len(shard_ids)),
            nulls,
            nulls,
            nulls,
        ],
        schema=_EXCERPT_SCHEMA,
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:])],
        pa.binary(),
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the number of values per row."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, pc.binary_length(column).to_numpy() // values.itemsize
