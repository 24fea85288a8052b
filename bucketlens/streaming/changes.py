"""Merge-on-read tables that a stream upserts into by writing only the changed rows.

::

    TABLE/from-00000000/batch=0, batch=1, ...    a full snapshot, followed by each batch's changes

Reads return the latest row for each key. Periodic compaction writes a snapshot to a new ``from-`` directory,
after which later batches no longer read the older directories.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.outputs import empty_table

#: Optional boolean tombstone column. When true, the row's key is deleted from the table.
RETRACTED = "withdrawn"

#: Within this range of batch counts, a table is compacted once it doubles in size, which bounds the cost per row.
COMPACT_AFTER = range(32, 1_024)


class ChangeLog:
    """A changelog table stored under ``path``. Tables without key columns are append-only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)

    def create_if_missing(self, columns: str, keys: Sequence[str] = ()) -> ChangeLog:
        """Create an empty table from the DDL ``columns`` if absent, storing ``keys`` in column metadata for readers."""
        if not self._files.children(self._path):
            df = empty_table(self._spark, StructType.fromDDL(columns))
            self._start_from(
                0,
                df.select(
                    [F.col(n).alias(n, metadata={"key": n in keys}) for n in df.columns]
                ),
            )
        return self

    def last_batch(self) -> int:
        return max(self._batches(self._folder()))

    def add(self, batch_id: int, changes_df: DataFrame) -> None:
        """Commit ``changes_df`` as the 1-based ``batch_id``, unless that batch was committed before a failure."""
        current_dir = self._folder()
        batch_ids = self._batches(current_dir)
        if batch_id <= max(batch_ids):
            # A replayed batch must still be fully consumed so that the stream's state is committed.
            changes_df.write.format("noop").mode("append").save()
            return
        with self._files.new_folder(f"{current_dir}/batch={batch_id}") as staging_dir:
            changes_df.write.parquet(staging_dir)
        if len(batch_ids) >= COMPACT_AFTER.start:
            has_doubled = self._files.size(current_dir) >= 2 * self._files.size(
                f"{current_dir}/batch={min(batch_ids)}"
            )
            if has_doubled or len(batch_ids) >= COMPACT_AFTER.stop:
                self._start_from(batch_id, self._current(lambda df: df))

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters on key columns and is applied before any shuffle."""
        return self._current(key_filter).drop(RETRACTED)

    def split_at(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Split an append-only table into the rows before its latest batch, ``batch_id``, and the rows in that batch."""
        # If the batch triggered a compaction, only the previous directory still stores its rows separately.
        recent_dirs = [
            f"{self._path}/{name}" for name in self._files.children(self._path)[-2:]
        ]
        df = self._spark.read.parquet(
            recent_dirs[0]
            if batch_id in self._batches(recent_dirs[0])
            else recent_dirs[-1]
        )
        return df.filter(F.col("batch") < batch_id).drop("batch"), df.filter(
            F.col("batch") == batch_id
        ).drop("batch")

    def _current(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        current_dir = self._folder()
        schema = self._spark.read.parquet(
            f"{current_dir}/batch={min(self._batches(current_dir))}"
        ).schema
        df = key_filter(self._spark.read.schema(schema).parquet(current_dir))
        if keys := [field.name for field in schema if field.metadata["key"]]:
            df = (
                df.groupBy(keys)
                .agg(F.max_by(F.struct(schema.names), "batch").alias("row"))
                .select("row.*")
            )
        if RETRACTED in schema.names:
            df = df.filter(~F.col(RETRACTED))
        return df.select(
            [
                F.col(field.name).alias(field.name, metadata=field.metadata)
                for field in schema
            ]
        )

    def _start_from(self, batch_id: int, snapshot_df: DataFrame) -> None:
        with self._files.new_folder(f"{self._path}/from-{batch_id:08d}") as staging_dir:
            snapshot_df.write.parquet(f"{staging_dir}/batch={batch_id}")

    def _folder(self) -> str:
        if not (folders := self._files.children(self._path)):
            raise FileNotFoundError(f"no table has been written to {self._path}")
        return f"{self._path}/{folders[-1]}"

    def _batches(self, folder: str) -> list[int]:
        return [
            int(name.removeprefix("batch=")) for name in self._files.children(folder)
        ]
