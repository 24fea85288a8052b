"""Read and write text dumps: directories of plain text files with one serialized row per line."""

from __future__ import annotations

import logging
import shutil
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.schemas import DUMP_LINE
from bucketlens.sources.filesystem import FileSystem, open_task_filesystem
from bucketlens.sources.grouping import is_clustered_by
from bucketlens.sources.outputs import empty_table
from bucketlens.sources.shipping import ship_library

logger = logging.getLogger(__name__)

_UNSAFE_NAME = r"(?:\A|/)\.{0,2}(?:/|\z)"
_BUFFER_BYTES = 1 << 20


def read_dump(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Read the files under ``root`` that match the glob ``pattern``, as one ``file_name, value`` row per line.

    ``*`` does not match ``/``, so matching directories contribute no rows. Hidden and non-matching files are not
    opened. A missing root raises ``FileNotFoundError``; a pattern with no matches returns an empty DataFrame.
    """
    fs = FileSystem(spark, root)
    if not fs.exists(root):
        raise FileNotFoundError(f"no text dump at {root}")
    try:
        lines = spark.read.text(f"{root}/{pattern}", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.warning("nothing under %s matches %s", root, pattern)
        return empty_table(spark, DUMP_LINE)
    # Spark also lists the contents of matching directories. A path filter prunes those files before the scan.
    relative_uri = _relative_uri(F.col("_metadata.file_path"), fs.depth(root))
    matches_pattern_depth = relative_uri.rlike(
        rf"\A[^/_.][^/]*+(?:/[^/_.][^/]*+){{{pattern.count('/')}}}\z"
    )
    # Escape "+" first: it is literal in a path, but form decoding would turn it into a space.
    file_name = F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
    return lines.filter(matches_pattern_depth).select(
        file_name.alias("file_name"), "value"
    )


def write_dump(lines: DataFrame, root: str) -> None:
    """Write each ``value`` as a line of the text file ``file_name`` under the new directory ``root``.

    Spark's writers cannot set file names, so tasks write part files to a hidden staging directory. Adaptive
    execution splits very large files across tasks, and a second step concatenates the parts; a single part is just
    renamed. A large DataFrame already clustered by ``file_name`` is not shuffled.
    """
    spark = lines.sparkSession
    if not lines.filter(F.col("file_name").rlike(_UNSAFE_NAME)).isEmpty():
        raise ValueError("every file name must be a plain relative path")
    ship_library(spark)
    fs = FileSystem(spark, root)
    fs.create_folder(root)
    with fs.temporary_folder(root) as staging_dir:
        lines = lines.select(DUMP_LINE.names)
        clustered_df = (
            lines
            if is_clustered_by(lines, ["file_name"])
            else lines.hint("rebalance", "file_name")
        )
        sorted_df = clustered_df.sortWithinPartitions("file_name")
        parts_df = sorted_df.mapInArrow(
            partial(_write_parts, fs.qualified(staging_dir)),
            "file_name STRING, piece STRING",
        )
        parts_df.groupBy("file_name").agg(
            F.collect_list("piece").alias("pieces")
        ).write.parquet(f"{staging_dir}/list")
        concatenate = partial(
            _concatenate_parts, fs.qualified(staging_dir), fs.qualified(root)
        )
        spark.read.parquet(f"{staging_dir}/list").mapInArrow(
            concatenate, "file_name STRING"
        ).count()


def _write_parts(
    drafts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = open_task_filesystem(drafts_uri)
    for file_name, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        part = uuid4().hex
        with fs.open_output_stream(
            f"{staging_dir}/{part}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for _, content in chunks:
                stream.writelines([content, b"\n"])
        yield pa.record_batch({"file_name": [file_name], "piece": [part]})


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and a buffer of newline-joined lines for each file in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["value"]),
            "\n",
        )
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))


def _concatenate_parts(
    drafts_uri: str, root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's parts. Only complete files are moved into place, so retries skip existing ones."""
    (fs, staging_dir), (_, root) = open_task_filesystem(
        drafts_uri
    ), open_task_filesystem(root_uri)
    for batch in batches:
        for file_name, parts in zip(*batch.to_pydict().values()):
            target = f"{root}/{file_name}"
            merged_name = parts[0] if len(parts) == 1 else uuid4().hex
            if fs.get_file_info(target).is_file:
                continue
            if len(parts) > 1:
                with fs.open_output_stream(f"{staging_dir}/{merged_name}") as stream:
                    for part in parts:
                        with fs.open_input_stream(f"{staging_dir}/{part}") as source:
                            shutil.copyfileobj(source, stream, _BUFFER_BYTES)
            fs.create_dir(target.rpartition("/")[0])
            fs.move(f"{staging_dir}/{merged_name}", target)
        yield batch.select(["file_name"])


def _relative_uri(uri: Column, root_depth: int) -> Column:
    return F.regexp_extract(
        uri, rf"\A[^/]*(?://[^/]*)?+(?:/[^/]++){{{root_depth}}}/(.*)", 1
    )
