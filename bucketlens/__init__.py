"""PySpark DataFrame jobs for analyzing object store request logs."""

from bucketlens.jobs.archive import (
    download_throughput,
    load_evolving_archive,
    load_hour_range,
    sql_over_views,
    upload_table,
)
from bucketlens.jobs.exports import export_parsed_log, export_row_text
from bucketlens.jobs.replay import replay_throughput, restore_dump
from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.plans.throughput import SpeedFilter
from bucketlens.session import build_session
from bucketlens.sources.archive import read_archive, stream_archive
from bucketlens.sources.dump import read_dump
from bucketlens.sources.hours import HourRange
from bucketlens.sources.scratch import scratch_scope

__all__ = [
    "HourRange",
    "SpeedFilter",
    "build_session",
    "download_throughput",
    "export_parsed_log",
    "export_row_text",
    "load_evolving_archive",
    "load_hour_range",
    "parse_downloads",
    "parse_uploads",
    "read_archive",
    "read_dump",
    "replay_throughput",
    "restore_dump",
    "scratch_scope",
    "sql_over_views",
    "stream_archive",
    "upload_table",
]
