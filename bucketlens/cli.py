"""Command-line interface with one subcommand per job, report, model and stream.

Options are generated from each command function's signature. DataFrame parameters are injected from the
options that specify their source; the remaining parameters become options of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bucketlens.jobs import (
    archive,
    billing,
    cleaning,
    exports,
    incremental,
    replay,
    storage,
    summaries,
)
from bucketlens.models import (
    abuse,
    demand,
    key_templates,
    latency,
    root_causes,
    segments,
    upload_failures,
)
from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.plans.throughput import STANDARD_FILTER, SpeedFilter
from bucketlens.reports.clients import activity, audiences, polling, software
from bucketlens.reports.lifecycle import reads_and_writes, versions
from bucketlens.reports.quality import contents, delivery
from bucketlens.reports.speed import accounts, distribution, routes, timeline
from bucketlens.reports.traffic import caching, objects, origins, service
from bucketlens.reports.uploads import health, writers
from bucketlens.schemas import PARTITION_COLUMNS
from bucketlens.session import build_session
from bucketlens.sources.archive import read_archive, stream_archive
from bucketlens.sources.dump import read_dump
from bucketlens.sources.hours import HourRange
from bucketlens.streaming import downloads as live_downloads
from bucketlens.streaming import fresh_reads
from bucketlens.streaming import uploads as live_uploads

BATCH_COMMANDS = (
    archive.download_throughput,
    archive.upload_table,
    archive.load_log,
    archive.load_evolving_archive,
    archive.sql_over_views,
    replay.restore_dump,
    replay.replay_throughput,
    exports.export_parsed_log,
    exports.export_row_text,
    incremental.merge_throughput,
    incremental.upsert_object_catalog,
    cleaning.deduplicate_archive,
    cleaning.quarantine_downloads,
    billing.write_daily_usage,
    billing.account_peak_bandwidth,
    storage.bucket_storage_usage,
    summaries.store_audience_sketches,
    summaries.sample_requests_per_account,
    timeline.throughput_by_grain,
    timeline.speed_moving_average,
    timeline.slow_periods,
    distribution.speed_percentiles,
    distribution.approx_speed_quantiles,
    distribution.speed_size_histogram,
    accounts.account_throughput,
    accounts.slowest_downloads,
    accounts.speed_vs_saved_dump,
    routes.speed_by_route,
    routes.speed_by_network,
    routes.range_request_speed,
    objects.top_objects,
    objects.object_traffic_concentration,
    objects.key_prefix_traffic,
    objects.content_type_mix,
    caching.cache_hit_curve,
    origins.referer_traffic,
    origins.cdn_repeat_fetches,
    service.bucket_availability,
    service.download_retry_outcomes,
    service.peak_concurrency,
    activity.client_sessions,
    activity.client_request_bursts,
    activity.heavy_clients,
    activity.range_coverage,
    polling.scheduled_polling,
    audiences.codownloaded_objects,
    audiences.audience_overlap,
    software.user_agent_breakdown,
    software.forwarding_relays,
    health.upload_health,
    health.upload_failure_streaks,
    health.multipart_upload_outcomes,
    writers.bucket_daily_writes,
    writers.linked_accounts,
    reads_and_writes.upload_to_first_download,
    reads_and_writes.download_object_age,
    reads_and_writes.read_after_write_misses,
    versions.object_version_history,
    delivery.archive_hour_coverage,
    delivery.late_arrival_profile,
    delivery.dump_file_audit,
    contents.header_key_census,
    contents.parsed_field_completeness,
    contents.throughput_filter_funnel,
    contents.upload_uid_audit,
    contents.domain_list_audit,
    latency.speed_effects,
    latency.response_time_model,
    upload_failures.upload_failure_model,
    demand.object_reread_model,
    demand.account_traffic_forecast,
    segments.account_segments,
    abuse.abusive_client_detection,
    root_causes.slowdown_root_causes,
    key_templates.key_template_mining,
)
STREAM_COMMANDS = (
    live_downloads.start_download_throughput,
    live_downloads.start_error_alerts,
    live_uploads.start_parsing,
    live_uploads.start_deduplication,
    live_uploads.start_sessions,
    fresh_reads.start_fresh_reads,
)

_SHARED_OPTIONS = {
    "download_root": {"required": True, "help": "root of the download archive"},
    "upload_root": {"required": True, "help": "root of the upload archive"},
    "dump_root": {"required": True, "help": "root of the text dump"},
    "pattern": {
        "default": "*/*",
        "help": "glob of dump files under the root (default: */*)",
    },
    "domains": {"required": True, "help": "Parquet table of domain, bucket and uid"},
    "networks": {"required": True, "help": "Parquet table of cidr, carrier and area"},
    "date_from": {"help": "first archive date, YYYY-MM-DD (default: today)"},
    "hour_from": {
        "default": "00",
        "help": "first hour of the first date (default: 00)",
    },
    "date_to": {"help": "last archive date (default: the first)"},
    "hour_to": {
        "help": "last hour of the last date, included (default: the first hour)"
    },
    "larger_than": {
        "type": int,
        "default": STANDARD_FILTER.larger_than,
        "help": "measure objects above this size",
    },
}
_STREAM_OPTIONS = {
    "files_per_batch": {
        "type": int,
        "help": "most files in one batch (default: all new ones)",
    },
    "state_partitions": {
        "type": int,
        "help": "partitions of a new stream's state (default: the session's shuffle)",
    },
}
_HOUR_RANGE_OPTIONS = ("date_from", "hour_from", "date_to", "hour_to")

# Maps each parameter provided by ``_InjectedArgs`` to the CLI options it depends on.
_INJECTED_ARG_OPTIONS = {
    "spark": (),
    "hours": _HOUR_RANGE_OPTIONS,
    "dates": ("date_from", "date_to"),
    "speed_filter": ("larger_than",),
    "download_log": ("download_root", *_HOUR_RANGE_OPTIONS),
    "downloads": ("download_root", *_HOUR_RANGE_OPTIONS),
    "upload_log": ("upload_root", *_HOUR_RANGE_OPTIONS),
    "uploads": ("upload_root", *_HOUR_RANGE_OPTIONS),
    "dump_lines": ("dump_root", "pattern"),
    "domains": ("domains",),
    "networks": ("networks",),
}


class _InjectedArgs:
    """The arguments listed in ``_INJECTED_ARG_OPTIONS``, built lazily from the CLI options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self._options = options

    @property
    def hours(self) -> HourRange:
        return HourRange.parse(
            *[getattr(self._options, name) for name in _HOUR_RANGE_OPTIONS]
        )

    @property
    def dates(self) -> list[date]:
        return HourRange.parse(
            self._options.date_from, date_to=self._options.date_to
        ).dates()

    @property
    def speed_filter(self) -> SpeedFilter:
        return SpeedFilter(larger_than=self._options.larger_than)

    @property
    def download_log(self) -> DataFrame:
        return self._log(self._options.download_root)

    @property
    def downloads(self) -> DataFrame:
        return parse_downloads(self.download_log, keep=PARTITION_COLUMNS.names)

    @property
    def upload_log(self) -> DataFrame:
        return self._log(self._options.upload_root)

    @property
    def uploads(self) -> DataFrame:
        return parse_uploads(self.upload_log, keep=PARTITION_COLUMNS.names)

    @property
    def dump_lines(self) -> DataFrame:
        return read_dump(self.spark, self._options.dump_root, self._options.pattern)

    @property
    def domains(self) -> DataFrame:
        return self.spark.read.parquet(self._options.domains)

    @property
    def networks(self) -> DataFrame:
        return self.spark.read.parquet(self._options.networks)

    def _log(self, root: str) -> DataFrame:
        if self._options.command in STREAM_COMMANDS:
            return stream_archive(
                self.spark,
                root,
                **{name: getattr(self._options, name) for name in _STREAM_OPTIONS},
            )
        return read_archive(self.spark, root, self.hours)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bucketlens", description="Analytics for an object store's request logs."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of under spark-submit",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in BATCH_COMMANDS + STREAM_COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(
                _to_kebab_case(command.__name__), help=summary, description=description
            ),
            command,
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the parsed command, then await stream termination or show or save the batch result."""
    injected_args = _InjectedArgs(spark, options)
    parameters = inspect.signature(options.command).parameters
    result = options.command(
        **{
            name: getattr(
                injected_args if name in _INJECTED_ARG_OPTIONS else options, name
            )
            for name in parameters
        }
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    for name, df in (
        {"": result} if isinstance(result, DataFrame) else vars(result)
    ).items():
        if options.save_to:
            df.write.parquet(f"{options.save_to}/{name}")
        else:
            print(name)
            df.show(options.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    try:
        run(build_session(options.local_cores), options)
    except (ValueError, FileNotFoundError) as error:
        sys.exit(f"bucketlens: {error}")


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    options = {}
    for name, parameter in inspect.signature(command).parameters.items():
        if name in _INJECTED_ARG_OPTIONS:
            options |= {
                option: _SHARED_OPTIONS[option]
                for option in _INJECTED_ARG_OPTIONS[name]
            }
        elif name in _SHARED_OPTIONS:
            options[name] = _SHARED_OPTIONS[name] | {
                "required": parameter.default is inspect.Parameter.empty
            }
        else:
            options[name] = _option_from_default(parameter.default)
    if command in STREAM_COMMANDS:
        options = {
            name: option
            for name, option in options.items()
            if name not in _HOUR_RANGE_OPTIONS
        } | _STREAM_OPTIONS
    else:
        options["save_to"] = {
            "help": "write the whole result as Parquet to this new folder"
        }
        options["show"] = {
            "type": int,
            "default": 20,
            "help": "rows to print otherwise (default: 20)",
        }
    for name, option in options.items():
        parser.add_argument(f"--{_to_kebab_case(name)}", **option)


def _option_from_default(default: object) -> dict:
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    return {"type": type(default), "default": default, "help": f"default: {default}"}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
