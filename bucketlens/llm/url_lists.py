"""Point-in-time filtering of captures against the URL blocklists and allowlists in effect at fetch time.

Each list is a changelog of ``list_name, rule, action, dated`` entries. A rule is a host, which also matches its
subdomains, with an optional path prefix: ``example.org`` or ``example.org/forum``. The action is ``block``, ``allow``
or ``remove``. An entry is valid until the next entry for the same list and rule, so blocking a domain does not
retroactively block pages fetched earlier.

The as-of join sorts each rule's validity intervals and lookup timestamps into one timeline. To handle skewed rules,
timelines are split into one-minute buckets that are scanned in parallel. A capture is joined to at most one interval
per timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.functions.numbers import integer_divide
from bucketlens.llm.rows import unwrap_columns, wrap_columns
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.running import preceding_maxima
from bucketlens.sources.scratch import materialize

#: Actions in ascending priority, used to break ties between entries with the same rule and date.
ACTIONS = ["remove", "allow", "block"]

# Matches an optional scheme and userinfo, the host (its trailing dot is trimmed later), an optional port and the path.
_URL = r"\A\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?+([^?#\s]*+)"
_IP_ADDRESS = r"\A(?:\[.*|[\d.]++)\z"
_TIMELINE_KEYS = ["list_name", "rule"]
_MICROS_PER_MINUTE = 60_000_000


def validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert list entries to validity intervals.

    Returns ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if open-ended).
    Entries without a date, a host or a known action are dropped, and a null list name becomes ``''``. Entries are
    deduplicated by list, rule and date, keeping the highest-priority action in ``ACTIONS``.
    """
    parsed_rule = _parse_url(F.col("rule"))
    priority = F.array_position(F.lit(ACTIONS), F.lower("action"))
    changes_df = (
        entries_df.filter(
            (parsed_rule["host"] != "") & (priority > 0) & F.col("dated").isNotNull()
        )
        .groupBy(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.concat_ws("/", parsed_rule["host"], parsed_rule["path"]).alias("rule"),
            F.col("dated").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max_by(F.lower("action"), priority).alias("action"))
    )
    negated_time = -F.unix_micros("valid_from")
    intervals_df = preceding_maxima(
        changes_df,
        _TIMELINE_KEYS,
        integer_divide(negated_time, _MICROS_PER_MINUTE),
        [negated_time],
        next_change=negated_time,
    )
    valid_to = F.timestamp_micros(-F.col("next_change")).alias("valid_to")
    return intervals_df.filter(F.col("action") != "remove").select(
        *_TIMELINE_KEYS, "action", "valid_from", valid_to
    )


def flag_blocked_captures(
    captures_df: DataFrame,
    entries_df: DataFrame,
    *,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the ``list_name``, ``rule`` and ``valid_from`` of the best matching entry, if any.

    An entry applies from its date, inclusive. Matches are ranked by most host labels, then most path segments,
    then block over allow, then list name. Host matching ignores case, port and trailing dot. Paths are matched
    verbatim on whole segments.

    Captures with a null or unparseable URL or timestamp match nothing and are not blocked. All rows are preserved,
    including duplicates, and the new columns replace input columns of the same name. Either input may be empty.
    """
    intervals_df = materialize(validity_intervals(entries_df))
    fetch_time = F.unix_micros(F.col(time_column).try_cast("timestamp"))
    wrapped_df = wrap_columns(
        captures_df,
        visit=F.struct(F.col(url_column).alias("url"), fetch_time.alias("time")),
    )
    lookups_df = materialize(
        _match_rules(
            wrapped_df.select("visit").filter(F.col("visit.time").isNotNull()),
            intervals_df,
        )
    )
    active_rules_df = materialize(
        _as_of_join(lookups_df.select(*_TIMELINE_KEYS, "time").distinct(), intervals_df)
    )

    num_labels, num_segments = _specificity(F.col("rule"))
    precedence = F.struct(
        -num_labels, -num_segments, F.col("action") != "block", "list_name"
    )
    entry = F.struct("action", *_TIMELINE_KEYS, "valid_from")
    matches_df = lookup_join(lookups_df, active_rules_df, [*_TIMELINE_KEYS, "time"])
    best_match_df = (
        matches_df.groupBy("visit")
        .agg(F.min_by(entry, precedence).alias("entry"))
        .select("visit", "entry.*")
    )
    joined_df = lookup_join(wrapped_df, materialize(best_match_df), ["visit"], "left")
    is_blocked = F.col("action").eqNullSafe("block")
    return unwrap_columns(
        joined_df.withColumn("blocked", is_blocked),
        "blocked",
        *_TIMELINE_KEYS,
        "valid_from",
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into a struct of its ``host`` and its non-empty ``path`` segments."""
    host = F.btrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    path = F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")
    return F.struct(host.alias("host"), path.alias("path"))


def _specificity(rule: Column) -> tuple[Column, Column]:
    """Count the host labels and path segments in a rule."""
    return F.size(F.split(F.substring_index(rule, "/", 1), r"\.")), F.regexp_count(
        rule, F.lit("/")
    )


def _match_rules(visits_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each ``visit`` and its ``time`` to every matching rule, once per list that has ever contained the rule.

    URLs are expanded only to the depth of the deepest rule, which bounds the cost of very long URLs.
    """
    max_labels, max_segments = intervals_df.agg(
        *map(F.max, _specificity(F.col("rule")))
    ).first()
    host = F.col("site.host")
    path = F.col("site.path")
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels or 1))
    )
    domains = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    depths = F.sequence(F.lit(0), F.least(F.size(path), F.lit(max_segments or 0)))
    candidates_df = (
        visits_df.withColumn("site", _parse_url(F.col("visit.url")))
        .withColumn(
            "domain",
            F.explode(
                F.when(host.rlike(_IP_ADDRESS), F.array(host)).when(host != "", domains)
            ),
        )
        .withColumn("depth", F.explode(depths))
        .select(
            "visit",
            F.concat_ws("/", "domain", F.slice(path, 1, F.col("depth"))).alias("rule"),
        )
    )
    rule_lists_df = materialize(
        intervals_df.groupBy("rule").agg(F.collect_set("list_name").alias("lists"))
    )
    matches_df = lookup_join(candidates_df, rule_lists_df, ["rule"])
    return matches_df.select(
        "visit", "visit.time", "rule", F.explode("lists").alias("list_name")
    )


def _as_of_join(lookups_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Add the ``action`` and ``valid_from`` of the interval containing each lookup time, dropping unmatched rows."""
    interval = F.struct("valid_from", "valid_to", "action").alias("interval")
    interval_starts_df = intervals_df.select(
        *_TIMELINE_KEYS, F.unix_micros("valid_from").alias("time"), interval
    )
    timeline_df = interval_starts_df.unionByName(lookups_df, allowMissingColumns=True)
    time = F.col("time")
    is_lookup = F.col("interval").isNull()
    filled_df = preceding_maxima(
        timeline_df,
        _TIMELINE_KEYS,
        integer_divide(time, _MICROS_PER_MINUTE),
        [time, is_lookup],
        last=F.col("interval"),
    )
    is_unmatched = F.coalesce(
        F.unix_micros("last.valid_to") <= time, F.col("last").isNull()
    )
    return filled_df.filter(is_lookup & ~is_unmatched).select(
        *_TIMELINE_KEYS, time, "last.action", "last.valid_from"
    )
