"""Exact set overlap joins that avoid pairing all sets that share a frequent member.

A set that requires an overlap of ``n`` can exclude any ``n - 1`` members (its suffix) from candidate generation:
at least one shared member must be among the rest (its prefix). Each set puts its most frequent members in the
suffix, so a gateway or crawler generates candidates only for sets that could qualify by such members alone
(prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Candidates are then verified with an exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.operators.lookup import lookup_join
from bucketlens.session import get_shuffle_partitions
from bucketlens.sources.scratch import materialize

#: If a member is in more prefixes than this, its pairs are generated in tiles across multiple tasks.
TILE_SIDE = 500

OverlapThreshold = Callable[[Column], Column]


def find_overlapping_sets(
    memberships: DataFrame, scope: Sequence[str], needed: OverlapThreshold
) -> DataFrame:
    """Return the pairs of sets within one ``scope`` whose overlap meets the thresholds of both sets.

    ``memberships`` has distinct, non-null rows of the scope, ``set`` and ``member``; a set may be of any size.
    ``needed`` maps a set's size to its minimum overlap (1 or more). The result has the scope,
    ``set_a`` < ``set_b``, their sizes ``size_a`` and ``size_b``, and the overlap count ``shared``.
    """
    memberships = materialize(memberships)
    shared_members = materialize(_with_frequency_order(memberships, scope))
    profiles = materialize(
        _build_prefix_profiles(memberships, shared_members, scope, needed)
    )
    prefixes = lookup_join(shared_members, profiles, [*scope, "set"]).filter(
        F.col("commonness") <= F.col("frontier")
    )
    candidates = _generate_candidate_pairs(
        materialize(prefixes.drop("commonness")), scope
    )
    pairs = _count_suffix_overlap(candidates, shared_members, scope).filter(
        F.col("shared") >= F.col("needed")
    )

    left = F.struct(F.col("one").alias("set"), F.col("one_size").alias("size"))
    right = F.struct(F.col("set"), F.col("size"))
    first = F.least(left, right)
    second = F.greatest(left, right)
    return pairs.select(
        *scope,
        first["set"].alias("set_a"),
        second["set"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
    )


def sort_members_by_frequency(memberships: DataFrame) -> DataFrame:
    """Collect the shared ``members`` of each ``set`` by ascending frequency. Each set must fit in an array."""
    sorted_members = F.sort_array(F.collect_list("commonness"))["member"]
    return (
        _with_frequency_order(memberships, [])
        .groupBy("set")
        .agg(sorted_members.alias("members"))
    )


def generate_prefix_candidates(
    sets: DataFrame, min_overlap_smaller: Column, min_overlap_larger: Column
) -> DataFrame:
    """Return distinct candidate pairs of a ``smaller`` and a ``larger`` set, including all that meet both thresholds.

    ``sets`` is the materialized output of ``sort_members_by_frequency`` with each set's ``size``. Under a similarity
    threshold, a set requires far more overlap with a set at least its own size than with the smallest possible match.
    The smaller set therefore uses a shorter prefix, which alone determines whether frequent members generate the pair.
    """

    def explode_prefix(side: str, min_overlap: Column) -> DataFrame:
        prefix = F.slice(
            "members",
            1,
            F.greatest(F.size("members") - min_overlap + 1, F.lit(0)).cast("int"),
        )
        return sets.select(
            F.struct("size", "set", min_overlap.alias("needed")), F.explode(prefix)
        ).toDF(side, "member")

    smaller = F.col("smaller")
    larger = F.col("larger")
    return (
        _tiled_join(
            explode_prefix("smaller", min_overlap_smaller),
            explode_prefix("larger", min_overlap_larger),
            ["member"],
        )
        .filter(
            (smaller.dropFields("needed") < larger.dropFields("needed"))
            & (smaller["size"] >= larger["needed"])
        )
        .select(smaller["set"].alias("smaller"), larger["set"].alias("larger"))
        .distinct()
    )


def _with_frequency_order(memberships: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep memberships whose member is in multiple sets, and add ``commonness``, a global frequency sort key."""
    frequencies = (
        memberships.groupBy(*scope, "member")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    return lookup_join(
        memberships, materialize(frequencies), [*scope, "member"]
    ).select(*scope, "set", "member", F.struct("sets", "member").alias("commonness"))


def _build_prefix_profiles(
    memberships: DataFrame,
    shared_members: DataFrame,
    scope: Sequence[str],
    needed: OverlapThreshold,
) -> DataFrame:
    """Return the suffix (``held_back``) and most frequent prefix member (``frontier``) of each set that can match."""
    sizes = materialize(
        memberships.groupBy(*scope, "set")
        .agg(F.count("*").alias("size"))
        .withColumn("needed", needed(F.col("size")))
        .filter(F.col("size") >= F.col("needed"))
    )
    # Using the maximum threshold as a literal rank limit lets each task shuffle only that many members of a large set.
    max_threshold = sizes.agg(F.max("needed")).first()[0] or 1
    frequency_window = Window.partitionBy(*scope, "set").orderBy(F.desc("commonness"))
    is_suffix = F.col("place") < F.col("needed")
    return (
        shared_members.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= max_threshold)
        .join(sizes, [*scope, "set"])
        .groupBy(*scope, "set", "size", "needed")
        .agg(
            F.array_sort(F.collect_list(F.when(is_suffix, F.col("member")))).alias(
                "held_back"
            ),
            F.max(F.when(~is_suffix, F.col("commonness"))).alias("frontier"),
        )
        .filter(F.col("frontier").isNotNull())
    )


def _generate_candidate_pairs(prefixes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return candidate pairs (``one``, ``set``) with their prefix overlap count, ``seen``.

    ``one`` is the side with the lower ``frontier``. Any shared member in its prefix is also in the other prefix,
    so only the suffix of ``one`` remains to be checked.
    """
    renames = {
        "set": "one",
        "size": "one_size",
        "needed": "one_needed",
        "frontier": "one_frontier",
    }
    min_overlap = F.greatest("one_needed", "needed")
    return (
        _tiled_join(
            prefixes.withColumnsRenamed(renames),
            prefixes.drop("held_back"),
            [*scope, "member"],
        )
        .filter(
            (F.col("one_frontier") < F.col("frontier"))
            | (
                (F.col("one_frontier") == F.col("frontier"))
                & (F.col("one") < F.col("set"))
            )
        )
        .filter(F.least("one_size", "size") >= min_overlap)
        .groupBy(
            *scope,
            "one",
            "one_size",
            "set",
            "size",
            "held_back",
            min_overlap.alias("needed"),
        )
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") + F.size("held_back") >= F.col("needed"))
    )


def _tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many join, splitting each key into tiles of at most about ``TILE_SIDE`` rows per side."""
    is_left = F.col("is_left")
    sides = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    rows, columns = (
        F.ceil(F.count_if(side) / TILE_SIDE) for side in (is_left, ~is_left)
    )
    tile_counts = materialize(
        sides.groupBy(*keys)
        .agg(rows.alias("rows"), columns.alias("columns"))
        .filter(F.greatest("rows", "columns") > 1)
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(f"{name}s", F.lit(1)).cast("int")
            for name in (salt_axis, replica_axis)
        )
        return (
            lookup_join(df, tile_counts, keys, "left")
            .filter(num_replicas > 0)
            .select(
                *df.columns,
                F.pmod(F.hash(*df.columns), num_salts).alias(salt_axis),
                F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_axis),
            )
        )

    tile_keys = [*keys, "row", "column"]
    # The join's output is much larger than its input, so AQE must not coalesce partitions by input size.
    left_tiles = assign_tiles(left, "row", "column").repartition(
        get_shuffle_partitions(left.sparkSession), *tile_keys
    )
    return left_tiles.join(
        assign_tiles(right, "column", "row").hint("merge"), tile_keys
    )


def _count_suffix_overlap(
    candidates: DataFrame, shared_members: DataFrame, scope: Sequence[str]
) -> DataFrame:
    probes = candidates.withColumn("member", F.explode_outer("held_back")).drop(
        "held_back"
    )
    member_lookup = shared_members.select(
        *scope, "set", "member", F.lit(True).alias("present")
    )
    return (
        lookup_join(probes, member_lookup, [*scope, "set", "member"], "left")
        .groupBy(*scope, "one", "one_size", "set", "size", "needed", "seen")
        .agg((F.col("seen") + F.count("present")).alias("shared"))
    )
