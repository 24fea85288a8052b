"""Test the generic operators against brute-force reference results on inputs with a skewed key."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from bucketlens.operators.components import label_components
from bucketlens.operators.effects import fit_crossed_effects
from bucketlens.operators.lookup import fits_broadcast, lookup_join
from bucketlens.operators.overlap import find_overlapping_sets
from bucketlens.operators.quantiles import exact_percentiles
from bucketlens.operators.running import preceding_maxima, rank_rows
from bucketlens.operators.runs import compute_state_runs
from bucketlens.operators.sampling import sample_per_group
from bucketlens.operators.sessions import merge_sessions
from bucketlens.operators.sliding import with_forward_window_aggregates
from bucketlens.sources.scratch import materialize
from tests.costs import measured
from tests.logs import multiset, collect_rows, table

KEYS = ["hot"] * 4 + ["", "a", "b", "c"]


@pytest.fixture
def draw():
    return random.Random(7)


def group_by_key(rows):
    """Group rows by their first field, mapping each key to sorted tuples of the remaining fields."""
    return {
        key: [row[1:] for row in group]
        for key, group in groupby(sorted(rows), lambda row: row[0])
    }


class TestLookupJoin:
    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_skew_join_matches_standard_join(self, spark, as_if_huge, draw, how):
        facts_df = table(
            spark,
            [(draw.choice([*KEYS, None]), draw.randrange(3)) for _ in range(200)],
            "k STRING, v INT",
        )
        lookup_df = table(
            spark,
            [("hot", 1), ("a", None), ("unused", 3), (None, 4)],
            "k STRING, w INT",
        )
        assert collect_rows(
            lookup_join(facts_df, lookup_df, ["k"], how)
        ) == collect_rows(facts_df.join(lookup_df, "k", how))

    @pytest.mark.parametrize(("bounded", "scans"), [(False, 3), (True, 1)])
    def test_joins_materialized_facts_without_rewriting(
        self, spark, as_if_huge, draw, bounded, scans
    ):
        rows = [(draw.choice([*KEYS, None]), draw.randrange(3)) for _ in range(200)]
        facts_df = (
            materialize(table(spark, rows, "k STRING, v INT")).filter("v > 0").drop("v")
        )
        lookup_df = table(
            spark, [("hot", 1), ("a", None), (None, 4)], "k STRING, w INT"
        )
        with measured(spark) as metrics:
            joined_rows = collect_rows(
                lookup_join(
                    facts_df, lookup_df, ["k"], "left", stored=True, bounded=bounded
                )
            )
        assert joined_rows == collect_rows(facts_df.join(lookup_df, "k", "left"))
        assert metrics.written == 0 and metrics.read // len(rows) <= scans

    def test_distributes_duplicate_rows_across_partitions(self, spark, as_if_huge):
        facts_df = spark.range(3_000).select(F.lit(1).cast("long").alias("k"))
        joined_df = lookup_join(
            facts_df, table(spark, [(1, "narrower key")], "k INT, w STRING"), ["k"]
        )
        rows_per_partition = collect_rows(joined_df.select(F.spark_partition_id()))
        assert rows_per_partition.total() == 3_000
        assert max(rows_per_partition.values()) < 1_300

    def test_broadcast_decision_uses_measured_size(self, spark, configure):
        configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
        compressible_df = spark.range(2_000).select(
            F.repeat(F.lit("x"), 1_000).alias("text")
        )
        assert fits_broadcast(compressible_df.limit(900))
        assert not fits_broadcast(compressible_df)


def test_ranks_and_running_totals_span_range_partitions(spark, as_if_huge, draw):
    rows = [
        (draw.choice(KEYS), number, draw.randrange(-5, 9))
        for number in draw.sample(range(999), 300)
    ]
    ranked_df = rank_rows(
        table(spark, rows, "k STRING, n INT, v INT"),
        ["k"],
        [F.desc("n")],
        total=F.col("v"),
    )
    expected = [
        (key, *row, rank, total)
        for key, group in group_by_key(rows).items()
        for rank, (row, total) in enumerate(
            zip(group[::-1], accumulate(v for _, v in group[::-1])), start=1
        )
    ]
    assert collect_rows(ranked_df) == multiset(*expected)


def test_preceding_maxima_propagate_across_empty_blocks(spark, as_if_huge, draw):
    rows = [
        (draw.choice(KEYS), n, n // 10, draw.choice([None] * 9 + [draw.randrange(99)]))
        for n in range(300)
    ]
    input_df = table(spark, rows, "k STRING, n INT, b INT, v INT")
    actual_df = preceding_maxima(input_df, ["k"], F.col("b"), ["n"], top=F.col("v"))
    expected = [
        (key, *row, max((v for *_, v in group[:index] if v is not None), default=None))
        for key, group in group_by_key(rows).items()
        for index, row in enumerate(group)
    ]
    assert collect_rows(actual_df) == multiset(*expected)


@pytest.mark.parametrize("states", ["xy", "x" * 40 + "y"])
def test_state_runs_merge_across_hour_boundaries(spark, as_if_huge, draw, states):
    rows = [
        (draw.choice(KEYS), draw.randrange(-20, 60) * 900, draw.choice(states))
        for _ in range(300)
    ]
    rows += [
        ("quiet", 0, "x"),
        ("quiet", 0, "x"),
        ("quiet", 9_000, "x"),
        ("quiet", 9_000, "y"),
    ]
    runs_df = compute_state_runs(
        table(spark, rows, "k STRING, time BIGINT, s STRING"),
        ["k"],
        ties=["s"],
        state=["s"],
    )
    expected = []
    for key, events in group_by_key(rows).items():
        runs = [list(run) for _, run in groupby(events, lambda event: event[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(zip(runs, next_starts), start=1):
            expected.append(
                (
                    key,
                    run[0][1],
                    run_number,
                    len(run),
                    run[0][0],
                    run[-1][0],
                    next_start,
                )
            )
    assert collect_rows(runs_df) == multiset(*expected)


def test_sessions_merge_point_events_and_long_intervals(spark, draw):
    starts = [(draw.choice(KEYS), draw.randrange(-500, 2_000)) for _ in range(300)]
    rows = [
        (key, start, start + draw.choice([0] * 9 + [75]), 1) for key, start in starts
    ]
    intervals_df = table(
        spark, rows, "k STRING, start_time BIGINT, end_time BIGINT, n INT"
    )
    expected = []
    for key, start, end, _ in sorted(rows):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 10:
            _, session_start, session_end, count = expected.pop()
            expected.append((key, session_start, max(session_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    assert collect_rows(
        merge_sessions(intervals_df, ["k"], 10, sums=["n"])
    ) == multiset(*expected)


@pytest.mark.parametrize("seconds", [0, 600, 9_000])
def test_forward_windows_span_block_boundaries(spark, draw, seconds):
    rows = [
        (draw.choice(KEYS), draw.randrange(-30, 90) * 200, draw.randrange(9))
        for _ in range(200)
    ]
    actual_df = with_forward_window_aggregates(
        table(spark, rows, "k STRING, time BIGINT, v INT"),
        ["k"],
        seconds,
        total=F.sum("v"),
    )
    expected = [
        (
            key,
            time,
            value,
            sum(v for k, t, v in rows if k == key and time <= t <= time + seconds),
        )
        for key, time, value in rows
    ]
    assert collect_rows(actual_df) == multiset(*expected)


def test_percentiles_are_exact_with_ties_mixed_signs_and_dense_bins(
    spark, as_if_huge, draw
):
    value_pool = [
        0.0,
        -0.0,
        -3.5,
        7.0,
        7.0,
        1e-300,
        9e18,
        *(1_000 + draw.random() / 1e6 for _ in range(20)),
    ]
    rows = [(draw.choice(KEYS), draw.choice(value_pool)) for _ in range(400)] + [
        ("single", 5.0)
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 5, 50, 51, 95, 100)}
    input_df = table(
        spark, [*rows, ("a", None), ("only nulls", None)], "k STRING, v DOUBLE"
    )
    expected = [
        (
            key,
            len(group),
            *[
                group[math.ceil(p * len(group) / 100) - 1][0]
                for p in percentiles.values()
            ],
        )
        for key, group in group_by_key(rows).items()
    ]
    assert collect_rows(
        exact_percentiles(input_df, ["k"], "v", percentiles)
    ) == multiset(*expected)


class TestOverlap:
    @pytest.mark.parametrize(("least", "share"), [(1, 0), (3, 0), (2, 0.5)])
    def test_pairs_and_counts_are_exact(self, spark, as_if_huge, draw, least, share):
        sets = {
            (scope, f"s{number}"): {
                int(60 * draw.random() ** 2) for _ in range(draw.choice([1, 4, 8, 90]))
            }
            for scope in "xy"
            for number in range(20)
        }
        rows = [
            (*set_key, member)
            for set_key, members in sets.items()
            for member in members
        ]
        pairs_df = find_overlapping_sets(
            table(spark, rows, "scope STRING, set STRING, member INT"),
            ["scope"],
            lambda size: F.greatest(F.lit(least), F.ceil(size * share)),
        )
        expected = [
            (scope, name_a, name_b, len(a), len(b), len(a & b))
            for ((scope, name_a), a), ((other_scope, name_b), b) in combinations(
                sorted(sets.items()), 2
            )
            if scope == other_scope
            and len(a & b) >= max(least, share * len(a), share * len(b))
        ]
        assert collect_rows(pairs_df) == multiset(*expected)

    def test_members_common_to_all_sets_generate_no_candidate_pairs(self, spark):
        """A self-join on the two members common to all sets would require twenty billion comparisons."""
        members = F.array(
            F.lit(-1), F.lit(-2), F.when(F.col("id") < 2, 0).otherwise(F.col("id"))
        )
        memberships_df = spark.range(100_000).select(
            F.col("id").alias("set"), F.explode(members).alias("member")
        )
        assert collect_rows(
            find_overlapping_sets(memberships_df, [], lambda size: F.lit(3))
        ) == multiset((0, 1, 3, 3, 3))


@pytest.mark.parametrize(("chain_length", "huge"), [(3_000, False), (60, True)])
def test_connected_components_handle_chains_stars_and_isolated_nodes(
    spark, request, draw, chain_length, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    chain = draw.sample(range(1_000, 9_000), chain_length)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 0) for leaf in range(1, 40)],
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    expected = [set(chain), set(range(40)), {50}, {60, 61}, {70}]
    nodes_df = table(
        spark, [(node,) for members in expected for node in members], "node INT"
    )
    actual = defaultdict(set)
    for node, component in label_components(
        nodes_df, table(spark, edges, "node INT, peer INT")
    ).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("huge", [False, True])
def test_crossed_effects_match_closed_form_ridge_solution(spark, request, draw, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    weights = Counter((draw.randrange(6), draw.randrange(6, 30)) for _ in range(300))
    weights[0, 6] = 10**7
    cells = [
        (left, right, weight, weight * draw.gauss(left / 3, 1))
        for (left, right), weight in weights.items()
    ]
    matrix, totals = 10 * np.eye(30), np.zeros(30)
    for left, right, weight, total in cells:
        matrix[np.ix_([left, right], [left, right])] += weight
        totals[[left, right]] += total
    effect_dfs = fit_crossed_effects(
        table(spark, cells, "left INT, right INT, weight BIGINT, total DOUBLE"),
        10,
        1e-3,
    )
    actual = {
        level: effect
        for effect_df in effect_dfs
        for level, _, effect in effect_df.collect()
    }
    assert actual == pytest.approx(
        dict(enumerate(np.linalg.solve(matrix, totals))), abs=1e-3
    )


class TestSampling:
    def test_samples_without_replacement_with_expected_sizes_and_weights(
        self, spark, draw
    ):
        rows = [
            (draw.choice(KEYS), draw.choice([None, *range(30)])) for _ in range(200)
        ] + [(None, 1)] * 3
        sample_df = sample_per_group(
            table(spark, rows, "k STRING, v INT"), ["k"], 20, seed=1
        )
        group_sizes = Counter(key for key, _ in rows)
        assert collect_rows(sample_df, "k", "v") <= Counter(rows)
        assert collect_rows(sample_df, "k", "weight") == {
            (key, n / min(n, 20)): min(n, 20) for key, n in group_sizes.items()
        }

    def test_sample_is_deterministic_for_given_seed(self, spark):
        def collect_sample(df, seed, id_col=None):
            return collect_rows(sample_per_group(df, ["k"], 10, seed, id_col))

        input_df = spark.range(500).selectExpr("id", "id % 2 AS k", "id % 301 AS v")
        assert (
            collect_sample(input_df.drop("id"), 1)
            == collect_sample(input_df.drop("id"), 1)
            != collect_sample(input_df.drop("id"), 2)
        )
        assert collect_sample(
            input_df.repartition(5).sortWithinPartitions("v"), 1, F.col("id")
        ) == collect_sample(input_df, 1, F.col("id"))

    def test_samples_duplicate_rows_proportionally(self, spark):
        input_df = spark.range(300_000).selectExpr(
            "id % 100 AS k", "if(id % 3 = 0, -1, id) AS v"
        )
        sample_df = sample_per_group(input_df, ["k"], 50, seed=1)
        assert sample_df.filter("v = -1").count() / 5_000 == pytest.approx(
            1 / 3, abs=0.025
        )
