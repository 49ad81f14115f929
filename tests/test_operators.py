"""Test generic operators against brute force on seeded random rows with many ties and duplicates."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc
from stintwise.functions.ratios import ratio
from stintwise.operators import ridge
from stintwise.operators.latest import latest_numbers, latest_rows
from stintwise.operators.nearest import join_nearest
from stintwise.operators.ranges import (
    UNBOUNDED,
    join_ranges,
    merge_ranges,
    sweep_active_members,
)
from stintwise.operators.ranking import get_top_n, with_global_rank
from stintwise.operators.running import with_preceding_aggregate
from stintwise.operators.substrings import join_on_substring
from tests.compare import collect_sorted_rows
from tests.settings import session_settings


@pytest.fixture
def rng():
    return random.Random(11)


def test_ratio_rounds_halves_away_from_zero_exactly(spark):
    def compute_exact_ratio(numerator, denominator):
        if denominator == 0:
            return None
        value = Fraction(10_000 * numerator, denominator)
        return int(value + Fraction(1 if value > 0 else -1, 2)) / 100

    pairs = [
        (n, d)
        for n in [*range(-60, 61), 2**31 - 1]
        for d in (0, 1, 3, 7, 32, 160, -160, 800)
    ]
    df = spark.createDataFrame(pairs, "n int, d int").withColumn(
        "r", ratio("n", "d", per=100)
    )
    assert collect_sorted_rows(df) == sorted(
        (n, d, compute_exact_ratio(n, d)) for n, d in pairs
    )
    assert compute_exact_ratio(23, 160) == 14.38


@pytest.mark.parametrize("latest", [latest_rows, latest_numbers])
def test_deduplication_takes_all_columns_from_latest_version(spark, latest):
    rows = [
        (1, 1, 10, 20),
        (1, 2, None, 21),
        (1, 2, None, 21),
        (2, 5, 7, None),
        (2, 4, 8, 8),
    ]
    df = spark.createDataFrame(rows, "id int, version int, a int, b int")
    latest_df = latest(df, ["id"], "version")
    assert collect_sorted_rows(latest_df, "id", "a", "b") == [
        (1, None, 21),
        (2, 7, None),
    ]


def test_nearest_join_minimizes_distance_and_breaks_ties_by_lowest_id(spark, rng):
    times = [None, *range(0, 40, 2)]
    targets = [
        (rng.randrange(6), rng.choice(times), id_) for id_ in rng.sample(range(999), 60)
    ]
    probes = [(key, time) for key in range(7) for time in range(-3, 45)] * 2

    def find_nearest(key, time):
        candidates = [
            (abs(t - time), i, t - time)
            for k, t, i in targets
            if k == key and t is not None
        ]
        return min(candidates, default=(None, None, None))[1:]

    matched_df = join_nearest(
        spark.createDataFrame(probes, "key int, time long"),
        spark.createDataFrame(targets, "key int, at long, id long"),
        key="key",
        probe_time="time",
        target_time="at",
        target_id="id",
    )
    assert collect_sorted_rows(matched_df) == [
        (key, time, *find_nearest(key, time)) for key, time in sorted(probes)
    ]


@pytest.mark.parametrize("spread", [1, 50, 2**50])
def test_range_join_finds_each_pair_once(spark, rng, spread):
    def sample_value():
        return rng.randrange(-100, 100) * spread

    ranges = [(rng.randrange(3), sample_value(), sample_value()) for _ in range(60)] + [
        (0, 0, UNBOUNDED)
    ]
    points = [(rng.randrange(4), sample_value()) for _ in range(200)] + [(0, UNBOUNDED)]
    input_dfs = (
        spark.createDataFrame(ranges, "key int, low long, high long"),
        spark.createDataFrame(points, "key int, at long"),
    )
    column_args = {"first": "low", "last": "high", "point": "at"}
    assert collect_sorted_rows(
        join_ranges(*input_dfs, ["key"], **column_args)
    ) == sorted(
        (key, low, high, point)
        for key, low, high in ranges
        for point_key, point in points
        if point_key == key and low <= point <= high
    )
    left_joined_df = join_ranges(*input_dfs, ["key"], **column_args, how="left")
    assert set(collect_sorted_rows(left_joined_df, "key", "low", "high")) == set(ranges)


def test_merged_ranges_preserve_coverage_without_overlap(spark, rng):
    lower_bounds = rng.choices(range(40), k=150)
    ranges = [
        (rng.randrange(30), low, low + rng.randrange(-4, 8)) for low in lower_bounds
    ]
    df = spark.createDataFrame(ranges, "key int, low long, high long")
    merged = collect_sorted_rows(merge_ranges(df, ["key"], first="low", last="high"))

    def expand_ranges(rows):
        return [
            (key, point) for key, low, high in rows for point in range(low, high + 1)
        ]

    assert sorted(expand_ranges(merged)) == sorted(set(expand_ranges(ranges)))
    assert {row[0] for row in merged} == {row[0] for row in ranges}


def test_sweep_lists_active_members_at_each_boundary(spark, rng):
    times = [sorted(rng.sample(range(30), 2)) for _ in range(70)]
    spans = [(rng.randrange(8), rng.randrange(6), start, end) for start, end in times]

    def get_active_members(key, time):
        return sorted(
            {
                member
                for k, member, start, end in spans
                if k == key and start <= time < end
            }
        )

    df = spark.createDataFrame(spans * 2, "key int, who long, since long, until long")
    result_df = sweep_active_members(
        df, ["key"], member="who", start="since", end="until"
    )
    assert collect_sorted_rows(result_df) == [
        (key, time, get_active_members(key, time))
        for key, time in sorted(
            {(span[0], time) for span in spans for time in span[2:]}
        )
    ]


@pytest.mark.parametrize(("combine", "brute_force"), [(F.sum, sum), (F.max, max)])
def test_running_aggregate_carries_across_blocks(spark, rng, combine, brute_force):
    positions = rng.sample(range(-50, 400), 150)
    rows = sorted(
        (pos % 3, pos, rng.choice([None, -2, 1, 3, pos])) for pos in positions
    )

    def aggregate_preceding(key, pos):
        values = [
            value for k, p, value in rows if k == key and p < pos and value is not None
        ]
        return brute_force(values) if values else None

    df = spark.createDataFrame(rows, "key int, at long, value long")
    result_df = with_preceding_aggregate(
        df, "before", combine, col("value"), key="key", order="at", block_bits=4
    )
    assert collect_sorted_rows(result_df) == [
        (key, pos, value, aggregate_preceding(key, pos)) for key, pos, value in rows
    ]


def test_global_rank_is_consecutive_across_partitions(spark, rng):
    rows = [(id_, rng.choice([0, 0, 0, 1, 2, 3])) for id_ in range(500)]
    df = spark.createDataFrame(rows, "id int, score int")
    order = [desc("score"), asc("id")]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    ranked_rows = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(with_global_rank(df, order, "rank")) == sorted(
            ranked_rows
        )
    assert collect_sorted_rows(get_top_n(df, order, 7)) == sorted(ranked_rows[:7])


def test_substring_join_matches_literally_anywhere_in_text(spark, rng):
    def generate_texts(count, length_limit):
        lengths = rng.choices(range(length_limit), k=count)
        return sorted({"".join(rng.choices("aé.𝒜", k=length)) for length in lengths})

    needles = generate_texts(120, 9)
    haystacks = [*generate_texts(40, 30), "x" * 3000 + "aé.𝒜aé."]
    joined_df = join_on_substring(
        spark.createDataFrame(
            [(1, text) for text in [*needles, None]], "key int, needle string"
        ),
        spark.createDataFrame(
            [(1, text) for text in [*haystacks, None]], "key int, hay string"
        ),
        ["key"],
        needle="needle",
        haystack="hay",
    )
    pairs = [
        (needle, text)
        for needle in needles
        for text in haystacks
        if needle and needle in text
    ]
    assert collect_sorted_rows(joined_df, "needle", "hay") == sorted(pairs)


OBSERVATION_SCHEMA = (
    "plus array<string>, minus array<string>, weight double, target double"
)


def test_ridge_matches_the_normal_equations(spark, rng):
    names = [*"abcdefg", "always"]
    sides = [(rng.sample(names[:-1], 2), rng.sample(names[:-1], 2)) for _ in range(80)]
    rows = [
        ([*plus, "always"], minus, rng.random(), rng.gauss(3, 9))
        for plus, minus in sides
    ]
    design = np.array(
        [[(n in plus) - (n in minus) for n in names] for plus, minus, _, _ in rows]
    )
    weight, target = np.array([row[2:] for row in rows]).T
    exact = np.linalg.solve(
        design.T * weight @ design + 4 * np.eye(8), design.T * weight @ target
    )
    coefficients = ridge.fit_ridge(
        spark.createDataFrame(rows, OBSERVATION_SCHEMA), penalty=4
    )
    assert dict(coefficients.collect()) == pytest.approx(
        dict(zip(names, exact, strict=True)), abs=1e-4
    )


def test_ridge_is_accurate_on_disconnected_groups_with_large_weights(spark, rng):
    leagues = [[f"{league}{i}" for i in range(14)] for league in "ab"]
    names = [*leagues[0], *leagues[1]]
    matchups = [rng.sample(leagues[n % 2], 10) for n in range(400)]
    rows = [
        (players[:5], players[5:], 1000 * rng.random(), rng.gauss(5, 30))
        for players in matchups
    ]
    design = np.array(
        [[(n in plus) - (n in minus) for n in names] for plus, minus, _, _ in rows]
    )
    weight, target = np.array([row[2:] for row in rows]).T
    weighted = design.T * weight
    exact = np.linalg.solve(weighted @ design + 20 * np.eye(28), weighted @ target)
    coefficients = ridge.fit_ridge(
        spark.createDataFrame(rows, OBSERVATION_SCHEMA), penalty=20
    )
    assert dict(coefficients.collect()) == pytest.approx(
        dict(zip(names, exact, strict=True)), abs=1e-3
    )


def test_ridge_raises_if_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_ITERATIONS", 1)
    rows = [(["a", "b"], ["c"], 1.0, 1.0), (["a"], ["b"], 3.0, 7.0)]
    with pytest.raises(RuntimeError, match="did not settle"):
        ridge.fit_ridge(spark.createDataFrame(rows, OBSERVATION_SCHEMA), 1)
