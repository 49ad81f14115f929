"""Validate models and estimates against exact solutions, brute force and held-out games."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from stintwise.models import queries, recommend, styles, uncertainty, wins
from stintwise.plans.league import League
from stintwise.plans.rotations import rotation_starters
from stintwise.reports.estimates import QUANTILES
from stintwise.reports.queries import approx_lineup_counts, approx_stint_quantiles
from tests.compare import ExpectedResults, collect_sorted_rows

MATCHUP_PLAYERS_SQL = """
    WITH fives AS (
        SELECT DISTINCT members, array_to_string(members, '-') AS lineup FROM segment_members
    )
    SELECT a.members AS a, b.members AS b, length_tenths, points_a - points_b AS margin
    FROM lineup_matchups JOIN fives a ON a.lineup = lineup_a JOIN fives b ON b.lineup = lineup_b
"""


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def expected(request):
    return request.getfixturevalue(request.param)


def test_win_model_has_no_target_leakage(spark, sample):
    league = League.from_folder(spark, sample.feed_dir)
    starters = rotation_starters(league.feeds["rotation_feed"])
    games = wins.decided_games(league.games, league.schedule, starters)
    flipped_games = games.withColumn(
        "margin", expr("if(season = '2024-25', -margin, margin)")
    )

    def predict_probabilities(examples, season):
        predictions = wins.forecast_season(examples, season).predictions
        return dict(collect_sorted_rows(predictions, "game_id", "win_probability"))

    assert predict_probabilities(flipped_games, "2024-25") == pytest.approx(
        predict_probabilities(games, "2024-25")
    )
    assert set(predict_probabilities(games, "2022-23").values()) == {0.5}


def assert_valid_clusters(rows):
    points = np.array([row[2:4] for row in rows]).reshape(-1, 2)
    labels = np.array([row[4] for row in rows])
    centers = sorted({row[4:] for row in rows})
    assert [center[0] for center in centers] == [1, 2, 3, 4][
        : len(np.unique(points, axis=0))
    ]
    assert [center[1:] for center in centers] == sorted(
        center[1:] for center in centers
    )
    for label, *center in centers:
        assert math.dist(center, points[labels == label].mean(axis=0)) <= 0.5
    distances = [math.dist(row[2:4], row[5:]) for row in rows]
    assert distances == pytest.approx(
        [min(math.dist(p, c[1:]) for c in centers) for p in points]
    )
    if rows:
        quadrants = (points > points.mean(axis=0)) @ [1, 2]
        groups = [points[quadrants == quadrant] for quadrant in set(quadrants)]
        baseline_sse = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups
        )
        assert sum(distance**2 for distance in distances) <= baseline_sse + 1e-6


@pytest.mark.parametrize(
    "points",
    [
        [(100.1, 99.7)] * 3,
        [(100.0, 100.0), (100.01, 100.0), (100.01, 100.0), (300.0, 100.0)],
        [(float(n), float(n)) for n in (1, 2, 3, 4, 5, 900)],
    ],
)
def test_style_clustering_handles_few_and_collinear_points(spark, points):
    rows = [(str(i), 1, 20.0, *point) for i, point in enumerate(points)]
    stats = spark.createDataFrame(
        rows, ["lineup_hash", "team_id", "total_minutes", *styles.FEATURE_COLUMNS]
    )
    clusters = collect_sorted_rows(styles.lineup_style_clusters(stats))
    assert_valid_clusters(clusters)
    assert (
        collect_sorted_rows(styles.lineup_style_clusters(stats.coalesce(1))) == clusters
    )


def exact_bootstrap_percentiles(margins, levels):
    """Return exact percentiles of the bootstrap mean by counting the resamples for each sum."""
    sum_counts = Counter({0: 1})
    for _ in margins:
        previous_counts, sum_counts = sum_counts, Counter()
        for total, count in previous_counts.items():
            for margin in margins:
                sum_counts[total + margin] += count
    totals = sorted(sum_counts)
    cdf = np.cumsum([sum_counts[total] / sum_counts.total() for total in totals])
    return [totals[np.searchsorted(cdf, level)] / len(margins) for level in levels]


def test_margin_interval_handles_outliers_and_large_game_counts(spark):
    skewed_margins = [-3, 0, 2, 5, 9, 10**9]
    histograms = [
        (1, skewed_margins, [1] * 6),
        (2, [-10, 10], [10**8, 10**8]),
        (3, [7], [10**8]),
    ]
    df = spark.createDataFrame(
        histograms, "id int, margins array<long>, games array<long>"
    )
    bounds = df.select(
        "id", uncertainty.bootstrap_mean_interval(col("margins"), col("games"))
    )
    intervals = dict(bounds.collect())
    p01, p10, p90, p99 = exact_bootstrap_percentiles(
        skewed_margins, (0.01, 0.1, 0.9, 0.99)
    )
    half_width = 1.645 * 10 / math.sqrt(2 * 10**8)
    assert p01 <= intervals[1][0] <= p10
    assert p90 <= intervals[1][1] <= p99
    assert intervals[2] == pytest.approx([-half_width, half_width], rel=0.1)
    assert intervals[3] == [7, 7]
    assert dict(bounds.repartition(2).collect()) == intervals


def test_best_lineups_match_exhaustive_search(spark):
    rng = random.Random(5)
    roles = {
        "Guard": 0,
        "Guard-Forward": 0,
        "Forward-Center": 1,
        "Center": 2,
        "": 1,
        None: 1,
    }
    rosters = {
        team: [
            (id_, rng.choice(list(roles)), rng.randrange(-9000, 9000))
            for id_ in range(size)
        ]
        for team, size in enumerate([4, 7, 12, 13])
    }
    rosters[4] = [(id_, "Center", 100 * id_) for id_ in range(7)]
    expected_rows = []
    for team, roster in rosters.items():
        best_values = defaultdict(lambda: -math.inf)
        for lineup in combinations(roster, 5):
            formation = tuple(
                sum(roles[row[1]] == role for row in lineup) for role in range(3)
            )
            if formation in recommend.FORMATIONS.values():
                best_values[formation] = max(
                    best_values[formation], sum(row[2] for row in lineup)
                )
        all_values = [
            sum(row[2] for row in lineup) for lineup in combinations(roster, 5)
        ]
        top_values = (
            sorted(best_values.values(), reverse=True)[:3] or sorted(all_values)[-1:]
        )
        expected_rows += [
            (team, rank, value / 1000) for rank, value in enumerate(top_values, start=1)
        ]

    candidates = spark.createDataFrame(
        [
            (team, 99, *row[:2], row[2] / 1000)
            for team, roster in rosters.items()
            for row in roster
        ],
        "team_id long, opponent_id long, player_id long, position string, value double",
    )
    assert (
        collect_sorted_rows(
            recommend.rank_formations(candidates, 3), "team_id", "rank_no", "value"
        )
        == expected_rows
    )


@pytest.fixture(params=["odd", "large", "empty"])
def estimated(request, data_dir):
    """Provide test leagues, including one with enough lineups and segments to make sketches inexact."""
    if request.param == "large":
        return ExpectedResults(str(data_dir / "sf0.1"))
    return request.getfixturevalue(request.param)


def test_lineup_counts_are_within_five_percent(spark, estimated):
    exact = estimated.sql(
        """SELECT season, team_id, count(*) AS segments, count(DISTINCT lineup_hash) AS lineups
           FROM lineup_segments JOIN scheduled_games USING (game_id)
           WHERE player_count = 5 GROUP BY ROLLUP (season, team_id) HAVING segments > 0"""
    ).to_pylist()
    estimates = approx_lineup_counts(spark, estimated.feed_dir).collect()
    result = {(row.season, row.team_id): row for row in estimates}
    assert len(result) == len(exact)
    for group in exact:
        row = result[group["season"], group["team_id"]]
        assert row.scope == (
            "team" if row.team_id else "season" if row.season else "all"
        )
        assert row.segments == group["segments"]
        assert row.distinct_lineups == pytest.approx(group["lineups"], rel=0.05, abs=2)


def test_stint_quantiles_are_observed_lengths_within_rank_tolerance(spark, estimated):
    teams = estimated.sql(
        """SELECT team_id, list_sort(list(end_tenths - start_tenths)) AS lengths
           FROM lineup_segments WHERE player_count = 5 GROUP BY team_id ORDER BY team_id"""
    ).to_pylist()
    result = collect_sorted_rows(approx_stint_quantiles(spark, estimated.feed_dir))
    for row, team in zip(result, teams, strict=True):
        lengths, count = team["lengths"], len(team["lengths"])
        assert row[:3] == (team["team_id"], count, lengths[-1])
        for estimate, level in zip(row[3:], QUANTILES.values(), strict=True):
            ranks = [
                rank
                for rank, length in enumerate(lengths, start=1)
                if length == estimate
            ]
            assert min(abs(rank - level * count) for rank in ranks) <= 0.005 * count + 1
