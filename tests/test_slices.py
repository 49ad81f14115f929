"""Tests for per-season and per-team leaderboards against hand-calculated results."""

import pytest
from stintwise.plans.league import League
from stintwise.reports.slicers import filtered_leaderboards, sliced_lineups
from tests.compare import collect_sorted_rows
from tests.leagues import AWAY, HOME, FeedRows

SEASON, NEXT_SEASON = "2024-25", "2025-26"
AWAY_FIVE = "21-22-23-24-25"


@pytest.fixture(scope="module")
def league(spark):
    """Build four games in which 16 home lineups score two points each against one away lineup.

    Games 1 and 2 are in one season, game 3 is in the next, and game 4 is not scheduled.
    """
    rows = FeedRows()
    for game_id, season in enumerate([SEASON, SEASON, NEXT_SEASON, None], start=1):
        rows.spells(game_id, AWAY, range(21, 26), 0, 2880)
        rows.spells(game_id, HOME, range(1, 5), 0, 2880)
        for stint_idx in range(16):
            rows.spells(
                game_id, HOME, [100 + stint_idx], 180 * stint_idx, 180 * stint_idx + 180
            )
            rows.action(game_id, 2 * stint_idx + 1, 180 * stint_idx)
            rows.action(
                game_id, 2 * stint_idx + 2, 180 * stint_idx + 90, HOME, "Made Shot", 2
            )
        rows.action(game_id, 33, 2880, AWAY, "Foul")
        rows.box_score(game_id, 32, 0)
        if season:
            rows.schedule(game_id, season)
    return League(rows.feeds(spark))


@pytest.fixture(scope="module")
def boards(league):
    return filtered_leaderboards(league).cache()


def test_team_leaderboard_includes_lineup_below_league_cutoff(boards):
    overall_df = boards.where("board = 'top_plus_minus' AND filter_season IS NULL")
    assert collect_sorted_rows(
        overall_df.where("filter_team_id IS NULL"), "rank_no", "lineup_hash"
    ) == [(stint_idx + 1, f"1-2-3-4-{100 + stint_idx}") for stint_idx in range(15)]
    team_df = overall_df.where(f"filter_team_id = {AWAY}")
    assert collect_sorted_rows(
        team_df, "rank_no", "lineup_hash", "total_plus_minus"
    ) == [(1, AWAY_FIVE, -128)]


def test_minimums_apply_per_season_and_unscheduled_games_count_only_overall(boards):
    best_lineups_df = boards.where("board = 'best_lineups' AND filter_team_id IS NULL")
    assert collect_sorted_rows(
        best_lineups_df,
        "filter_season",
        "games_played",
        "total_minutes",
        "avg_net_rating",
    ) == [
        (None, 4, 192, None),
        (SEASON, 2, 96, None),
    ]


def test_filters_select_one_slice_and_override_default_minimums(league):
    filters = {"season": NEXT_SEASON, "team_id": HOME, "min_games": 1, "min_minutes": 3}
    filtered_df = filtered_leaderboards(league, **filters)
    assert collect_sorted_rows(
        filtered_df.groupBy("board", "filter_season", "filter_team_id").count()
    ) == [
        ("best_lineups", NEXT_SEASON, HOME, 10),
        ("most_used_lineups", NEXT_SEASON, HOME, 10),
        ("top_plus_minus", NEXT_SEASON, HOME, 15),
    ]


def test_leaderboards_compute_stints_once_and_apply_top_n_before_shuffle(spark, sample):
    df = filtered_leaderboards(League.from_folder(spark, sample.feed_dir))
    df.collect()
    plan = (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 3
    assert "row_number(), 15, Partial" in plan
