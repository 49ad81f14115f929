"""Test reports against hand-calculated values for one tied game and small variations of it.

In that game the starting lineup plays 48 seconds and scores 5-3 on 2 shots, the closing lineup
2,832 seconds and 3-2 on 2 shots, and the away lineup all 2,880 seconds and 5-5 on 2 shots.
"""

from datetime import date

import pytest

from stintwise.catalog import QUERIES
from tests.compare import collect_sorted_rows
from tests.leagues import AWAY, HOME, LATE_FETCH_AT, FeedRows, add_tied_game

OPENERS = "9-10-11-12-13"
CLOSERS = "9-10-11-14-15"
VISITORS = "21-22-23-24-25"


@pytest.fixture
def game():
    return add_tied_game(FeedRows(), 1)


@pytest.fixture
def report(spark, game, tmp_path):
    def run_report(name, condition="true", *columns):
        return collect_sorted_rows(
            QUERIES[name](spark, game.write(tmp_path)).where(condition), *columns
        )

    return run_report


def add_closers_win(feed_rows, game, opponent=AWAY, **schedule_fields):
    """Add a game that the closing lineup plays in full and wins 3-0 on one shot."""
    feed_rows.spells(game, HOME, [9, 10, 11, 14, 15], 0, 2880)
    feed_rows.spells(game, opponent, range(21, 26), 0, 2880)
    feed_rows.action(game, 1, 0, HOME, "Made Shot", 3, person_id=14)
    feed_rows.action(game, 2, 2880, opponent, "Missed Shot", 2, person_id=21)
    feed_rows.box_score(game, 3, 0, teams=(HOME, opponent))
    feed_rows.schedule(game, teams=(HOME, opponent), **schedule_fields)


def test_player_impact_computes_ratings_from_stint_totals(game, report):
    for player_id in (9, 12):
        game.add(
            "profile_feed",
            person_id=player_id,
            player_slug="name",
            player_position="Guard",
        )
    assert [row[4:] for row in report("player_impact_stats")] == [
        (1, 2, 2880, 48.0, 8, 5, 3, 1.5, 200.0, 125.0, 75.0, 3.0),
        (1, 1, 48, 0.8, 5, 3, 2, 2.0, 250.0, 150.0, 100.0, 120.0),
    ]
    assert report("position_measures") == [("Guard", 2, 61.5, 87.5, 48.8)]


def test_missed_game_counts_as_time_off_court(game, report):
    add_closers_win(game, 2)
    assert report("player_on_off", "player_id IN (9, 12)") == [
        ("2024-25", HOME, 9, 5760, 0, 6, 0, 120.0, None, None),
        ("2024-25", HOME, 12, 48, 5712, 2, 4, 100.0, 133.33, -33.33),
    ]


def test_games_on_same_date_share_trend_row_and_rest_days(game, report):
    for game_id, day in [(2, 1), (3, 2), (4, 2), (5, 6)]:
        add_closers_win(game, game_id, game_date=date(2025, 1, day))
    assert [row[2:] for row in report("player_game_trend", "player_id = 14")] == [
        (date(2025, 1, 1), 1, 2880, 3, 3),
        (date(2025, 1, 2), 2, 5760, 6, 9),
        (date(2025, 1, 6), 1, 2880, 3, 12),
    ]
    assert report("rest_day_splits", f"team_id = {HOME}") == [
        (HOME, "0", 2, 6, 300.0),
        (HOME, "3+", 1, 3, 300.0),
        (HOME, "first", 1, 3, 300.0),
    ]


def test_player_pair_stats_count_only_shared_stints(report):
    assert report(
        "player_pair_stats", "player_a_id IN (9, 12) AND player_b_id IN (10, 14)"
    ) == [
        (HOME, 9, 10, 1, 2, 2880, 3, 75.0),
        (HOME, 9, 14, 1, 1, 2832, 1, 50.0),
    ]


def test_usage_counts_boundary_shot_once_and_weights_free_throws(game, report):
    game.action(1, 5, 48, HOME, "Free Throw", 1, person_id=9, fetched_at=LATE_FETCH_AT)
    (row,) = report("shooting_and_usage", "player_id = 9")
    assert row[2:] == pytest.approx((3, 2, 1, 0, 150 / 2.44, 244 / 3.44))


def test_detects_offensive_rebound_when_shot_is_outside_stint(game, report):
    game.action(1, 3, 35, HOME, "Missed Shot", 3, fetched_at=LATE_FETCH_AT)
    game.action(1, 4, 48, HOME, "Rebound", fetched_at=LATE_FETCH_AT)
    game.action(1, 7, 2870, HOME, "Free Throw", 1, fetched_at=LATE_FETCH_AT)
    assert report("possession_ratings") == [
        (VISITORS, AWAY, 0, 0, 0, 0, 0.0, 0, None),
        (OPENERS, HOME, 2, 0, 1, 0, 1.0, 2, 200.0),
        (CLOSERS, HOME, 1, 1, 1, 0, 0.4, 1, 250.0),
    ]


def test_season_comparison_uses_previous_season_played(game, report):
    add_closers_win(game, 2, season="2022-23")
    assert report("season_comparison", f"team_id = {HOME}") == [
        (HOME, "2022-23", 1, 1, 300.0, None, 0, None),
        (HOME, "2024-25", 1, 2, 75.0, "2022-23", 1, -225.0),
    ]


def test_playoff_splits_exclude_other_season_types(game, report):
    game.schedule(1, season_type="Regular Season")
    add_closers_win(game, 2, season_type="Playoffs")
    add_closers_win(game, 3, season_type="Pre Season")
    assert report("playoff_splits", f"team_id = {HOME}") == [
        (OPENERS, HOME, 48, 0, 100.0, None, None),
        (CLOSERS, HOME, 2832, 2880, 50.0, 300.0, 250.0),
    ]


def test_lineups_are_grouped_by_starter_count(report):
    assert report("starters_vs_bench") == [
        (HOME, 3, 1, 2832, 1, 50.0),
        (HOME, 5, 1, 48, 2, 100.0),
        (AWAY, 5, 1, 2880, 0, 0.0),
    ]


def test_lineup_has_one_row_per_opponent(game, report):
    add_closers_win(game, 2, opponent=AWAY + 1)
    assert report("lineup_vs_opponent", f"lineup_hash = '{CLOSERS}'") == [
        (CLOSERS, HOME, AWAY, 1, 2832, 3, 2, 2, 50.0),
        (CLOSERS, HOME, AWAY + 1, 1, 2880, 3, 0, 1, 300.0),
    ]


def test_opponent_adjustment_converges_to_fixed_point(game, report):
    game.spells(1, HOME, [99], 0, 10)
    add_closers_win(game, 2)
    # Game 1 has an invalid rotation. In game 2, r = (3 - r) / 2 starts at 1.5 and converges to 1.
    assert report("opponent_adjusted_lineups") == [
        (VISITORS, AWAY, 1, -1.5, 0.5**20 - 1),
        (CLOSERS, HOME, 1, 1.5, 1 - 0.5**20),
    ]


def test_replay_is_compared_only_after_last_simultaneous_substitution(game, report):
    for player_id in range(9, 14):
        game.add(
            "player_box_feed",
            game_id=1,
            team_id=HOME,
            person_id=player_id,
            start_position="G",
        )
    for player_id, name in [(14, "Ash"), (15, "Birch")]:
        game.add(
            "roster_feed",
            team_id=HOME,
            season="2024-25",
            player_id=player_id,
            player=name,
        )
    for action_id, second, outgoing_id, name in [
        (4, 48, 13, "Ash"),
        (5, 48, 12, "Birch"),
        (6, 1080, 9, "Ash"),
    ]:
        sub_fields = {
            "person_id": outgoing_id,
            "description": f"SUB: {name} FOR Elm",
            "fetched_at": LATE_FETCH_AT,
        }
        game.action(1, action_id, second, HOME, "Substitution", **sub_fields)
    assert report("replay_accuracy") == [(HOME, 1, 1, 1, 1.0), (HOME, 2, 1, 0, 0.0)]


def test_lineup_measures_use_unweighted_averages_and_label_zero_negative(report):
    assert report("team_lineup_measures") == [
        (
            "all",
            None,
            3,
            2,
            96.0,
            3,
            3,
            *map(pytest.approx, (650 / 3, 500 / 3)),
            50.0,
            "Positive",
        ),
        ("team", HOME, 2, 1, 48.0, 3, 2, 200.0, 125.0, 75.0, "Positive"),
        ("team", AWAY, 1, 1, 48.0, 0, 1, 250.0, 250.0, 0.0, "Negative"),
    ]


def test_win_percentage_weights_games_by_lineup_count(game, report):
    add_closers_win(game, 2)
    assert report("win_loss_record") == [(HOME, 1, 1, 3, 100 / 3), (AWAY, 0, 2, 2, 0.0)]
    assert report("wins_vs_losses", f"team_id = {HOME}") == [
        (OPENERS, HOME, 0, 1, None, 2.0),
        (CLOSERS, HOME, 1, 1, 3.0, 1.0),
    ]


def test_reconciliation_reports_points_double_counted_at_stint_boundary(game, report):
    game.box_score(1, 4, None, fetched_at=LATE_FETCH_AT)
    assert report("score_reconciliation") == [
        (1, "away", AWAY, None, 5, 5, None, 0),
        (1, "home", HOME, 4, 5, 8, 1, 3),
    ]


def test_constraints_measure_length_in_code_points_and_exempt_neutral_ids(game, report):
    game.add("team_list", id=HOME, full_name="Home", abbreviation="HOM")
    game.add("profile_feed", person_id=9, player_slug="🏀" * 80)
    game.add("profile_feed", person_id=10, player_slug="x" * 81)
    game.action(2, 1, 0, person_id=HOME, clock=" " * 16, description="🏀" * 200)
    assert report("constraint_violations") == [
        ("action_clock", 1, 1),
        ("action_description", 0, 0),
        ("action_game", 1, 1),
        ("action_player", 3, 3),
        ("action_team", 2, 1),
        ("game_away_team", 1, 1),
        ("game_home_team", 0, 0),
        ("player_name", 1, 1),
    ]


def test_exactly_average_rating_is_not_classified_as_strong(game, report):
    game.action(1, 7, 2870, AWAY, "Made Shot", 8, fetched_at=LATE_FETCH_AT)
    for action_id in range(8, 16):
        game.action(
            1,
            action_id,
            2865 + action_id,
            AWAY,
            "Missed Shot",
            2,
            fetched_at=LATE_FETCH_AT,
        )
    assert report("rating_quadrants", f"team_id = {AWAY}") == [
        (VISITORS, AWAY, None, 48.0, 110.0, 50.0, "defense")
    ]


def test_clock_is_compared_with_last_parseable_clock(game, report):
    game.action(1, 3, 35, clock="soon", fetched_at=LATE_FETCH_AT)
    game.action(1, 4, 10, fetched_at=LATE_FETCH_AT)
    assert report("clock_faults") == [
        (1, 3, "untimed", None, 200),
        (1, 4, "backwards", 100, 200),
    ]


def test_rotation_errors_sum_time_without_exactly_five_players(game, report):
    game.spells(1, AWAY, [26], 100, 130)
    game.spells(1, AWAY, [27], 120, 140)
    assert report("rotation_faults") == [(1, AWAY, 1000, 400, 6, 7)]
