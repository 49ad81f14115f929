"""Tests on small games with hand-calculated expected results."""

import pytest

from stintwise.audits.lineups import find_shared_lineups_by_game
from stintwise.plans import actions, matchups, stints
from stintwise.plans.league import League
from stintwise.reports import efficiency, labels, leaderboards, situations, slicers
from stintwise.substitutions import names, replay, starters
from tests.compare import collect_sorted_rows
from tests.leagues import AWAY, HOME, LATE_FETCH_AT, FeedRows, add_tied_game

OPENERS = "9-10-11-12-13"
CLOSERS = "9-10-11-14-15"
VISITORS = "21-22-23-24-25"


@pytest.fixture
def game():
    return add_tied_game(FeedRows(), 1)


def test_stints_derive_bounds_from_actions_and_duration_from_rotations(spark, game):
    stints_df = League(game.feeds(spark)).stints
    assert collect_sorted_rows(
        stints_df, "lineup_hash", "start_num", "end_num", "duration_secs"
    ) == [
        (VISITORS, 1, 8, 2880),
        (OPENERS, 1, 4, 48),
        (CLOSERS, 4, 8, 2832),
    ]


def test_boundary_action_counts_for_both_stints_and_ratings_require_minimum_shots(
    spark, game
):
    columns = (
        "points_scored",
        "points_allowed",
        "possessions",
        "points_per_minute",
        "net_rating",
    )
    assert collect_sorted_rows(
        League(game.feeds(spark)).stint_stats, "lineup_hash", *columns
    ) == [
        (VISITORS, 5, 5, 2, 0.10, None),
        (OPENERS, 5, 3, 2, 6.25, 100.0),
        (CLOSERS, 3, 2, 2, 0.06, None),
    ]


def test_half_open_stint_and_matchup_points_sum_to_final_score(spark, game):
    league = League(game.feeds(spark))
    scoring_df = matchups.half_open_stint_scoring(league.stints, league.actions)
    lineup_points = collect_sorted_rows(scoring_df, "lineup_hash", "points_scored")
    assert lineup_points == [(VISITORS, 5), (OPENERS, 2), (CLOSERS, 3)]
    assert collect_sorted_rows(
        league.matchups, "length_tenths", "lineup_a", "points_a", "points_b"
    ) == [
        (480, OPENERS, 2, 3),
        (28320, CLOSERS, 3, 2),
    ]


def test_tie_is_a_loss_for_both_teams(spark, game):
    summary_df = League(game.feeds(spark)).game_summary
    assert set(collect_sorted_rows(summary_df, "team_id", "game_result")) == {
        (HOME, "L"),
        (AWAY, "L"),
    }


def test_correction_replaces_entire_action_record(spark, game):
    game.action(
        1, 2, 20, HOME, "Missed Shot", 2, person_id=None, fetched_at=LATE_FETCH_AT
    )
    corrected_df = League(game.feeds(spark)).actions.where("action_id = 2")
    assert collect_sorted_rows(corrected_df, "player_id", "points") == [(None, 0)]


def test_elapsed_time_increases_through_overtime(spark):
    rows = FeedRows()
    clocks = {
        1: "PT11M43.55S",
        5: "PT05M00.00S",
        6: "PT00M00.00S",
        2: "11:43",
        0: "PT01M00.00S",
    }
    for action_id, (period, clock) in enumerate(clocks.items()):
        rows.action(1, action_id, 0, period_num=period, clock=clock)
    actions_df = League(rows.feeds(spark)).actions
    assert collect_sorted_rows(
        actions_df, "action_id", "tenths_into_game", "seconds_left_in_game"
    ) == [
        (0, 164, 2864),
        (1, 28800, 300),
        (2, 34800, 0),
        (3, None, None),
        (4, None, None),
    ]


def test_nearest_action_breaks_ties_by_lowest_id(spark):
    rows = FeedRows()
    rows.spells(1, HOME, [9], 15, 25)
    for action_id, second in [(7, 10), (3, 20), (5, 30)]:
        rows.action(1, action_id, second)
    league = League(rows.feeds(spark))
    nearest_df = stints.nearest_actions(league.changes, league.actions)
    assert collect_sorted_rows(nearest_df) == [(1, 150, 3, 50), (1, 250, 3, -50)]


def test_detects_lineup_shared_by_both_teams(spark, game):
    for team_id in (HOME, AWAY):
        game.spells(2, team_id, [5, 4, 3, 2, 1], 0, 2880)
    shared_df = find_shared_lineups_by_game(League(game.feeds(spark)).segments)
    assert collect_sorted_rows(shared_df) == [(2, "1-2-3-4-5", 2, f"{HOME},{AWAY}")]


def test_player_without_profile_has_blank_label_and_is_reported_missing(spark, game):
    game.add(
        "profile_feed", person_id=10, player_slug=" ", display_first_last="Zoë Ten"
    )
    league = League(game.feeds(spark))
    labelled_df = labels.lineup_labels(
        league.lineup_stats, league.players, league.teams
    )
    assert (
        dict(collect_sorted_rows(labelled_df, "lineup_hash", "lineup_label"))[OPENERS]
        == ", Zoë Ten, , , "
    )
    assert collect_sorted_rows(league.player_stats, "player_id") == [(10,)]
    assert stints.missing_players(league.stints, league.players).count() == 11


def test_unrated_lineup_ranks_last(spark, game):
    game.action(1, 3, 35, AWAY, "Foul", fetched_at=LATE_FETCH_AT)
    game.action(1, 7, 2870, AWAY, "Foul", fetched_at=LATE_FETCH_AT)
    best_lineups_df = leaderboards.best_lineups(League(game.feeds(spark)).lineup_stats)
    assert collect_sorted_rows(
        best_lineups_df, "rank_no", "lineup_hash", "avg_net_rating"
    ) == [
        (1, CLOSERS, 150.0),
        (2, VISITORS, None),
    ]


def test_clutch_margin_uses_score_before_action(spark, game):
    league = League(game.feeds(spark))
    columns = ("lineup_hash", "clutch_actions", "plus_minus")
    within_two_df = situations.clutch_time_lineups(
        league.stints, league.actions, max_margin=2
    )
    within_one_df = situations.clutch_time_lineups(
        league.stints, league.actions, max_margin=1
    )
    assert collect_sorted_rows(within_two_df, *columns) == [
        (VISITORS, 2, 2),
        (CLOSERS, 2, -2),
    ]
    assert collect_sorted_rows(within_one_df, *columns) == [
        (VISITORS, 1, 0),
        (CLOSERS, 1, 0),
    ]


def test_optional_filters_apply_to_slices_and_reports(spark, game):
    add_tied_game(game, 2).schedule(2, "2025-26")
    for player_id, position in [
        (9, "Guard"),
        (12, "Guard"),
        (14, "Center"),
        (21, "Guard"),
    ]:
        game.add("profile_feed", person_id=player_id, player_position=position)
    league = League(game.feeds(spark))

    def collect_action_keys(season=None, game_id=None, **filters):
        filtered_league = League(league.feeds, season=season, game_id=game_id)
        return collect_sorted_rows(
            actions.filter_actions(filtered_league.actions, **filters),
            "game_id",
            "action_id",
        )

    def collect_lineups(**filters):
        efficiency_df = efficiency.efficiency_vs_usage(
            slicers.sliced_lineups(league, **filters)
        )
        return collect_sorted_rows(efficiency_df, "lineup_hash", "games_played")

    assert len(collect_action_keys()) == 16
    assert collect_action_keys(season="2025-26", team_id=AWAY) == [(2, 3), (2, 7)]
    assert (
        collect_action_keys(game_id=1, period=2)
        == collect_action_keys(game_id=1, action_id=6)
        == [(1, 6)]
    )
    assert collect_lineups(team_id=HOME, min_minutes=2, min_games=2) == [(CLOSERS, 2)]
    assert collect_lineups(season="2025-26", min_games=2) == []
    guards_df = leaderboards.player_rankings(
        league.player_stats, team_id=HOME, position="Guard"
    )
    assert collect_sorted_rows(guards_df, "rank_no", "player_id") == [(1, 12), (2, 9)]


def test_substitutes_are_resolved_within_their_team_and_replayed_in_order(spark):
    rows = FeedRows()
    rows.schedule(1)
    rows.add(
        "roster_feed", team_id=HOME, season="2024-25", player_id=15, player="Bo Quiet"
    )
    for player_id in (9, 10):
        rows.add(
            "player_box_feed",
            game_id=1,
            team_id=HOME,
            person_id=player_id,
            start_position="G",
        )
    rows.action(1, 1, 5, AWAY, "Foul", person_id=21, player_name="Twin")
    substitutions = [("Twin", 9), ("Quiet", 9), ("Nobody", 10), ("Quiet", 14)]
    for action_id, (incoming_name, outgoing_id) in enumerate(substitutions, start=2):
        text = f"SUB: {incoming_name} FOR Someone"
        rows.action(
            1,
            action_id,
            10,
            HOME,
            "Substitution",
            person_id=outgoing_id,
            description=text,
        )
    rows.action(1, 6, 20, HOME, "Foul", person_id=14, player_name="Twin")

    league = League(rows.feeds(spark))
    parsed_df = names.parse_substitutions(league.actions)
    roster_df = league.feeds["roster_feed"]
    box_score_df = league.feeds["player_box_feed"]
    resolved_df = names.resolve_substitutes(
        parsed_df, league.actions, league.schedule, roster_df
    )
    replayed_df = replay.replay_substitutions(
        resolved_df, starters.get_box_score_starters(box_score_df)
    )
    assert collect_sorted_rows(resolved_df, "action_id", "next_id", "resolved_by") == [
        (2, 14, "actions"),
        (3, 15, "roster"),
        (4, None, "none"),
        (5, 15, "roster"),
    ]
    assert collect_sorted_rows(replayed_df, "action_id", "applied", "lineup_after") == [
        (2, True, "10-14"),
        (3, False, "10-14"),
        (4, False, "10-14"),
        (5, True, "10-15"),
    ]


@pytest.mark.parametrize(
    ("count", "fold_length"), [(30, 3), (70_000, replay.FOLD_LENGTH)]
)
def test_replay_propagates_lineup_state_across_blocks(spark, count, fold_length):
    def build_random_player_sql(salt):
        return f"nullif(pmod(xxhash64(id, {salt}), 9), 8)"

    resolved_df = spark.range(count).selectExpr(
        *("1L AS game_id", "2L AS team_id", "id AS action_id", "1 AS period"),
        *(
            "id AS tenths_into_game",
            f"{build_random_player_sql(1)} AS prev_id",
            f"{build_random_player_sql(2)} AS next_id",
        ),
    )
    lineup, expected = [0, 1, 2, 3, 4], []
    starters_df = spark.createDataFrame(
        [(1, 2, lineup)], ["game_id", "team_id", "starters"]
    )
    for action_id, outgoing_id, incoming_id in collect_sorted_rows(
        resolved_df, "action_id", "prev_id", "next_id"
    ):
        if is_applied := outgoing_id in lineup and incoming_id is not None:
            lineup[lineup.index(outgoing_id)] = incoming_id
        expected.append((action_id, is_applied, "-".join(map(str, sorted(lineup)))))
    replayed_df = replay.replay_substitutions(resolved_df, starters_df, fold_length)
    assert (
        collect_sorted_rows(replayed_df, "action_id", "applied", "lineup_after")
        == expected
    )


def test_period_starters_are_backfilled_with_at_most_one_player(spark):
    rows = FeedRows()
    rows.action(1, 1, 10, HOME, "Foul", person_id=9)
    rows.action(1, 2, 20, HOME, "Timeout", person_id=HOME)
    rows.action(1, 3, 800, HOME, "Substitution", person_id=10)
    rows.action(1, 4, 810, HOME, "Substitution", person_id=11)
    inferred_df = starters.infer_period_starters(League(rows.feeds(spark)).actions)
    assert collect_sorted_rows(inferred_df, "period", "starters", "topped_up") == [
        (1, "9", False),
        (2, "10", True),
    ]
