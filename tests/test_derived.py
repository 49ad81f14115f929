"""Tests for possessions and for stints inferred without the rotation feed."""

import pytest
from stintwise.jobs.derived import store_inferred_stints, store_possessions
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.leagues import AWAY, HOME, LATE_FETCH_AT, FeedRows, add_tied_game

STARTERS = "9-10-11-12-13"
CLOSERS = "9-10-11-14-15"
VISITORS = "21-22-23-24-25"


def test_possessions_match_hand_computed_values(spark, store):
    rows = add_tied_game(FeedRows(), 1)
    large_id = 1 << 20
    rows.action(1, large_id, 2880, AWAY, "Free Throw", 1)
    rows.action(1, large_id + 1, 2880, 0, "Turnover", person_id=404)
    rows.action(1, large_id + 2, 2880, 0, "Turnover", person_id=HOME)
    rows.action(1, 2 * large_id, 2880, HOME, "Made Shot", 3, period_num=None)
    rows.action(1, 3 * large_id, 2880, HOME, "Missed Shot", 3, period_num=None)
    assert collect_sorted_rows(
        store_possessions(rows.feeds(spark), store).drop("game_id")
    ) == [
        (1, 1, 2, 2, HOME, AWAY, STARTERS, VISITORS, 1, 2),
        (2, 1, 3, 3, AWAY, HOME, VISITORS, STARTERS, 1, 3),
        (3, 1, 4, 4, HOME, AWAY, CLOSERS, VISITORS, 1, 3),
        (4, 2, 6, 6, HOME, AWAY, CLOSERS, VISITORS, 1, 0),
        (5, 4, 7, large_id, AWAY, HOME, VISITORS, CLOSERS, 2, 3),
        (6, 4, large_id + 2, large_id + 2, HOME, AWAY, CLOSERS, VISITORS, 1, 0),
        (7, None, 2 * large_id, 3 * large_id, HOME, AWAY, CLOSERS, VISITORS, 2, 3),
    ]


def test_rerun_overwrites_possessions_for_all_or_selected_games(spark, store):
    rows = add_tied_game(add_tied_game(FeedRows(), 1), 2)
    count_query = "SELECT game_id, count(*) FROM possession_stats GROUP BY game_id"
    store_possessions(rows.feeds(spark), store)
    for game_id in (1, 2):
        rows.action(game_id, 3, 35, HOME, "Missed Shot", 3, fetched_at=LATE_FETCH_AT)
    store_possessions(rows.feeds(spark), store, GameSet(spark.range(2).toDF("game_id")))
    assert collect_sorted_rows(spark.sql(count_query)) == [(1, 3), (2, 5)]

    rows.spells(1, AWAY, [26], 0, 10)
    store_possessions(rows.feeds(spark), store)
    assert collect_sorted_rows(spark.sql(count_query)) == [(2, 3)]


def test_infers_lineups_despite_shared_surnames_accents_and_missing_substitutions(
    spark, store
):
    rows = FeedRows()
    for player_id in range(1, 10):
        box_fields = {
            "person_id": player_id,
            "start_position": "G" if player_id <= 5 else "",
        }
        rows.add("player_box_feed", game_id=1, team_id=HOME, **box_fields)
    rows.add("player_box_feed", game_id=1, team_id=AWAY, person_id=21)
    rows.add(
        "roster_feed", team_id=HOME, season="2024-25", player_id=8, player="Ana Ñúñez"
    )
    rows.schedule(1)
    actions = [
        (100, 1, "SUB: Lee FOR One"),
        (200, 7, "the second of two Lees scores"),
        (300, 2, "SUB: Nunez for Two"),
        (800, 6, "rebound"),
        (810, 9, "shot (Nunez 2 AST)"),
        (900, 1, "SUB: Nobody FOR One"),
        (721, 3, "foul with a wrong clock"),
    ]
    for action_id, (elapsed_secs, player_id, text) in enumerate(actions, start=1):
        action_type = "Substitution" if text.startswith("SUB") else "Foul"
        surname = "Lee" if player_id in (6, 7) else f"Number{player_id}"
        action_fields = {
            "person_id": player_id,
            "player_name": surname,
            "description": text,
        }
        rows.action(1, 10 * action_id, elapsed_secs, HOME, action_type, **action_fields)
    rows.action(1, 45, 805, HOME, "Foul", person_id=2)

    stints = store_inferred_stints(rows.feeds(spark), store)
    assert collect_sorted_rows(
        stints, "period", "start_tenths", "end_tenths", "lineup_hash"
    ) == [
        (1, 0, 1000, "1-2-3-4-5"),
        (1, 1000, 3000, "2-3-4-5-7"),
        (1, 3000, 7200, "3-4-5-7-8"),
        (2, 7200, 9000, "1-2-6-8-9"),
        (2, 9000, 14400, "2-3-6-8-9"),
    ]


@pytest.mark.parametrize("league", ["odd", "sample", "empty"])
def test_inferred_stints_cover_periods_with_five_roster_players(
    request, spark, store, league
):
    expected = request.getfixturevalue(league)
    feeds = Feeds.from_folder(spark, expected.feed_dir)
    required_feeds = ("action_feed", "player_box_feed", "schedule_feed", "roster_feed")
    stints = store_inferred_stints(
        Feeds.of(**{name: feeds[name] for name in required_feeds}), store
    )
    bounds = expected["inferred_stint_bounds"]
    assert_same_rows(stints.select(bounds.column_names), bounds)

    expected.register("inferred", stints.toArrow())
    lineup_sizes = expected.sql("""
        SELECT DISTINCT count(DISTINCT person_id)
        FROM inferred i LEFT JOIN player_box_feed b
            ON b.game_id::BIGINT = i.game_id AND b.team_id = i.team_id
            AND person_id IN (player1_id, player2_id, player3_id, player4_id, player5_id)
        GROUP BY i.game_id, i.team_id, start_tenths
        """)
    assert set(collect_sorted_rows(lineup_sizes)) <= {(5,)}
    if league == "sample":
        agreement_query = """
            SELECT sum(shared) FILTER (agrees) / sum(shared) FROM (
                SELECT i.lineup_hash = s.lineup_hash AS agrees, least(i.end_tenths, s.end_tenths)
                           - greatest(i.start_tenths, s.start_tenths) AS shared
                FROM lineup_stints s JOIN inferred i USING (game_id, team_id)
            ) WHERE shared > 0"""
        assert collect_sorted_rows(expected.sql(agreement_query))[0][0] > 0.98
