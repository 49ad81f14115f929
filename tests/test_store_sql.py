"""Tests for SQL over a store: view freshness, seasons and dates, and partition pruning."""

from datetime import date

import pytest
from stintwise.jobs import loads
from tests.compare import collect_sorted_rows
from tests.leagues import FeedRows, add_tied_game
from tests.stopping import stopped_at

OPENING = date(2024, 10, 22)
POSTPONED = date(2025, 3, 1)
EDGE_CASE_SEASON = "saison d'été " * 30


@pytest.fixture(scope="module")
def feeds(spark):
    """Games 1 and 2 are in one season, 3 in the next, 4 in one with an edge-case name, 5 in none."""
    rows = FeedRows()
    rows.add("profile_feed", person_id=9, player_slug="nine")
    for game_id in range(1, 6):
        add_tied_game(rows, game_id)
    rows.rows["schedule_feed"].clear()
    for game_id, game_date in [(1, OPENING), (2, OPENING), (2, POSTPONED)]:
        rows.schedule(game_id, season_type="Regular Season", game_date=game_date)
    rows.schedule(3, "2025/26")
    rows.schedule(4, EDGE_CASE_SEASON, season_type="")
    return rows.feeds(spark)


def get_scanned_files(df):
    """Return the input files that remain after partition pruning."""
    files = df.inputFiles()
    assert files
    return files


def test_loaded_games_is_correct_after_interruption_delete_and_compaction(
    spark, feeds, store
):
    loads.load_play_by_play(feeds.for_game(1), store)
    with stopped_at("play_by_play_games"):
        loads.load_play_by_play(feeds.for_game(2), store)
    assert collect_sorted_rows(store.loaded_games()) == [(1,), (2,)]
    store.play_by_play.delete(spark.range(2).toDF("game_id"))
    assert collect_sorted_rows(store.loaded_games()) == [(2,)]
    store.play_by_play.compact()
    assert collect_sorted_rows(store.relation("play_by_play_games"), "game_id") == [
        (2,)
    ]
    assert not any(
        "/play_by_play/" in file for file in get_scanned_files(store.loaded_games())
    )
