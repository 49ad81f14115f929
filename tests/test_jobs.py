"""Tests for load, repair and refresh jobs: stored output, failure recovery and idempotency."""

import pytest

from stintwise.jobs import imports, loads, totals
from stintwise.plans.actions import ACTION_COLUMNS
from stintwise.plans.league import League
from stintwise.sources.feeds import Feeds
from stintwise.sources.stint_csv import read_stint_lines
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.leagues import (
    AWAY,
    HOME,
    LAST_LOAD_AT,
    LATE_FETCH_AT,
    FeedRows,
    add_tied_game,
)

SEASON = "2024-25"


@pytest.fixture
def rows():
    """Build three games: one valid, one with a six-player lineup and one with a late box score."""
    feed_rows = FeedRows()
    feed_rows.add("team_list", id=HOME, full_name="Home", abbreviation="HOM")
    feed_rows.add("profile_feed", person_id=9, player_slug="nine")
    feed_rows.add(
        "profile_feed", person_id=9, player_slug="renamed", fetched_at=LATE_FETCH_AT
    )
    feed_rows.add(
        "profile_feed", person_id=10, player_slug="ten", fetched_at=LATE_FETCH_AT
    )
    feed_rows.add("profile_feed", person_id=11, player_slug="never-acts", weight=" ")
    add_tied_game(feed_rows, 1)
    add_tied_game(feed_rows, 2).spells(2, AWAY, [26], 0, 10)
    add_tied_game(feed_rows, 3, box_score=False).box_score(
        3, 5, 5, fetched_at=LATE_FETCH_AT
    )
    return feed_rows


def snapshot_base_tables(store):
    return {
        table.spec.name: collect_sorted_rows(table.read())
        for table in store.base_tables
    }


def test_stored_players_and_actions_ignore_later_versions(spark, rows, store):
    rows.action(1, 2, 20, HOME, "Missed Shot", 2, person_id=9, fetched_at=LATE_FETCH_AT)
    rows.action(1, 9, 2880, fetched_at=LATE_FETCH_AT)
    feeds = rows.feeds(spark)
    for snapshot in (feeds.fetched_before(LAST_LOAD_AT), feeds):
        loads.load_players(snapshot, store)
        added_df = loads.load_play_by_play(snapshot, store)

    assert collect_sorted_rows(store.players.read(), "player_name") == [
        ("nine",),
        ("ten",),
    ]
    assert collect_sorted_rows(added_df, "game_id", "action_id") == [(1, 9)]
    stored_action = store.play_by_play.read().where("game_id = 1 AND action_id = 2")
    assert collect_sorted_rows(stored_action, "action_type") == [("Made Shot",)]


def test_backfill_adds_players_without_actions_and_reports_missing_profiles(
    spark, rows, store
):
    league = League(rows.feeds(spark))
    loads.load_players(league.feeds, store)
    stints = loads.load_stints(league.stints, store)
    first_report = loads.backfill_players(stints, league.feeds["profile_feed"], store)
    second_report = loads.backfill_players(stints, league.feeds["profile_feed"], store)

    added_df = first_report.where("status = 'added'")
    assert collect_sorted_rows(added_df) == [
        (11, "added", 4, "never-acts", None, None, None)
    ]
    assert collect_sorted_rows(second_report) == collect_sorted_rows(
        first_report.where("status = 'no_profile'")
    )
    assert collect_sorted_rows(store.players.read(), "player_id") == [
        (9,),
        (10,),
        (11,),
    ]


def test_import_idempotently_stores_valid_and_quarantines_invalid_lines(
    spark, odd, store
):
    lines = Feeds.from_folder(spark, odd.feed_dir)["stint_csv_lines"]
    imports.import_stint_lines(lines, store)
    imports.import_stint_lines(lines, store)
    for spec, status in [
        (imports.IMPORTED_STINTS, "ok"),
        (imports.QUARANTINED_LINES, "bad"),
    ]:
        expected = odd.sql(
            "SELECT line_id, file_name, csv_line FROM stint_csv_lines"
            f" JOIN import_stint_csv USING (line_id) WHERE status = '{status}'"
        )
        assert_same_rows(store.table(spec).read().select(lines.columns), expected)


def test_quarantine_distinguishes_files_and_occurrences_across_imports(
    spark, store, tmp_path
):
    def write_and_import(subdir, file_name, text):
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / file_name).write_text(text)
        imports.import_stint_lines(
            read_stint_lines(spark, str(tmp_path / subdir)), store
        )

    # The malformed lines are synthetic test data.
    write_and_import("old", "a.csv", "bad\nbad\n")
    write_and_import(
        "old", "b.csv", "a longer bad line, so that its file is read first\n"
    )
    write_and_import("new", "a.csv", "worse\nbad\n")
    quarantined_df = (
        store.table(imports.QUARANTINED_LINES).read().where("file_name = 'a.csv'")
    )
    assert collect_sorted_rows(quarantined_df, "csv_line") == [("bad",)] * 3 + [
        ("worse",)
    ]
