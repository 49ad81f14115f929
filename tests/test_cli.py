"""End-to-end tests of the CLI against a store."""

import pytest

from stintwise.cli import main
from stintwise.jobs.totals import LINEUP_TOTALS
from tests.compare import collect_sorted_rows
from tests.leagues import HOME, FeedRows, add_tied_game


@pytest.fixture
def feed_dir(tmp_path):
    return add_tied_game(add_tied_game(FeedRows(), 1), 2, box_score=False).write(
        tmp_path
    )


@pytest.fixture
def places(feed_dir, store):
    return ["--feeds", feed_dir, "--store", store.folder]


def test_single_game_ingest_succeeds_only_if_newly_loaded(places):
    game_ids = ["0000000001", "0000000001", "0000000002"]
    assert [
        main(["ingest", *places, "--game-id", game_id]) for game_id in game_ids
    ] == [0, 1, 1]


@pytest.mark.parametrize(
    "target",
    [[], ["--game-id", "1"], ["--season", "2024-25", "--game-id", "0000000001"]],
)
def test_ingest_requires_exactly_one_valid_target(places, target):
    with pytest.raises(SystemExit, match="2"):
        main(["ingest", *places, *target])


def test_season_ingest_succeeds_despite_rejections_and_is_queryable(
    places, store, capsys
):
    assert main(["ingest", *places, "--season", "2024-25"]) == 0
    assert "no_box_score" in capsys.readouterr().out
    assert main(["compact", "--store", store.folder]) == 0
    assert "load-000000001" in capsys.readouterr().out
    assert (
        main(["sql", "--store", store.folder, "SELECT * FROM lineup_aggregated_stats"])
        == 0
    )
    assert "9-10-11-14-15" in capsys.readouterr().out


def test_maintenance_commands_keep_store_consistent(places, store, tmp_path):
    for command in ("ingest-arrivals", "reload", "rebuild-stints", "backfill-players"):
        assert main([command, *places]) == 0
        assert store.lineup_stints.read().count() == 3
    assert main(["repair-stints", *places]) == 0
    assert store.lineup_stints.read().count() == 6
    for since_args in (
        [],
        ["--since", "2024-01-01"],
        ["--since", "2099-01-01T00:00+02:00"],
    ):
        assert main(["refresh-totals", *places, *since_args]) == 0
        assert (
            collect_sorted_rows(store.table(LINEUP_TOTALS).read(), "games_played")
            == [(2,)] * 3
        )


def test_stored_possessions_are_queryable(places, store, capsys):
    assert main(["store-possessions", *places, "--season", "2024-25"]) == 0
    assert main(["sql", "--store", store.folder, "SELECT * FROM possession_stats"]) == 0
    assert "9-10-11-12-13" in capsys.readouterr().out


def test_stint_files_are_imported(store, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("1,2,1,3,9,12.5,30,4,100,2,10,any\n")
    assert (
        main(["import-stints", "--store", store.folder, str(tmp_path / "a.csv")]) == 0
    )
    assert "ok" in capsys.readouterr().out


def test_query_writes_its_result(spark, feed_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "validate_games", "--feeds", feed_dir, "--output", output]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output), "accepted") == [
        (False,),
        (True,),
    ]


def test_query_accepts_only_supported_filters(spark, feed_dir, tmp_path):
    args = [
        "--feeds",
        feed_dir,
        "--output",
        str(tmp_path / "result"),
        "--season",
        "2024-25",
    ]
    filters = ["--team-id", str(HOME), "--min-minutes", "1", "--min-games", "2"]
    assert main(["query", "best_lineups", *args, *filters]) == 0
    assert collect_sorted_rows(spark.read.parquet(args[3]), "team_id") == [(HOME,)] * 2
    with pytest.raises(SystemExit, match="no filter on season"):
        main(["query", "game_clock", *args])


def test_pending_lists_games_missing_from_store(places, capsys):
    assert main(["pending", *places]) == 0
    assert "0000000002" in capsys.readouterr().out
