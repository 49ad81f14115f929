"""Tests that streaming results are independent of batch boundaries, batch order and restarts."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stintwise.catalog import QUERIES, TABLES
from stintwise.sources.feeds import Feeds
from stintwise.sources.table import Table
from stintwise.streaming import actions, ingest, runner
from stintwise.streaming.runner import read_feed_streams
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.leagues import (
    AWAY,
    HOME,
    LATE_FETCH_AT,
    FeedRows,
    add_tied_game,
    generate_malformed_league,
)
from tests.settings import session_settings


@pytest.mark.parametrize(
    ("name", "growing"),
    [("stream_daily_volume", "game_daily_volume")],
)
def test_stream_compacts_fragmented_buckets(
    spark, odd, store, tmp_path, monkeypatch, name, growing
):
    monkeypatch.setattr(runner, "WRITES_PER_BUCKET", 2)
    for batch in generate_malformed_league().shuffled_parts(3):
        result_df = QUERIES[name](
            spark, batch.deliver(tmp_path / "feeds"), store_dir=store.folder
        )
        partitions_per_bucket = Counter(
            partition.bucket for partition in store.table(TABLES[growing]).partitions()
        )
        assert max(partitions_per_bucket.values()) == 1
    assert_same_rows(result_df, odd[name])
    stored_games_df = store.play_by_play.read().select("game_id").distinct()
    assert collect_sorted_rows(store.loaded_games()) == collect_sorted_rows(
        stored_games_df
    )


def test_game_is_rejected_then_loaded_then_updated_then_deleted(spark, store, tmp_path):
    def ingest_batch(batch):
        streams = read_feed_streams(spark, batch.deliver(tmp_path / "feeds"))
        return collect_sorted_rows(
            ingest.ingest_arrivals(streams, store), "status", "reason"
        )

    box_score = FeedRows()
    correction = FeedRows()
    sixth_player = FeedRows()
    box_score.box_score(1, 5, 5)
    correction.action(1, 2, 20, HOME, "Made Shot", 3, fetched_at=LATE_FETCH_AT)
    sixth_player.spells(1, AWAY, [26], 0, 10, fetched_at=LATE_FETCH_AT)

    incomplete_game = add_tied_game(FeedRows(), 1, box_score=False)
    assert ingest_batch(incomplete_game) == [("rejected", "no_box_score")]
    assert store.play_by_play.read().isEmpty()
    assert ingest_batch(box_score) == ingest_batch(correction) == [("loaded", None)]
    assert collect_sorted_rows(
        store.play_by_play.read().where("action_id = 2"), "shot_value"
    ) == [(3,)]
    assert store.lineup_stints.read().count() == 3
    assert ingest_batch(sixth_player) == [("rejected", "lineup_size")]
    assert all(table.read().isEmpty() for table in store.base_tables)


def test_correction_retracts_points_and_stale_version_is_ignored(
    spark, store, tmp_path
):
    original, correction = FeedRows(), FeedRows()
    original.action(1, 2, 20, HOME, "Made Shot", 2)
    correction.action(1, 2, 20, AWAY, "Made Shot", 3, fetched_at=LATE_FETCH_AT)
    for batch, expected_score in [
        (original, (HOME, 2)),
        (correction, (AWAY, 3)),
        (original, (AWAY, 3)),
    ]:
        stream = read_feed_streams(spark, batch.deliver(tmp_path / "feeds"))[
            "action_feed"
        ]
        assert collect_sorted_rows(
            actions.track_game_scores(stream, store), "team_id", "points"
        ) == [expected_score]


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_formats_stream_one_file_per_batch(
    spark, odd, store, tmp_path, file_format
):
    action_feed = Feeds.from_folder(spark, odd.feed_dir)["action_feed"].repartition(3)
    Feeds.of(action_feed=action_feed).write("action_feed", str(tmp_path), file_format)
    stream = read_feed_streams(spark, str(tmp_path), file_format, files_per_batch=1)[
        "action_feed"
    ]
    assert_same_rows(actions.merge_actions(stream, store), odd["stream_action_upserts"])
    assert store.table(actions.LATEST_ACTIONS).version == 3


def test_csv_stream_parses_each_file_with_its_own_header(spark, store, tmp_path):
    csv_dir = tmp_path / "action_feed.csv"
    fetched_at = "2025-01-01T00:00:00Z"
    csv_dir.mkdir()
    (csv_dir / "a [1] 100%").write_text(
        f"game_id,action_id,fetched_at\n0000000001,1,{fetched_at}\n"
    )
    (csv_dir / "b").write_text(
        f'fetched_at,clock,x,action_id,game_id\n{fetched_at},"",,2,0000000001\n'
    )
    (csv_dir / "empty").touch()
    stream = read_feed_streams(spark, str(tmp_path), "csv")["action_feed"]
    # The reader must not load an entire file into a single column value.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        merged_df = actions.merge_actions(stream, store)
    assert collect_sorted_rows(merged_df, "game_id", "action_id", "clock") == [
        (1, 1, None),
        (1, 2, ""),
    ]


@pytest.fixture
def opened(monkeypatch):
    """Record (table name, bucket number) for each existing bucket read by a bucket-pruned scan."""
    original_scan = Table._scan_buckets
    scanned_buckets = set()

    def spy_scan(table, buckets):
        buckets = {partition.bucket for partition in table.partitions()}.intersection(
            buckets
        )
        scanned_buckets.update((table.spec.name, bucket) for bucket in buckets)
        return original_scan(table, buckets)

    monkeypatch.setattr(Table, "_scan_buckets", spy_scan)
    return scanned_buckets


def test_single_game_upsert_rewrites_at_most_one_bucket(spark, store, tmp_path, opened):
    def upsert_and_count_written_rows(*game_offsets, **kwargs):
        rows = FeedRows()
        table_dir = Path(store.folder, "newest_actions")
        for offset in game_offsets:
            add_tied_game(rows, 22_400_000 + offset, **kwargs)
        existing_files = set(table_dir.rglob("*.parquet"))
        opened.clear()
        feed_dir = rows.deliver(tmp_path / "feeds")
        QUERIES["stream_action_upserts"](spark, feed_dir, store_dir=store.folder)
        new_files = set(table_dir.rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    rows_per_game = 8
    assert upsert_and_count_written_rows(*range(200)) == 200 * rows_per_game
    assert (upsert_and_count_written_rows(200), len(opened)) == (rows_per_game, 1)
    assert (
        upsert_and_count_written_rows(100, fetched_at=LATE_FETCH_AT),
        len(opened),
    ) == (16 * rows_per_game, 1)
    assert store.table(actions.LATEST_ACTIONS).read().count() == 201 * rows_per_game


def test_small_batch_scans_only_affected_buckets(spark, store, tmp_path, opened):
    def ingest_games(*game_indices):
        rows = FeedRows()
        for game_idx in game_indices:
            rows.spells(10_000 * game_idx, HOME + game_idx % 5, range(5), 0, 10)
        feed_dir = rows.deliver(tmp_path / "feeds")
        return QUERIES["stream_lineup_minutes"](spark, feed_dir, store_dir=store.folder)

    ingest_games(*range(50))
    opened.clear()
    minutes_df = ingest_games(50)
    assert opened == {("arrived_spells", 500_000 // 128), ("lineup_minutes", HOME)}
    assert collect_sorted_rows(minutes_df, "games", "total_tenths") == [
        (10, 1000)
    ] * 4 + [(11, 1100)]
    assert "Join" not in minutes_df._jdf.queryExecution().optimizedPlan().toString()
