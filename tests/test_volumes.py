"""Tests for shuffle volume, write volume and task size."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import count, expr

from stintwise import session
from stintwise.catalog import QUERIES
from stintwise.jobs import loads
from stintwise.operators.parts import GamePartitioner
from stintwise.operators.ranges import join_ranges, point_bucket_sql
from stintwise.plans.league import League
from stintwise.plans.stints import with_nearest_action
from stintwise.sources import namespace, scratch
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from stintwise.sources.store import Store
from stintwise.streaming.monitoring import ARRIVED_DELIVERIES
from stintwise.streaming.runner import read_feed_streams
from stintwise.substitutions.inference import infer_stints
from tests.compare import collect_sorted_rows
from tests.leagues import HOME, LATE_FETCH_AT, FeedRows, add_tied_game
from tests.settings import session_settings
from tests.usage import usage_of

TEXT_BYTES = 1_600_000
# These action IDs span multiple bitmap words, blocks and buckets within one game.
SPARSE_IDS = (-(2**40), -1, 0, 63, 64, 2**14, 2**18, 2**18 + 2**14, 2**62)


@pytest.fixture(scope="module")
def wordy(tmp_path_factory):
    """Write two games whose 16 descriptions dominate the data size and resist shuffle compression."""
    rows = add_tied_game(add_tied_game(FeedRows(), 1), 20)
    rng = random.Random(0)
    for action in rows.rows["action_feed"]:
        action["description"] = rng.randbytes(TEXT_BYTES // 32).hex()
    return rows.write(tmp_path_factory.mktemp("wordy"))


def test_daily_volume_shuffles_far_fewer_rows_than_it_counts(spark, tmp_path):
    rows = FeedRows()
    edge_case_ids = (-(2**63), -65, -1, 2**63 - 1)
    for action_id in (*range(6400), *edge_case_ids, *edge_case_ids):
        rows.action(1, action_id, 0)
    with usage_of(spark) as usage:
        volume_df = QUERIES["stream_daily_volume"](spark, rows.deliver(tmp_path))
    assert collect_sorted_rows(
        volume_df, "raw_rows", "deliveries", "repeats", "games"
    ) == [(6408, 6404, 4, 1)]
    assert 0 < usage.shuffled_rows < 1600


def test_overlapping_loads_shuffle_descriptions_once(spark, store, wordy):
    with usage_of(spark) as usage:
        loads.load_play_by_play(Feeds.from_folder(spark, wordy), store)
        loads.load_play_by_play(Feeds.from_folder(spark, wordy), store)
    assert store.play_by_play.read().count() == 16
    assert 0 < usage.shuffled_bytes < 1.5 * TEXT_BYTES


def test_load_inserts_only_missing_actions_with_sparse_ids(spark, store):
    rows, existing_ids = FeedRows(), SPARSE_IDS[::2]
    for action_id in existing_ids:
        rows.action(1, action_id, 0, description="early")
    loads.load_play_by_play(rows.feeds(spark), store)
    keys = [(game_id, action_id) for game_id in (1, 2) for action_id in SPARSE_IDS]
    for key in keys:
        rows.action(*key, 0, description="late", fetched_at=LATE_FETCH_AT)
    loads.load_play_by_play(rows.feeds(spark), store)
    stored_rows = collect_sorted_rows(
        store.play_by_play.read(), "game_id", "action_id", "description"
    )
    assert sorted(stored_rows) == [
        (g, a, "early" if g == 1 and a in existing_ids else "late") for g, a in keys
    ]


def test_large_initial_load_increases_bucket_width_for_all_readers(
    spark, store, wordy, monkeypatch
):
    monkeypatch.setattr(namespace, "GAMES_PER_SCALE_STEP", 1)
    loads.load_play_by_play(Feeds.from_folder(spark, wordy), Store(spark, store.folder))
    assert len(store.play_by_play.partitions()) == 1
    assert (
        store.play_by_play.read(GameSet(spark.range(20, 21).toDF("game_id"))).count()
        == 8
    )


def test_nearest_action_adds_one_shuffle_for_prepartitioned_actions(spark):
    action_rows = [
        (1, base_id + tenths // 10, tenths)
        for base_id in SPARSE_IDS
        for tenths in (10, 30)
    ]
    actions_df = spark.createDataFrame(
        action_rows, "game_id long, action_id long, tenths_into_game long"
    )
    changes_df = spark.range(0, 45, 5).selectExpr("1L AS game_id", "id AS start_tenths")
    with usage_of(spark) as usage:
        actual = with_nearest_action(
            changes_df, GamePartitioner().deal(actions_df)
        ).collect()
    assert sorted(actual) == sorted(
        with_nearest_action(changes_df, actions_df).collect()
    )
    assert usage.shuffled_rows <= 2 * len(action_rows) + len(actual)


@pytest.mark.parametrize(("tasks", "files"), [(2, 2), (20, 1)])
def test_append_in_place_shuffles_only_fragmented_input(spark, store, tasks, files):
    input_df = spark.range(0, 100, 1, tasks).selectExpr(
        "id % 4 AS game_id", "id AS action_id"
    )
    stored_df = store.table(ARRIVED_DELIVERIES).append_in_place(input_df)
    assert collect_sorted_rows(stored_df, *input_df.columns) == collect_sorted_rows(
        input_df
    )
    assert len(list(Path(store.folder).rglob("*.parquet"))) == files


def test_infer_stints_merges_split_game_without_shuffling_descriptions(spark):
    rows, rng = FeedRows(), random.Random(0)
    for player_id in range(1, 6):
        rows.add(
            "player_box_feed",
            game_id=1,
            team_id=HOME,
            person_id=player_id,
            start_position="G",
        )
    for action_id in SPARSE_IDS:
        text = rng.randbytes(TEXT_BYTES // 18).hex()
        rows.action(1, action_id, 20, HOME, "Rebound", person_id=1, description=text)
    with usage_of(spark) as usage:
        actual = collect_sorted_rows(
            infer_stints(League(rows.feeds(spark))), "start_num", "lineup_hash"
        )
    assert actual == [(min(SPARSE_IDS), "1-2-3-4-5")]
    assert 0 < usage.shuffled_bytes < TEXT_BYTES / 4


def test_group_by_point_reuses_range_join_partitioning(spark):
    ranges_df = spark.createDataFrame([(0, 0, 9)], "key long, low long, high long")
    points_df = spark.range(1000).selectExpr("id % 2 AS key", "id AS at")
    joined_df = join_ranges(
        ranges_df, points_df, ["key"], first="low", last="high", point="at", how="right"
    )
    by_point = joined_df.withColumn("lane", expr(point_bucket_sql("at"))).groupBy(
        "key", "at", "lane"
    )
    with usage_of(spark) as usage:
        match_counts = by_point.agg(count("low")).drop("lane").collect()
    assert sorted(match_counts) == sorted(
        (point % 2, point, point in range(0, 10, 2)) for point in range(1000)
    )
    assert usage.shuffled_rows == 1001


SORTING_QUERIES = [
    "current_actions",
    "untyped_actions",
    "clock_faults",
]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Write 12 files per feed; Spark counts each as 4 MB when planning input partitions."""
    feed_dir = tmp_path_factory.mktemp("many")
    for game_id in range(12):
        add_tied_game(FeedRows(), game_id).deliver(feed_dir)
    return str(feed_dir)


@pytest.mark.parametrize("name", SORTING_QUERIES)
@pytest.mark.parametrize(("is_chosen", "tasks"), [(False, 3), (True, 1)])
def test_input_partitions_are_small_unless_user_configured(
    spark, many_files, name, is_chosen, tasks
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": "1", max_bytes_key: "1g"}
    ):
        if not is_chosen:
            spark.conf.unset(max_bytes_key)
        QUERIES[name](spark, many_files)
        scan_df = spark.read.parquet(f"{many_files}/action_feed.parquet")
        assert scan_df.rdd.getNumPartitions() == tasks


def test_lineup_ratings_retain_only_final_checkpoint(
    spark, wordy, tmp_path, monkeypatch
):
    # Use a test config key because Spark's checkpoint setting cannot be changed at runtime.
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.stintwise.test.folder")
    with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
        ratings_df = QUERIES["true_lineup_ratings"](spark, wordy)
    assert len(list(tmp_path.glob("*/*"))) == 1
    assert sum(row.points_scored for row in ratings_df.collect()) == 20


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Return a session with one shuffle partition that treats a few kilobytes as a large feed."""
    monkeypatch.setattr(session, "FEED_BYTES_PER_PARTITION", 1024, raising=False)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return new_session


@pytest.fixture(scope="module")
def many_games(tmp_path_factory):
    """Write 50 games of eight actions each, with IDs too far apart to share a partition key."""
    rows = FeedRows()
    for game_idx in range(50):
        add_tied_game(rows, 16 * game_idx)
    return rows.write(tmp_path_factory.mktemp("games"))


def test_large_feed_is_deduplicated_in_more_tasks_than_session_default(
    one_partition, many_games
):
    with usage_of(one_partition) as usage:
        assert (
            len(QUERIES["current_actions"](one_partition, many_games).collect()) == 400
        )
    assert 0 < usage.most_rows_per_task <= 100


def test_shuffles_respect_user_configured_partition_count(one_partition, many_games):
    one_partition.conf.set(session.PARTITIONS_SETTING, "2")
    assert (
        QUERIES["current_actions"](one_partition, many_games).rdd.getNumPartitions()
        == 2
    )


def test_shuffle_partitions_are_tuned_for_largest_feed(one_partition):
    for num_partitions in (3, 7, 5):
        session.tune_shuffle_partitions(
            one_partition, num_partitions * session.FEED_BYTES_PER_PARTITION
        )
    assert one_partition.conf.get(session.PARTITIONS_SETTING) == "7"


def test_large_stream_backlog_increases_shuffle_partitions(one_partition, many_games):
    assert read_feed_streams(one_partition, many_games)["action_feed"].isStreaming
    assert int(one_partition.conf.get(session.PARTITIONS_SETTING)) >= 4


def test_untyped_actions_query_does_not_shuffle_typed_action_descriptions(spark, wordy):
    with usage_of(spark) as usage:
        assert QUERIES["untyped_actions"](spark, wordy).collect() == []
    assert 0 < usage.shuffled_bytes < TEXT_BYTES / 100


def test_untyped_actions_query_filters_on_latest_version(spark, tmp_path):
    rows = FeedRows()
    for action_id, (old_type, new_type) in enumerate(
        [("", "Foul"), ("Foul", ""), ("", None), ("", "")]
    ):
        rows.action(1, action_id, 0, action_type=old_type, description="early")
        rows.action(1, action_id, 0, action_type=new_type, fetched_at=LATE_FETCH_AT)
    untyped_df = QUERIES["untyped_actions"](spark, rows.write(tmp_path))
    assert collect_sorted_rows(untyped_df, "action_id", "description") == [
        (1, None),
        (3, None),
    ]


def test_clock_errors_forward_fill_time_across_blocks_without_extra_sort(
    spark, tmp_path
):
    rows, block_size = FeedRows(), 2**16
    for action_id, second in (
        (1, 90),
        (2, 50),
        (2 * block_size, 40),
        (3 * block_size, 45),
    ):
        rows.action(1, action_id, second)
    for action_id in (0, 3, block_size):
        rows.action(1, action_id, 0, clock=None)
    with usage_of(spark) as usage:
        errors_df = QUERIES["clock_faults"](spark, rows.write(tmp_path))
        actual = sorted(
            collect_sorted_rows(errors_df, "action_id", "fault", "previous_tenths")
        )
    assert actual == [
        (0, "untimed", None),
        (2, "backwards", 900),
        (3, "untimed", 500),
        (block_size, "untimed", 500),
        (2 * block_size, "backwards", 500),
    ]
    assert usage.plans
    assert not any("SortAggregate" in plan for plan in usage.plans)
