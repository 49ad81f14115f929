"""Tests for plan optimizations on large, skewed data: pruning, partial aggregation and salting."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
)

from stintwise.catalog import QUERIES
from stintwise.operators.ranges import NUM_RANGE_BUCKETS, UNBOUNDED, join_ranges
from stintwise.operators.running import with_preceding_aggregate
from stintwise.operators.salting import salted_join
from stintwise.plans.league import League
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from tests.compare import collect_sorted_rows
from tests.leagues import FeedRows, add_tied_game
from tests.settings import session_settings

HOT_ROWS = 200_000


@pytest.fixture
def league(spark, sample):
    return League.from_folder(spark, sample.feed_dir)


@pytest.fixture
def hot_key(spark):
    """Yield a DataFrame with a single hot key, with AQE partition coalescing disabled."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(HOT_ROWS).selectExpr(f"id div {HOT_ROWS} AS key", "id AS at")


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("view", ["stint_stats", "lineup_stats", "matchups"])
def test_views_avoid_python_udfs_and_broadcasts(league, plan_of, view):
    plan = plan_of(getattr(league, view))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)
    assert "description" not in plan


def test_duplicates_are_reduced_before_first_shuffle(league, plan_of):
    assert "Partial" in plan_of(league.actions).rpartition("Exchange")[2]
    assert "partial_max_by" in plan_of(league.action_facts).rpartition("Exchange")[2]
    assert "partial_sum" in plan_of(league.segments).rpartition("Exchange")[2]


@pytest.mark.parametrize("view", ["stint_stats", "lineup_stats", "matchups"])
def test_views_scan_action_feed_once(league, plan_of, view):
    df = getattr(league, view)
    df.collect()
    assert plan_of(df).partition("Initial Plan")[0].count("action_feed.parquet") == 1


def test_small_game_set_pushes_down_game_id_filter(league, plan_of):
    games = GameSet(league.schedule.orderBy("game_id").limit(3))
    plan = plan_of(League(league.feeds.for_games(games)).stints)
    assert len(re.findall(r"PushedFilters: \[[^\]]*Equal\w*\(game_id", plan)) == 2


def test_large_game_set_pushes_down_range_filter(spark, league, plan_of):
    games = GameSet(spark.range(22_400_001, 22_401_001).toDF("game_id"))
    plan = plan_of(League(league.feeds.for_games(games)).actions)
    assert (
        "GreaterThanOrEqual(game_id,0022400001), LessThanOrEqual(game_id,0022401000)"
        in plan
    )


def test_disjoint_game_id_ranges_are_pushed_down_separately(spark, league, plan_of):
    games = GameSet(
        spark.range(300).selectExpr("id % 20 * 100000 + id div 20 AS game_id")
    )
    pushed_filters = plan_of(games.prefilter(league.feeds["action_feed"])).partition(
        "PushedFilters"
    )[2]
    assert len(re.findall(r"LessThanOrEqual\(game_id,\d+00014\)", pushed_filters)) == 20


@pytest.mark.parametrize("name", ["best_lineups"])
def test_season_filter_is_pushed_down_to_all_large_feed_scans(
    spark, sample, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample.feed_dir, season="2023-24"))
    scans = re.findall(r"(?:action|rotation)_feed.parquet.*PushedFilters: (.*)", plan)
    assert scans
    assert all("GreaterThanOrEqual(game_id" in filters for filters in scans)


def test_replay_avoids_python_udfs(spark, sample, plan_of):
    plan = plan_of(QUERIES["replay_substitutions"](spark, sample.feed_dir))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_range_join_distributes_hot_key_across_partitions(spark, hot_key):
    unbounded_range_df = spark.createDataFrame(
        [(0, 0, UNBOUNDED)], "key long, low long, high long"
    )
    joined_df = join_ranges(
        unbounded_range_df, hot_key, ["key"], first="low", last="high", point="at"
    )
    assert joined_df.count() == HOT_ROWS
    assert largest_partition_share(joined_df) < 1 / 3

    unmatched_df = join_ranges(
        unbounded_range_df,
        hot_key.limit(0),
        ["key"],
        first="low",
        last="high",
        point="at",
        how="left",
    )
    assert unmatched_df.count() == NUM_RANGE_BUCKETS


def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "unused")], "key long, name string"
    )
    joined_df = salted_join(hot_key, lookup_df, "key", spread_by="at")
    assert collect_sorted_rows(joined_df.groupBy("name").count()) == [("hot", HOT_ROWS)]
    assert largest_partition_share(joined_df) < 1 / 3


def test_running_sum_distributes_hot_key_across_partitions(hot_key):
    running_sum_df = with_preceding_aggregate(
        hot_key, "rows", F.sum, lit(1), key="key", order="at", block_bits=10
    )
    correct_df = running_sum_df.where("coalesce(rows, 0) = at")
    assert correct_df.count() == HOT_ROWS
    assert largest_partition_share(correct_df) < 1 / 3


def test_heavy_duplication_does_not_change_lineup_stats(spark):
    feeds = add_tied_game(FeedRows(), 1).feeds(spark)

    def duplicate_feed(name):
        duplicated_df = feeds[name].withColumn(
            "copy", explode(sequence(lit(1), lit(10_000)))
        )
        return duplicated_df.withColumn(
            "fetched_at", timestamp_seconds(col("copy") % 5000)
        )

    assert collect_sorted_rows(
        League(Feeds(duplicate_feed)).lineup_stats
    ) == collect_sorted_rows(League(feeds).lineup_stats)
