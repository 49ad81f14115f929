"""Tests for stored tables: atomic writes and stable surrogate keys."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from stintwise.sources import game_set
from stintwise.sources.game_set import GameSet
from stintwise.sources.namespace import BUCKET_SCALE_SETTING, Namespace
from stintwise.sources.schemas import LONG, TEXT, build_schema
from stintwise.sources.store import Store
from stintwise.sources.table import ConcurrentWriteError, TableSpec
from tests.compare import collect_sorted_rows
from tests.settings import session_settings

NOTES = TableSpec(
    "notes",
    build_schema(note_id=LONG, game_id=LONG, place=LONG, text=TEXT),
    key=("game_id", "place"),
    serial="note_id",
    replaced_by=("game_id",),
)
BUCKETED_NOTES = replace(NOTES, games_per_bucket=10)
VALUE_COLUMNS = ("game_id", "place", "text")


@pytest.fixture
def table(store):
    return store.table(NOTES)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "game_id long, place long, text string"
    )


@pytest.fixture
def watch(spark, store, monkeypatch):
    """Return a helper that runs a write and snapshots the text column after each ALTER TABLE."""

    def capture_snapshots(write_fn):
        snapshots, original_sql = [], spark.sql

        def spy_sql(statement):
            result = original_sql(statement)
            if statement.startswith("ALTER TABLE"):
                snapshots.append(
                    [
                        text
                        for (text,) in collect_sorted_rows(
                            store.relation("notes"), "text"
                        )
                    ]
                )
            return result

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", spy_sql)
            write_fn()
        return snapshots

    return capture_snapshots


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().schema == NOTES.schema
    assert table.read().isEmpty()


def test_overlapping_batches_insert_each_key_once_with_stable_id(table, notes):
    table.insert_absent(notes((1, 1, "first"), (1, 2, None)))
    initial_rows = collect_sorted_rows(table.read())
    table.insert_absent(notes((1, 1, "ignored")))
    inserted_df = table.insert_absent(notes((1, 2, "ignored"), (2, 1, "")))

    assert collect_sorted_rows(inserted_df, *VALUE_COLUMNS) == [(2, 1, "")]
    assert collect_sorted_rows(table.read()) == initial_rows + collect_sorted_rows(
        inserted_df
    )
    assert len(set(collect_sorted_rows(table.read(), "note_id"))) == 3
    assert collect_sorted_rows(table.read(with_load_no=True), "load_no") == [
        (1,),
        (1,),
        (3,),
    ]


def test_replace_overwrites_and_deletes_whole_games(table, notes):
    table.append(notes((1, 1, "old"), (1, 2, "old"), (2, 1, "old"), (3, 1, "stays")))
    before_df = table.read()
    table.replace(notes((1, 0, ""), (2, 0, "")), notes((1, 5, "new")))
    assert collect_sorted_rows(table.read(), *VALUE_COLUMNS) == [
        (1, 5, "new"),
        (3, 1, "stays"),
    ]

    table.insert_absent(notes((2, 1, "back")))
    assert collect_sorted_rows(table.read(), "text") == [
        ("back",),
        ("new",),
        ("stays",),
    ]
    assert collect_sorted_rows(before_df) == collect_sorted_rows(table.read())


def test_failed_write_leaves_table_unchanged(table, notes):
    table.append(notes((1, 1, "kept")))
    failing_expr = when(col("place") == 2, raise_error("lost")).otherwise("half")
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(notes((2, 1, ""), (2, 2, "")).withColumn("text", failing_expr))
    assert collect_sorted_rows(table.read(), "text") == [("kept",)]


def test_write_without_commit_marker_is_ignored(spark, store, table, notes):
    table.append(notes((1, 1, "unfinished")))
    next(Path(store.folder).glob("notes/*/_COMMITTED")).unlink()
    table = Store(spark, store.folder).table(NOTES)
    table.insert_absent(notes((1, 1, "again")))
    assert collect_sorted_rows(table.read(with_load_no=True), "text", "load_no") == [
        ("again", 1)
    ]
    assert len(table.unused_folders()) == 1


def test_compact_preserves_rows_and_clear_preserves_files(store, table, notes):
    table.append(notes((1, 1, "a"), (2, 1, "b")))
    table.upsert(notes((1, 2, "c")))
    table.append(notes((3, 1, "d")))
    rows_before = collect_sorted_rows(table.read(with_load_no=True))
    table.compact()
    assert collect_sorted_rows(table.read(with_load_no=True)) == rows_before
    assert (len(table.partitions()), len(table.unused_folders())) == (1, 3)

    files_before = set(Path(store.folder).rglob("*.parquet"))
    table.clear()
    assert table.read().isEmpty()
    assert set() < files_before <= set(Path(store.folder).rglob("*.parquet"))


def test_ids_are_never_reused(table, notes):
    first_id = table.append(notes((1, 1, "a"))).first().note_id
    table.clear()
    assert table.append(notes((1, 1, "a"))).first().note_id > first_id


def test_replace_rewrites_only_affected_buckets_atomically(spark, store, notes):
    table = store.table(BUCKETED_NOTES)
    table.append(notes((1, 1, "old"), (2, 1, "stays"), (15, 1, "goes"), (25, 1, "far")))
    initial_rows = collect_sorted_rows(table.read())
    unchanged_partition = table.partitions()[-1]
    changed_games = GameSet(notes((1, 0, ""), (15, 0, ""), (26, 0, "")))
    inserted_df = table.replace(changed_games, notes((1, 2, "new"), (26, 1, "beside")))
    assert collect_sorted_rows(inserted_df, "text") == [("beside",), ("new",)]
    assert collect_sorted_rows(table.read(), "text") == [
        ("beside",),
        ("far",),
        ("new",),
        ("stays",),
    ]
    assert unchanged_partition in table.partitions()
    assert len(table.unused_folders()) == 2
    assert "Join" not in table.read()._jdf.queryExecution().optimizedPlan().toString()

    max(Path(store.folder).glob("notes/*/_COMMITTED")).unlink()
    table = Store(spark, store.folder).table(BUCKETED_NOTES)
    assert (table.version, collect_sorted_rows(table.read())) == (1, initial_rows)


def test_write_interrupted_before_catalog_update_is_recovered(
    spark, store, notes, monkeypatch
):
    table = store.table(NOTES)
    table.append(notes((1, 1, "old"), (2, 1, "stays")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Namespace, "exchange", lambda *_: 1 / 0)
        table.upsert(notes((1, 1, "new")))
    assert collect_sorted_rows(store.relation("notes"), "text") == [
        ("old",),
        ("stays",),
    ]
    assert collect_sorted_rows(
        Store(spark, store.folder).table(NOTES).read(), "text"
    ) == [("new",), ("stays",)]


def test_sql_readers_see_all_buckets_during_upsert(store, notes, watch):
    table = store.table(BUCKETED_NOTES)
    table.append(notes((1, 1, "a old"), (2, 1, "b"), (15, 1, "c old")))
    snapshots = watch(lambda: table.upsert(notes((1, 1, "a new"), (15, 1, "c new"))))
    assert {"".join(text[0] for text in snapshot) for snapshot in snapshots} == {"abc"}
    assert snapshots[-1] == ["a new", "b", "c new"]


def test_sql_readers_see_no_duplicates_when_game_changes_season(
    spark, store, notes, watch
):
    def write_schedule(*seasons):
        schedule_df = spark.createDataFrame(
            list(enumerate(seasons)), "game_id long, season string"
        )
        store.game_schedule.overwrite(schedule_df)
        return GameSet(schedule_df)

    table = store.table(replace(BUCKETED_NOTES, dated=True))
    write_schedule("early", "late")
    table.append(notes((0, 1, "a"), (1, 1, "b")))
    rescheduled_games = write_schedule("late", "early")
    assert all(
        len(set(snapshot)) == len(snapshot)
        for snapshot in watch(lambda: table.redate(rescheduled_games))
    )
    assert collect_sorted_rows(store.relation("notes"), "text", "season") == [
        ("a", "late"),
        ("b", "early"),
    ]


def test_interrupted_partition_swap_is_completed_by_next_job(
    spark, store, notes, monkeypatch
):
    table = store.table(NOTES)
    original_sql = spark.sql
    table.append(notes((1, 1, "old"), (2, 1, "stays")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            spark,
            "sql",
            lambda statement: (
                1 / 0 if "RENAME" in statement else original_sql(statement)
            ),
        )
        table.upsert(notes((1, 1, "new")))
    assert collect_sorted_rows(store.relation("notes"), "text") == [
        ("new",),
        ("stays",),
    ]
    assert collect_sorted_rows(
        Store(spark, store.folder).table(NOTES).added_after(1), "text"
    ) == [("new",)]


def test_partition_swap_is_idempotent(store, table, notes):
    table.append(notes((1, 1, "old")))
    stale_partitions = {
        name for (name,) in store.namespace.partitions("notes").collect()
    }
    table.upsert(notes((1, 1, "new")))
    table._exchange(stale_partitions)
    assert collect_sorted_rows(store.relation("notes"), "text") == [("new",)]


def test_commit_is_rejected_after_concurrent_write(spark, store, table, notes):
    pending_write = table.prepare(notes((1, 1, "slow")))
    Store(spark, store.folder).table(NOTES).append(notes((2, 1, "fast")))
    with pytest.raises(ConcurrentWriteError):
        table.commit(pending_write)
    assert collect_sorted_rows(table.read(), "text") == [("fast",)]

    table.append(notes((1, 1, "slow")))
    assert len(set(collect_sorted_rows(table.read(), "note_id"))) == 2


def test_new_catalog_recovers_rows_and_bucket_width_from_storage(
    spark, tmp_path, notes
):
    store_dir = str(tmp_path / "it's 100% ours")
    with session_settings(spark, {BUCKET_SCALE_SETTING: "3"}):
        original_table = Store(spark, store_dir).table(BUCKETED_NOTES)
    original_table.append(notes((1, 1, "a"), (29, 1, "b"), (30, 1, "c")))
    original_table.delete(notes((1, 0, "")))
    spark.sql(f"DROP DATABASE {Store(spark, store_dir).namespace.database} CASCADE")
    recovered_table = Store(spark, store_dir, database="elsewhere").table(
        BUCKETED_NOTES
    )
    assert collect_sorted_rows(
        recovered_table.read(GameSet(notes((29, 0, "")))), "text"
    ) == [("b",)]
    assert collect_sorted_rows(
        spark.sql("SELECT bucket, text FROM elsewhere.notes")
    ) == [(0, "b"), (1, "c")]


@pytest.mark.parametrize("ranges", [1, 2, 32])
def test_game_set_filters_same_rows_for_any_scan_range_limit(
    spark, notes, monkeypatch, ranges
):
    monkeypatch.setattr(game_set, "SCAN_RANGES", ranges)
    games = GameSet(notes((1, 1, ""), (1, 2, ""), (9_999_999_999, 1, "")))
    padded_ids_df = spark.createDataFrame(
        [("0000000001",), ("0000000002",), ("9999999999",)], ["game_id"]
    )
    assert collect_sorted_rows(games.restrict(padded_ids_df)) == [
        ("0000000001",),
        ("9999999999",),
    ]
    assert collect_sorted_rows(
        games.restrict(notes((1, 7, "in"), (2, 7, "out"))), "text"
    ) == [("in",)]
    assert games
    assert not GameSet(padded_ids_df.limit(0))
