"""Tests for file I/O, including lossless round trips in every supported format."""

import csv
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from stintwise.sources.feeds import Feeds
from stintwise.sources.files import FILE_FORMATS, export_csv, read_files, write_files
from stintwise.sources.schemas import FEED_SCHEMAS
from stintwise.sources.scratch import Workspace, get_shared_folder
from stintwise.sources.stint_csv import parse_stint_lines, read_stint_lines
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.leagues import EDGE_CASE_TEXTS


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_all_feeds_round_trip(spark, odd, tmp_path, file_format):
    feeds = Feeds.from_folder(spark, odd.feed_dir)
    reloaded_feeds = Feeds.from_folder(spark, str(tmp_path), file_format)
    for name in FEED_SCHEMAS:
        feeds.write(name, str(tmp_path), file_format)
        assert_same_rows(reloaded_feeds[name], odd[name])


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_columns_resolve_by_name_and_missing_columns_are_null(
    spark, tmp_path, file_format
):
    source_df = spark.createDataFrame(
        [("Lee", "x", 7)], "last_name string, extra string, id long"
    )
    write_files(source_df, str(tmp_path), file_format)
    result_df = read_files(
        spark, str(tmp_path), FEED_SCHEMAS["player_list"], file_format
    )
    assert result_df.schema == FEED_SCHEMAS["player_list"]
    assert collect_sorted_rows(result_df) == [(7, None, "Lee", None)]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a [1] 100%.csv").write_text("id,last_name\n1,Lee\n")
    (tmp_path / "b.csv").write_text("first_name,is_active,id\nKai,true,2\n")
    (tmp_path / "empty.csv").touch()
    result_df = read_files(spark, str(tmp_path), FEED_SCHEMAS["player_list"], "csv")
    assert collect_sorted_rows(result_df) == [
        (1, None, "Lee", None),
        (2, "Kai", None, True),
    ]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_empty_feed_round_trips(spark, empty, tmp_path, file_format):
    Feeds.from_folder(spark, empty.feed_dir).write(
        "action_feed", str(tmp_path), file_format
    )
    reloaded_feeds = Feeds.from_folder(spark, str(tmp_path), file_format)
    assert_same_rows(reloaded_feeds["action_feed"], empty["action_feed"])


@pytest.mark.parametrize(
    ("file_format", "text"), [("csv", "id\nseven\n"), ("json", '{"id": ')]
)
def test_read_fails_on_malformed_record(spark, tmp_path, file_format, text):
    # The malformed records are synthetic test data.
    (tmp_path / "part").write_text(text)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_files(
            spark, str(tmp_path), FEED_SCHEMAS["player_list"], file_format
        ).collect()


def test_export_writes_sorted_standard_csv_and_overwrites_only_target(spark, tmp_path):
    target = tmp_path / "names.csv"
    unrelated_file = tmp_path / "other.txt"
    unrelated_file.write_text("keep me")
    report = spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS))[::-1], "rank_no int, name string"
    )
    export_csv(report.limit(2), str(target), "rank_no")
    export_csv(report, str(target), "rank_no")

    with target.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == ["rank_no", "name"]
    assert [name for _, name in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert collect_sorted_rows(
        read_files(spark, str(target), report.schema, "csv")
    ) == collect_sorted_rows(report)
    assert unrelated_file.read_text() == "keep me"


def test_stint_files_are_read_line_by_line(spark, tmp_path):
    stint_line = "1,2,1,3,9,12.5,30,4,100,2,10,any"
    (tmp_path / "a.csv").write_text(
        f"game_id,team_id\n{stint_line}\n{stint_line}\nnot a stint\n"
    )
    parsed_df = parse_stint_lines(read_stint_lines(spark, str(tmp_path)))
    sorted_rows = collect_sorted_rows(
        parsed_df, "line_id", "file_name", "status", "lineup_hash"
    )
    assert [row[1:] for row in sorted_rows] == [
        ("a.csv", "header", None),
        ("a.csv", "ok", "2-4-10-30-100"),
        ("a.csv", "repeat", None),
        ("a.csv", "bad", None),
    ]


def test_workspace_cleans_up_only_its_own_directory(spark):
    with Workspace(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Workspace(spark) as inner:
            inner_df = inner.keep(spark.range(3))
        assert outer_df.count() == 3
        with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
            inner_df.count()


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_files_are_compressed(spark, tmp_path, file_format):
    df = spark.range(5000).selectExpr("id", "repeat('Lee ', 25) AS last_name")
    write_files(df, str(tmp_path), file_format)
    assert sum(file.stat().st_size for file in tmp_path.glob("part-*")) < 5000 * 100 / 5
    assert collect_sorted_rows(
        read_files(spark, str(tmp_path), df.schema, file_format)
    ) == collect_sorted_rows(df)
