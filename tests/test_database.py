"""Tests for the dashboard database, using Derby embedded in Spark's JVM. No server is started."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from stintwise.jobs.publish import publish_views, store_unvalidated
from stintwise.sources.database import Database
from stintwise.sources.store import GAMES, LINEUP_STINTS, TEAMS
from tests.compare import collect_sorted_rows


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def create_games_with_stints(spark, duration_secs, first_id):
    """Create six games with two stints each of the given duration. Stint IDs start at ``first_id``."""
    stints = spark.range(12).selectExpr(
        f"id + {first_id} AS stint_id",
        "id div 2 AS game_id",
        "id % 2 AS team_id",
        "0L AS start_tenths",
        f"{duration_secs}L AS duration_secs",
    )
    games = spark.range(6).selectExpr("id AS game_id", f"{duration_secs} AS home_score")
    return {
        GAMES: games.to(GAMES.schema),
        LINEUP_STINTS: stints.to(LINEUP_STINTS.schema),
    }


def test_task_retry_after_commit_creates_no_duplicates(spark, database, monkeypatch):
    teams = spark.createDataFrame([(n, "Team", None) for n in range(9)], TEAMS.schema)
    original_insert, attempts = Database._insert, []

    def insert_after_unacknowledged_commit(self, spec, rows):
        attempts.append(spec.name)
        if len(attempts) == 1:
            original_insert(self, spec, teams.limit(2))
            rows = teams
        original_insert(self, spec, rows)

    database.create_if_absent(TEAMS)
    monkeypatch.setattr(Database, "_insert", insert_after_unacknowledged_commit)
    database.insert_absent(TEAMS, teams)
    assert len(attempts) > 1
    assert collect_sorted_rows(database.read(TEAMS)) == collect_sorted_rows(teams)


def test_persistent_insert_failure_is_raised(spark, database):
    database.create_if_absent(TEAMS)
    with pytest.raises(Py4JJavaError):
        database.insert_absent(
            TEAMS, spark.createDataFrame([(1, "a", "a")] * 2, TEAMS.schema)
        )


def test_from_session_requires_jdbc_url(spark):
    with pytest.raises(RuntimeError, match="spark.stintwise.jdbc.url"):
        Database.from_session(spark)
