"""Predefined audit queries over a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stintwise.audits import feeds, lineups
from stintwise.operators.stacking import union_by_name
from stintwise.plans import stints
from stintwise.plans.league import League
from stintwise.plans.rotations import filter_full_lineup_segments
from stintwise.sources.stint_csv import accepted_stints, parse_stint_lines


def shared_lineups_by_game(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find lineups used by multiple teams in one game, checking the stint CSVs and rotations."""
    league = League.from_folder(spark, feed_dir)
    sources = {
        "csv": _read_imported_stints(league),
        "rotations": filter_full_lineup_segments(league.segments),
    }
    return union_by_name(
        *(
            lineups.find_shared_lineups_by_game(df).select(
                lit(source).alias("origin"), "*"
            )
            for source, df in sources.items()
        )
    )


def shared_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find lineups used by multiple teams in the union of computed and imported stints."""
    league = League.from_folder(spark, feed_dir)
    return lineups.find_shared_lineups(
        union_by_name(league.stints, _read_imported_stints(league))
    )


def stint_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count stints, games, teams and distinct lineups, per team and overall."""
    return lineups.profile_stints(League.from_folder(spark, feed_dir).stints)


def rating_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count how many stints with possessions are rated. Use ``sample_stints`` for a preview."""
    return lineups.compute_rating_coverage(
        League.from_folder(spark, feed_dir).stint_scores
    )


def sample_stints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sample ten stints with possessions for manual spot checks."""
    return lineups.sample_stints(League.from_folder(spark, feed_dir).stint_stats)


def lineups_missing_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count lineups per team that would show a blank name due to a missing player profile."""
    league = League.from_folder(spark, feed_dir)
    return lineups.find_lineups_missing_players(league.lineup_stats, league.players)


def missing_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find lineup players without a profile and count the affected stints for each."""
    league = League.from_folder(spark, feed_dir)
    return stints.missing_players(league.stints, league.players)


def feed_value_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count rows per action type and spells per team, before and after deduplication."""
    league = League.from_folder(spark, feed_dir)
    return feeds.count_feed_values(
        league.feeds["action_feed"], league.feeds["rotation_feed"]
    )


def game_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the teams in each game's actions to help identify unexpected or missing teams."""
    return feeds.get_game_teams(League.from_folder(spark, feed_dir).action_facts)


def rotation_faults(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report, per game and team, when and for how long the on-court player count is not five."""
    return feeds.rotation_faults(League.from_folder(spark, feed_dir).segments)


def clock_faults(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find actions whose clock is unparseable or out of order."""
    return feeds.clock_faults(League.from_folder(spark, feed_dir).action_facts)


def score_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile each team's box score with the point totals from its actions and stints."""
    league = League.from_folder(spark, feed_dir)
    return feeds.score_reconciliation(
        league.games, league.action_facts, league.stint_scores
    )


def constraint_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count rows that would violate a strict schema's foreign key or string length constraints."""
    league = League.from_folder(spark, feed_dir)
    return feeds.constraint_violations(
        league.actions, league.games, league.players, league.teams
    )


def _read_imported_stints(league: League) -> DataFrame:
    return accepted_stints(parse_stint_lines(league.feeds["stint_csv_lines"]))
