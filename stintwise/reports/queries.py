"""Query entry points that build each report from a feed directory."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from stintwise.operators.parts import GamePartitioner
from stintwise.plans import possessions
from stintwise.plans.league import League
from stintwise.plans.rotations import rotation_starters
from stintwise.reports import slicers as slicing
from stintwise.reports import (
    efficiency,
    estimates,
    labels,
    leaderboards,
    measures,
    players,
    results,
    situations,
    splits,
)
from stintwise.reports.slicers import Slicers, sliced_lineups
from stintwise.sources.feeds import Feeds
from stintwise.sources.scratch import Workspace, checkpointed


def best_lineups(
    spark: SparkSession, feed_dir: str, **slicers: Unpack[Slicers]
) -> DataFrame:
    """Return the top 10 lineups by net rating, with a default minimum of 20 minutes."""
    min_minutes = slicers.pop("min_minutes", leaderboards.BEST_LINEUP_MINUTES)
    lineups = sliced_lineups(League.from_folder(spark, feed_dir), **slicers)
    return leaderboards.best_lineups(lineups, min_minutes)


def most_used_lineups(
    spark: SparkSession, feed_dir: str, **slicers: Unpack[Slicers]
) -> DataFrame:
    """Return the top 10 lineups by minutes played, with ratings."""
    lineups = sliced_lineups(League.from_folder(spark, feed_dir), **slicers)
    return leaderboards.most_used_lineups(lineups)


def top_plus_minus(
    spark: SparkSession, feed_dir: str, **slicers: Unpack[Slicers]
) -> DataFrame:
    """Return the top 15 lineups by total plus-minus, with team names."""
    league = League.from_folder(spark, feed_dir)
    return leaderboards.top_plus_minus(sliced_lineups(league, **slicers), league.teams)


def filtered_leaderboards(
    spark: SparkSession, feed_dir: str, **slicers: Unpack[Slicers]
) -> DataFrame:
    """Build the three lineup leaderboards per season and team, with a default two-game minimum."""
    return slicing.filtered_leaderboards(League.from_folder(spark, feed_dir), **slicers)


def top_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top 10 players by on-court net rating."""
    return leaderboards.top_players(League.from_folder(spark, feed_dir).player_stats)


def lineup_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each lineup with its player names, display label and team name."""
    league = League.from_folder(spark, feed_dir)
    return labels.lineup_labels(league.lineup_stats, league.players, league.teams)


def team_lineup_measures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the dashboard's lineup measures per team and league-wide."""
    return measures.team_lineup_measures(
        League.from_folder(spark, feed_dir).lineup_stats
    )


def position_measures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute mean impact, mean net rating and total minutes per position."""
    return measures.position_measures(League.from_folder(spark, feed_dir).player_stats)


def summary_cards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics: lineups used, mean net rating and games analyzed."""
    league = League.from_folder(spark, feed_dir)
    return measures.summary_cards(league.game_totals, league.games)


def rating_quadrants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Classify each lineup by offensive and defensive rating relative to the league average."""
    league = League.from_folder(spark, feed_dir)
    return efficiency.rating_quadrants(league.lineup_stats, league.teams)


def win_loss_record(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's wins and losses, and the dashboard's win percentage."""
    return results.win_loss_record(League.from_folder(spark, feed_dir).game_summary)


def wins_vs_losses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each lineup's usage and mean game plus-minus in wins and losses."""
    return results.wins_vs_losses(League.from_folder(spark, feed_dir).game_summary)


def close_game_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return lineup performance in games decided by five points or fewer."""
    return results.close_game_lineups(League.from_folder(spark, feed_dir).game_summary)


def player_game_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each player's plus-minus by game date, with a running total per season."""
    league = League.from_folder(spark, feed_dir)
    return players.player_game_trend(league.stint_scores, league.schedule)


def player_on_off(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare team performance with each player on and off court, per season."""
    league = League.from_folder(spark, feed_dir)
    return players.player_on_off(league.stint_scores, league.schedule)


def player_pair_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute shared playing time, plus-minus and net rating for each pair of teammates."""
    return players.player_pair_stats(League.from_folder(spark, feed_dir).stint_scores)


def shooting_and_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each player's true shooting percentage and usage rate."""
    league = League.from_folder(spark, feed_dir)
    return players.shooting_and_usage(league.stints, league.action_facts)


def blocks_and_steals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count each player's blocks and steals, parsed from the descriptions of untyped actions."""
    return players.blocks_and_steals(League.from_folder(spark, feed_dir).actions)


def season_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each team's lineup usage and net rating across seasons."""
    league = League.from_folder(spark, feed_dir)
    return splits.season_comparison(league.stint_scores, league.schedule)


def playoff_splits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each lineup's playoff and regular-season performance."""
    league = League.from_folder(spark, feed_dir)
    return splits.playoff_splits(league.stint_scores, league.schedule)


def rest_day_splits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each team's net rating by days of rest, including back-to-back games."""
    league = League.from_folder(spark, feed_dir)
    return splits.rest_day_splits(league.stint_scores, league.games, league.schedule)


def lineup_vs_opponent(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each lineup's performance by opposing team."""
    league = League.from_folder(spark, feed_dir)
    return splits.lineup_vs_opponent(league.stints, league.action_facts)


def starters_vs_bench(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each team's starting, mixed and bench lineups, by the number of starters on court."""
    league = League.from_folder(spark, feed_dir)
    starters = rotation_starters(league.feeds["rotation_feed"])
    return splits.starters_vs_bench(league.stint_scores, starters)


def clutch_time_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each lineup's scoring in clutch time (late in a game while the score is close)."""
    league = League.from_folder(spark, feed_dir)
    return situations.clutch_time_lineups(league.stints, league.action_facts)


def possession_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rate lineup offense on possessions that account for free throws, rebounds and turnovers."""
    league = League.from_folder(spark, feed_dir)
    return situations.possession_ratings(league.stints, league.action_facts)


def true_lineup_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rate lineup offense and defense per 100 actual possessions rather than shot attempts."""
    league = League(Feeds.from_folder(spark, feed_dir), parts=GamePartitioner())
    with Workspace(spark) as workspace:
        action_facts = league.action_facts
        stints = league.accepted_stints
        possessions_df = possessions.build_possessions(
            action_facts, stints, workspace.keep
        )
        return checkpointed(possessions.lineup_ratings(possessions_df))


def approx_lineup_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the number of distinct lineups per team and season, per season and overall."""
    league = League.from_folder(spark, feed_dir)
    return estimates.approx_lineup_counts(league.segments, league.schedule)


def approx_stint_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of stint duration per team."""
    return estimates.approx_stint_quantiles(
        League.from_folder(spark, feed_dir).segments
    )
