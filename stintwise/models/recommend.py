"""Recommend lineups for a team against each of its opponents in a season.

A lineup's value is the sum of its players' values, so the best lineup for a formation consists of
the top guards, forwards and centers that it requires. This finds the exact optimum over the roster,
including lineups that have never played together, without enumerating combinations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lit,
    rint,
    row_number,
    size,
    sort_array,
    substring_index,
    when,
)

from stintwise import rules
from stintwise.functions.aggregates import sum_columns
from stintwise.functions.ids import parse_game_id, concat_sorted_ids, array_to_slots
from stintwise.functions.ratios import ratio
from stintwise.models.adjusted import (
    mirror_matchups,
    tenths_to_games,
    fit_player_ratings,
)
from stintwise.operators.filters import where_equal
from stintwise.plans.games import in_season
from stintwise.plans.league import League
from stintwise.reports.labels import lineup_label, with_player_names
from stintwise.sources.scratch import checkpointed

FIXTURE_KEY = ("team_id", "opponent_id")

# A player's role is the first word of the position. Missing or unknown roles default to forward.
ROLES = ("Guard", "Forward", "Center")

# Allowed formations, as counts of guards, forwards and centers.
FORMATIONS = {
    "1G-2F-2C": (1, 2, 2),
    "1G-3F-1C": (1, 3, 1),
    "1G-4F": (1, 4, 0),
    "2G-1F-2C": (2, 1, 2),
    "2G-2F-1C": (2, 2, 1),
    "2G-3F": (2, 3, 0),
    "3G-1F-1C": (3, 1, 1),
    "3G-2F": (3, 2, 0),
}
ANY_FORMATION = "any"

# A player's edge against a single opponent is mostly noise. Shrink it with a prior equivalent to
# this many games against that opponent with zero edge.
EDGE_PRIOR_GAMES = 20


def recommend_lineups(
    fixtures: DataFrame, league: League, season: str, top_n: int = 3
) -> DataFrame:
    """Return the best lineup for each of a fixture's ``top_n`` formations.

    Fixtures are keyed by ``team_id`` and ``opponent_id``. Players come from the season's roster
    and are rated on all games except those of later seasons. ``expected_margin`` is in points per
    48 minutes, against the mix of lineups that the opponent has used that season.
    ``minutes_together`` is 0 for a lineup that has never played.
    """
    later_games = league.schedule.where(col("season") > season)
    matchups = checkpointed(league.matchups.join(later_games, "game_id", "left_anti"))
    sides = mirror_matchups(matchups)
    ratings = checkpointed(fit_player_ratings(matchups))
    roster = where_equal(league.feeds["roster_feed"], season=season)
    team_players = roster.select("team_id", "player_id").distinct()
    # One row per fixture and rostered player, so this scales with league size, not game count.
    candidates = (
        fixtures.join(team_players.join(league.players, "player_id", "left"), "team_id")
        .join(ratings, "player_id", "left")
        .join(opponent_edges(sides, ratings), ["player_id", "opponent_id"], "left")
        .fillna(0.0, ["rating", "edge"])
        .withColumn("value", col("rating") + col("edge"))
    )
    opponent_strengths = team_strengths(
        in_season(sides, league.schedule, season), ratings
    )
    playing_time = sides.groupBy("team_id", "lineup_hash").agg(
        *sum_columns("length_tenths")
    )
    return (
        with_player_names(rank_formations(candidates, top_n), league.players)
        .join(
            opponent_strengths.toDF("opponent_id", "opposing_value"),
            "opponent_id",
            "left",
        )
        .join(playing_time, ["team_id", "lineup_hash"], "left")
        .fillna(0, ["opposing_value", "length_tenths"])
        .select(
            lit(season).alias("season"),
            *FIXTURE_KEY,
            "rank_no",
            "lineup_hash",
            lineup_label(),
            "shape",
            F.round(col("value") - col("opposing_value"), 2).alias("expected_margin"),
            ratio("length_tenths", 60 * rules.TENTHS_PER_SECOND).alias(
                "minutes_together"
            ),
            (col("length_tenths") == 0).alias("is_new_five"),
        )
    )


def scheduled_fixtures(league: League, season: str) -> DataFrame:
    """Return the distinct ``team_id`` and ``opponent_id`` pairs in the season's schedule."""
    game_teams = (
        league.feeds["schedule_feed"].select(parse_game_id(), "team_id").distinct()
    )
    teams = in_season(game_teams, league.schedule, season)
    pairs = teams.join(teams.toDF("game_id", "opponent_id"), "game_id")
    return pairs.where("team_id != opponent_id").select(*FIXTURE_KEY).distinct()


def opponent_edges(sides: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate each player's ``edge`` per opponent from their share of the residual margin."""
    pair_totals = sides.groupBy(
        "lineup_hash", "players", "opponent_id", "opponent_lineup"
    ).agg(*sum_columns("margin", "length_tenths"))
    strengths = (
        _explode_players(sides.select("lineup_hash", "players").distinct())
        .join(ratings, "player_id")
        .groupBy("lineup_hash")
        .agg(F.sum("rating").alias("strength"))
    )
    expected = tenths_to_games(col("length_tenths")) * expr(
        "strength - opposing_strength"
    )
    games_with_prior = tenths_to_games(F.sum("length_tenths")) + EDGE_PRIOR_GAMES
    lineup_residuals = (
        pair_totals.join(strengths, "lineup_hash")
        .join(strengths.toDF("opponent_lineup", "opposing_strength"), "opponent_lineup")
        .groupBy("players", "opponent_id")
        .agg(
            F.sum(col("margin") - expected).alias("surprise"),
            *sum_columns("length_tenths"),
        )
    )
    return (
        _explode_players(lineup_residuals)
        .groupBy("player_id", "opponent_id")
        .agg((F.sum("surprise") / rules.LINEUP_SIZE / games_with_prior).alias("edge"))
    )


def team_strengths(sides: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each team's ``strength``: the time-weighted mean of its lineups' summed ratings."""
    mean_rating = F.sum(col("rating") * col("length_tenths")) / F.sum("length_tenths")
    return (
        _explode_players(
            sides.groupBy("team_id", "players").agg(*sum_columns("length_tenths"))
        )
        .join(ratings, "player_id")
        .groupBy("team_id")
        .agg((rules.LINEUP_SIZE * mean_rating).alias("strength"))
    )


def rank_formations(candidates: DataFrame, top_n: int) -> DataFrame:
    """Return each fixture's ``top_n`` formations, ranked by the ``value`` of their best lineup.

    ``candidates`` has a row per fixture and player, with a ``position`` and a ``value``. A roster
    that cannot fill any formation falls back to its top five players, as the formation ``any``.
    """
    # Round to integer thousandths to keep ties stable against floating-point noise.
    thousandths = rint(col("value") * 1000).cast("long")
    by_value = (desc("thousandths"), "player_id")
    role_rank = row_number().over(
        Window.partitionBy(*FIXTURE_KEY, "role").orderBy(*by_value)
    )
    roster_rank = row_number().over(Window.partitionBy(*FIXTURE_KEY).orderBy(*by_value))
    player_formations = array(
        *(
            when(col("in_role") <= get(lit(list(role_counts)), "role"), formation)
            for formation, role_counts in FORMATIONS.items()
        ),
        when(col("in_squad") <= rules.LINEUP_SIZE, ANY_FORMATION),
    )
    is_fallback = col("shape") == ANY_FORMATION
    rank_window = Window.partitionBy(*FIXTURE_KEY).orderBy(
        is_fallback, by_value[0], "members"
    )
    return (
        candidates.withColumns({"role": _role_index(), "thousandths": thousandths})
        .withColumn("in_squad", roster_rank)
        .withColumn("in_role", role_rank)
        .withColumn("shape", explode(array_compact(player_formations)))
        .groupBy(*FIXTURE_KEY, "shape")
        .agg(
            sort_array(collect_list("player_id")).alias("members"),
            *sum_columns("thousandths"),
        )
        .where(size("members") == rules.LINEUP_SIZE)
        .select(
            *FIXTURE_KEY,
            row_number().over(rank_window).alias("rank_no"),
            concat_sorted_ids(col("members")).alias("lineup_hash"),
            *array_to_slots(col("members")),
            "shape",
            (col("thousandths") / 1000).alias("value"),
        )
        .where(col("rank_no") <= when(is_fallback, 1).otherwise(top_n))
    )


def _role_index() -> Column:
    """Return the index in ``ROLES`` for a row's ``position``, defaulting to forward."""
    index = array_position(lit(list(ROLES)), substring_index("position", "-", 1)) - 1
    return when(index >= 0, index).otherwise(ROLES.index("Forward")).cast("int")


def _explode_players(lineups: DataFrame) -> DataFrame:
    return lineups.withColumn("player_id", explode("players"))
