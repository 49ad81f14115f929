"""Infer stints from play-by-play data for games whose rotation feed is missing or invalid.

Replaying substitutions propagates every error to the end of the game, and lineup changes between
periods are not logged. Each period is therefore processed independently, looking both backward and
forward. Every mention of a player is *evidence*: an action puts them on court before and after it,
subbing in only after, and subbing out only before. Between two substitutions, the lineup is the
five players best supported by their nearest preceding and following evidence. Unmatched or
ambiguous names yield no evidence, and the open slot is filled by the next player to appear.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lead,
    lit,
    lower,
    regexp_extract,
    row_number,
    sort_array,
    substring,
    trim,
    when,
)

from stintwise import rules
from stintwise.functions.clock import period_at, period_end, tenths_to_seconds
from stintwise.functions.ids import parse_game_id, concat_sorted_ids, array_to_slots
from stintwise.operators.latest import latest_rows
from stintwise.operators.parts import GamePartitioner
from stintwise.operators.stacking import union_by_name
from stintwise.plans.actions import ACTION_KEY, normalize_action_feed
from stintwise.plans.games import get_distinct_game_ids
from stintwise.plans.league import League
from stintwise.plans.rotations import TEAM_GAME
from stintwise.plans.stints import STINT_COLUMNS, with_nearest_action
from stintwise.sources.game_set import GameSet
from stintwise.sources.scratch import checkpointed

# Captures the entering player in "SUB: <enters> FOR <leaves>", even if misspelled or truncated.
ENTERING_PATTERN = r"(?is)\ASUB: *(.*?)(?: FOR\b|\z)"
# Captures the assisting player in "... (<name> AST)", with or without a running count.
ASSIST_PATTERN = r"\(([^()]+?)(?: [0-9]+)? AST\)"

_TEAM_PERIOD_KEY = (*TEAM_GAME, "period")
_PLAYER_GAME_KEY = ["game_id", "player_id"]


def infer_stints(
    league: League, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """Infer one stint per interval between a team's substitutions within each ``period``.

    Every team with at least five players in the box score gets stints for each period that has a
    timed action, and each lineup contains exactly five of those players. ``materialize`` persists
    the two action-level intermediate results; a workspace uses far less storage than a checkpoint.
    """
    squads = checkpointed(_get_eligible_squads(league.feeds["player_box_feed"]))
    mentions = _extract_player_mentions(league.feeds["action_feed"], materialize)
    stint_starts = checkpointed(_find_stint_starts(mentions, squads))
    name_lookup = _build_name_lookup(
        mentions, squads, league.schedule, league.feeds["roster_feed"]
    )
    evidence = materialize(_derive_on_court_evidence(mentions, squads, name_lookup))
    period_ends = stint_starts.select(
        *_TEAM_PERIOD_KEY, period_end("period").alias("start_tenths")
    )
    changes = union_by_name(
        _select_most_likely_lineups(stint_starts, evidence, squads),
        period_ends.distinct(),
    )
    period_window = Window.partitionBy(*_TEAM_PERIOD_KEY).orderBy("start_tenths")
    first_actions = GamePartitioner().deal(
        mentions.withColumnRenamed("first_action", "action_id")
    )
    return (
        with_nearest_action(changes, first_actions)
        .withColumn("end_tenths", lead("start_tenths").over(period_window))
        .withColumn("end_num", lead("nearest_id").over(period_window))
        .where(col("players").isNotNull())
        .select(
            *_TEAM_PERIOD_KEY,
            "start_tenths",
            "end_tenths",
            col("nearest_id").alias("start_num"),
            "end_num",
            tenths_to_seconds("end_tenths - start_tenths").alias("duration_secs"),
            *array_to_slots(col("players")),
            concat_sorted_ids(col("players")).alias("lineup_hash"),
        )
    )


def fill_missing_stints(league: League) -> DataFrame:
    """Return the rotation feed's stints, falling back to inferred stints for games with none.

    Inference runs only on those games, and their stints are flagged with ``is_inferred``.
    """
    rotation_stints = checkpointed(league.stints)
    missing_games = get_distinct_game_ids(league.feeds["player_box_feed"]).join(
        get_distinct_game_ids(rotation_stints), "game_id", "left_anti"
    )
    inferred_stints = infer_stints(
        League(league.feeds.for_games(GameSet(checkpointed(missing_games))))
    )
    return union_by_name(
        rotation_stints.withColumn("is_inferred", lit(False)),
        inferred_stints.select(*STINT_COLUMNS, lit(True).alias("is_inferred")),
    )


def _get_eligible_squads(player_box_feed: DataFrame) -> DataFrame:
    """Return the players of each team that can field a full lineup, with a ``started`` flag."""
    return (
        player_box_feed.groupBy(
            parse_game_id(), "team_id", col("person_id").alias("player_id")
        )
        .agg((count_if(trim("start_position") != "") > 0).alias("started"))
        .withColumn("size", count("*").over(Window.partitionBy(*TEAM_GAME)))
        .where(col("size") >= rules.LINEUP_SIZE)
        .drop("size")
    )


def _extract_player_mentions(
    action_feed: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extract player ids and names from actions, deduplicating mentions at the same game time.

    Names are parsed before selecting each action's latest version to avoid shuffling descriptions.
    """
    has_substitution_type = lower(trim("action_type")).eqNullSafe(
        rules.SUBSTITUTION_TYPE.lower()
    )
    other_name = when(
        has_substitution_type, regexp_extract("description", ENTERING_PATTERN, 1)
    ).otherwise(regexp_extract("description", ASSIST_PATTERN, 1))
    parsed_actions = normalize_action_feed(action_feed).select(
        *_TEAM_PERIOD_KEY,
        "action_id",
        "fetched_at",
        "tenths_into_game",
        "is_substitution",
        has_substitution_type.alias("swaps"),
        "player_id",
        "surname",
        "player_name",
        other_name.alias("other_name"),
    )
    partitioner = GamePartitioner()
    dedup_columns = parsed_actions.drop("action_id", "fetched_at").columns
    partitioned_mentions = materialize(
        latest_rows(partitioner.deal(parsed_actions), (partitioner.column, *ACTION_KEY))
        .groupBy(partitioner.column, *dedup_columns)
        .agg(
            F.min("action_id").alias("first_action"), F.max("action_id").alias("place")
        )
    )
    if not partitioner.split_a_game(partitioned_mentions):
        return partitioned_mentions.drop(partitioner.column)
    action_bounds = F.min("first_action").alias("first_action"), F.max("place").alias(
        "place"
    )
    return materialize(partitioned_mentions.groupBy(dedup_columns).agg(*action_bounds))


def _find_stint_starts(mentions: DataFrame, squads: DataFrame) -> DataFrame:
    """Return each stint's start time and ``place``, its last opening substitution's id, if any."""
    timed_mentions = mentions.where(col("tenths_into_game").isNotNull())
    periods = timed_mentions.select("game_id", "period").distinct()
    team_periods = periods.join(squads.select(*TEAM_GAME).distinct(), "game_id")
    boundaries = timed_mentions.where(
        "is_substitution AND tenths_into_game >= 0"
    ).select(
        *TEAM_GAME,
        period_at("tenths_into_game").alias("period"),
        col("tenths_into_game").alias("start_tenths"),
        "place",
    )
    return (
        union_by_name(
            boundaries.join(team_periods, list(_TEAM_PERIOD_KEY), "left_semi"),
            team_periods.withColumn("start_tenths", period_end("period - 1")),
        )
        .groupBy(*_TEAM_PERIOD_KEY, "start_tenths")
        .agg(F.max("place").alias("place"))
    )


def _build_name_lookup(
    mentions: DataFrame, squads: DataFrame, schedule: DataFrame, roster_feed: DataFrame
) -> DataFrame:
    """Map surnames, with and without an initial, to player ids where unique in a game's squad."""
    action_names = mentions.select(
        *_PLAYER_GAME_KEY, "surname", "player_name"
    ).distinct()
    surname = regexp_extract("player", r"\S +(.+)", 1)
    roster_names = roster_feed.select(
        "team_id",
        "season",
        "player_id",
        surname.alias("surname"),
        concat(substring(trim("player"), 1, 1), lit(". "), surname).alias(
            "player_name"
        ),
    ).distinct()
    squads_with_season = squads.join(schedule.select("game_id", "season"), "game_id")
    return (
        union_by_name(
            squads.join(action_names, _PLAYER_GAME_KEY),
            squads_with_season.join(roster_names, ["team_id", "season", "player_id"]),
        )
        .withColumn("name", explode(array("surname", "player_name")))
        .groupBy(*TEAM_GAME, _normalize_name("name"))
        .agg(
            F.min("player_id").alias("player_id"),
            F.max("player_id").alias("highest_id"),
        )
        .where("player_id = highest_id")
        .drop("highest_id")
    )


def _derive_on_court_evidence(
    mentions: DataFrame, squads: DataFrame, name_lookup: DataFrame
) -> DataFrame:
    """Derive the ``on_before`` and ``on_after`` on-court flags for each player mention.

    Evidence is ordered by action id (``place``) rather than time, so incorrect or unparseable
    clock values do not affect it. Box score starters enter at a null ``place``, which sorts first.
    """
    source_mentions = mentions.withColumnRenamed("team_id", "stated_team_id")
    matched_by_id = source_mentions.join(
        squads.hint("merge"), _PLAYER_GAME_KEY
    ).withColumns({"on_before": lit(True), "on_after": ~col("swaps")})
    matched_by_name = (
        source_mentions.where("other_name != ''")
        .select(
            *source_mentions.drop("player_id").columns, _normalize_name("other_name")
        )
        .join(name_lookup.hint("merge"), ["game_id", "name"])
        .withColumns({"on_before": ~col("swaps"), "on_after": lit(True)})
    )
    starter_evidence = squads.where("started").withColumns(
        {"period": lit(1), "on_before": lit(False), "on_after": lit(True)}
    )
    return (
        union_by_name(matched_by_id, matched_by_name, starter_evidence)
        .where("coalesce(stated_team_id = team_id, true) AND period IS NOT NULL")
        .select(*_TEAM_PERIOD_KEY, "player_id", "place", "on_before", "on_after")
    )


def _select_most_likely_lineups(
    stint_starts: DataFrame, evidence: DataFrame, squads: DataFrame
) -> DataFrame:
    """Return each stint's five top-ranked candidates as a sorted ``players`` array."""
    # Evidence rows have a null ``start_tenths``, so they sort before a stint at the same ``place``.
    player_window = Window.partitionBy(*_TEAM_PERIOD_KEY, "player_id").orderBy(
        "place", "start_tenths", "on_after", "on_before"
    )
    lag_lead_exprs = {
        "was_on": "lag(on_after) IGNORE NULLS",
        "last_seen": "lag(sign_place) IGNORE NULLS",
        "stays_on": "lead(on_before) IGNORE NULLS",
        "next_seen": "lead(sign_place) IGNORE NULLS",
    }
    ranking_window = Window.partitionBy(*_TEAM_PERIOD_KEY, "start_tenths").orderBy(
        _evidence_penalty(),
        when(col("stays_on"), col("next_seen")),
        desc_nulls_last("last_seen"),
        "usual_rank",
    )
    return (
        union_by_name(
            evidence.withColumn("sign_place", col("place")),
            stint_starts.join(
                _get_candidate_players(stint_starts, evidence, squads),
                list(_TEAM_PERIOD_KEY),
            ),
        )
        .repartition(*_TEAM_PERIOD_KEY)
        .withColumns(
            {
                name: expr(sql).over(player_window)
                for name, sql in lag_lead_exprs.items()
            }
        )
        .where(col("start_tenths").isNotNull())
        .withColumn("choice", row_number().over(ranking_window))
        .where(col("choice") <= rules.LINEUP_SIZE)
        .groupBy(*_TEAM_PERIOD_KEY, "start_tenths")
        .agg(sort_array(collect_list("player_id")).alias("players"))
    )


def _evidence_penalty() -> Column:
    """Score a player on the evidence around a stint's start; lower means more likely on court."""
    was_on = col("was_on")
    stays_on = col("stays_on")
    return (
        when(was_on & stays_on, 0)
        .when(was_on & stays_on.isNull(), 1)
        .when(was_on.isNull() & stays_on, 2)
        .when(stays_on, 3)
        .when(was_on, 4)
        .when(was_on.isNull() & stays_on.isNull(), 5)
        .otherwise(6)
    )


def _get_candidate_players(
    stint_starts: DataFrame, evidence: DataFrame, squads: DataFrame
) -> DataFrame:
    """Return players with evidence in a period, plus the team's top ten, who may play unmentioned."""
    evidence_counts = evidence.groupBy(*TEAM_GAME, "player_id").count()
    usage_window = Window.partitionBy(*TEAM_GAME).orderBy(
        desc("started"), desc("count"), "player_id"
    )
    ranked_players = squads.join(
        evidence_counts, [*TEAM_GAME, "player_id"], "left"
    ).select(
        *TEAM_GAME, "player_id", row_number().over(usage_window).alias("usual_rank")
    )
    top_players = ranked_players.where(col("usual_rank") <= 2 * rules.LINEUP_SIZE)
    return union_by_name(
        stint_starts.select(*_TEAM_PERIOD_KEY)
        .distinct()
        .join(top_players, list(TEAM_GAME)),
        evidence.select(*_TEAM_PERIOD_KEY, "player_id")
        .distinct()
        .join(ranked_players, [*TEAM_GAME, "player_id"]),
    ).distinct()


def _normalize_name(column_name: str) -> Column:
    """Trim a name column and apply a case- and accent-insensitive collation."""
    return collate(trim(column_name), "UNICODE_CI_AI").alias("name")
