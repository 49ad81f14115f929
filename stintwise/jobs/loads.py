"""Load individual store tables. Only new keys are inserted, so batches may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stintwise.operators.parts import find_games_with_new_actions
from stintwise.plans.actions import normalize_action_feed
from stintwise.plans.league import League
from stintwise.plans.players import get_action_player_profiles, clean_profiles
from stintwise.plans.stints import missing_players
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from stintwise.sources.scratch import checkpointed
from stintwise.sources.store import PLAYERS, Store


def load_players(feeds: Feeds, store: Store) -> DataFrame:
    """Insert new players who appear in the actions and have a profile, and return those rows."""
    league = League(feeds)
    return store.players.insert_absent(
        get_action_player_profiles(league.action_facts, league.players)
    )


def load_play_by_play(feeds: Feeds, store: Store) -> DataFrame:
    """Insert new actions, assigning each an ``event_id``, and return the inserted rows.

    Late-arriving actions are inserted, but corrections to existing ones are ignored. Ids are
    compared first, which avoids reading the text columns for most games with no new actions.
    """
    table = store.play_by_play
    feed = feeds["action_feed"]
    incoming_games = GameSet.pinned(feed)
    store.size_for(incoming_games)
    if table.partitions():
        games_to_load = find_games_with_new_actions(
            normalize_action_feed(feed), table.read(incoming_games)
        )
        feed = GameSet.pinned(games_to_load).prefilter(feed)
    league = League(Feeds.of(action_feed=feed), parts=table.parts)
    return table.insert_absent(league.actions, incoming_games)


def load_stints(stints: DataFrame, store: Store) -> DataFrame:
    """Insert new stints, assigning each a ``stint_id``, and return the inserted rows."""
    return store.lineup_stints.insert_absent(stints)


def backfill_players(
    stints: DataFrame, profile_feed: DataFrame, store: Store
) -> DataFrame:
    """Backfill profiles for lineup players who are missing from the players table.

    A regular load only inserts players who appear in the actions and have a profile at load time.
    Returns each missing player with status ``added`` and the stored values, or ``no_profile`` if
    the profile is still unavailable.
    """
    missing = checkpointed(missing_players(stints, store.players.read()))
    matched_profiles = clean_profiles(profile_feed).join(
        missing, "player_id", "left_semi"
    )
    inserted = store.players.append(matched_profiles)
    return (
        missing.join(inserted.withColumn("status", lit("added")), "player_id", "left")
        .fillna({"status": "no_profile"})
        .select("player_id", "status", "stints", *PLAYERS.schema.names[1:])
    )
