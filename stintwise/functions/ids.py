"""Column expressions for game, team and player ids and their composite keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    lpad,
    sort_array,
)

from stintwise import rules

SLOT_COLUMNS = tuple(f"player{slot}_id" for slot in range(1, rules.LINEUP_SIZE + 1))
KEY_SEPARATOR = "-"


def parse_game_id() -> Column:
    """Cast a feed's zero-padded ``game_id`` to a long, keeping the column name."""
    return col("game_id").cast("long").alias("game_id")


def format_game_id(game_id: Column) -> Column:
    """Format a numeric game id as the zero-padded string used in the feeds."""
    return lpad(game_id.cast("string"), rules.GAME_ID_DIGITS, "0")


def is_team(team_id: Column) -> Column:
    """Check whether an action's team id refers to a team. Never returns null."""
    return team_id.isNotNull() & (team_id != rules.NEUTRAL_ID)


def is_player(player_id: Column) -> Column:
    """Check that an action's player id is not null, neutral or a team id. Never returns null."""
    return (
        player_id.isNotNull()
        & (player_id != rules.NEUTRAL_ID)
        & ~player_id.between(*rules.TEAM_ID_RANGE)
    )


def concat_sorted_ids(ids: Column, separator: str = KEY_SEPARATOR) -> Column:
    """Sort an array of ids numerically and concatenate them into an order-independent string."""
    return array_join(sort_array(ids).cast("array<string>"), separator)


def slot_array() -> Column:
    """Combine the five player slot columns into an array."""
    return array(*SLOT_COLUMNS)


def array_to_slots(sorted_ids: Column) -> list[Column]:
    """Split a sorted array of five ids into the player slot columns."""
    return [
        get(sorted_ids, index).alias(name) for index, name in enumerate(SLOT_COLUMNS)
    ]


def lineup_key() -> Column:
    """Build ``lineup_hash`` from the five player slot columns.

    Plans group by the slot columns and add the key afterwards, because fixed-width integers hash
    and shuffle faster than strings.
    """
    return concat_ws(KEY_SEPARATOR, slot_array().cast("array<string>")).alias(
        "lineup_hash"
    )
