"""Display names for the IDs in a report. Left joins preserve rows with unknown players or teams.

The joins have no broadcast hint, so Spark broadcasts a side only if it is under the size threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit

from stintwise.functions.ids import SLOT_COLUMNS
from stintwise.plans.views import LINEUP_KEY

NAME_COLUMNS = tuple(slot.removesuffix("_id") for slot in SLOT_COLUMNS)


def with_player_names(lineups: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player1`` to ``player5``, the names of the players in the five slots."""
    for slot, name in zip(SLOT_COLUMNS, NAME_COLUMNS, strict=True):
        lineups = lineups.join(
            players.select("player_id", "player_name").toDF(slot, name), slot, "left"
        )
    return lineups


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name`` and ``abbreviation``."""
    return df.join(teams, "team_id", "left")


def lineup_label() -> Column:
    """Concatenate the five player names into a label. A null name becomes an empty string."""
    names = (coalesce(name, lit("")) for name in NAME_COLUMNS)
    return concat_ws(", ", *names).alias("lineup_label")


def lineup_labels(
    lineup_stats: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each lineup with its player names, display label and team name."""
    return with_team_names(with_player_names(lineup_stats, players), teams).select(
        *LINEUP_KEY, "team_name", "abbreviation", *NAME_COLUMNS, lineup_label()
    )
