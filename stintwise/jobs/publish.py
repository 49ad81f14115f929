"""Publish results as SQL views over a store or as a CSV export."""

from pyspark.sql import DataFrame

from stintwise.audits.store import row_counts
from stintwise.concurrency import run_together
from stintwise.plans.league import League
from stintwise.plans.view_sql import VIEW_NAMES, SparkViews
from stintwise.reports.leaderboards import most_used_lineup_names
from stintwise.sources.feeds import Feeds
from stintwise.sources.files import export_csv, read_files
from stintwise.sources.game_set import GameSet
from stintwise.sources.store import Store
from stintwise.sources.table import CALENDAR

# Variants of the per-stint and per-game views that add each game's season, season type and date.
DATED_VIEWS = {
    "lineup_stint_stats": "dated_stint_stats",
    "game_lineup_summary": "dated_game_summary",
}


def store_unvalidated(feeds: Feeds, store: Store) -> None:
    """Overwrite the four base tables with all games in the feeds, skipping validation."""
    store.size_for(GameSet(feeds["action_feed"]))
    league = League(feeds, parts=store.play_by_play.parts)
    run_together(
        store.spark,
        lambda: store.players.overwrite(league.players),
        lambda: store.games.overwrite(league.games),
        lambda: store.lineup_stints.overwrite(league.stints),
        lambda: store.play_by_play.overwrite(league.actions),
    )


def define_views(store: Store) -> list[str]:
    """Create or replace the four analysis views and the ``DATED_VIEWS`` in the store's database.

    The views are not materialized, so they reflect later loads without being recreated.
    Returns the names of the tables and views.
    """
    tables = (*store.base_tables, store.game_schedule)
    qualify = store.namespace.qualified
    run_together(store.spark, *(table.declare for table in tables))
    dated = SparkViews(
        lambda name: qualify(DATED_VIEWS.get(name, name)), CALENDAR.names
    )
    views = SparkViews(qualify).definitions()
    views |= {
        DATED_VIEWS[n]: query
        for n, query in dated.definitions().items()
        if n in DATED_VIEWS
    }
    for name, query in views.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {qualify(name)} AS {query}")
    return [*(table.spec.name for table in tables), *views]


def register_table_aliases(store: Store, *names: str) -> None:
    """Register temporary views so the given tables or views can be queried by unqualified name."""
    for name in names:
        qualified_name = store.namespace.qualified(name)
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {qualified_name}"
        )


def publish_views(store: Store) -> DataFrame:
    """Create the views, and expose them and the tables to ``spark.sql`` by unqualified name.

    Existing views with the same names are replaced. Returns the row counts of the four views and
    of ``games``, queried through SQL.
    """
    register_table_aliases(store, *define_views(store))
    return row_counts({name: store.relation(name) for name in (*VIEW_NAMES, "games")})


def export_lineup_names(league: League, file_path: str) -> DataFrame:
    """Export the most used lineups with player names to CSV, and read the file back."""
    report_df = most_used_lineup_names(league.lineup_stats, league.players)
    export_csv(report_df, file_path, order="rank_no")
    return read_files(report_df.sparkSession, file_path, report_df.schema, "csv")
