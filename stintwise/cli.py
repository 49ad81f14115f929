"""Run the jobs and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stintwise.catalog import QUERIES, TABLES
from stintwise.jobs import (
    dashboard,
    derived,
    imports,
    ingest,
    loads,
    publish,
    repairs,
    totals,
)
from stintwise.plans.league import League
from stintwise.reports.slicers import Slicers
from stintwise.session import build_session
from stintwise.sources.database import Database
from stintwise.sources.feeds import Feeds
from stintwise.sources.files import FILE_FORMATS, write_files
from stintwise.sources.game_set import GameSet
from stintwise.sources.stint_csv import read_stint_lines
from stintwise.sources.store import Store
from stintwise.streaming.ingest import ingest_arrivals
from stintwise.streaming.runner import read_feed_streams

_QUERY_OPTIONS = {
    "season": str,
    "game_id": int,
    "team_id": int,
    "opponent_id": int,
    "period": int,
    "action_id": int,
    "position": str,
    "min_minutes": float,
    "min_games": int,
}


class _Call(argparse.Namespace):
    """The parsed arguments of a command, and the session, feeds and store that they name."""

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def feeds(self) -> Feeds:
        return Feeds.from_folder(self.spark, self.feed_dir, self.file_format)

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.store_dir, self.database)

    @property
    def games(self) -> GameSet | None:
        return (
            GameSet(League(self.feeds, season=self.season).schedule)
            if self.season
            else None
        )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    call = _build_parser().parse_args(arguments, _Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stintwise").setLevel(logging.INFO)
    return call.run(call) or 0


def _ingest(call: _Call) -> int:
    """Load a season or one game. A season succeeds even if some of its games are rejected."""
    outcomes = ingest.ingest(
        call.feeds, call.store, season=call.season, game_id=call.game_id
    )
    _show_counts(outcomes, "status", "reason")
    return 0 if call.game_id is None else ingest.game_exit_code(outcomes.first().status)


def _ingest_arrivals(call: _Call) -> None:
    """Take in the feed files that have arrived since the last call, corrections included."""
    streams = read_feed_streams(
        call.spark, call.feed_dir, call.file_format, call.files_per_batch
    )
    lists = Feeds.arrived_in(call.spark, call.feed_dir, call.file_format)
    _show_counts(ingest_arrivals(streams, call.store, lists), "status", "reason")


def _pending(call: _Call) -> None:
    """List the scheduled games that the store does not have yet."""
    _output_results(ingest.pending_games(call.feeds, call.store), call)


def _reload(call: _Call) -> None:
    """Empty the five tables and load every scheduled season."""
    repairs.reload_all_seasons(call.feeds, call.store).show()


def _rebuild_stints(call: _Call) -> None:
    """Work out the stints of all stored games anew."""
    _show_counts(
        repairs.rebuild_stints(call.feeds["rotation_feed"], call.store), "status"
    )


def _repair_stints(call: _Call) -> None:
    """Audit the stint table for shared lineups, clear it and fill it from the feeds."""
    repairs.repair_shared_lineups(League(call.feeds).stints, call.store).show()


def _backfill_players(call: _Call) -> None:
    """Add the profiles of stored lineups' members whom the players table lacks."""
    stints = call.store.lineup_stints.read()
    _show_counts(
        loads.backfill_players(stints, call.feeds["profile_feed"], call.store), "status"
    )


def _refresh_totals(call: _Call) -> None:
    """Update the stored lineup totals with recent deliveries, or else build them from all."""
    if call.since is None:
        totals.build_lineup_totals(call.feeds, call.store)
    else:
        changes = totals.refresh_lineup_totals(call.feeds, call.store, call.since)
        _show_counts(changes, "change_kind")


def _store_possessions(call: _Call) -> None:
    """Split the games of one season or of all into possessions, and store those."""
    _show_counts(
        derived.store_possessions(call.feeds, call.store, call.games), "period"
    )


def _infer_stints(call: _Call) -> None:
    """Infer the stints of one season or of all without the rotation feed, and store them."""
    _show_counts(
        derived.store_inferred_stints(call.feeds, call.store, call.games), "period"
    )


def _import_stints(call: _Call) -> None:
    """Import stint CSV files, setting bad lines aside."""
    lines = read_stint_lines(call.spark, call.files)
    _show_counts(imports.import_stint_lines(lines, call.store), "status")


def _copy_to_database(call: _Call) -> None:
    """Copy absent rows to the database that the spark.stintwise.jdbc.* settings name."""
    dashboard.copy_to_database(call.store, Database.from_session(call.spark))


def _mirror_to_database(call: _Call) -> None:
    """Make that database equal to the store, corrections included, and check its views."""
    dashboard.mirror_to_database(call.store, Database.from_session(call.spark))


def _reset_database(call: _Call) -> None:
    """Drop and recreate that database's five tables, four views and four indexes."""
    dashboard.reset_database(Database.from_session(call.spark)).show(truncate=False)


def _compact(call: _Call) -> None:
    """Once all jobs have finished, merge each bucket's files and list the unused folders."""
    for table in map(call.store.table, TABLES.values()):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _sql(call: _Call) -> None:
    """Run a SQL statement over the stored tables and the four analysis views."""
    written = [name for name, spec in TABLES.items() if call.store.table(spec).version]
    publish.register_table_aliases(
        call.store, *{*publish.define_views(call.store), *written}
    )
    _output_results(call.spark.sql(call.statement), call)


def _query(call: _Call) -> None:
    """Run a ready-made query over a folder of Parquet feeds."""
    query = QUERIES[call.name]
    options = {name: getattr(call, name) for name in _QUERY_OPTIONS if name in call}
    parameters = inspect.signature(query).parameters
    accepted = Slicers.__annotations__ if "slicers" in parameters else parameters
    if refused := options.keys() - accepted.keys():
        raise SystemExit(f"{call.name} has no filter on {', '.join(sorted(refused))}.")
    _output_results(query(call.spark, call.feed_dir, **options), call)


def _show_counts(rows: DataFrame, *columns: str) -> None:
    rows.groupBy(*columns).count().orderBy(*columns).show()


def _output_results(rows: DataFrame, call: _Call) -> None:
    if call.output is None:
        rows.show(truncate=False)
    else:
        write_files(rows, call.output, call.output_format)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    feed_dir, file_format, store, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    feed_dir.add_argument(
        "--feeds", dest="feed_dir", required=True, help="folder of raw feeds"
    )
    file_format.add_argument(
        "--format", dest="file_format", choices=FILE_FORMATS, default="parquet"
    )
    store.add_argument(
        "--store", dest="store_dir", required=True, help="folder of stored tables"
    )
    store.add_argument(
        "--database", help="the store's name in Spark's catalog or metastore"
    )
    output.add_argument(
        "--output", help="folder to add the result to, instead of showing it"
    )
    output.add_argument("--output-format", choices=FILE_FORMATS, default="parquet")

    parser = argparse.ArgumentParser(prog="stintwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, parents=options, help=run.__doc__)
        subparser.set_defaults(run=run)
        return subparser

    loading = (feed_dir, file_format, store)
    target = command(_ingest, *loading).add_mutually_exclusive_group(required=True)
    target.add_argument("--season", help="such as 2024-25")
    target.add_argument(
        "--game-id", type=ingest.ten_digit_id, help="such as 0022410098"
    )
    command(_ingest_arrivals, *loading).add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    for run in (_reload, _rebuild_stints, _repair_stints, _backfill_players):
        command(run, *loading)
    command(_refresh_totals, *loading).add_argument(
        "--since", type=_instant, help="ISO time, UTC"
    )
    for run in (_store_possessions, _infer_stints):
        command(run, *loading).add_argument(
            "--season", help="replace only this season's rows"
        )
    command(_import_stints, store).add_argument(
        "files", help="a file, a folder or a glob"
    )
    command(_pending, *loading, output)
    command(_copy_to_database, store)
    command(_mirror_to_database, store)
    command(_reset_database)
    command(_compact, store)
    command(_sql, store, output).add_argument("statement")
    query = command(_query, feed_dir, output)
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    for name, kind in _QUERY_OPTIONS.items():
        query.add_argument(
            f"--{name.replace('_', '-')}", type=kind, default=argparse.SUPPRESS
        )
    return parser
