"""A partitioned Parquet table in the Spark catalog, with atomic writes.

Rows are partitioned by ``bucket``, such as a range of game ids, and in dated tables also by
``season``. A write adds partitions and may replace all existing partitions of selected buckets.
Write cost therefore scales with the affected buckets, and reads are plain partition-pruned scans.

Spark's built-in partition overwrite deletes the old files first, so a failure can lose data.
Instead, each write runs as one job into a new folder, and the catalog partitions are swapped only
after that folder is marked ``_COMMITTED``. Files are never modified or deleted, and a session with
a new catalog recovers the partitions from the folders. A table supports one writer at a time: a
commit is rejected if another write has committed since it was staged.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from stintwise.operators.parts import MAX_GAMES, GamePartitioner
from stintwise.operators.stacking import union_by_name
from stintwise.sources import filesystem
from stintwise.sources.game_set import GameSet
from stintwise.sources.namespace import Namespace
from stintwise.sources.schemas import (
    DATE,
    INT,
    LONG,
    TEXT,
    create_empty_df,
    build_schema,
)

CALENDAR = build_schema(season=TEXT, season_type=TEXT, game_date=DATE)

# Default partition for games whose season is missing or unsafe to use as a folder name.
UNKNOWN_SEASON = "unknown"
_PLAIN_SEASON = r"\A[\w ./-]{1,64}\z"
_COMMIT_MARKER = "/_COMMITTED"
# Skip the shuffle if the write would average at most this many files per bucket.
_FILES_IN_PLACE = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is rejected because another job modified the table during the write."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    Files are sorted by ``key``, and ``insert_absent`` keeps it unique. ``serial`` names a surrogate
    key column whose generated ids are never reused. ``replaced_by`` is the replacement key: the
    key prefix that identifies rows replaced together. It defaults to the full key.

    A bucket holds ``games_per_bucket`` consecutive game ids, one value of the SQL expression
    ``bucket_by``, or all rows if neither is set. A ``dated`` table also has ``CALENDAR`` columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    serial: str | None = None
    replaced_by: tuple[str, ...] | None = None
    games_per_bucket: int | None = None
    bucket_by: str | None = None
    dated: bool = False

    @property
    def unit(self) -> list[str]:
        """The replacement key columns, which identify rows that are replaced together."""
        return list(self.replaced_by or self.key)


class _WriteManifest(NamedTuple):
    """Metadata stored with a write. ``replaces`` lists overwritten buckets; ``None`` means all."""

    number: int = 0
    replaces: list[int] | None = None
    reflects: int = 0
    ids_before: int = 0


class Partition(NamedTuple):
    """A partition's ``bucket``, ``write_id`` and ``path`` relative to that write's folder."""

    bucket: int
    write_id: str
    path: str


class Table:
    """A table defined by a spec. Dated tables look up game dates in the ``calendar`` table."""

    def __init__(
        self, namespace: Namespace, spec: TableSpec, calendar: "Table | None" = None
    ):
        self.spark = namespace.spark
        self.spec = spec
        self.folder = f"{namespace.folder}/{spec.name}"
        self._namespace = namespace
        self._calendar = calendar
        calendar_fields = CALENDAR if spec.dated else ()
        self._columns = StructType(
            [*spec.schema, *calendar_fields, *build_schema(load_no=INT)]
        )
        self._folder_levels = ["season", "bucket"] if spec.dated else ["bucket"]
        self._newest = _WriteManifest()
        self._partitions = []
        self._lock = threading.RLock()

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._catch_up().number

    @property
    def reflects(self) -> int:
        """The source table version that this derived table was last refreshed from."""
        return self._catch_up().reflects

    @property
    def parts(self) -> GamePartitioner:
        """The bucket-aligned partitioner. Actions it partitions are written without a shuffle."""
        return GamePartitioner(min(self._width or MAX_GAMES, MAX_GAMES))

    def partitions(self) -> list[Partition]:
        """Return the active partitions."""
        self._catch_up()
        return self._partitions

    def declare(self) -> str:
        """Register the table in the catalog, even if never written, and return its qualified name."""
        if not self.version:
            self._exchange(self._listed())
        return self._namespace.qualified(self.spec.name)

    def read(
        self, games: GameSet | None = None, with_load_no: bool = False
    ) -> DataFrame:
        """Read all rows or those of ``games``, optionally with the ``load_no`` that added each.

        This is not a snapshot: Spark resolves the partitions when it executes the plan.
        """
        return self._scan_games(games).select(
            self.spec.schema.names + ["load_no"] * with_load_no
        )

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        return self._scan_buckets(buckets).select(self.spec.schema.names)

    def added_after(self, version: int) -> DataFrame:
        """Return the rows added after ``version`` that are still in the table."""
        if version >= (latest := self.version):
            return create_empty_df(self.spark, self.spec.schema)
        added_df = self._scan_writes(version + 1).where(
            F.col("load_no").between(version + 1, latest)
        )
        return added_df.select(self.spec.schema.names)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the rows map to."""
        return [
            row[0] for row in df.selectExpr(self._bucket or "0").distinct().collect()
        ]

    def append(self, df: DataFrame, games: GameSet | None = None) -> DataFrame:
        """Append the rows and return them as stored.

        Here and in the methods below, passing the rows' ``games`` restricts lookups to those games.
        """
        return self.commit(self.prepare(df, games))

    def size_for(self, games: GameSet) -> None:
        """Size a new namespace's buckets for its initial load."""
        self._namespace.fit_layout(games.ids)

    def append_in_place(
        self, df: DataFrame, task_map_df: DataFrame | None = None
    ) -> DataFrame:
        """Append rows that are cheap to scan twice and may already be clustered by game.

        Clustered rows are written without a shuffle; otherwise they are shuffled by bucket.
        Pass ``task_map_df``, with each ``task`` and ``game_id`` it reads, to skip the first scan.
        """
        self._namespace.record_layout()
        if task_map_df is None:
            task_map_df = df.withColumn("task", spark_partition_id())
        task_map_df = task_map_df.selectExpr("task", f"{self._bucket or 0} AS bucket")
        file_counts_df = task_map_df.distinct().groupBy("bucket").count()
        num_files, num_buckets = file_counts_df.agg(
            F.sum("count"), F.count("*")
        ).first()
        in_place = (num_files or 0) <= _FILES_IN_PLACE * num_buckets
        return self.commit(
            self._prepare(self._dated(df), replaces=[], in_place=in_place)
        )

    def prepare(self, df: DataFrame, games: GameSet | None = None) -> str:
        """Stage an append in an uncommitted folder and return its path."""
        return self._prepare(self._dated(df, games), replaces=[])

    def commit(self, folder: str) -> DataFrame:
        """Commit a staged folder and return its new rows.

        Fails if another write committed since staging, as this one could undo it or reuse its ids.
        """
        if self._noted(folder).number != self.version + 1:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.folder}. Run this one again."
            )
        filesystem.write_text(self.spark, folder + _COMMIT_MARKER, "")
        return self.added_after(self.version - 1)

    def insert_absent(self, df: DataFrame, games: GameSet | None = None) -> DataFrame:
        """Insert and return the rows whose keys are not in the table. Input keys must be unique."""
        if self._is_dealt(df):
            return self.append(self.parts.without(df, self.read(games)), games)
        existing_df = self.read(games).hint("merge")
        return self.append(
            df.join(existing_df, list(self.spec.key), "left_anti"), games
        )

    def replace(self, keys: DataFrame | GameSet, df: DataFrame) -> DataFrame:
        """Replace all rows for the given replacement keys or games; return the new rows as stored.

        Only buckets that contain matching rows are rewritten.
        """
        if isinstance(keys, GameSet):
            games, keys, matched_df = keys, keys.ids, self._scan_games(keys)
        else:
            games, keys = None, keys.select(self.spec.unit)
            matched_df = self._scan_buckets(
                self.buckets_of(keys) if self.partitions() else []
            )
            matched_df = matched_df.join(keys, keys.columns, "left_semi")
        affected_buckets = self.buckets_of(matched_df) if self.partitions() else []
        df = self._dated(df, games)
        if affected_buckets:
            retained_df = self._scan_buckets(affected_buckets).join(
                keys, keys.columns, "left_anti"
            )
            df = union_by_name(retained_df, df.drop(self.parts.column))
        return self._write(df, affected_buckets)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing any existing rows with the same replacement key."""
        self.replace(df, df)

    def delete(self, keys: DataFrame | GameSet) -> None:
        """Delete the rows for the given replacement keys or games."""
        self.replace(keys, create_empty_df(self.spark, self.spec.schema))

    def rewrite(
        self, buckets: Collection[int], df: DataFrame, reflects: int | None = None
    ) -> None:
        """Overwrite the given buckets, recording ``reflects`` as the source table version."""
        self._write(self._dated(df), list(buckets), reflects)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(self._dated(df), replaces=None)

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        if self.partitions():
            self.overwrite(create_empty_df(self.spark, self.spec.schema))

    def redate(self, games: GameSet) -> None:
        """Rewrite the buckets in which the given games have stale calendar columns."""
        if not self.partitions():
            return
        dates_df = self._scan_games(games).select("game_id", *CALENDAR.names).distinct()
        if stale_buckets := self.buckets_of(
            dates_df.subtract(self._with_calendar(dates_df, games))
        ):
            self._write(
                self._with_calendar(self._scan_buckets(stale_buckets)), stale_buckets
            )

    def compact(self, min_writes: int = 2) -> None:
        """Compact each bucket whose partitions span at least ``min_writes`` writes."""
        write_counts = Counter(
            bucket for bucket, _ in {p[:2] for p in self.partitions()}
        )
        if fragmented := [
            bucket for bucket, count in write_counts.items() if count >= min_writes
        ]:
            self._write(self._scan_buckets(fragmented), fragmented)

    def unused_folders(self) -> list[str]:
        """List the folders of replaced partitions and uncommitted writes, for a retention job."""
        active_folders = {self._location(p) for p in self.partitions()}
        partition_glob = "/".join(f"{col}=*" for col in self._folder_levels)
        folders = filesystem.find(
            self.spark, f"{self.folder}/load-*/{{{partition_glob},_temporary}}"
        )
        return [folder for folder in folders if folder not in active_folders]

    @property
    def _width(self) -> int:
        return (self.spec.games_per_bucket or 0) * self._namespace.bucket_scale

    @property
    def _bucket(self) -> str | None:
        return (
            f"bigint(game_id) div {self._width}" if self._width else self.spec.bucket_by
        )

    def _is_dealt(self, df: DataFrame) -> bool:
        return (
            self.spec.key == ("game_id", "action_id")
            and self.parts.column in df.columns
        )

    def _scan(self, condition: str) -> DataFrame:
        return self.spark.table(self._namespace.qualified(self.spec.name)).where(
            condition
        )

    def _scan_buckets(self, buckets: Iterable[int]) -> DataFrame:
        if existing := sorted(
            {p.bucket for p in self.partitions()}.intersection(buckets)
        ):
            return self._scan(f"bucket IN ({', '.join(map(str, existing))})").to(
                self._columns
            )
        return create_empty_df(self.spark, self._columns)

    def _scan_games(self, games: GameSet | None) -> DataFrame:
        if not self.partitions():
            return create_empty_df(self.spark, self._columns)
        if games is not None and self._width:
            width = self._width
            buckets = {p.bucket for p in self.partitions()}
            candidate_buckets = (
                b for b in buckets if games.may_have(b * width, (b + 1) * width)
            )
            return games.restrict(self._scan_buckets(candidate_buckets))
        # Spark only computes the size estimate for broadcast joins under a partition filter.
        full_df = self._scan("write_id != ''").to(self._columns)
        return full_df if games is None else games.restrict(full_df)

    def _scan_writes(self, start_version: int) -> DataFrame:
        return self._scan(f"write_id > '{start_version:09d}'")

    def _dated(self, df: DataFrame, games: GameSet | None = None) -> DataFrame:
        """Conform new rows to the storage schema. Ids and ``load_no`` are assigned on write."""
        part_fields = [df.schema[self.parts.column]] if self._is_dealt(df) else []
        target_schema = StructType([*self.spec.schema, *part_fields])
        conformed_df = (df.drop(self.spec.serial) if self.spec.serial else df).to(
            target_schema
        )
        return (
            self._with_calendar(conformed_df, games)
            if self.spec.dated
            else conformed_df
        )

    def _with_calendar(self, df: DataFrame, games: GameSet | None = None) -> DataFrame:
        undated_df = df.drop(*CALENDAR.names)
        calendar_df = self._calendar.read(games)
        if self._is_dealt(df):
            dated_df = self.parts.with_games(undated_df, calendar_df)
        else:
            dated_df = undated_df.join(calendar_df, "game_id", "left")
        season = when(F.col("season").rlike(_PLAIN_SEASON), F.col("season"))
        return dated_df.withColumn("season", season.otherwise(UNKNOWN_SEASON))

    def _write(
        self, df: DataFrame, replaces: list[int] | None, reflects: int | None = None
    ) -> DataFrame:
        return self.commit(self._prepare(df, replaces, reflects))

    def _prepare(
        self,
        df: DataFrame,
        replaces: list[int] | None,
        reflects: int | None = None,
        in_place: bool = False,
    ) -> str:
        reflects = self.reflects if reflects is None else reflects
        manifest = _WriteManifest(
            self.version + 1, replaces, reflects, self._highest_id()
        )
        self._namespace.record_layout()
        bucketed_df = df.to(self._columns).withColumn(
            "bucket", expr(self._bucket or "0")
        )
        if self._bucket and not (in_place or self._is_dealt(df)):
            # Unlike repartition, rebalance splits a bucket that is too large for one task.
            bucketed_df = bucketed_df.hint("rebalance", *self._folder_levels)
        if id_col := self.spec.serial:
            # Generate ids after the shuffle, where a retried task replaces its own output files.
            new_id = monotonically_increasing_id() + manifest.ids_before + 1
            bucketed_df = bucketed_df.withColumn(id_col, coalesce(id_col, new_id))
        folder = f"{self.folder}/load-{manifest.number:09d}-{uuid.uuid4().hex[:12]}"
        filesystem.write_text(
            self.spark, f"{folder}/_write.json", json.dumps(manifest._asdict())
        )
        (
            bucketed_df.fillna({"load_no": manifest.number})
            .sortWithinPartitions(*self._folder_levels, *self.spec.key)
            .write.parquet(folder, "append", self._folder_levels, compression="zstd")
        )
        return folder

    def _highest_id(self) -> int:
        """Return the id high-water mark. Ids increase across writes, so only the latest is read."""
        if not self.spec.serial or not self.version:
            return 0
        max_id = self._scan_writes(self.version).agg(F.max(self.spec.serial)).first()[0]
        return max(max_id or 0, self._newest.ids_before)

    def _catch_up(self) -> _WriteManifest:
        """Apply writes committed since the last refresh and return the latest manifest."""
        with self._lock:
            registered, version_glob = None, (
                f"{self._newest.number + 1:09d}" if self._newest.number else "*"
            )
            while markers := filesystem.find(
                self.spark, f"{self.folder}/load-{version_glob}-*{_COMMIT_MARKER}"
            ):
                for marker in markers:
                    self._take_in(marker.removesuffix(_COMMIT_MARKER))
                # Read the catalog before polling again, so a reader never reverts a newer write.
                registered, version_glob = (
                    self._listed(),
                    f"{self._newest.number + 1:09d}",
                )
            if registered is not None:
                self._exchange(registered)
            return self._newest

    def _noted(self, folder: str) -> _WriteManifest:
        return _WriteManifest(
            **json.loads(filesystem.read_text(self.spark, f"{folder}/_write.json"))
        )

    def _take_in(self, folder: str) -> None:
        manifest = self._noted(folder)
        replaced_buckets = set(manifest.replaces or ())
        previous_partitions = [] if manifest.replaces is None else self._partitions
        pattern = "/".join([folder, *(f"{col}=*" for col in self._folder_levels)])
        write_id = folder.rpartition("/load-")[2]
        self._partitions = [
            p for p in previous_partitions if p.bucket not in replaced_buckets
        ] + [
            Partition(
                int(path.rpartition("=")[2]), write_id, path.removeprefix(f"{folder}/")
            )
            for path in filesystem.find(self.spark, pattern)
        ]
        self._newest = manifest

    def _listed(self) -> set[str]:
        schema = StructType([*self._columns, *build_schema(bucket=LONG, write_id=TEXT)])
        self._namespace.declare(
            self.spec.name, schema, [*self._folder_levels, "write_id"]
        )
        return {
            row.partition
            for row in self._namespace.partitions(self.spec.name).collect()
        }

    def _exchange(self, registered: set[str]) -> None:
        locations = {
            f"{p.path}/write_id={p.write_id}": self._location(p)
            for p in self._partitions
        }
        self._namespace.exchange(self.spec.name, registered, locations)

    def _location(self, partition: Partition) -> str:
        return f"{self.folder}/load-{partition.write_id}/{partition.path}"


class GameListingTable(Table):
    """A table that indexes each partition's game ids, so listing games needs no table scan."""

    def __init__(
        self, namespace: Namespace, spec: TableSpec, calendar: Table | None = None
    ):
        super().__init__(namespace, spec, calendar)
        schema = build_schema(game_id=LONG, in_bucket=LONG, in_write=TEXT)
        self._listing = Table(
            namespace, TableSpec(f"{spec.name}_games", schema, ("game_id",))
        )

    def games(self) -> DataFrame:
        """Return the distinct ``game_id`` values in the active partitions."""
        if not self.partitions():
            return create_empty_df(self.spark, build_schema(game_id=LONG))
        index_df = self._still_listed()
        # A job that failed between the data and index writes leaves unindexed partitions.
        if self._listing.reflects < self.version:
            index_df = union_by_name(index_df, self._unlisted())
        return index_df.select("game_id").distinct()

    def compact(self, min_writes: int = 2) -> None:
        """Compact the table and its game index, dropping entries for inactive partitions."""
        super().compact(min_writes)
        if len(self._listing.partitions()) >= min_writes:
            self._listing.overwrite(self._still_listed())

    def unused_folders(self) -> list[str]:
        """List the unused folders of both the table and its game index."""
        return super().unused_folders() + self._listing.unused_folders()

    def commit(self, folder: str) -> DataFrame:
        """Commit a staged folder, index its games and return its new rows."""
        added_df = super().commit(folder)
        self._listing.rewrite([], self._unlisted(), reflects=self.version)
        return added_df

    def _still_listed(self) -> DataFrame:
        partitions_df = self._namespace.partitions(self.spec.name)
        active_df = partitions_df.selectExpr(
            "str_to_map(partition, '/', '=') AS spec"
        ).selectExpr("bigint(spec.bucket) AS in_bucket", "spec.write_id AS in_write")
        return self._listing.read().join(active_df, active_df.columns, "left_semi")

    def _unlisted(self) -> DataFrame:
        df = self._scan_writes(self._listing.reflects + 1).select(
            "game_id", "bucket", "write_id"
        )
        return df.toDF(*self._listing.spec.schema.names).distinct()
