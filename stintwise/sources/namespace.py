"""Register a folder of tables as a Spark catalog database, in memory or in a metastore."""

import hashlib
import math
import threading
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stintwise.sources import filesystem

BUCKET_SCALE_SETTING = "spark.stintwise.bucketScale"

# The initial load sets the bucket scale to one step per GAMES_PER_SCALE_STEP games, up to a cap.
GAMES_PER_SCALE_STEP = 1024
MAX_AUTO_BUCKET_SCALE = 16

_PARTITIONS_PER_STATEMENT = 1000


class Namespace:
    """The catalog ``database`` for a ``folder``. The default name is derived from the folder path.

    ``bucket_scale`` multiplies each table spec's games per bucket. For a new folder, it comes from
    the session config or, if unset, the size of the initial load. It never changes once persisted.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = filesystem.qualified(spark, folder)
        self.database = (
            database or f"store_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        conf_scale = spark.conf.get(BUCKET_SCALE_SETTING, None)
        self._scale = int(conf_scale or 1)
        self._is_chosen = conf_scale is not None
        self._is_recorded = False
        self._declared = set()
        self._lock = threading.RLock()
        if self.bucket_scale < 1:
            raise ValueError(f"{BUCKET_SCALE_SETTING} must be at least 1.")

    @property
    def bucket_scale(self) -> int:
        """The folder's bucket scale, even if another job persisted it after this one started."""
        self._has_layout()
        return self._scale

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.{name}"

    def fit_layout(self, games: DataFrame) -> None:
        """Size a new folder's buckets for an initial load of the given distinct games.

        Each bucket needs a file and a catalog entry, and that overhead dominates for small buckets.
        """
        with self._lock:
            if (
                not self._is_chosen
                and not self._has_layout()
                and (count := games.count())
            ):
                self._scale = min(
                    math.ceil(count / GAMES_PER_SCALE_STEP), MAX_AUTO_BUCKET_SCALE
                )
                self.record_layout()

    def record_layout(self) -> None:
        """Persist the bucket scale. Must be called before the first bucket is written."""
        with self._lock:
            if not self._has_layout():
                filesystem.write_text(
                    self.spark, f"{self.folder}/_bucket_scale={self._scale}", ""
                )
                self._is_recorded = True

    def declare(
        self, name: str, schema: StructType, partition_cols: Sequence[str]
    ) -> None:
        """Create an external table partitioned by ``partition_cols`` if it does not exist."""
        if not self._declared:
            # Dropping a database deletes its location, so table data must be stored elsewhere.
            location = _text(f"{self.folder}/_database")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
            )
        if name not in self._declared:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toDDL()}) "
                f"USING parquet PARTITIONED BY ({', '.join(partition_cols)}) "
                f"LOCATION {_text(f'{self.folder}/{name}')}"
            )
            self._declared.add(name)

    def exchange(
        self, name: str, registered: set[str], locations: Mapping[str, str]
    ) -> None:
        """Sync a table's ``registered`` catalog partitions to match ``locations``.

        Both use partition names such as ``season=2024-25/bucket=7/write_id=3``. A one-to-one
        replacement within a bucket is swapped atomically. Otherwise, stale partitions are dropped
        (from the catalog only) before new ones are added. In both cases, readers never see
        duplicate rows.
        """
        table = self.qualified(name)
        to_drop = registered - {*locations}
        to_add = {*locations} - registered
        for old, new in _find_partition_swaps(to_drop, to_add):
            if self._repoint(table, old, new, locations[new]):
                to_drop.remove(old)
                to_add.remove(new)
        for batch in batched(to_drop, _PARTITIONS_PER_STATEMENT):
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_partition_clause, batch))}"
            )
        for batch in batched(to_add, _PARTITIONS_PER_STATEMENT):
            clauses = (
                f"{_partition_clause(p)} LOCATION {_text(locations[p])}" for p in batch
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")

    def partitions(self, name: str) -> DataFrame:
        """Return a table's catalog ``partition`` names. Collecting them triggers no Spark job."""
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}")

    def _has_layout(self) -> bool:
        with self._lock:
            pattern = f"{self.folder}/_bucket_scale=*"
            if not self._is_recorded and (
                markers := filesystem.find(self.spark, pattern)
            ):
                self._scale, self._is_recorded = (
                    int(markers[0].rpartition("=")[2]),
                    True,
                )
            return self._is_recorded

    def _repoint(self, table: str, old: str, new: str, location: str) -> bool:
        """Set a partition's location, then rename it. Return False if another session did first."""
        try:
            self.spark.sql(
                f"ALTER TABLE {table} {_partition_clause(old)} SET LOCATION {_text(location)}"
            )
            self.spark.sql(
                f"ALTER TABLE {table} {_partition_clause(old)} RENAME TO {_partition_clause(new)}"
            )
        except AnalysisException as error:
            if error.getCondition() not in (
                "PARTITIONS_NOT_FOUND",
                "PARTITIONS_ALREADY_EXIST",
            ):
                raise
            return False
        return True


def _find_partition_swaps(
    to_drop: Collection[str], to_add: Collection[str]
) -> list[tuple[str, str]]:
    """Return (old, new) partition pairs that share a path and are their bucket's only change.

    Rows never move between buckets, so each pair can be swapped independently.
    """

    def index_swap_candidates(names: Collection[str]) -> dict[str, str]:
        bucket_by_name = {name: name.split("/")[-2] for name in names}
        counts = Counter(bucket_by_name.values())
        return {
            name.rpartition("/")[0]: name
            for name in names
            if counts[bucket_by_name[name]] == 1
        }

    old = index_swap_candidates(to_drop)
    new = index_swap_candidates(to_add)
    return [(old[path], new[path]) for path in sorted(old.keys() & new.keys())]


def _partition_clause(partition_name: str) -> str:
    pairs = (segment.split("=") for segment in partition_name.split("/"))
    return f"PARTITION ({', '.join(f'{key} = {_text(unquote(value))}' for key, value in pairs)})"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
