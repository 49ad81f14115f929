"""JDBC access to keyed tables in a relational database, such as a dashboard's PostgreSQL backend.

Identifiers are never quoted, so any client can reference them as written regardless of the
database's case folding.
"""

import logging
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

from py4j.java_gateway import JavaObject, JavaPackage
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructField

from stintwise.sources.schemas import TEXT
from stintwise.sources.scratch import checkpointed
from stintwise.sources.table import TableSpec

logger = logging.getLogger(__name__)

URL_SETTING = "spark.stintwise.jdbc.url"
PROPERTY_SETTINGS = {
    name: f"spark.stintwise.jdbc.{name}" for name in ("user", "password")
}
INSERT_ATTEMPTS = 3

# CLOBs cannot be used in keys, indexes or GROUP BY, so use Derby's maximum VARCHAR length.
_SEARCHABLE_TEXT = "VARCHAR(32672)"
_IDS_PER_HISTOGRAM_BIN = 64


@dataclass(frozen=True)
class Database:
    """Client for a JDBC database, which must be reachable from every executor.

    ``properties`` are passed to the JDBC connection, for example ``user`` and ``password``.
    ``connections`` limits how many tasks access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 1000
    rows_per_transaction: int = 250_000

    @classmethod
    def from_session(
        cls,
        spark: SparkSession,
        url: str | None = None,
        user: str | None = None,
        password: str | None = None,
    ) -> Self:
        """Create a client. The URL and credentials default to ``spark.stintwise.jdbc.*``."""
        url = url or spark.conf.get(URL_SETTING, None)
        if url is None:
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        credentials = {
            name: value or spark.conf.get(PROPERTY_SETTINGS[name], None)
            for name, value in {"user": user, "password": password}.items()
        }
        return cls(
            spark, url, {name: value for name, value in credentials.items() if value}
        )

    def execute(self, *statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def relations(self) -> dict[str, str]:
        """Map each relation name in the current schema to its type, ``table`` or ``view``."""
        entries = self._catalog("getTables", ["%", None], "TABLE_NAME", "TABLE_TYPE")
        return {
            name: table_type
            for name, table_type in entries
            if table_type in ("table", "view")
        }

    def primary_key(self, table: str) -> list[str]:
        """Return a table's primary key columns in key order."""
        entries = self._catalog("getPrimaryKeys", [table], "KEY_SEQ", "COLUMN_NAME")
        return [
            column for _, column in sorted(entries, key=lambda entry: int(entry[0]))
        ]

    def indexes(self, table: str) -> dict[str, list[str]]:
        """Map each of a table's indexes to its ordered list of columns."""
        entries = self._catalog(
            "getIndexInfo", [table, False, True], "INDEX_NAME", "COLUMN_NAME"
        )
        return {
            name: [column for index, column in entries if index == name]
            for name, _ in entries
        }

    def table_definition(
        self,
        spec: TableSpec,
        searchable: Collection[str] = (),
        constraints: Sequence[str] = (),
    ) -> str:
        """Build the CREATE TABLE statement, including key constraints that Spark cannot declare.

        If the table has a serial id, that is the primary key and the natural key is UNIQUE.
        """
        primary_key = [spec.serial] if spec.serial else spec.key
        searchable_columns = {*searchable, *spec.key}
        elements = [
            *(
                f"{column.name} {self.sql_type(column, column.name in searchable_columns)}"
                for column in spec.schema
            ),
            f"PRIMARY KEY ({', '.join(primary_key)})",
            *([f"UNIQUE ({', '.join(spec.key)})"] if spec.serial else []),
            *constraints,
        ]
        return f"CREATE TABLE {spec.name} ({', '.join(elements)})"

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create the table unless a table or view with that name already exists."""
        if spec.name not in self.relations():
            self.execute(self.table_definition(spec))

    def sql_type(self, column: StructField, searchable: bool = False) -> str:
        """Return Spark's JDBC type for a column, replacing CLOB with VARCHAR if ``searchable``."""
        data_type = self.spark._jsparkSession.parseDataType(column.dataType.json())
        default_type = self._jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect
        ).databaseTypeDefinition()
        is_clob = column.dataType == TEXT and default_type == "CLOB"
        return _SEARCHABLE_TEXT if searchable and is_clob else default_type

    def insert_absent(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows whose keys are not already in the table, one key range per transaction.

        Ranges are computed from the input, and only existing keys within them are fetched. If an
        executor is lost after a commit, the retried task violates the key constraint instead of
        inserting duplicates, and those ranges are retried with the keys that are still missing.
        """
        ranges = self.ranges(df.select(spec.key[0]).withColumn("weight", lit(1)))
        for offset in range(0, len(ranges), self.connections):
            range_batch = ranges[offset : offset + self.connections]
            incoming_df = df.where(
                col(spec.key[0]).between(range_batch[0][0], range_batch[-1][1])
            )
            existing_df = self.scan(
                spec.name, build_range_predicates(spec.key[0], range_batch)
            ).hint("merge")
            for attempt in range(1, INSERT_ATTEMPTS + 1):
                try:
                    self._insert(
                        spec, incoming_df.join(existing_df, list(spec.key), "left_anti")
                    )
                    break
                except Py4JJavaError:
                    if attempt == INSERT_ATTEMPTS:
                        raise
                    logger.warning(
                        "Insert into %s failed; trying its absent keys again", spec.name
                    )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows in parallel, range-partitioned on its first key column."""
        predicates = build_range_predicates(spec.key[0], self._stored_ranges(spec))
        return self.scan(spec.name, predicates or None).coalesce(self.connections)

    def read_game(self, spec: TableSpec, game_id: int) -> DataFrame:
        """Read one game's rows, pushing the filter down to the database."""
        return self.scan(spec.name).where(col("game_id") == game_id)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.scan(f"({statement}) answer")

    def scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a relation in one partition, or one per predicate, lowercasing its column names."""
        properties = {"fetchsize": str(self.batch_size), **self.properties}
        df = self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
        return df.toDF(*map(str.lower, df.columns))

    def ranges(
        self, id_counts: DataFrame, min_ranges: int | None = None
    ) -> list[tuple[int, int]]:
        """Split (id, row count) pairs into inclusive id ranges sized for one transaction each.

        By default, targets at least one range per connection. Ids are unevenly distributed, so
        the boundaries are quantiles rather than evenly spaced values.
        """
        id_col, count_col = map(col, id_counts.columns)
        total_rows, min_id, max_id = id_counts.agg(
            F.sum(count_col), F.min(id_col), F.max(id_col)
        ).first()
        if total_rows is None:
            return []
        num_ranges = max(
            min_ranges or self.connections,
            math.ceil(total_rows / self.rows_per_transaction),
        )
        probabilities = [i / num_ranges for i in range(num_ranges)]
        lower_bounds = sorted(
            {
                min_id,
                *id_counts.agg(percentile_approx(id_col, probabilities)).first()[0],
            }
        )
        return [
            (low, next_low - 1)
            for low, next_low in pairwise([*lower_bounds, max_id + 1])
        ]

    def _stored_ranges(self, spec: TableSpec) -> list[tuple[int, int]]:
        """Derive a table's key ranges from a coarse histogram computed in the database."""
        column = spec.key[0]
        histogram = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS weight "
            f"FROM {spec.name} GROUP BY {column} / {_IDS_PER_HISTOGRAM_BIN}"
        )
        lower_bounds = histogram.select("low", "weight")
        upper_bounds = histogram.selectExpr("high", "0")
        return self.ranges(checkpointed(lower_bounds.union(upper_bounds)))

    def _insert(self, spec: TableSpec, df: DataFrame) -> None:
        # Range-partition and sort by key so connections write to different parts of the index.
        (
            df.repartitionByRange(self.connections, *spec.key)
            .sortWithinPartitions(*spec.key)
            .write.option("batchsize", self.batch_size)
            .jdbc(self.url, spec.name, "append", dict(self.properties))
        )

    def _catalog(
        self, method_name: str, args: list, *fields: str
    ) -> list[tuple[str, ...]]:
        """Look up JDBC metadata by table name and return the requested fields in lowercase."""

        def iter_rows(result_set: JavaObject) -> Iterator[tuple[str, ...]]:
            while result_set.next():
                yield tuple(
                    (result_set.getString(name) or "").lower() for name in fields
                )

        with closing(self._connect()) as connection:
            metadata, (table, *extra_args) = connection.getMetaData(), args
            normalized_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = getattr(metadata, method_name)(
                None, connection.getSchema(), normalized_name, *extra_args
            )
            return list(iter_rows(result_set))

    @property
    def _jdbc(self) -> JavaPackage:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _connect(self) -> JavaObject:
        """Connect through Spark's connection factory so that the same JDBC driver jars are used."""
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = self._jdbc.JDBCOptions(self.url, "unused", properties)
        return self._dialect.createConnectionFactory(options).apply(-1)


def build_range_predicates(column: str, ranges: list[tuple[int, int]]) -> list[str]:
    """Build a SQL BETWEEN predicate on the column for each inclusive range."""
    return [f"{column} BETWEEN {low} AND {high}" for low, high in ranges]
