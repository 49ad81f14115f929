"""Staging tables for jobs whose shuffles are as large as the corpus."""

from typing import Self

from pyspark.sql import SparkSession

from stintwise.sources.scratch import Workspace

_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


class StagingWorkspace(Workspace):
    """A workspace that retains shuffle files for only one step of a job at a time.

    Exiting the ``with`` block restores the session config and deletes the staging tables. Any
    result needed after the block must be checkpointed inside it.

    Spark chooses broadcast joins by compressed size, so a few MB of ids or similar texts can
    exhaust the driver heap. With ``broadcasts=False``, only joins with a hint are broadcast.
    """

    def __init__(self, spark: SparkSession, broadcasts: bool = True):
        super().__init__(spark)
        self._settings = _SETTINGS if broadcasts else _SETTINGS | _NO_BROADCAST_SETTINGS

    def __enter__(self) -> Self:
        self._previous = {
            key: self._spark.conf.get(key, None) for key in self._settings
        }
        self._apply(self._settings)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._apply(self._previous)
        super().__exit__(*exc_info)

    def _apply(self, settings: dict[str, str | None]) -> None:
        for key, value in settings.items():
            if value is None:
                self._spark.conf.unset(key)
            else:
                self._spark.conf.set(key, value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size for full-text rows, unless it is already configured.

    Each batch is copied several times off-heap on its way to Python. The setting is not restored
    afterwards because query plans only read it at execution time.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "4m")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
