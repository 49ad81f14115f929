"""Spark session setup and tuning. These settings never affect job results."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Query plans share more generated code than fits in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
TASK_INPUT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the last auto-tuned partition count to distinguish it from a user override.
AUTO_PARTITIONS_SETTING = "spark.stintwise.fittedPartitions"
FEED_BYTES_PER_PARTITION = 3 * 2**20
MAX_AUTO_PARTITIONS = 2**15


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the recommended defaults."""
    builder = SparkSession.builder.appName("stintwise")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_task_input(spark: SparkSession) -> None:
    """Lower the session's per-task input sizes, preserving any that the user has configured.

    Spark sizes tasks by compressed input, but feed rows are about 20x larger in a sort or hash
    table. The settings are not restored, because query plans only read them at execution time.
    """
    for name, value in TASK_INPUT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_shuffle_partitions(spark: SparkSession, feed_bytes: int) -> None:
    """Scale the initial shuffle partition count to the feed size, unless the user has set it.

    Spark coalesces small partitions, but never splits one for a window or an aggregation. With a
    fixed count, those tasks would grow with the feed until they spill. The count never decreases.
    """
    current = spark.conf.get(PARTITIONS_SETTING, None)
    if current not in (None, spark.conf.get(AUTO_PARTITIONS_SETTING, None)):
        return
    target = min(math.ceil(feed_bytes / FEED_BYTES_PER_PARTITION), MAX_AUTO_PARTITIONS)
    if target > max(
        int(current or 0), int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        spark.conf.set(AUTO_PARTITIONS_SETTING, target)
        spark.conf.set(PARTITIONS_SETTING, target)
