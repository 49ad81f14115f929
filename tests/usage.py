"""Capture physical plans and shuffle metrics for Spark jobs run in a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    plans: list[str] = field(default_factory=list)
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_rows_per_task: float = 0


@contextmanager
def usage_of(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield a ``ResourceUsage`` that is populated when the block exits."""
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    as_java = jvm.scala.jdk.javaapi.CollectionConverters.asJava
    sql_status_store = spark._jsparkSession.sharedState().statusStore()
    start_time_ms = jvm.System.currentTimeMillis()
    start_stage_id = _get_next_stage_id(spark)
    usage = ResourceUsage()
    yield usage

    end_stage_id = _get_next_stage_id(spark)
    for execution in as_java(sql_status_store.executionsList()):
        if execution.submissionTime() >= start_time_ms:
            usage.plans.append(execution.physicalPlanDescription())
    for stage_id in range(start_stage_id, end_stage_id):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            usage.shuffled_bytes += stage.shuffleWriteBytes()
            usage.shuffled_rows += stage.shuffleWriteRecords()
            avg_rows_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            usage.most_rows_per_task = max(usage.most_rows_per_task, avg_rows_per_task)


def _get_next_stage_id(spark: SparkSession) -> int:
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    return scala_context.dagScheduler().nextStageId()
