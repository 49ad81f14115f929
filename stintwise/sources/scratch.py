"""Materialise intermediate results on shared storage so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from stintwise.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only local mode may go without one. It gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, "").rstrip("/") or current_dir
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stintwise-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialise the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Workspace:
    """A per-job folder for intermediate tables, deleted when the ``with`` block exits.

    Unlike a checkpoint, a Parquet table gives downstream steps column pruning and accurate size
    statistics, which Spark uses to choose broadcast joins.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, workspace_path = filesystem.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(workspace_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise the DataFrame as Parquet in the workspace and read it back."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
