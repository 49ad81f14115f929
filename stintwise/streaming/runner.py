"""Read feeds as streams and process the available data in micro-batches."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from stintwise.operators.stacking import union_by_name
from stintwise.session import tune_shuffle_partitions, limit_task_input
from stintwise.sources import filesystem
from stintwise.sources.feeds import Feeds, feed_path
from stintwise.sources.files import CSV_PATH, read_csv_files, stream_files
from stintwise.sources.game_set import GameSet
from stintwise.sources.schemas import FEED_SCHEMAS
from stintwise.sources.scratch import checkpointed
from stintwise.sources.store import Store
from stintwise.sources.table import Table

FeedRows = Mapping[str, DataFrame]

# Streaming jobs compact a bucket's files after this many writes to it.
WRITES_PER_BUCKET = 16


def read_feed_streams(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> Feeds:
    """Read each feed in a folder as a stream of rows, or of file paths for CSV."""
    limit_task_input(spark)

    def open_stream(name: str) -> DataFrame:
        # Use a glob so the path can be a single file, a directory, or not exist yet.
        pattern = feed_path(folder, f"{{{name}}}", file_format)
        tune_shuffle_partitions(spark, filesystem.get_size_bytes(spark, pattern))
        return stream_files(
            spark, pattern, FEED_SCHEMAS[name], file_format, files_per_batch
        )

    return Feeds(open_stream)


def process_available_batches(
    streams: FeedRows,
    transform: Callable[[FeedRows], DataFrame],
    store: Store,
    name: str,
    handler: Callable[[DataFrame, int], None],
    size_store: bool = True,
) -> None:
    """Pass each new micro-batch since the last run to ``handler``, then stop.

    ``transform`` maps the named feeds to a single DataFrame and must operate row by row. If the
    streams contain CSV paths, Spark's batch reader first parses each file using its own header.
    The checkpoint is saved under ``name`` in the store, next to the output tables. The tables are
    compacted as they grow, so long-running streams do not accumulate small files.

    A batch can contain an entire backlog, so it is not cached and every use rereads its files.
    This includes sizing a new store from the first batch. Pass ``size_store=False`` to leave that
    to a handler that starts by calling ``accumulate_batch``.
    """
    has_csv_paths = all(stream.columns == [CSV_PATH] for stream in streams.values())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = (
            transform(_read_listed_csv_files(batch_df, streams))
            if has_csv_paths
            else batch_df
        )
        if size_store:
            store.size_for(GameSet(input_df))
        handler(input_df, batch_id)
        store.compact(WRITES_PER_BUCKET)

    (
        (tagged if has_csv_paths else transform)(streams)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/progress/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def tagged(feeds: FeedRows) -> DataFrame:
    """Union the feeds, adding a ``feed`` column that identifies each row's source."""
    return union_by_name(
        *(df.withColumn("feed", lit(name)) for name, df in feeds.items())
    )


def accumulate_batch(
    batch_df: DataFrame, staging_table: Table
) -> tuple[GameSet, DataFrame]:
    """Append a batch to the staging table and return its games and all their accumulated rows.

    The batch is scanned twice: once to find its games and their Spark partitions, and once to
    write it. A batch replayed after a restart appends duplicate rows.
    """
    is_first_batch = not staging_table.partitions()
    previous_version = staging_table.version
    game_partitions = checkpointed(
        batch_df.select(spark_partition_id().alias("task"), "game_id").distinct()
    )
    affected_games = GameSet.pinned(game_partitions)
    staging_table.size_for(affected_games)
    appended_df = staging_table.append_in_place(batch_df, game_partitions)
    if is_first_batch:
        return affected_games, appended_df
    # Only the existing rows need a join to filter them to the affected games.
    existing_df = staging_table.read(affected_games, with_load_no=True).where(
        col("load_no") <= previous_version
    )
    return affected_games, union_by_name(existing_df.drop("load_no"), appended_df)


def _read_listed_csv_files(batch_df: DataFrame, feeds: FeedRows) -> FeedRows:
    files = batch_df.collect()
    return {
        name: read_csv_files(
            batch_df.sparkSession,
            [path for path, feed in files if feed == name],
            FEED_SCHEMAS[name],
        )
        for name in feeds
    }
