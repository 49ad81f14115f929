"""Lossless readers and writers for Parquet, JSON Lines and CSV files.

In CSV, an unquoted empty field is null and a quoted one is an empty string. Malformed records fail
the read instead of becoming nulls. JSON and CSV are written with gzip, since uncompressed text is
many times larger than Parquet. Readers accept both compressed and uncompressed files.
"""

import re
import uuid
from collections.abc import Sequence
from itertools import starmap
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, min_by, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from stintwise.operators.stacking import union_by_name
from stintwise.sources import filesystem
from stintwise.sources.schemas import TEXT, create_empty_df
from stintwise.sources.scratch import Workspace

FILE_FORMATS = ("parquet", "json", "csv")

# Gzipped files and files with multiline values are not splittable, so each must fit in one task.
ROWS_PER_TEXT_FILE = 250_000

# The only column of a CSV file stream, and the default maximum number of files per micro-batch.
CSV_PATH = "csv_path"
CSV_FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
WRITE_OPTIONS = {"parquet": {}, "json": _TIMESTAMP_OPTIONS, "csv": _CSV_DIALECT}
READ_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    # Spark reads any field equal to nullValue as null, quoted or not. A random sentinel that appears
    # in no file ensures that only unquoted empty fields are read as null.
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    },
}


def write_files(
    df: DataFrame, directory: str, file_format: str, plain: bool = False
) -> None:
    """Append a DataFrame to a directory. JSON and CSV are gzipped unless ``plain`` is set."""
    options = WRITE_OPTIONS[file_format]
    if file_format != "parquet":
        options = (
            options
            | {"maxRecordsPerFile": ROWS_PER_TEXT_FILE}
            | ({} if plain else _GZIP_OPTIONS)
        )
    df.write.save(directory, file_format, "append", **options)


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read a file or directory with an explicit schema. Missing columns become typed nulls."""
    if file_format == "csv":
        return _read_csv(spark, [path], schema)
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files like ``read_files``, treating the paths as literals rather than globs."""
    return _read_csv(spark, list(map(_escape_glob, paths)), schema)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream files as they arrive, with at most ``files_per_batch`` in each micro-batch.

    Spark's streaming CSV source assumes one column layout for all files. CSV streams therefore emit
    only ``CSV_PATH``, without opening the files, and each batch passes those to ``read_csv_files``.
    """
    if file_format == "csv":
        reader = spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch or CSV_FILES_PER_BATCH
        )
        return reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA).select(
            col("path").alias(CSV_PATH)
        )
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    return reader.load(path, file_format, schema, **READ_OPTIONS[file_format])


def _read_csv(
    spark: SparkSession, patterns: list[str], schema: StructType
) -> DataFrame:
    def read_file_group(header_line: str, paths: list[str]) -> DataFrame:
        # Spark maps CSV fields by position, so the read schema must follow the header's order.
        fields_by_name = {field.name: field for field in schema}
        header = csv.read_csv(pa.py_buffer(f"{header_line}\n".encode())).column_names
        read_schema = StructType(
            [fields_by_name.get(name, StructField(name, TEXT)) for name in header]
        )
        df = spark.read.load(
            paths, "csv", read_schema, enforceSchema=False, **READ_OPTIONS["csv"]
        )
        return df.to(schema.toNullable())

    files_by_header = _group_files_by_header(spark, patterns) if patterns else {}
    return union_by_name(
        create_empty_df(spark, schema.toNullable()),
        *starmap(read_file_group, files_by_header.items()),
    )


def _group_files_by_header(
    spark: SparkSession, patterns: list[str]
) -> dict[str, list[str]]:
    """Map each header line to glob patterns for its files, scanning each file's first split.

    Files are listed individually only if their headers differ.
    """
    lines = spark.read.text(patterns).where(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    file_headers = (
        lines.select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        .groupBy("file_path")
        .agg(min_by("value", "place").alias("header"))
    )
    if len(headers := file_headers.select("header").distinct().take(2)) < 2:
        return {row.header: patterns for row in headers}
    return {
        header: [_escape_glob(unquote(uri)) for uri in uris]
        for header, uris in file_headers.groupBy("header")
        .agg(collect_list("file_path"))
        .collect()
    }


def _escape_glob(file: str) -> str:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", file)


def export_csv(report: DataFrame, file_path: str, order: str) -> None:
    """Write a small report to a single sorted CSV file, overwriting any existing file.

    A single task writes the file, so use this for top-k reports and ``write_files`` for large data.
    """
    spark = report.sparkSession
    with Workspace(spark) as workspace:
        staging_dir = workspace.new_path()
        write_files(
            report.repartition(1).sortWithinPartitions(order),
            staging_dir,
            "csv",
            plain=True,
        )
        (part_file,) = filesystem.find(spark, f"{staging_dir}/part-*")
        filesystem.copy_file(spark, part_file, file_path)
