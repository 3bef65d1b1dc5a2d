"""Helpers shared by the streaming jobs: exactly-once batch outputs and stream readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlake.entities import RAW_SCHEMA
from visitlake.operators.merge import path_exists

LANDING_ROW_SCHEMA = "path string, endpoint string, written_at timestamp, body string"


def batch_output(spark: SparkSession, folder: str, batch_id: int, build: Callable[[], DataFrame]) -> str:
    """Write one micro-batch's rows to ``{folder}/batch_id={id}`` once.

    A replayed batch (after a stop between the write and the checkpoint
    commit) finds the committed folder and does not write it again.  A write
    interrupted before its job commit left no data files (the output
    committer moves files into place only at commit), so it is simply
    written again; nothing is deleted.
    """
    target = f"{folder.rstrip('/')}/batch_id={batch_id}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        build().write.mode("append").parquet(target)
    return target


def _arriving(spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def read_raw_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw-layer rows arriving as Parquet files in ``folder``, oldest file first.

    A batch takes all files that have arrived since the one before it, so the
    number of batches does not grow with the number of files;
    ``files_per_batch`` limits it.
    """
    return _arriving(spark, folder, RAW_SCHEMA, files_per_batch)


def read_landing_rows_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing-file rows (path, endpoint, written_at, body) arriving as Parquet files, in batches like raw rows."""
    return _arriving(spark, folder, LANDING_ROW_SCHEMA, files_per_batch)


def read_landing_files_stream(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Envelope files landing below ``folder`` as (path, endpoint, written_at, body).

    The endpoint is the folder after ``landing/`` and ``written_at`` the
    file's modification time; the file source takes files oldest first.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )
    path = F.col("_metadata.file_path")
    return files.select(
        path.alias("path"),
        F.regexp_extract(path, r"/landing/([^/]+)/", 1).alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )
