"""Reading and writing the layer tables as Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "raw_ga_sessions",
    "raw_daily_visits",
    "feed_pages",
    "landing_files",
    "mart_ga_sessions",
    "mart_ga_hits",
    "mart_daily_visits",
    "reject_ga_sessions",
    "replay_payloads",
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a layer folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))
