"""Stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The gateway tables this package reads.
ACCESS_LOGS = "access_logs"
GATEWAY_LINES = "gateway_lines"
GEO_FEED = "geo_feed"
GEO_PROVIDER = "geo_provider"
SEGMENT_RULES = "segment_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
