"""Read the raw tables of a source folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import FEED_LINES, RAW_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``.

    Raw tables are read with their declared schema, so a drifted file fails
    loudly instead of silently changing types.  Filters and projections applied
    later reach the Parquet scan (pushdown, column pruning).
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if name in RAW_SCHEMAS:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if name == "feed_lines":
        return spark.read.schema(FEED_LINES).parquet(path)
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw tables, keyed by name."""
    return {name: read_table(spark, source_dir, name) for name in RAW_SCHEMAS}
