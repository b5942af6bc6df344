"""Session settings and shared storage locations."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs rely on: adaptive execution (runtime join selection,
#: partition coalescing and skew-join splitting) and ANSI arithmetic, so an
#: integer overflow raises instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _local_fallback(spark: SparkSession, setting: str) -> str:
    """Folder standing in for an unset storage setting, for one-machine sessions only."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"set {setting} to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and make it the context's default.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local master may
    leave that unset; a folder under the warehouse then stands in.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _local_fallback(spark, "spark.checkpoint.dir") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but computes the last stage once, keeps
    column pruning for later readers and survives lost executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the warehouse's versioned tables and audit log.

    ``starloom.warehouse.dir`` wins; otherwise a folder inside the session's
    ``spark.sql.warehouse.dir``, whatever its name, where Spark keeps its own tables.
    """
    explicit = spark.conf.get("starloom.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starloom"


def now_ntz() -> _dt.datetime:
    """Wall-clock time without zone, taken once on the driver for load stamps."""
    return _dt.datetime.now().replace(microsecond=0)
