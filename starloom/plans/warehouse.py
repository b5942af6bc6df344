"""Warehouse runs: write versioned tables, publish layers, keep an audit log.

Storage layout under one root folder (shared storage on a cluster)::

    <root>/<layer>/<table>/run=<run_id>/attempt=<n>/   Parquet files of one write
    <root>/_audit/                                       one row per table write (append only)
    <root>/_published/                                   one row per published table (append only)

A write never replaces files: every attempt gets its own folder, and the
audit row records where it went.  A layer is published by appending one
batch of rows, one per table, naming the versions to read; readers take the
newest publication of the layer, so they see either the previous complete
set or the new one, never a mix.  A table may consist of several writes: a
delivery appends one and leaves the others as they are.  A :class:`Warehouse`
object looks publications up once and reads from that state until it publishes
something itself; a new object sees the newest state.  A run that stops half-way publishes
nothing; started again with the same run id it reuses every table the audit
log marks as written and redoes only the others.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.schemas import DECLARED_SCHEMAS, require_declared
from starloom.session import warehouse_root

#: Column that spreads a table's rows over folders; it is not part of the table.
BUCKET = "bucket"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()),
])

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])


def new_run_id() -> str:
    """Sortable, unique run id."""
    return _dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class Written:
    """Outcome of one table write."""

    layer: str
    table_name: str
    path: str
    rows_read: int | None
    rows_written: int
    #: Folders to publish: one per bucket, or just the path.
    parts: tuple[str, ...] = ()
    seconds: float = 0.0


class Warehouse:
    """Versioned tables, publications and audit log under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._appending = Lock()
        for folder, schema in (("_audit", AUDIT_SCHEMA), ("_published", PUBLISHED_SCHEMA)):
            # An empty append creates the log folder, so readers never meet a missing path.
            spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{folder}")
        self._state: dict[str, dict[str, list[str]]] | None = None

    # -- logs -----------------------------------------------------------
    def _append(self, rows: list[tuple], schema: T.StructType, folder: str) -> None:
        # Arrow tables become rows without a Python worker, which costs more than these few rows.
        table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema))
        with self._appending:  # two appends to one folder at a time would share temporary files
            self.spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{folder}")

    def _log(self, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def audit_log(self) -> DataFrame:
        """Every audit row written so far."""
        return self._log("_audit", AUDIT_SCHEMA)

    def publications(self) -> DataFrame:
        """Every publication row written so far."""
        return self._log("_published", PUBLISHED_SCHEMA)

    def record(self, run_id: str, layer: str, table: str, path: str | None, rows_read, rows_written,
               status: str, error: str | None, started_at: _dt.datetime, seconds: float) -> None:
        """Append one audit row."""
        self._append(
            [(run_id, layer, table, path, rows_read, rows_written, status, error, started_at, float(seconds))],
            AUDIT_SCHEMA, "_audit",
        )

    # -- tables ---------------------------------------------------------
    def completed(self, run_id: str, layer: str) -> dict[str, Written]:
        """Tables of ``layer`` already written by ``run_id`` (newest attempt each)."""
        rows = (
            self.audit_log()
            .where((F.col("run_id") == run_id) & (F.col("layer") == layer) & (F.col("status") == "ok"))
            .collect()
        )
        done: dict[str, Written] = {}
        for r in sorted(rows, key=lambda r: r["started_at"]):
            parts = self._parts(r["path"])
            done[r["table_name"]] = Written(layer, r["table_name"], r["path"], r["rows_read"], r["rows_written"], parts)
        return done

    def write(
        self,
        run_id: str,
        layer: str,
        table: str,
        build: Callable[[Callable[[DataFrame], DataFrame]], DataFrame],
        rows_read: int | None = None,
    ) -> Written:
        """Write one table version and audit it; on failure audit the error and raise.

        ``build(counted)`` returns the rows to write; wrapping its input in
        ``counted`` reports that input's row count as rows read.  Counts are
        taken from the Parquet footers (of the written version, and of the
        input when it is a plain scan), so they cost no extra pass.
        """
        started = _dt.datetime.now().replace(microsecond=0)
        t0 = time.perf_counter()
        path = f"{self.root}/{layer}/{table}/run={run_id}/attempt={uuid.uuid4().hex[:8]}"
        inputs: list[DataFrame] = []

        def counted(source: DataFrame) -> DataFrame:
            inputs.append(source)
            return source

        try:
            rows = build(counted)
            require_declared(layer, table, rows.drop(BUCKET).schema)
            if BUCKET in rows.columns:
                rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
                if not self._files(path):  # a file without rows keeps the columns
                    rows.drop(BUCKET).limit(0).write.mode("append").parquet(path)
            else:
                rows.write.parquet(path)
            parts = self._parts(path)
            rows_written = self.spark.read.option("recursiveFileLookup", True).schema(rows.drop(BUCKET).schema).parquet(path).count()
            if rows_read is None and inputs:
                rows_read = sum(src.count() for src in inputs)
        except Exception as exc:
            self.record(run_id, layer, table, None, None, None, "failed", f"{type(exc).__name__}: {exc}",
                        started, time.perf_counter() - t0)
            raise
        seconds = time.perf_counter() - t0
        self.record(run_id, layer, table, path, rows_read, rows_written, "ok", None, started, seconds)
        return Written(layer, table, path, rows_read, rows_written, parts, seconds)

    def write_all(self, run_id: str, layer: str, builds: dict[str, Callable]) -> dict[str, Written]:
        """:meth:`write` several independent tables at the same time, so that small ones need not queue."""
        with ThreadPoolExecutor(max(1, len(builds))) as pool:
            writes = {table: pool.submit(self.write, run_id, layer, table, build) for table, build in builds.items()}
            return {table: w.result() for table, w in writes.items()}

    def _files(self, path: str) -> list[str]:
        """Files of a write."""
        return self.spark.read.option("recursiveFileLookup", True).text(path).inputFiles()

    def _parts(self, path: str) -> tuple[str, ...]:
        """The bucket folders of a write, or its whole folder if it has none."""
        buckets = {f.rsplit("/", 1)[0].rsplit("/", 1)[1] for f in self._files(path) if f"/{BUCKET}=" in f}
        return tuple(f"{path}/{b}" for b in sorted(buckets)) or (path,)

    def read_path(self, *paths: str, layer: str = "", table: str = "") -> DataFrame:
        """The rows of one or more writes of a table, with its declared columns if it has any."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        declared = DECLARED_SCHEMAS.get(layer, {}).get(table)
        return (reader.schema(declared) if declared else reader).parquet(*paths)

    # -- publication ----------------------------------------------------
    def publish(self, run_id: str, layer: str, written: dict[str, Written]) -> None:
        """Make ``written`` the current version of every table of ``layer`` in one append."""
        self.publish_paths(run_id, {layer: {name: list(w.parts) for name, w in written.items()}})

    def publish_paths(self, run_id: str, layers: dict[str, dict[str, list[str]]]) -> None:
        """Publish tables of several layers, each made of one or more writes, in one append."""
        now = _dt.datetime.now()
        self._append(
            [(layer, name, run_id, path, now) for layer, tables in layers.items() for name, paths in sorted(tables.items()) for path in paths],
            PUBLISHED_SCHEMA, "_published",
        )
        self._state = None
        # Trial runs and private folders leave the session's shared views alone.
        if self.root == warehouse_root(self.spark):
            for layer in layers:
                self.register_views(layer)

    def newest(self) -> dict[str, dict[str, list[str]]]:
        """Layer -> table name -> paths of the newest publication, from one look at the log."""
        versions = self.publications().groupBy("layer", "table_name", "published_at", "run_id").agg(
            F.sort_array(F.collect_list("path")).alias("paths")
        )
        latest = versions.groupBy("layer", "table_name").agg(F.max(F.struct("published_at", "run_id", "paths")).alias("_m"))
        found: dict[str, dict[str, list[str]]] = {}
        for r in latest.collect():
            found.setdefault(r["layer"], {})[r["table_name"]] = r["_m"]["paths"]
        return found

    def current(self, layer: str) -> dict[str, list[str]]:
        """Table name -> paths of the newest publication of each table of ``layer``."""
        return self.newest().get(layer, {})

    def read(self, layer: str, table: str) -> DataFrame:
        """The published version of one table, as of this object's first read or last publication."""
        if self._state is None or table not in self._state.get(layer, {}):
            self._state = self.newest()
        if table not in self._state.get(layer, {}):
            raise LookupError(f"{layer}.{table} has not been published")
        return self.read_path(*self._state[layer][table], layer=layer, table=table)

    def register_views(self, layer: str) -> None:
        """Point ``<layer>.<table>`` views of the session catalog at the published versions."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        for name, paths in self.current(layer).items():
            rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {rows}")
