"""Warehouse jobs: raw load from deliveries, cleaned load, gold refresh, full refresh.

Each job writes versioned tables through :class:`Warehouse`, appends audit
rows, and publishes a layer only after all of its tables are written.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import gold
from starloom.plans import silver as silver_plans
from starloom.plans.inputs import Source, cleaned_table, customer_dimension, product_dimension, raw_table
from starloom.functions.text import fold
from starloom.plans.warehouse import BUCKET, Warehouse, Written, new_run_id
from starloom.schemas import FEEDS, RAW_SCHEMAS, RAW_TABLES, Feed
from starloom.session import stored, warehouse_root
from starloom.sources.csv import read_lines
from starloom.sources.feeds import file_kind, judge_delivery
from starloom.sources.tables import read_table

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def _run_started(run_id: str) -> _dt.datetime:
    """Start time encoded in a run id, used as the run's one load timestamp."""
    try:
        return _dt.datetime.strptime(run_id[:15], "%Y%m%dT%H%M%S")
    except ValueError:
        return _dt.datetime.now().replace(microsecond=0)


def _clean(name: str, raw: DataFrame, as_of: _dt.date, loaded_at: _dt.datetime) -> DataFrame:
    return {
        "crm_cust_info": lambda: silver_plans.clean_customers(raw, loaded_at),
        "crm_prd_info": lambda: silver_plans.clean_products(raw, loaded_at),
        "crm_sales_details": lambda: silver_plans.clean_sales(raw, loaded_at),
        "erp_cust_az12": lambda: silver_plans.clean_demographics(raw, as_of, loaded_at),
        "erp_loc_a101": lambda: silver_plans.clean_locations(raw, loaded_at),
        "erp_px_cat_g1v2": lambda: silver_plans.clean_categories(raw, loaded_at),
    }[name]()


def in_buckets(table: str, raw: DataFrame) -> DataFrame:
    """Add the bucket of each raw row where cleaning looks at several rows of a key.

    Customers are cleaned per id and products per raw key, so a bucket holds whole
    histories, in the raw table and in the cleaned one.  The other tables are cleaned
    row by row and need no buckets.  ``starloom.warehouse.buckets`` sets their number
    (16): about as many as the cleaned table has files of a good size.
    """
    keys = {"crm_cust_info": lambda: F.col("cst_id"), "crm_prd_info": lambda: F.coalesce(fold("prd_key"), F.lit("\0"))}
    if table not in keys:
        return raw
    count = int(raw.sparkSession.conf.get("starloom.warehouse.buckets", "16"))
    return raw.withColumn(BUCKET, F.concat(F.pmod(F.hash(keys[table]()), F.lit(count)), F.lit(f"-of-{count}")))


def write_raw(wh: Warehouse, source: Source, run_id: str, tables: Sequence[str] = RAW_TABLES) -> dict[str, Written]:
    """Copy raw tables into the warehouse."""
    return wh.write_all(run_id, "bronze", {t: lambda counted, t=t: in_buckets(t, counted(raw_table(wh.spark, source, t))) for t in tables})


def clean_table(name: str, raw: DataFrame, as_of: _dt.date, loaded_at: _dt.datetime) -> DataFrame:
    """The cleaned rows of one raw table, in buckets where it has any."""
    return _clean(name, in_buckets(name, raw), as_of, loaded_at)


def write_silver(
    wh: Warehouse,
    source: Source,
    run_id: str,
    as_of: _dt.date = silver_plans.DEFAULT_AS_OF,
    tables: tuple[str, ...] = silver_plans.SILVER_TABLES,
) -> dict[str, Written]:
    """Write the cleaned tables of ``run_id`` that are not written yet; return all written ones.

    ``source`` is a folder of raw tables or a warehouse, ``wh`` itself included,
    whose published raw tables are then cleaned.
    """
    done = wh.completed(run_id, "silver")
    loaded_at = _run_started(run_id)

    def build(name: str):
        return lambda counted: clean_table(name, counted(raw_table(wh.spark, source, name)), as_of, loaded_at)

    return done | wh.write_all(run_id, "silver", {name: build(name) for name in tables if name not in done})


def write_gold(wh: Warehouse, run_id: str, silver: dict[str, Sequence[str]]) -> dict[str, Written]:
    """Write the two dimensions and the fact from one set of cleaned tables, given as the folders of each.

    The fact is built from the dimension versions just written, so its keys
    refer to rows published in the same refresh.
    """
    done = wh.completed(run_id, "gold")
    s = {name: wh.read_path(*paths, layer="silver", table=name) for name, paths in silver.items()}
    builds = {
        "dim_customers": lambda counted: gold.dim_customers(counted(s["crm_cust_info"]), s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda counted: gold.dim_products(counted(s["crm_prd_info"]), s["erp_px_cat_g1v2"]),
        "fact_sales": lambda counted: gold.fact_sales(
            counted(s["crm_sales_details"]), *(wh.read_path(done[d].path, layer="gold", table=d) for d in ("dim_customers", "dim_products"))
        ),
    }
    for names in (("dim_customers", "dim_products"), ("fact_sales",)):
        done |= wh.write_all(run_id, "gold", {name: builds[name] for name in names if name not in done})
    return done


def folders(written: dict[str, Written]) -> dict[str, list[str]]:
    """Table name -> folders that hold its rows."""
    return {name: list(w.parts) for name, w in written.items()}


def refresh(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    run_id: str | None = None,
    as_of: _dt.date = silver_plans.DEFAULT_AS_OF,
    raw: dict[str, Written] | None = None,
) -> tuple[Warehouse, str]:
    """Run (or resume) a full warehouse refresh: cleaned layer, then star schema.

    ``source`` is a folder of raw tables or a warehouse with a loaded raw layer.
    All tables are published together once the last one is written, with those of
    ``raw`` if the run has loaded any.  Passing the id of an interrupted run resumes
    it: tables already written are reused.
    """
    wh = Warehouse(spark, root)
    run_id = run_id or new_run_id()
    if raw:
        source = {name: wh.read_path(*w.parts, layer="bronze", table=name) for name, w in raw.items()}
    silver = folders(write_silver(wh, source, run_id, as_of))
    star = folders(write_gold(wh, run_id, silver))
    wh.publish_paths(run_id, {**({"bronze": folders(raw)} if raw else {}), "silver": silver, "gold": star})
    return wh, run_id


def run_audit(wh: Warehouse, run_id: str) -> DataFrame:
    """Audit rows of one run."""
    return wh.audit_log().where(F.col("run_id") == run_id).select(
        "layer", "table_name", "rows_read", "rows_written", "status", "error", "started_at", "seconds"
    )


def scratch_root(spark: SparkSession) -> str:
    """A fresh warehouse folder inside the session's warehouse (one per call)."""
    return f"{warehouse_root(spark)}/runs/{new_run_id()}"


# -- registered jobs --------------------------------------------------------

def published_customers(spark: SparkSession, source_dir: str, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Write the customer dimension from the customer tables, publish it and return it."""
    wh, run_id = Warehouse(spark, scratch_root(spark)), new_run_id()
    written = wh.write(run_id, "gold", "dim_customers", lambda counted: customer_dimension(spark, source_dir, as_of))
    wh.publish(run_id, "gold", {"dim_customers": written})
    return wh.read("gold", "dim_customers")


def published_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension from products and categories, publish it and return it."""
    wh, run_id = Warehouse(spark, scratch_root(spark)), new_run_id()
    written = wh.write(run_id, "gold", "dim_products", lambda counted: product_dimension(spark, source_dir))
    wh.publish(run_id, "gold", {"dim_products": written})
    return wh.read("gold", "dim_products")


def published_sales(spark: SparkSession, source_dir: str, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Write both dimensions and the fact that refers to them, publish them together and return the fact."""
    wh, run_id = Warehouse(spark, scratch_root(spark)), new_run_id()
    dims = {
        "dim_customers": wh.write(run_id, "gold", "dim_customers", lambda counted: customer_dimension(spark, source_dir, as_of)),
        "dim_products": wh.write(run_id, "gold", "dim_products", lambda counted: product_dimension(spark, source_dir)),
    }
    customers, products = (wh.read_path(w.path) for w in dims.values())
    sales = cleaned_table(spark, source_dir, "crm_sales_details")
    fact = wh.write(run_id, "gold", "fact_sales", lambda counted: gold.fact_sales(sales, customers, products))
    wh.publish(run_id, "gold", {**dims, "fact_sales": fact})
    return wh.read("gold", "fact_sales")


def load_silver(spark: SparkSession, source_dir: str, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the six cleaned tables in one run; report rows read and written per table."""
    wh = Warehouse(spark, scratch_root(spark))
    run_id = new_run_id()
    written = write_silver(wh, source_dir, run_id, as_of)
    wh.publish(run_id, "silver", written)
    return run_audit(wh, run_id).where(F.col("layer") == "silver").select(
        "table_name", F.col("rows_read").alias("rows_in"), F.col("rows_written").alias("rows_out")
    )


def refresh_gold(spark: SparkSession, source_dir: str, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish the star schema from one cleaned snapshot; report rows per table."""
    wh, run_id = refresh(spark, source_dir, scratch_root(spark), as_of=as_of)
    return run_audit(wh, run_id).where(F.col("layer") == "gold").select(
        "table_name", F.col("rows_written").alias("row_count")
    )


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Full run from raw to published star schema; returns the published sales fact."""
    wh, _ = refresh(spark, source_dir, scratch_root(spark), as_of=as_of)
    return wh.read("gold", "fact_sales")


def load_audit(spark: SparkSession, source_dir: str, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Audit rows of one successful full run."""
    wh, run_id = refresh(spark, source_dir, scratch_root(spark), as_of=as_of)
    return run_audit(wh, run_id)


# -- raw load from deliveries -------------------------------------------------

DELIVERY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
])
OUTCOME_COLUMNS = ("source_file", "feed", "data_lines", "loaded", "rejected", "status")


def delivery_outcomes(files: DataFrame, judged: DataFrame, max_rejects: int = 10) -> DataFrame:
    """Per delivered file: feed, data lines, accepted and rejected lines, status and error.

    ``judged`` holds the files' lines as :func:`starloom.sources.feeds.judge_delivery`
    gives them.  A file with more than ``max_rejects`` rejected lines fails and loads
    nothing, and so does a file whose name fits no feed.
    """
    counted = judged.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_lines"), F.count("reason").alias("rejected"))
    # A file that holds only its header has no data line but still has an outcome.
    per_file = files.join(counted, "source_file", "left").na.fill(0, ["data_lines", "rejected"]).withColumn("feed", file_kind(F.col("source_file")))
    error = F.when(F.col("feed").isNull(), "the name fits no feed").when(
        F.col("rejected") > max_rejects, F.concat("rejected", F.lit(f" rejected lines exceed the limit of {max_rejects}"))
    )
    return per_file.select(
        "source_file", "feed", "data_lines",
        F.when(error.isNotNull(), F.lit(0)).otherwise(F.col("data_lines") - F.col("rejected")).cast("long").alias("loaded"),
        "rejected", F.when(error.isNotNull(), "failed").otherwise("loaded").alias("status"), error.alias("error"),
    )


def write_feeds(wh: Warehouse, files: DataFrame, lines: DataFrame, run_id: str, max_rejects: int = 10) -> tuple[dict[str, Written], DataFrame]:
    """Write a typed raw table for every feed with a loaded file, and all rejected lines; publish nothing.

    Each line is judged once.  When the tables are written, the delivery log gets one row
    per file: its outcome, any error, and the seconds from the start until its feed was done.
    Returns what was written and this run's log rows.
    """
    begun = time.perf_counter()
    judged = judge_delivery(lines)
    outcomes = stored(delivery_outcomes(files, judged, max_rejects))
    loaded = outcomes.where("status = 'loaded'").select("source_file", "feed")
    found = {r["feed"] for r in loaded.select("feed").distinct().collect()}
    rejects = judged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    builds = {"feed_rejects": lambda counted: rejects}

    def build(feed: Feed):
        rows = judged.where((F.col("feed") == feed.kind) & F.col("reason").isNull()).join(loaded.select("source_file"), "source_file", "left_semi")
        return lambda counted: in_buckets(feed.table, counted(rows).select(f"{feed.table}.*"))

    judging = time.perf_counter() - begun
    written = wh.write_all(run_id, "bronze", builds | {feed.table: build(feed) for feed in FEEDS if feed.kind in found})
    seconds = F.lit(judging)
    for feed in FEEDS:
        if feed.table in written:
            seconds = F.when(F.col("feed") == feed.kind, judging + written[feed.table].seconds).otherwise(seconds)
    log = f"{wh.root}/_deliveries"
    timed = outcomes.withColumns({"run_id": F.lit(run_id), "seconds": seconds})
    timed.select(*DELIVERY_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(log)
    return written, wh.spark.read.schema(DELIVERY_SCHEMA).parquet(log).where(F.col("run_id") == run_id)


def write_bronze(wh: Warehouse, lines: DataFrame, run_id: str, max_rejects: int = 10) -> DataFrame:
    """Replace the raw tables by the accepted lines of all delivered files that did not fail.

    A feed whose files all fail keeps its published table.  Returns one outcome row per file.
    """
    files = lines.where(file_kind(F.col("source_file")).isNotNull()).select("source_file").distinct()
    written, outcomes = write_feeds(wh, files, lines, run_id, max_rejects)
    wh.publish(run_id, "bronze", written)
    return outcomes.select(*OUTCOME_COLUMNS)


def load_bronze_files(wh: Warehouse, folder: str, run_id: str | None = None, max_rejects: int = 10) -> DataFrame:
    """Load all CSV files below ``folder`` into published raw tables; one outcome row per file.

    The file's name tells its feed.  A feed's table is replaced by the accepted rows of all
    its loaded files; where none loaded, it stays as it is.  Rejected lines go to the raw
    table ``feed_rejects`` with their file, line number and reason.
    """
    run_id = run_id or new_run_id()
    written, outcomes = write_feeds(wh, *read_lines(wh.spark, folder), run_id, max_rejects)
    wh.publish(run_id, "bronze", written)
    return outcomes.select(*OUTCOME_COLUMNS)


def refresh_from_files(
    spark: SparkSession, folder: str, root: str | None = None, max_rejects: int = 10, as_of: _dt.date = silver_plans.DEFAULT_AS_OF
) -> tuple[Warehouse, str]:
    """Build the whole warehouse from the CSV files below ``folder``.

    Raw, cleaned and published tables are written in turn and published by one append,
    so a fault in any of them leaves the former publication in place.  A feed without
    a loaded file keeps its raw table, or gets an empty one.
    """
    wh, run_id = Warehouse(spark, root), new_run_id()
    written, _ = write_feeds(wh, *read_lines(spark, folder), run_id, max_rejects)
    present = wh.current("bronze")
    for table, schema in RAW_SCHEMAS.items():
        if table not in written:
            kept = wh.read("bronze", table) if table in present else spark.createDataFrame([], schema)
            written[table] = wh.write(run_id, "bronze", table, lambda counted, kept=kept, table=table: in_buckets(table, kept))
    return refresh(spark, wh, wh.root, run_id, as_of, raw=written)


def load_bronze(spark: SparkSession, source_dir: str, max_rejects: int = 10) -> DataFrame:
    """Parse the delivered CSV lines into typed raw tables; one outcome row per file."""
    wh = Warehouse(spark, scratch_root(spark))
    return write_bronze(wh, read_table(spark, source_dir, "feed_lines"), new_run_id(), max_rejects)


__all__ = [
    "GOLD_TABLES",
    "delivery_outcomes",
    "load_audit",
    "load_bronze",
    "load_bronze_files",
    "refresh_from_files",
    "load_silver",
    "published_customers",
    "published_products",
    "published_sales",
    "refresh",
    "refresh_gold",
    "run_audit",
    "warehouse_refresh",
    "write_bronze",
    "write_gold",
    "write_silver",
]
