"""Surrogate keys that are assigned once and never change, kept in a stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.plans.deliveries import read_customer_feed
from starloom.plans.inputs import raw_table
from starloom.plans.loads import scratch_root
from starloom.plans.warehouse import Warehouse, new_run_id

LAYER = "keys"


def assign_keys(wh: Warehouse, registry: str, ids: DataFrame, added_by: str) -> DataFrame:
    """Number the ids that ``registry`` lacks, after its last key and in ascending order.

    ``ids`` has one column; NULL and repeated ids are ignored.  Keys are only ever added:
    each call appends one file to the registry and leaves the others alone.  Returns the
    registry: the id, ``customer_key`` and the ``added_by`` of the call that added it.
    """
    name = ids.columns[0]
    fresh, last, present = ids.where(F.col(name).isNotNull()).distinct(), 0, wh.newest().get(LAYER, {}).get(registry, [])
    if present:
        known = wh.read_path(*present)
        last = known.agg(F.max("customer_key")).first()[0] or 0
        fresh = fresh.join(known.select(name), name, "left_anti")
    numbered = number_rows(fresh, [F.col(name)], "_number")
    added = numbered.select(name, (F.col("_number") + last).alias("customer_key"), F.lit(added_by).alias("added_by"))
    run_id = new_run_id()
    written = wh.write(run_id, LAYER, registry, lambda counted: added)
    if written.rows_written or not present:
        wh.publish_paths(run_id, {LAYER: {registry: [*present, *written.parts]}})
    return wh.read(LAYER, registry)


def lasting_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys after a first load and one delivery, which only adds keys for new ids."""
    wh = Warehouse(spark, scratch_root(spark))
    assign_keys(wh, "customers", raw_table(spark, source_dir, "crm_cust_info").select("cst_id"), "first_load")
    return assign_keys(wh, "customers", read_customer_feed(spark, source_dir).select("cst_id"), "delivery")
