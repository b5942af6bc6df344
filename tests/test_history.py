"""Customer versions, sales as of their day, lasting keys and the layers' totals."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from starloom.plans import history, lasting_keys, quality
from starloom.plans.inputs import cleaned_table
from starloom.plans.warehouse import Warehouse
from starloom.schemas import CLEANED_SCHEMAS, RAW_SCHEMAS

JOBS = {
    "customer_history": history.customer_history,
    "sales_with_history": history.sales_with_history,
    "lasting_customer_keys": lasting_keys.lasting_customer_keys,
    "sales_layer_reconciliation": quality.sales_layer_reconciliation,
}


def test_versions_follow_each_other(spark):
    day = dt.date
    rows = [
        (1, "CX1", " Ana ", "Lee", "S", "F", day(2020, 5, 1)), (1, "CX1", "Ana", "Roe", "M", "F", day(2022, 1, 1)),
        (1, "CX1", "Ana", "Old", "S", "F", None), (1, "CX0", "Ana", "Tie", "M", "F", day(2022, 1, 1)), (None, "CX9", "No", "Id", "S", "F", day(2020, 1, 1)),
    ]
    found = history.customer_versions(spark.createDataFrame(rows, RAW_SCHEMAS["crm_cust_info"])).orderBy("valid_from").collect()
    assert [(r.cst_lastname, r.valid_from, r.valid_to) for r in found] == [
        ("Old", None, day(2020, 4, 30)), ("Lee", day(2020, 5, 1), day(2021, 12, 31)), ("Tie", day(2022, 1, 1), None),
    ]


def test_last_version_equals_the_cleaned_customer(spark, small_dir):
    columns = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    last = history.customer_history(spark, small_dir).where("valid_to is null").select(*columns)
    now = cleaned_table(spark, small_dir, "crm_cust_info").select(*columns)
    assert sorted(map(str, last.collect())) == sorted(map(str, now.collect()))


def test_sales_see_the_version_of_their_day(spark):
    day = dt.date
    versions = spark.createDataFrame(
        [(1, "CX1", "a", "b", "Single", "Female", day(2020, 5, 1), day(2021, 12, 31)), (1, "CX1", "a", "b", "Married", "Female", day(2022, 1, 1), None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, valid_from date, valid_to date",
    )
    products = spark.createDataFrame(
        [(i, c, "P1", "n", i, "Road", day(2021, 1, i), None, None) for i, c in ((1, "A"), (2, "B"))], CLEANED_SCHEMAS["crm_prd_info"]
    )
    days = [day(2019, 1, 1), day(2021, 12, 31), day(2022, 1, 1), None]
    sales = spark.createDataFrame([(f"SO{i}", "p1 ", 1, d, None, None, 5, 1, 5, None) for i, d in enumerate(days)], CLEANED_SCHEMAS["crm_sales_details"])
    found = history.sales_as_of(sales, versions, products).orderBy("sls_ord_num").collect()
    assert [(r.cst_marital_status, r.prd_id) for r in found] == [("Single", None), ("Single", 2), ("Married", 2), (None, None)]


def test_keys_never_change(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="keys-"))

    def assign(ids, label):
        return {r.id: (r.customer_key, r.added_by) for r in lasting_keys.assign_keys(wh, "t", spark.createDataFrame([(i,) for i in ids], "id long"), label).collect()}

    assert assign([], "empty") == {}
    first = {3: (1, "first"), 8: (2, "first")}
    assert assign([8, 3, 8, None], "first") == first
    second = {**first, 1: (3, "second"), 9: (4, "second")}
    assert assign([9, 3, 1], "second") == second
    assert assign([9, 1], "third") == assign([], "fourth") == second


def test_sales_with_history_reads_only_what_it_returns(spark, small_dir):
    plan = history.sales_with_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "sls_sales" in plan and "sls_due_dt" not in plan and "sls_ship_dt" not in plan
