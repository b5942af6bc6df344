"""Deliveries with faults made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from starloom.plans import loads
from starloom.plans.warehouse import Warehouse
from starloom.schemas import RAW_SCHEMAS

_LINES = "source_file string, line_no long, line string"


def test_file_with_only_a_header_has_an_outcome(spark):
    rows = [("source_erp/LOC_A101_1.csv", 1, "CID,CNTRY"), ("source_erp/LOC_A101_2.csv", 1, "CID,CNTRY"), ("source_erp/LOC_A101_2.csv", 2, "A,DE")]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    found = loads.write_bronze(wh, spark.createDataFrame(rows, _LINES), "run").collect()
    assert sorted((r.source_file[-5], r.data_lines, r.loaded, r.status) for r in found) == [("1", 0, 0, "loaded"), ("2", 1, 1, "loaded")]


def test_versions_without_a_key_share_a_bucket(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, key, "a", i, "M", start, None) for i, key in enumerate([None, None, "AC-HE-X1", "ac-he-x1 ", "AC-HE-X1"])]
    found = loads.in_buckets("crm_prd_info", spark.createDataFrame(rows, RAW_SCHEMAS["crm_prd_info"])).collect()
    assert len({r.bucket for r in found[:2]}) == len({r.bucket for r in found[2:]}) == 1
