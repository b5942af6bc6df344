"""Delivered-file reports against the reference SQL, plus hand-built lines."""

from __future__ import annotations

import pytest
from starloom.schemas import FEED_BY_KIND
from starloom.sources.feeds import judge_lines


def test_reject_reasons_on_built_lines(spark):
    # Made-up lines for the test: one per rule, plus accepted ones.
    rows = [
        ("c.csv", 1, "cid,cntry"),
        ("c.csv", 2, "CX-1,US"),
        ("c.csv", 3, "CX-2,\r"),
        ("c.csv", 4, "\r"),
        ("c.csv", 5, "CX-3"),
        ("c.csv", 6, "CX-4,US,extra"),
        ("c.csv", 7, "CX-5," + "x" * 51),
        ("c.csv", 8, '"CX-6",DE'),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r["line_no"]: (r["reason"], r["cntry"]) for r in judge_lines(lines, FEED_BY_KIND["LOC_A101"]).collect()}
    assert got == {
        2: (None, "US"),
        3: (None, None),
        4: ("empty", None),
        5: ("field_count", None),
        6: ("field_count", "US"),
        7: ("too_long", "x" * 51),
        8: (None, "DE"),
    }


def test_type_rule_on_built_sales_lines(spark):
    # Made-up sales lines: a signed integer, a padded integer, an out-of-range integer and text.
    base = "SO1,P-1,{cust},20250101,20250102,20250103,10,1,10"
    rows = [
        ("sales_details_x.csv", 2, base.format(cust="+5")),
        ("sales_details_x.csv", 3, base.format(cust=" 5")),
        ("sales_details_x.csv", 4, base.format(cust="99999999999999999999")),
        ("sales_details_x.csv", 5, base.format(cust="abc")),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r["line_no"]: (r["reason"], r["sls_cust_id"]) for r in judge_lines(lines, FEED_BY_KIND["sales_details"]).collect()}
    assert got == {2: (None, 5), 3: ("type", None), 4: ("type", None), 5: ("type", None)}
