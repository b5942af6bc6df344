"""Data-quality reports against the reference SQL."""

from __future__ import annotations

import pytest

from starloom.plans import quality, reports
from starloom.sources.tables import read_table

NAMES = [
    "duplicate_customer_records",
    "erp_duplicate_keys",
    "orphan_sales",
    "customer_match_rates",
    "product_validity_anomalies",
    "unmapped_codes",
    "country_values_profile",
    "sales_date_order_violations",
    "measure_repair_summary",
    "null_profile",
    "exact_duplicate_rows",
    "future_birth_dates",
    "product_category_moves",
    "impossible_sales_dates",
    "product_cost_changes",
]


@pytest.mark.parametrize(("report", "tables"), [
    (reports.crm_erp_gender_conflicts, ["crm_cust_info", "erp_cust_az12"]),
    (quality.customer_match_rates, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"]),
    (quality.unmapped_codes, ["crm_cust_info", "crm_prd_info", "erp_cust_az12"]),
])
def test_report_opens_only_the_tables_it_needs(spark, small_dir, report, tables):
    source = {name: read_table(spark, small_dir, name) for name in tables}
    assert report(spark, source).count() == report(spark, small_dir).count() > 0
