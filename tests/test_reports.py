"""Reports against the reference SQL, on the regular and the odd-rows tables."""

from __future__ import annotations

import pytest

from starloom.plans import reports
from starloom.plans.inputs import enriched_fact
from starloom.plans.sql import statement
from tests.compare import duck

EXACT = [
    "revenue_by_category_month",
    "revenue_yoy_growth",
    "moving_average_daily_revenue",
    "customer_cohort_retention",
    "new_vs_returning_customers",
    "repeat_purchase_rate",
    "customer_rfm_scores",
    "shipping_lead_time_stats",
    "late_shipments",
    "customer_age_band_revenue",
    "product_margin",
    "customers_without_sales",
    "products_never_sold",
    "sales_at_version_price",
    "product_pairs_in_orders",
    "pareto_customers",
    "order_gaps_per_customer",
    "revenue_share_by_country",
    "demographic_mix_by_country",
    "top_customers_per_country",
    "product_line_maintenance_revenue",
    "sales_rollup_category",
    "sales_cube_country_gender_line",
    "top_products_by_revenue",
    "top_products_per_category",
    "customer_lifetime_value",
    "order_summary",
    "average_order_value_by_country",
    "monthly_revenue_running_total",
    "crm_erp_gender_conflicts",
    "guest_account_share",
]


def test_distinct_customer_estimates_within_five_percent(spark, medium_dir):
    est = {r["month"]: r["customers_estimate"] for r in reports.approx_distinct_customers_by_month(spark, medium_dir).collect()}
    exact = duck(medium_dir).sql(
        "SELECT CAST(date_trunc('month', CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) m, "
        "count(DISTINCT sls_cust_id) FROM crm_sales_details WHERE sls_cust_id IS NOT NULL "
        "AND sls_order_dt BETWEEN 10000000 AND 99999999 AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(est) == {m for m, _ in exact}
    for m, n in exact:
        assert abs(est[m] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_tolerance(spark, medium_dir):
    got = {r["order_year"]: r for r in reports.approx_order_value_quantiles(spark, medium_dir).collect()}
    con = duck(medium_dir)
    orders = con.sql(
        f"SELECT CAST(year(order_date) AS INTEGER) y, amount FROM ({statement('order_summary')}) WHERE order_date IS NOT NULL"
    ).fetchall()
    by_year: dict[int, list[int]] = {}
    for y, a in orders:
        by_year.setdefault(y, []).append(a)
    assert set(got) == set(by_year)
    for y, amounts in by_year.items():
        amounts.sort()
        n = len(amounts)
        assert got[y]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            import math

            target = math.ceil(q * n)
            v = got[y][col]
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_meet_their_bounds(spark, medium_dir):
    got = {r["product_number"]: r["lines_estimate"] for r in reports.approx_top_products(spark, medium_dir).collect()}
    exact = duck(medium_dir).sql(
        "SELECT upper(rtrim(sls_prd_key)), count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in exact)
    counts = dict(exact)
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.005 * n
        assert abs(est - counts[key]) <= 0.001 * n


def test_spreading_frequent_keys_keeps_every_fact_line(spark, medium_dir):
    plain = enriched_fact(spark, medium_dir, customer_attrs=["country"])
    spread = enriched_fact(spark, medium_dir, customer_attrs=["country"], split_hot_keys=True)
    assert spread.columns == plain.columns
    assert spread.exceptAll(plain).isEmpty() and plain.exceptAll(spread).isEmpty()
