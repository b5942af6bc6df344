"""Star schema: customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys by
:func:`starloom.operators.keys.number_rows`.  The fact swaps source ids for
those keys with two left lookups; a customer or product matched k times
multiplies its sales lines, exactly as the source's views do.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.functions.text import fold
from starloom.operators.cleanse import prefer_source
from starloom.operators.history import current_versions
from starloom.operators.keys import number_rows
from starloom.operators.lookup import broadcast_if_small, hot_keys, lookup, project, salted_lookup

#: The category master has a few dozen rows; beyond this bound it is joined
#: by shuffle instead of broadcast.
CATEGORY_BROADCAST_ROWS = 100_000

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "gender",
    "marital_status",
    "birth_date",
    "create_date",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "product_line",
    "product_cost",
    "product_startdate",
)
FACT_COLUMNS = (
    "order_number",
    "customer_key",
    "product_key",
    "order_date",
    "shipping_date",
    "due_date",
    "price",
    "quantity",
    "sales_amount",
)


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned customers enriched with ERP birth date, gender fallback and country (unnumbered).

    Both ERP tables match on ``fold(cid) = fold(cst_key)``; the folded key is
    computed once so the second join reuses the first join's partitioning.
    """
    key = "_cust_match"
    with_demo = lookup(customers, demographics, fold("cst_key"), fold("cid"), ["bdate", "gen"], key_name=key)
    joined = lookup(with_demo, locations, fold("cst_key"), fold("cid"), ["cntry"], key_name=key)
    return project(joined, {
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "country": "cntry",
        "gender": prefer_source(F.col("cst_gndr"), F.col("gen"), UNKNOWN),
        "marital_status": "cst_marital_status",
        "birth_date": "bdate",
        "create_date": "cst_create_date",
    })


def customer_order() -> list[Column]:
    """Surrogate-key order of customers: id, then every other column, NULL first."""
    return [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N as ``customer_key``."""
    return number_rows(customer_rows(customers, demographics, locations), customer_order(), "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions enriched with category attributes (unnumbered)."""
    cats = broadcast_if_small(categories.select("id", "cat", "subcat", "maintenance"), CATEGORY_BROADCAST_ROWS)
    current = current_versions(products, "prd_end_dt")
    joined = lookup(current, cats, fold("prd_cat"), fold("id"), ["cat", "subcat", "maintenance"], key_name="_cat_match")
    return project(joined, {
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "prd_cat",
        "category": "cat",
        "subcategory": "subcat",
        "maintenance": "maintenance",
        "product_line": "prd_line",
        "product_cost": "prd_cost",
        "product_startdate": "prd_start_dt",
    })


def product_order() -> list[Column]:
    """Surrogate-key order of products: start date, folded number, id, then the rest; NULL first."""
    lead = [
        F.col("product_startdate").asc_nulls_first(),
        fold("product_number").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ]
    rest = [F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS if c != "product_id"]
    return lead + rest


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered 1..N as ``product_key``."""
    return number_rows(product_rows(products, categories), product_order(), "product_key")


def fact_rows(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_attrs: Sequence[str] = ("customer_key",),
    product_attrs: Sequence[str] = ("product_key",),
    split_hot_keys: bool = False,
) -> DataFrame:
    """Cleaned sales lines with the named dimension columns attached.

    ``customers`` and ``products`` are dimension rows (numbered or not).  Lines
    join customers on ``customer_id = sls_cust_id`` and products on the folded
    product number; no line is dropped and k matches give k rows.  Reports pass
    the attributes they group on, so the published fact and every report share
    one plan shape: two left lookups over the sales scan.  Skewed keys (the
    guest account, the best seller) are split at runtime by adaptive
    execution; with ``split_hot_keys``, which the published fact uses, they and the
    lines without a key are spread over tasks up front.
    """
    lines = project(sales, {
        "order_number": "sls_ord_num",
        "_cust_id": "sls_cust_id",
        "_prd_key": "sls_prd_key",
        "order_date": "sls_order_dt",
        "shipping_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "price": "sls_price",
        "quantity": "sls_quantity",
        "sales_amount": "sls_sales",
    })
    lines = lines.withColumn("_prd_key", fold("_prd_key"))
    if split_hot_keys:
        hot = hot_keys(lines, ["_cust_id", "_prd_key"])
        with_cust = salted_lookup(lines, customers, "_cust_id", F.col("customer_id"), list(customer_attrs), hot["_cust_id"])
        joined = salted_lookup(with_cust, products, "_prd_key", fold("product_number"), list(product_attrs), hot["_prd_key"])
    else:
        with_cust = lookup(lines, customers, F.col("_cust_id"), F.col("customer_id"), list(customer_attrs), key_name="_cust_id")
        joined = lookup(with_cust, products, F.col("_prd_key"), fold("product_number"), list(product_attrs), key_name="_prd_key")
    return joined.drop("_cust_id", "_prd_key")


def fact_sales(sales: DataFrame, dim_c: DataFrame, dim_p: DataFrame, split_hot_keys: bool = True) -> DataFrame:
    """The published sales fact: nine columns, surrogate keys in place of source ids."""
    return fact_rows(sales, dim_c, dim_p, split_hot_keys=split_hot_keys).select(*FACT_COLUMNS)


class Star(NamedTuple):
    """Published star schema."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Dimensions and fact from the six cleaned tables."""
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return Star(dc, dp, fact_sales(silver["crm_sales_details"], dc, dp))
