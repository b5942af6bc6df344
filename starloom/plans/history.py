"""Customers and products as they were on a given day.

A customer's dated records become versions with validity periods, and sales lines
look up the version of their order date, so later master data never alters them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import fold
from starloom.operators.cleanse import drop_null_keys
from starloom.operators.history import close_validity
from starloom.operators.lookup import hot_keys, salted_lookup
from starloom.plans.inputs import cleaned_table, raw_table
from starloom.plans.silver import decode_customers

CUSTOMER_VERSION = ("cst_key", "cst_marital_status", "cst_gndr")
PRODUCT_VERSION = ("prd_id", "prd_cat", "prd_cost", "prd_line")


def customer_versions(raw: DataFrame) -> DataFrame:
    """One cleaned row per customer id and create date, valid until the day before the next.

    Undated records of an id count as one date before all others.  Of several records
    with the same date, the one with the smallest values in column order counts, NULL
    first.  Rows without an id are dropped.
    """
    keys = ["cst_id", "cst_create_date"]
    rest = [c for c in raw.columns if c not in keys]
    dated = drop_null_keys(raw, ["cst_id"]).groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row")).select(*keys, "_row.*")
    versions = decode_customers(dated).withColumnRenamed("cst_create_date", "valid_from")
    closed = close_validity(versions, F.col("cst_id"), "valid_from", "valid_to")
    return closed.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "valid_from", "valid_to"
    )


def sales_as_of(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned sales line once, with the customer and product versions of its order date.

    ``customers`` holds :func:`customer_versions`, ``products`` cleaned products.  Before its
    first version a customer looks like in it.  Of several valid product versions, the
    one that started last counts, then the largest values.  Lines without an order date, or
    without a version, have NULL there.  Each key's versions travel as one array, so a
    line never multiplies, and frequent keys are spread over tasks.
    """
    day = F.col("sls_order_dt")
    by_customer = customers.groupBy("cst_id").agg(F.collect_set(F.struct("valid_from", *CUSTOMER_VERSION)).alias("_customer"))
    product = F.struct("prd_start_dt", *PRODUCT_VERSION, "prd_end_dt")
    by_product = products.where("prd_key is not null and prd_start_dt is not null").groupBy(fold("prd_key").alias("_number")).agg(
        F.collect_set(product).alias("_product")
    )

    def started(v: Column) -> Column:
        return v["valid_from"].isNull() | (v["valid_from"] <= day)

    def valid(v: Column) -> Column:
        return (v["prd_start_dt"] <= day) & (v["prd_end_dt"].isNull() | (v["prd_end_dt"] >= day))

    # Only what the result needs travels, and of a customer's versions only the one that counts.
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_quantity", "sls_sales")
    hot = hot_keys(lines.select("sls_cust_id", fold("sls_prd_key").alias("_prod")), ["sls_cust_id", "_prod"])
    found = salted_lookup(lines, by_customer, "sls_cust_id", F.col("cst_id"), ["_customer"], hot["sls_cust_id"])
    seen = F.coalesce(F.array_max(F.filter("_customer", started)), F.array_min("_customer"))
    found = found.withColumns({"_customer": F.when(day.isNotNull(), seen), "_prod": fold("sls_prd_key")})
    found = salted_lookup(found, by_product, "_prod", F.col("_number"), ["_product"], hot["_prod"])
    found = found.withColumn("_product", F.array_max(F.filter("_product", valid)))
    return found.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", day.alias("order_date"), "sls_quantity", "sls_sales",
        *[F.col("_customer")[c].alias(c) for c in CUSTOMER_VERSION], *[F.col("_product")[c].alias(c) for c in PRODUCT_VERSION],
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated version of every customer's record with its validity period."""
    return customer_versions(raw_table(spark, source_dir, "crm_cust_info"))


def sales_with_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with the customer and product attributes of its order date."""
    sales, products = (cleaned_table(spark, source_dir, t) for t in ("crm_sales_details", "crm_prd_info"))
    return sales_as_of(sales, customer_history(spark, source_dir), products)
