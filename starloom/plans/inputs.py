"""Build the layers a report or job starts from.

A *source* is a folder of raw Parquet tables, a mapping from their names to
DataFrames, or a :class:`Warehouse`.  From a folder, every call composes lazy DataFrames over the raw scans
(nothing is cached between calls, so work grows with the tables).  From a
warehouse, the published raw, cleaned and star-schema tables are read, so
reports run on what the last refresh published.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN_AS_WRITTEN
from starloom.plans import gold, silver as silver_plans
from starloom.plans.warehouse import Warehouse
from starloom.schemas import RAW_SCHEMAS
from starloom.sources.tables import read_table

Source = Union[str, Warehouse, Mapping[str, DataFrame]]


def raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """One raw table (``feed_lines`` included) from a folder, or the published raw layer."""
    if isinstance(source, Warehouse):
        return source.read("bronze", name)
    if isinstance(source, Mapping):
        return source[name]
    return read_table(spark, source, name)


def raw(spark: SparkSession, source: Source, tables: Sequence[str] = tuple(RAW_SCHEMAS)) -> dict[str, DataFrame]:
    """The named raw tables, by default all six; no others are opened."""
    return {name: raw_table(spark, source, name) for name in tables}


def cleaned(
    spark: SparkSession,
    source: Source,
    as_of: _dt.date = silver_plans.DEFAULT_AS_OF,
    unknown: str = UNKNOWN_AS_WRITTEN,
    tables: Sequence[str] = silver_plans.SILVER_TABLES,
) -> dict[str, DataFrame]:
    """The named cleaned tables, by default all six (published ones when reading a warehouse with the default label)."""
    return {name: cleaned_table(spark, source, name, as_of, unknown) for name in tables}


def cleaned_table(
    spark: SparkSession,
    source: Source,
    name: str,
    as_of: _dt.date = silver_plans.DEFAULT_AS_OF,
    unknown: str = UNKNOWN_AS_WRITTEN,
) -> DataFrame:
    """One cleaned table, reading only its own raw table (or the published one)."""
    if isinstance(source, Warehouse) and unknown == UNKNOWN_AS_WRITTEN:
        return source.read("silver", name)
    r = raw_table(spark, source, name)
    return {
        "crm_cust_info": lambda: silver_plans.clean_customers(r, unknown=unknown),
        "crm_prd_info": lambda: silver_plans.clean_products(r, unknown=unknown),
        "crm_sales_details": lambda: silver_plans.clean_sales(r),
        "erp_cust_az12": lambda: silver_plans.clean_demographics(r, as_of),
        "erp_loc_a101": lambda: silver_plans.clean_locations(r, unknown=unknown),
        "erp_px_cat_g1v2": lambda: silver_plans.clean_categories(r),
    }[name]()


CUSTOMER_TABLES = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
PRODUCT_TABLES = ("crm_prd_info", "erp_px_cat_g1v2")


def _tables(spark: SparkSession, source: Source, names: Sequence[str], *options) -> list[DataFrame]:
    """Only the named cleaned tables, so a caller opens no others."""
    return [cleaned_table(spark, source, name, *options) for name in names]


def star(spark: SparkSession, source: Source, as_of: _dt.date = silver_plans.DEFAULT_AS_OF, unknown: str = UNKNOWN_AS_WRITTEN) -> gold.Star:
    """Published star schema (numbered dimensions and fact)."""
    if isinstance(source, Warehouse) and unknown == UNKNOWN_AS_WRITTEN:
        return gold.Star(*(source.read("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")))
    return gold.build_star(cleaned(spark, source, as_of, unknown))


def customer_dimension_rows(spark: SparkSession, source: Source, as_of: _dt.date = silver_plans.DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension rows without the surrogate key."""
    if isinstance(source, Warehouse):
        return source.read("gold", "dim_customers").drop("customer_key")
    return gold.customer_rows(*_tables(spark, source, CUSTOMER_TABLES, as_of))


def product_dimension_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Product dimension rows without the surrogate key."""
    if isinstance(source, Warehouse):
        return source.read("gold", "dim_products").drop("product_key")
    return gold.product_rows(*_tables(spark, source, PRODUCT_TABLES))


def customer_dimension(
    spark: SparkSession, source: Source, as_of: _dt.date = silver_plans.DEFAULT_AS_OF, unknown: str = UNKNOWN_AS_WRITTEN
) -> DataFrame:
    """Customer dimension with surrogate keys, from the three customer tables alone."""
    if isinstance(source, Warehouse) and unknown == UNKNOWN_AS_WRITTEN:
        return source.read("gold", "dim_customers")
    return gold.dim_customers(*_tables(spark, source, CUSTOMER_TABLES, as_of, unknown))


def product_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Product dimension with surrogate keys, from products and categories alone."""
    if isinstance(source, Warehouse):
        return source.read("gold", "dim_products")
    return gold.dim_products(*_tables(spark, source, PRODUCT_TABLES))


def enriched_fact(
    spark: SparkSession,
    source: Source,
    customer_attrs: Sequence[str] = (),
    product_attrs: Sequence[str] = (),
    as_of: _dt.date = silver_plans.DEFAULT_AS_OF,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Fact lines carrying the named dimension attributes.

    Each fact row of the published star corresponds to one (line, customer
    row, product row) match.  From a warehouse the published fact is joined
    to its dimensions by surrogate key.  From raw tables the lines join the
    dimension rows by source id, which gives the same rows; surrogate keys are
    then numbered only when a report asks for ``customer_key`` or
    ``product_key``, saving a global sort otherwise.  With ``split_hot_keys`` the
    lines of frequent customers and products are spread over tasks before they are joined.
    """
    if isinstance(source, Warehouse):
        fact = source.read("gold", "fact_sales")
        c_extra = [a for a in customer_attrs if a != "customer_key"]
        p_extra = [a for a in product_attrs if a != "product_key"]
        if c_extra:
            dims = source.read("gold", "dim_customers").select(F.col("customer_key").alias("_ck"), *c_extra)
            fact = fact.join(dims, fact["customer_key"] == dims["_ck"], "left").drop("_ck")
        if p_extra:
            dims = source.read("gold", "dim_products").select(F.col("product_key").alias("_pk"), *p_extra)
            fact = fact.join(dims, fact["product_key"] == dims["_pk"], "left").drop("_pk")
        return fact
    cust = customer_dimension_rows(spark, source, as_of)
    prod = product_dimension_rows(spark, source)
    if "customer_key" in customer_attrs:
        cust = gold.number_rows(cust, gold.customer_order(), "customer_key")
    if "product_key" in product_attrs:
        prod = gold.number_rows(prod, gold.product_order(), "product_key")
    return gold.fact_rows(cleaned_table(spark, source, "crm_sales_details"), cust, prod, customer_attrs, product_attrs, split_hot_keys)
