"""Cleaned tables and star-schema tables computed straight from a raw folder.

These are the read paths of the warehouse: each returns the rows a full
refresh would publish, without writing anything.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.codes import UNKNOWN
from starloom.plans.inputs import cleaned_table, customer_dimension, product_dimension, star
from starloom.plans.silver import DEFAULT_AS_OF


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded."""
    return cleaned_table(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with derived validity."""
    return cleaned_table(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with validated dates and repaired measures."""
    return cleaned_table(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics cleaned as of ``as_of``."""
    return cleaned_table(spark, source_dir, "erp_cust_az12", as_of)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with standardised countries."""
    return cleaned_table(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category master, unchanged."""
    return cleaned_table(spark, source_dir, "erp_px_cat_g1v2")


def dim_customers(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with surrogate keys."""
    return customer_dimension(spark, source_dir, as_of)


def dim_customers_gender_fallback(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension cleaned with the correctly spelled unknown label.

    With 'Unavailable' everywhere, a customer whose CRM gender is unknown takes
    the ERP gender, which is what the source's gold view intends.
    """
    return customer_dimension(spark, source_dir, as_of, UNKNOWN)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with surrogate keys."""
    return product_dimension(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact with customer and product surrogate keys."""
    return star(spark, source_dir, as_of).fact_sales
