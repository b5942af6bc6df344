"""Cleaning jobs: one raw extract in, one cleaned table out.

Each job is a pure DataFrame function.  Only customers (newest record per id)
and products (validity from the next version) shuffle; the other four are a
single projection that runs inside the scan's stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from starloom.functions.codes import (
    COUNTRY,
    CUSTOMER_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    UNKNOWN,
    UNKNOWN_AS_WRITTEN,
)
from starloom.functions.text import fold
from starloom.operators.cleanse import (
    decode_column,
    drop_null_keys,
    fill_defaults,
    null_future_dates,
    parse_int_dates,
    remove_chars,
    repair_measures,
    split_key,
    stamp_load_time,
    standardize,
    strip_prefix,
    to_dates,
    trim_columns,
)
from starloom.operators.history import close_validity, latest_per_key

#: Default run date of the cleaning (birth dates after it are blanked).
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

SILVER_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def decode_customers(df: DataFrame, unknown: str = UNKNOWN_AS_WRITTEN) -> DataFrame:
    """Customer records with names trimmed and codes decoded."""
    df = trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = decode_column(df, "cst_marital_status", MARITAL_STATUS, unknown)
    return decode_column(df, "cst_gndr", CUSTOMER_GENDER, unknown)


def clean_customers(
    raw: DataFrame,
    loaded_at: _dt.datetime | None = None,
    unknown: str = UNKNOWN_AS_WRITTEN,
) -> DataFrame:
    """One record per ``cst_id``: newest by create date, names trimmed, codes decoded."""
    df = drop_null_keys(raw, ["cst_id"])
    df = latest_per_key(df, ["cst_id"], "cst_create_date")
    return stamp_load_time(decode_customers(df, unknown), loaded_at)


def clean_products(
    raw: DataFrame,
    loaded_at: _dt.datetime | None = None,
    unknown: str = UNKNOWN_AS_WRITTEN,
) -> DataFrame:
    """Product versions with category id, number, default cost, line label and validity.

    Validity is derived first, grouped by the *raw* key (case and trailing
    spaces ignored), so a product that changes category keeps two histories.
    """
    df = close_validity(raw, fold("prd_key"), "prd_start_dt", "prd_end_dt", first_order=["prd_id"])
    df = split_key(df, "prd_key", "prd_cat")
    df = fill_defaults(df, {"prd_cost": 0})
    df = decode_column(df, "prd_line", PRODUCT_LINE, unknown)
    df = to_dates(df, ["prd_start_dt"])
    return stamp_load_time(df, loaded_at)


SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def clean_sales(raw: DataFrame, loaded_at: _dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Order lines with validated dates and repaired measures; no line dropped."""
    df = parse_int_dates(raw, SALES_DATES, strict=strict)
    df = repair_measures(df, "sls_sales", "sls_quantity", "sls_price")
    return stamp_load_time(df, loaded_at)


def clean_demographics(
    raw: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
    loaded_at: _dt.datetime | None = None,
) -> DataFrame:
    """ERP demographics: ``NAS`` prefix removed, future birth dates blanked, gender words mapped."""
    df = strip_prefix(raw, "cid", "NAS")
    df = null_future_dates(df, "bdate", as_of)
    df = decode_column(df, "gen", ERP_GENDER, UNKNOWN)
    return stamp_load_time(df, loaded_at)


def clean_locations(
    raw: DataFrame,
    loaded_at: _dt.datetime | None = None,
    unknown: str = UNKNOWN_AS_WRITTEN,
) -> DataFrame:
    """ERP locations: hyphens removed from the id, country codes standardised."""
    df = remove_chars(raw, "cid", "-")
    df = standardize(df, "cntry", COUNTRY, unknown)
    return stamp_load_time(df, loaded_at)


def clean_categories(raw: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Category master copied unchanged."""
    return stamp_load_time(raw.select("id", "cat", "subcat", "maintenance"), loaded_at)


def clean_all(
    raw: dict[str, DataFrame],
    as_of: _dt.date = DEFAULT_AS_OF,
    loaded_at: _dt.datetime | None = None,
    unknown: str = UNKNOWN_AS_WRITTEN,
) -> dict[str, DataFrame]:
    """The six cleaned tables, keyed like the raw ones."""
    return {
        "crm_cust_info": clean_customers(raw["crm_cust_info"], loaded_at, unknown),
        "crm_prd_info": clean_products(raw["crm_prd_info"], loaded_at, unknown),
        "crm_sales_details": clean_sales(raw["crm_sales_details"], loaded_at),
        "erp_cust_az12": clean_demographics(raw["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": clean_locations(raw["erp_loc_a101"], loaded_at, unknown),
        "erp_px_cat_g1v2": clean_categories(raw["erp_px_cat_g1v2"], loaded_at),
    }


__all__ = [
    "DEFAULT_AS_OF",
    "SILVER_TABLES",
    "clean_all",
    "clean_categories",
    "clean_customers",
    "clean_demographics",
    "clean_locations",
    "clean_products",
    "clean_sales",
    "decode_customers",
]
