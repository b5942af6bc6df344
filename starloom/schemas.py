"""Declared schemas of the raw extracts and the layout of their CSV deliveries.

Schemas are fixed ahead of loading and never inferred.  Column names are the
lower-case spelling; the ERP files deliver upper-case headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING_WIDTH = 50  # every text column of the raw tables holds at most 50 characters

CUSTOMERS = T.StructType([
    T.StructField("cst_id", T.LongType()),
    T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()),
    T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_marital_status", T.StringType()),
    T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.IntegerType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.TimestampNTZType()),
    T.StructField("prd_end_dt", T.TimestampNTZType()),
])

SALES = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])

DEMOGRAPHICS = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("bdate", T.DateType()),
    T.StructField("gen", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("cntry", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("subcat", T.StringType()),
    T.StructField("maintenance", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

#: Raw table name -> declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": CUSTOMERS,
    "crm_prd_info": PRODUCTS,
    "crm_sales_details": SALES,
    "erp_cust_az12": DEMOGRAPHICS,
    "erp_loc_a101": LOCATIONS,
    "erp_px_cat_g1v2": CATEGORIES,
}

RAW_TABLES = tuple(RAW_SCHEMAS)


_KINDS = {t.simpleString(): t for t in (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType())}


def _table(columns: str) -> T.StructType:
    return T.StructType([T.StructField(name, _KINDS[kind]) for name, kind in (c.split() for c in columns.split(", "))])


#: Cleaned table name -> declared schema.
CLEANED_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _table(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": _table(
        "prd_id bigint, prd_cat string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": _table(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": _table("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _table("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _table("id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"),
}

#: Published table name -> declared schema.
PUBLISHED_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _table(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, "
        "country string, gender string, marital_status string, birth_date date, create_date date"
    ),
    "dim_products": _table(
        "product_key bigint, product_id bigint, product_number string, product_name string, category_id string, category string, "
        "subcategory string, maintenance string, product_line string, product_cost int, product_startdate date"
    ),
    "fact_sales": _table(
        "order_number string, customer_key bigint, product_key bigint, order_date date, shipping_date date, "
        "due_date date, price int, quantity int, sales_amount int"
    ),
}

#: Schemas that the warehouse checks on every write, by layer and table.
DECLARED_SCHEMAS = {"bronze": RAW_SCHEMAS, "silver": CLEANED_SCHEMAS, "gold": PUBLISHED_SCHEMAS}


class SchemaMismatch(ValueError):
    """Rows to be written differ from their table's declared columns."""


def require_declared(layer: str, table: str, found: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless the columns are those declared, in name, type and order."""
    declared = DECLARED_SCHEMAS.get(layer, {}).get(table)
    if declared is None:
        return
    want, have = ([(f.name, f.dataType.simpleString()) for f in s] for s in (declared, found))
    if want != have:
        wrong = sorted(set(want) ^ set(have)) or "their order"
        raise SchemaMismatch(f"{layer}.{table} does not match its declared columns: {wrong}")


@dataclass(frozen=True)
class Feed:
    """One CSV delivery kind: the file-name marker and the raw table it fills."""

    kind: str
    table: str

    @property
    def schema(self) -> T.StructType:
        return RAW_SCHEMAS[self.table]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


#: File-name markers of the six feeds (CRM in lower case, ERP in upper case).
FEEDS = (
    Feed("cust_info", "crm_cust_info"),
    Feed("prd_info", "crm_prd_info"),
    Feed("sales_details", "crm_sales_details"),
    Feed("CUST_AZ12", "erp_cust_az12"),
    Feed("LOC_A101", "erp_loc_a101"),
    Feed("PX_CAT_G1V2", "erp_px_cat_g1v2"),
)

FEED_BY_KIND = {f.kind: f for f in FEEDS}
