"""Data-quality reports on the raw and cleaned tables.

They explain what the cleaning does to the data: which rows are repeated,
which codes fall to the unknown label, which lines lose their customer or
product, and where the source's history is inconsistent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.codes import (
    CUSTOMER_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    is_decoded,
)
from starloom.functions.dates import int_to_date, is_impossible_date
from starloom.functions.text import fold
from starloom.operators.cleanse import repaired_amount, repaired_price
from starloom.operators.graph import bipartite_components
from starloom.operators.lookup import hot_keys, salted_lookup
from starloom.operators.profile import column_profile, repeat_summary, union_all
from starloom.plans import gold
from starloom.plans.inputs import (
    CUSTOMER_TABLES,
    cleaned,
    cleaned_table,
    customer_dimension_rows,
    product_dimension_rows,
    raw,
    raw_table,
)
from starloom.plans.silver import DEFAULT_AS_OF, SALES_DATES, clean_locations, clean_sales


def duplicate_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids with several raw records, and how ambiguous the newest one is."""
    cust = raw_table(spark, source_dir, "crm_cust_info").where(F.col("cst_id").isNotNull())
    distinct_rows = cust.groupBy(*cust.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("cst_id").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.max("cst_create_date").alias("newest_date"),
    )
    newest = distinct_rows.join(per_id.select("cst_id", "newest_date"), "cst_id")
    tied = newest.groupBy("cst_id").agg(
        F.sum(
            F.when(F.col("newest_date").isNull() | (F.col("cst_create_date") == F.col("newest_date")), F.col("_n"))
        ).alias("tied")
    )
    return (
        per_id.where(F.col("records") > 1)
        .join(tied, "cst_id")
        .select(
            "cst_id",
            F.col("records").cast("long").alias("records"),
            "distinct_records",
            "newest_date",
            F.coalesce(F.col("tied"), F.lit(0)).cast("long").alias("tied"),
        )
    )


def erp_duplicate_keys(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP customer numbers held by several cleaned rows, with their number of distinct values."""
    demo = cleaned_table(spark, source_dir, "erp_cust_az12", as_of)
    loc = cleaned_table(spark, source_dir, "erp_loc_a101")

    def repeated(df: DataFrame, source: str, values: list[str]) -> DataFrame:
        keyed = df.where(F.col("cid").isNotNull()).select(fold("cid").alias("match_key"), *values)
        per_value = keyed.groupBy("match_key", *values).agg(F.count(F.lit(1)).alias("_n"))
        out = per_value.groupBy("match_key").agg(
            F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_values")
        )
        return out.where(F.col("row_count") > 1).select(
            F.lit(source).alias("source"), "match_key", "row_count", "distinct_values"
        )

    return repeated(demo, "demographics", ["bdate", "gen"]).unionByName(repeated(loc, "locations", ["cntry"]))


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines whose customer id or product number matches no dimension row.

    The dimension keys are reduced to distinct values first and flagged on
    with left joins, so every line (repeats included) is judged once.  Lines of
    frequent keys, such as a shared guest account, are spread over tasks.
    """
    s = cleaned(spark, source_dir)
    cust_ids = gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).select(
        F.col("customer_id").alias("_ck"), F.lit(True).alias("_has_c")
    ).distinct()
    prod_keys = gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]).select(
        fold("product_number").alias("_pk"), F.lit(True).alias("_has_p")
    ).distinct()
    lines = s["crm_sales_details"].select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_cust_id").alias("_ck"), fold("sls_prd_key").alias("_pk"),
    )
    hot = hot_keys(lines, ["_ck", "_pk"])
    flagged = salted_lookup(lines, cust_ids, "_ck", F.col("_ck"), ["_has_c"], hot["_ck"])
    flagged = salted_lookup(flagged, prod_keys, "_pk", F.col("_pk"), ["_has_p"], hot["_pk"])
    no_c = F.col("_has_c").isNull()
    no_p = F.col("_has_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return flagged.where(no_c | no_p).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "order_date", missing.alias("missing")
    )


def customer_match_rates(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many customers match ERP demographics and locations, and how many ERP rows match nobody.

    Customers (flagged with their matches) and unmatched ERP rows are tagged
    and stacked, and one aggregation counts every figure.
    """
    s = cleaned(spark, source_dir, as_of, tables=CUSTOMER_TABLES)
    cust_keys = s["crm_cust_info"].select(fold("cst_key").alias("_k"))
    demo_keys = s["erp_cust_az12"].select(fold("cid").alias("_k"))
    loc_keys = s["erp_loc_a101"].select(fold("cid").alias("_k"))
    demo_set = demo_keys.where(F.col("_k").isNotNull()).distinct().withColumn("_d", F.lit(True))
    loc_set = loc_keys.where(F.col("_k").isNotNull()).distinct().withColumn("_l", F.lit(True))
    customers = cust_keys.join(demo_set, "_k", "left").join(loc_set, "_k", "left").select(
        F.lit("customer").alias("_src"), "_d", "_l"
    )
    known = cust_keys.where(F.col("_k").isNotNull()).distinct()
    no_flags = [F.lit(None).cast("boolean").alias("_d"), F.lit(None).cast("boolean").alias("_l")]
    demo_orphans = demo_keys.join(known, "_k", "left_anti").select(F.lit("demographics").alias("_src"), *no_flags)
    loc_orphans = loc_keys.join(known, "_k", "left_anti").select(F.lit("locations").alias("_src"), *no_flags)
    tagged = customers.unionByName(demo_orphans).unionByName(loc_orphans)
    is_c = F.col("_src") == "customer"
    return tagged.agg(
        F.count(F.when(is_c, 1)).alias("customers"),
        F.count(F.when(is_c & F.col("_d"), 1)).alias("with_demographics"),
        F.count(F.when(is_c & F.col("_l"), 1)).alias("with_location"),
        F.count(F.when(is_c & F.col("_d") & F.col("_l"), 1)).alias("with_both"),
        F.count(F.when(F.col("_src") == "demographics", 1)).alias("demographics_orphans"),
        F.count(F.when(F.col("_src") == "locations", 1)).alias("location_orphans"),
    )


def product_validity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers whose cleaned history has not exactly one open version,
    a version ending before it starts, or several categories."""
    prod = cleaned_table(spark, source_dir, "crm_prd_info")
    out = prod.groupBy(fold("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open_versions"),
        F.count(F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), 1)).alias("end_before_start"),
        F.countDistinct(F.upper("prd_cat")).alias("categories"),
    )
    return out.where(
        (F.col("open_versions") != 1) | (F.col("end_before_start") > 0) | (F.col("categories") > 1)
    )


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw code values the cleaning maps to the unknown label, counted per column."""
    r = raw(spark, source_dir, ("crm_cust_info", "crm_prd_info", "erp_cust_az12"))
    parts = [
        (r["crm_cust_info"], "cst_marital_status", MARITAL_STATUS),
        (r["crm_cust_info"], "cst_gndr", CUSTOMER_GENDER),
        (r["crm_prd_info"], "prd_line", PRODUCT_LINE),
        (r["erp_cust_az12"], "gen", ERP_GENDER),
    ]
    frames = [
        df.where(~is_decoded(col, mapping))
        .groupBy(F.col(col).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(col).alias("column_name"), "raw_value", "rows")
        for df, col, mapping in parts
    ]
    return union_all(frames)


def country_values_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw country spelling with its cleaned value, rows and distinct cleaned customer ids."""
    loc = raw_table(spark, source_dir, "erp_loc_a101")
    cleaned_loc = clean_locations(loc.select("cid", F.col("cntry"), F.col("cntry").alias("raw_value")))
    return cleaned_loc.groupBy("raw_value").agg(
        F.first("cntry").alias("cleaned"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cid").alias("customers"),
    )


def sales_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines shipped or due before they were ordered."""
    s = cleaned_table(spark, source_dir, "crm_sales_details")
    ship = F.coalesce(F.col("sls_ship_dt") < F.col("sls_order_dt"), F.lit(False))
    due = F.coalesce(F.col("sls_due_dt") < F.col("sls_order_dt"), F.lit(False))
    return s.where(ship | due).select(
        "sls_ord_num", "sls_prd_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        ship.alias("ship_before_order"),
        due.alias("due_before_order"),
    )


def measure_repair_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year: lines whose amount or price the cleaning changed, and those left NULL.

    Raw and cleaned values come from the same row in one projection, so no
    join is needed to pair them.
    """
    r = raw_table(spark, source_dir, "crm_sales_details")
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    pairs = r.select(
        F.year(int_to_date("sls_order_dt")).cast("int").alias("order_year"),
        a.alias("raw_amount"),
        p.alias("raw_price"),
        repaired_amount(a, q, p).alias("amount"),
        repaired_price(a, q, p).alias("price"),
    )
    return pairs.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("amount").eqNullSafe(F.col("raw_amount")), 1)).alias("amount_changed"),
        F.count(F.when(~F.col("price").eqNullSafe(F.col("raw_price")), 1)).alias("price_changed"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("amount_null"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("price_null"),
    )


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values per column of the six raw tables."""
    return union_all([column_profile(df, name) for name, df in raw(spark, source_dir).items()])


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows repeated in full, per raw table."""
    return union_all([repeat_summary(df, name) for name, df in raw(spark, source_dir).items()])


def future_birth_dates(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographic rows whose birth date lies after the run date (blanked by the cleaning)."""
    demo = raw_table(spark, source_dir, "erp_cust_az12").where(F.col("bdate") > F.lit(as_of))
    stripped = F.when(F.upper("cid").startswith("NAS"), F.expr("substring(cid, 4)")).otherwise(F.col("cid"))
    return demo.select("cid", stripped.alias("cleaned_cid"), "bdate")


def product_category_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers whose versions sit under more than one category id."""
    prod = cleaned_table(spark, source_dir, "crm_prd_info").where(F.col("prd_key").isNotNull())
    per = prod.groupBy(fold("prd_key").alias("product_number"), F.upper("prd_cat").alias("prd_cat")).agg(
        F.min("prd_start_dt").alias("first_start"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.col("prd_end_dt").isNull()).alias("open"),
    )
    w = Window.partitionBy("product_number")
    return per.withColumn("_cats", F.count(F.lit(1)).over(w)).where(F.col("_cats") > 1).drop("_cats")


def impossible_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-digit date integers that name no calendar day, one row per line and column."""
    r = raw_table(spark, source_dir, "crm_sales_details")
    cells = r.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in SALES_DATES
        ])).alias("cell"),
    )
    return cells.where(is_impossible_date(F.col("cell.raw_value"))).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "cell.column_name", "cell.raw_value"
    )


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of CRM customer ids linked through shared customer numbers.

    Every raw record with both an id and a number links the two (numbers
    compared in upper case without outer spaces).
    """
    cust = raw_table(spark, source_dir, "crm_cust_info")
    edges = cust.where(F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull()).select(
        "cst_id", F.upper(F.trim("cst_key")).alias("number")
    )
    comp = bipartite_components(edges, "cst_id", "number")
    members = edges.distinct().join(comp, "cst_id")
    sizes = members.groupBy("component").agg(
        F.countDistinct("cst_id").alias("ids"), F.countDistinct("number").alias("numbers")
    )
    return comp.join(sizes, "component").select("cst_id", "component", "ids", "numbers")


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost changes between consecutive versions of each product number.

    Versions are grouped by cleaned product number (upper case, trailing
    spaces ignored) and ordered by start date, version id, then the other
    columns (NULL first).  One row per version whose cost differs from the
    previous version's: the change in absolute terms and relative to the
    previous cost (NULL when that was 0).
    """
    prod = cleaned_table(spark, source_dir, "crm_prd_info").where(F.col("prd_key").isNotNull())
    ordered = ["prd_start_dt", "prd_id", "prd_cat", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    w = Window.partitionBy(fold("prd_key")).orderBy(*[F.col(c).asc_nulls_first() for c in ordered])
    hist = prod.select(
        fold("prd_key").alias("product_number"), "prd_id", "prd_start_dt", "prd_cost",
        F.lag("prd_cost").over(w).alias("prev_cost"),
        F.lag("prd_id").over(w).alias("prev_prd_id"),
    )
    changed = hist.where(F.col("prev_prd_id").isNotNull() & (F.col("prd_cost") != F.col("prev_cost")))
    return changed.select(
        "product_number", "prd_id", "prd_start_dt", "prev_cost", "prd_cost",
        (F.col("prd_cost") - F.col("prev_cost")).alias("change"),
        F.when(F.col("prev_cost") != 0, (F.col("prd_cost") - F.col("prev_cost")) / F.col("prev_cost")).alias("change_pct"),
    )


def sales_layer_reconciliation(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lines and revenue per order year in the raw, cleaned and published layer.

    The fact's totals follow from how often each customer id and product number occurs in
    the dimensions, so its multiplied rows are never built.  Lines are summed per key
    first, so a key with very many lines is one row in the joins.
    """
    raw = raw_table(spark, source_dir, "crm_sales_details").withColumn("_raw", F.col("sls_sales"))
    lines = clean_sales(raw).select(F.year("sls_order_dt").alias("order_year"), "sls_cust_id", fold("sls_prd_key").alias("_number"), "_raw", "sls_sales")
    summed = lines.groupBy("order_year", "sls_cust_id", "_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("_raw").cast("long")).alias("raw"), F.sum(F.col("sls_sales").cast("long")).alias("cleaned")
    )
    customers = customer_dimension_rows(spark, source_dir, as_of).groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count(F.lit(1)).alias("k"))
    products = product_dimension_rows(spark, source_dir).groupBy(fold("product_number").alias("_number")).agg(F.count(F.lit(1)).alias("m"))
    matched = summed.join(customers, "sls_cust_id", "left").join(products, "_number", "left").na.fill(1, ["k", "m"]).na.fill(0, ["raw", "cleaned"])
    times = F.col("k") * F.col("m")
    return matched.groupBy("order_year").agg(
        F.sum("lines").alias("lines"), F.sum("raw").alias("raw_amount"), F.sum("cleaned").alias("cleaned_amount"),
        F.sum(F.col("lines") * times).alias("fact_rows"), F.sum(F.col("cleaned") * times).alias("fact_amount"),
        F.sum(F.when(F.col("k") > 1, F.col("lines")).otherwise(0)).alias("several_customers"),
        F.sum(F.when(F.col("m") > 1, F.col("lines")).otherwise(0)).alias("several_products"),
    )
