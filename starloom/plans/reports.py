"""Sales reports over the star schema.

Every report reads the fact lines with the dimension attributes it needs
(:func:`starloom.plans.inputs.enriched_fact`) and aggregates them.  Aggregates
are hash aggregations with map-side partial combining, so a hot key (the
guest account, the best-selling product) collapses before the shuffle.
Windows run only over already-aggregated rows (per month, per customer and
day, per category), never over raw lines of a skewed key.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, whole_years_between
from starloom.functions.text import fold
from starloom.operators.keys import number_rows, running_sum
from starloom.plans.inputs import (
    cleaned,
    cleaned_table,
    customer_dimension,
    customer_dimension_rows,
    enriched_fact,
    product_dimension,
    raw_table,
)
from starloom.plans.silver import DEFAULT_AS_OF
from starloom.session import checkpoint_dir


def cleaned_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines."""
    return cleaned_table(spark, source_dir, "crm_sales_details")


def cleaned_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions."""
    return cleaned_table(spark, source_dir, "crm_prd_info")


def total(c: str | Column) -> Column:
    """Sum that ignores NULLs and gives 0 when there is nothing to add (bigint)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("long")), F.lit(0).cast("long"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def _year(c: str = "order_date") -> Column:
    return F.year(c).cast("int")


def revenue_by_country_year(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, units, orders and lines per customer country and order year."""
    fact = enriched_fact(spark, source_dir, customer_attrs=["country"], as_of=as_of)
    return fact.groupBy("country", _year().alias("order_year")).agg(
        total("sales_amount").alias("revenue"),
        total("quantity").alias("quantity"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per product category and order month."""
    fact = enriched_fact(spark, source_dir, product_attrs=["category"])
    return fact.groupBy("category", month_start("order_date").alias("month")).agg(
        total("sales_amount").alias("revenue"),
        total("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and the growth rate."""
    fact = enriched_fact(spark, source_dir, product_attrs=["category"]).where(F.col("order_date").isNotNull())
    yearly = fact.groupBy("category", _year().alias("order_year")).agg(total("sales_amount").alias("revenue"))
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("revenue").over(w))
    out = yearly.withColumn("prev_revenue", prev)
    return out.withColumn("growth", ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue"))


def moving_average_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar day (gaps filled with 0) and its trailing 7-day mean.

    The calendar holds one row per day between the first and last order date,
    so the ordered window runs over days, not sales lines.
    """
    fact = enriched_fact(spark, source_dir).where(F.col("order_date").isNotNull())
    daily = fact.groupBy(F.col("order_date").alias("day")).agg(total("sales_amount").alias("revenue"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0).cast("long")).alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg(F.col("revenue").cast("double")).over(w))


def _customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines of matched customers with a known order date."""
    fact = enriched_fact(spark, source_dir, customer_attrs=["customer_id"])
    return fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-order cohort and months since the cohort month."""
    active = _customer_activity(spark, source_dir).select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(cohorts, "customer_id")
    counts = tagged.groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: new and returning buying customers and the revenue of each group."""
    monthly = _customer_activity(spark, source_dir).groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(total("sales_amount").alias("revenue"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    tagged = monthly.join(first, "customer_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    return tagged.groupBy("month").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
        total(F.when(F.col("is_new"), F.col("revenue"))).alias("new_revenue"),
        total(F.when(~F.col("is_new"), F.col("revenue"))).alias("returning_revenue"),
    )


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with at least two orders, by year of first order."""
    per_customer = _customer_activity(spark, source_dir).groupBy("customer_id").agg(
        _year(F.min("order_date")).alias("first_year"), F.countDistinct("order_number").alias("orders")
    )
    out = per_customer.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers")
    )
    return out.withColumn("repeat_rate", ratio("repeat_customers", "customers"))


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary values per customer with 1-5 scores.

    A customer at position i of n (best last) scores ``1 + floor(5 (i-1) / n)``.
    Positions come from :func:`number_rows`, a distributed sort, not a
    single-partition window; n is one scalar count.
    """
    rfm = _customer_activity(spark, source_dir).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.countDistinct("order_number").alias("frequency"),
        total("sales_amount").alias("monetary"),
    )
    checkpoint_dir(spark)
    rfm = rfm.checkpoint(eager=True)
    n = rfm.count()
    scored = rfm
    for metric, direction, score in (
        ("recency_days", F.desc, "r_score"),
        ("frequency", F.asc, "f_score"),
        ("monetary", F.asc, "m_score"),
    ):
        pos = number_rows(scored, [direction(metric), F.col("customer_id").asc()], "_pos")
        scored = pos.select(
            *scored.columns,
            (F.call_function("div", F.lit(5) * (F.col("_pos") - 1), F.lit(max(n, 1))) + 1).cast("int").alias(score),
        )
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def shipping_lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per order year: count, mean, min, max and lower median.

    The median is exact: lines are first counted per (year, days) value, a
    small table, and the median is the first value whose running count
    reaches half the year's lines.
    """
    sales = cleaned_sales(spark, source_dir).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()
    )
    lines = sales.select(
        _year("sls_order_dt").alias("order_year"),
        F.datediff("sls_ship_dt", "sls_order_dt").cast("int").alias("days"),
    )
    per_value = lines.groupBy("order_year", "days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("order_year").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("order_year"))
    )
    median = cum.where(F.col("cum") * 2 >= F.col("total")).groupBy("order_year").agg(
        F.min("days").alias("median_days")
    )
    stats = per_value.groupBy("order_year").agg(
        F.sum("n").alias("lines"),
        (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )
    return stats.join(median, "order_year").select(
        "order_year", F.col("lines").cast("long").alias("lines"), "avg_days", "min_days", "max_days", "median_days"
    )


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date, per order month."""
    sales = cleaned_sales(spark, source_dir).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
    )
    out = sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1)).alias("late_lines"),
    )
    return out.withColumn("late_share", ratio("late_lines", "lines"))


AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_band(birth: Column, on: Column) -> Column:
    """Age band at date ``on``; 'unknown' without a birth date or when born later."""
    age = whole_years_between(birth, on)
    expr = F.when(birth.isNull() | (birth > on), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def customer_age_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct buying customers per order year and age band at order time."""
    fact = enriched_fact(spark, source_dir, customer_attrs=["customer_id", "birth_date"])
    fact = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return fact.groupBy(
        _year().alias("order_year"), age_band(F.col("birth_date"), F.col("order_date")).alias("age_band")
    ).agg(F.countDistinct("customer_id").alias("customers"), total("sales_amount").alias("revenue"))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue, cost at current product cost, margin and margin rate per product."""
    fact = enriched_fact(spark, source_dir, product_attrs=["product_key", "product_number", "product_cost"])
    per = fact.where(F.col("product_key").isNotNull()).groupBy("product_key", "product_number", "product_cost").agg(
        total("quantity").alias("units"), total("sales_amount").alias("revenue")
    )
    cost = (F.col("units") * F.col("product_cost").cast("long")).alias("cost")
    per = per.select("product_key", "product_number", "units", "revenue", cost)
    return per.withColumn("margin", F.col("revenue") - F.col("cost")).withColumn(
        "margin_pct", ratio("margin", "revenue")
    )


def customers_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows whose customer id appears on no cleaned sales line."""
    customers = customer_dimension(spark, source_dir)
    buyers = cleaned_sales(spark, source_dir).select(F.col("sls_cust_id").alias("customer_id")).distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_key", "customer_id", "customer_number", "country", "create_date"
    )


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose folded number appears on no cleaned sales line."""
    products = product_dimension(spark, source_dir)
    sold = cleaned_sales(spark, source_dir).select(fold("sls_prd_key").alias("_k")).distinct()
    dim = products.withColumn("_k", fold("product_number"))
    return dim.join(sold, "_k", "left_anti").select(
        "product_key", "product_number", "product_name", "category", "product_startdate"
    )


def sales_at_version_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with the product version valid on its order date and its cost.

    An equi-join on the folded product number with the validity interval as
    an extra join condition; versions per number are few, so the join is
    bounded per key even for the best-selling product.
    """
    sales = cleaned_sales(spark, source_dir).withColumn("_k", fold("sls_prd_key"))
    versions = cleaned_products(spark, source_dir).select(
        fold("prd_key").alias("_vk"), "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    cond = (
        (sales["_k"] == versions["_vk"])
        & (versions["prd_start_dt"] <= sales["sls_order_dt"])
        & (versions["prd_end_dt"].isNull() | (versions["prd_end_dt"] >= sales["sls_order_dt"]))
    )
    joined = sales.join(versions, cond, "left")
    return joined.select(
        "sls_ord_num", "sls_prd_key", F.col("sls_order_dt").alias("order_date"), "sls_quantity", "sls_price",
        "prd_id", "prd_cost", (F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long")).alias("line_cost"),
    )


def product_pairs_in_orders(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Baskets are first reduced to distinct (order, product) rows.  A pair can
    only reach ``min_orders`` when both products do, so rarer products are
    dropped before the self-join (a-priori pruning); the self-join then emits
    each qualifying pair of an order once (a < b).
    """
    sales = cleaned_sales(spark, source_dir).where(
        F.col("sls_prd_key").isNotNull() & F.col("sls_ord_num").isNotNull()
    )
    baskets = sales.select("sls_ord_num", fold("sls_prd_key").alias("product")).distinct()
    n_orders = baskets.select("sls_ord_num").distinct().count()
    frequent = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("product"), "product", "left_semi")
    a = kept.select("sls_ord_num", F.col("product").alias("product_a"))
    b = kept.select("sls_ord_num", F.col("product").alias("product_b"))
    pairs = a.join(b, "sls_ord_num").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    counted = counted.where(F.col("orders") >= min_orders)
    return counted.withColumn("support", F.col("orders").cast("double") / F.lit(float(max(n_orders, 1))))


def pareto_customers(spark: SparkSession, source_dir: str, share: float = 0.8) -> DataFrame:
    """Smallest number of top customers whose revenue reaches ``share`` of the total.

    With customers sorted by revenue (descending, id ascending), customer i is
    among the top k exactly when the revenue of everyone before it is still
    below the target; that prefix sum is computed distributed by
    :func:`running_sum`.
    """
    per = _matched_customers(spark, source_dir).groupBy("customer_id").agg(total("sales_amount").alias("revenue"))
    checkpoint_dir(spark)
    per = per.checkpoint(eager=True)
    total_revenue = per.agg(total("revenue")).first()[0]
    prefix = running_sum(per, [F.col("revenue").desc(), F.col("customer_id").asc()], "revenue", "_before")
    # Exact integer test of before < share * total, with share as a fraction p/q.
    frac = Fraction(share).limit_denominator(1_000_000)
    below = F.col("_before").cast("decimal(38,0)") * F.lit(frac.denominator) < F.lit(
        int(total_revenue) * frac.numerator
    ).cast("decimal(38,0)")
    out = prefix.agg(
        F.count(F.lit(1)).alias("customers"),
        total("revenue").alias("total_revenue"),
        F.count(F.when(below, 1)).alias("top_customers"),
    )
    return out.withColumn("top_share", ratio("top_customers", "customers"))


def _matched_customers(spark: SparkSession, source_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Fact lines whose customer matched a dimension row."""
    fact = enriched_fact(spark, source_dir, customer_attrs=["customer_id", *(extra or [])])
    return fact.where(F.col("customer_id").isNotNull())
def order_gaps_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest gap in days between a customer's consecutive distinct order dates.

    Lines collapse to distinct (customer, date) pairs first, so even the guest
    account contributes at most one row per calendar day to the window.
    """
    sales = cleaned_sales(spark, source_dir).where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
    )
    days = sales.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("d")).distinct()
    w = Window.partitionBy("customer_id").orderBy("d")
    gaps = days.withColumn("gap", F.datediff("d", F.lag("d").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return out.where(F.col("order_days") >= 2)


def revenue_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer country's share of its order year's revenue."""
    fact = enriched_fact(spark, source_dir, customer_attrs=["country"]).where(F.col("order_date").isNotNull())
    yearly = fact.groupBy(_year().alias("order_year"), "country").agg(total("sales_amount").alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return yearly.withColumn("share", ratio(F.col("revenue"), year_total))


def demographic_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and dimension rows per country, gender and marital status."""
    rows = customer_dimension_rows(spark, source_dir)
    return rows.groupBy("country", "gender", "marital_status").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rows")
    )


def _top_per_group(df: DataFrame, group: str, value: str, tie: str, k: int) -> DataFrame:
    """Rank rows within ``group`` by ``value`` descending, ``tie`` ascending; keep ranks 1..k.

    ``row_number() <= k`` lets Spark apply a partial per-group limit before the
    shuffle, so a large group ships at most k rows per map task.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_customers_per_country(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the highest revenue in each country."""
    fact = _matched_customers(spark, source_dir, extra=["country"])
    per = fact.groupBy("country", "customer_id").agg(total("sales_amount").alias("revenue"))
    return _top_per_group(per, "country", "revenue", "customer_id", k).select(
        "country", "rank", "customer_id", "revenue"
    )


def product_line_maintenance_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and distinct products per product line and maintenance flag."""
    fact = enriched_fact(spark, source_dir, product_attrs=["product_key", "product_line", "maintenance"])
    return fact.groupBy("product_line", "maintenance").agg(
        total("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("product_key").alias("products"),
    )


def sales_rollup_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines at product, subcategory, category and grand-total level (ROLLUP)."""
    fact = enriched_fact(spark, source_dir, product_attrs=["category", "subcategory", "product_number"])
    rolled = fact.rollup("category", "subcategory", "product_number").agg(
        total("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "product")
        .when(F.col("_gid") == 1, "subcategory")
        .when(F.col("_gid") == 3, "category")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "category", "subcategory", "product_number", "revenue", "lines")


def sales_cube_country_gender_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines for all eight groupings of country, gender and product line (CUBE)."""
    fact = enriched_fact(
        spark, source_dir, customer_attrs=["country", "gender"], product_attrs=["product_line"]
    )
    cubed = fact.cube("country", "gender", "product_line").agg(
        total("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping("country").alias("_gc"),
        F.grouping("gender").alias("_gg"),
        F.grouping("product_line").alias("_gl"),
    )
    return cubed.select(
        (F.col("_gc") == 0).alias("by_country"),
        (F.col("_gg") == 0).alias("by_gender"),
        (F.col("_gl") == 0).alias("by_line"),
        "country", "gender", "product_line", "revenue", "lines",
    )


def _product_revenue(spark: SparkSession, source_dir: str, attrs: list[str]) -> DataFrame:
    fact = enriched_fact(spark, source_dir, product_attrs=["product_key", *attrs])
    return fact.where(F.col("product_key").isNotNull()).groupBy("product_key", *attrs).agg(
        total("sales_amount").alias("revenue")
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue (distributed top-k, then ranked)."""
    per = _product_revenue(spark, source_dir, ["product_number", "product_name"])
    top = per.orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc())  # over k rows only
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "product_key", "product_number", "product_name", "revenue"
    )


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling products by revenue within each category."""
    per = _product_revenue(spark, source_dir, ["category", "product_name"])
    return _top_per_group(per, "category", "revenue", "product_key", k).select(
        "category", "rank", "product_key", "product_name", "revenue"
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue, first and last order and average order value per customer."""
    fact = _matched_customers(spark, source_dir)
    out = fact.groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        total("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return out.withColumn("avg_order_value", ratio("revenue", "orders"))


def order_summaries(sales: DataFrame) -> DataFrame:
    """One row per order number from cleaned lines."""
    return sales.groupBy("sls_ord_num").agg(
        F.min("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("amount"),
        F.countDistinct(fold("sls_prd_key")).alias("products"),
    )


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, date, lines, units, amount and distinct products per order."""
    return order_summaries(cleaned_sales(spark, source_dir))


def average_order_value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average order value per customer country.

    The lines of a shared guest account are spread over tasks.
    """
    fact = enriched_fact(spark, source_dir, customer_attrs=["country"], split_hot_keys=True)
    out = fact.groupBy("country").agg(
        F.countDistinct("order_number").alias("orders"), total("sales_amount").alias("revenue")
    )
    return out.withColumn("avg_order_value", ratio("revenue", "orders"))


def monthly_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with running totals overall and within the calendar year.

    The windows run over one row per month.
    """
    fact = enriched_fact(spark, source_dir).where(F.col("order_date").isNotNull())
    monthly = fact.groupBy(month_start("order_date").alias("month")).agg(total("sales_amount").alias("revenue"))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month", "revenue",
        F.sum("revenue").over(upto).alias("running_revenue"),
        F.sum("revenue").over(ytd).alias("ytd_revenue"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order month."""
    sales = cleaned_sales(spark, source_dir).where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
    )
    return sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order value per order year.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most n / accuracy.
    """
    orders = order_summaries(cleaned_sales(spark, source_dir)).where(F.col("order_date").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy(_year().alias("order_year")).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select(
        "order_year", "orders",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def crm_erp_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose known CRM gender differs from a matched, known ERP gender."""
    s = cleaned(spark, source_dir, tables=("crm_cust_info", "erp_cust_az12"))
    cust = s["crm_cust_info"].where(F.col("cst_gndr").isin("Male", "Female")).withColumn("_k", fold("cst_key"))
    demo = s["erp_cust_az12"].where(F.col("gen").isin("Male", "Female")).select(
        fold("cid").alias("_k"), F.col("gen").alias("erp_gender")
    )
    joined = cust.join(demo, "_k").where(F.col("cst_gndr") != F.col("erp_gender"))
    return joined.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), "erp_gender")


def guest_account_share(spark: SparkSession, source_dir: str, guest_id: int = 1000) -> DataFrame:
    """Monthly lines and revenue of the shared guest account against all lines."""
    sales = cleaned_sales(spark, source_dir).where(F.col("sls_order_dt").isNotNull())
    guest = F.col("sls_cust_id") == F.lit(guest_id)
    out = sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(guest, 1)).alias("guest_lines"),
        total("sls_sales").alias("revenue"),
        total(F.when(guest, F.col("sls_sales"))).alias("guest_revenue"),
    )
    return out.withColumn("guest_line_share", ratio("guest_lines", "lines"))


def approx_top_products(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of raw sales lines, from one bounded-memory pass.

    At most ``1 / min_share`` products can reach the share; ten times as many
    are reported by the sketch and ten times those tracked, which keeps the
    estimates' error well below a tenth of ``min_share``.
    """
    raw_sales = raw_table(spark, source_dir, "crm_sales_details").where(F.col("sls_prd_key").isNotNull())
    results = int(10 / min_share)
    found = raw_sales.select(fold("sls_prd_key").alias("product")).agg(
        F.count(F.lit(1)).alias("lines"), F.expr(f"approx_top_k(product, {results}, {10 * results})").alias("top")
    )
    items = found.select("lines", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("lines") * (0.75 * min_share)).select(
        F.col("t.item").alias("product_number"), F.col("t.count").cast("double").alias("lines_estimate")
    )
