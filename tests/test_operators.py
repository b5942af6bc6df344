"""Operators on small hand-built rows, one case per cleaning or history rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.codes import COUNTRY, CUSTOMER_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from starloom.functions.text import fold
from starloom.operators import cleanse, history, profile
from starloom.operators.keys import number_rows, running_sum
from starloom.operators.lookup import DuplicateLookupKey, lookup
from starloom.plans import gold, silver

U = "Unavalable"


def _one(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    out = fn(df)
    return [r[0] for r in out.collect()]


def test_trim_names(spark):
    assert _one(spark, [" Ana ", None, "\tB "], "n string", lambda d: cleanse.trim_columns(d, ["n"])) == ["Ana", None, "\tB"]


@pytest.mark.parametrize(
    "mapping,cases",
    [
        (MARITAL_STATUS, {" m ": "Married", "S": "Single", "X": U, None: U}),
        (CUSTOMER_GENDER, {"M": "Male", " f": "Female", "Male": U, None: U}),
        (PRODUCT_LINE, {"M": "Mountain", " r ": "Road", "T": "Touring", "S": "Other Sales", "Z": U, None: U}),
    ],
)
def test_decode_tables(spark, mapping, cases):
    got = _one(spark, list(cases), "c string", lambda d: cleanse.decode_column(d, "c", mapping, U))
    assert got == list(cases.values())


def test_erp_gender_words(spark):
    cases = {"m": "Male", "Male": "Male", "F": "Female", " female ": "Female", "x": "Unavailable", None: "Unavailable"}
    got = _one(spark, list(cases), "c string", lambda d: cleanse.decode_column(d, "c", ERP_GENDER, "Unavailable"))
    assert got == list(cases.values())


def test_country_standardisation_keeps_other_values_untrimmed(spark):
    cases = {"USA": "United States", " us ": "United States", "DE": "Germany", "  ": U, None: U, " France": " France"}
    got = _one(spark, list(cases), "c string", lambda d: cleanse.standardize(d, "c", COUNTRY, U))
    assert got == list(cases.values())


def test_split_key(spark):
    df = spark.createDataFrame([("AB-CD-P-1",), ("AB-CD",), (None,)], "k string")
    out = cleanse.split_key(df, "k", "cat").collect()
    assert [(r["cat"], r["k"]) for r in out] == [("AB_CD", "P-1"), ("AB_CD", ""), (None, None)]


def test_defaults_and_timestamps(spark):
    assert _one(spark, [None, -5], "c int", lambda d: cleanse.fill_defaults(d, {"c": 0})) == [0, -5]
    ts = dt.datetime(2020, 1, 1, 23, 59, 59)
    assert _one(spark, [ts], "c timestamp_ntz", lambda d: cleanse.to_dates(d, ["c"])) == [dt.date(2020, 1, 1)]


def test_prefix_and_hyphens(spark):
    got = _one(spark, ["NASCU1", "nasCU1", "CU1", "NASNAS1", "NAS"], "c string", lambda d: cleanse.strip_prefix(d, "c", "NAS"))
    assert got == ["CU1", "CU1", "CU1", "NAS1", ""]
    assert _one(spark, ["CU-0-1"], "c string", lambda d: cleanse.remove_chars(d, "c", "-")) == ["CU01"]


def test_future_dates(spark):
    vals = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1900, 1, 1)]
    got = _one(spark, vals, "c date", lambda d: cleanse.null_future_dates(d, "c", dt.date(2025, 1, 1)))
    assert got == [None, dt.date(2025, 1, 1), dt.date(1900, 1, 1)]


# Amount, quantity, price -> amount out, price out (both repairs read the raw row).
MEASURES = [
    (100, 2, 50, 100, 50), (None, 2, 50, 100, 50), (0, 2, 50, 100, 50), (-100, 2, 50, 100, 50),
    (90, 2, 50, 100, 50), (100, 2, -50, 100, 50), (90, 2, -50, 100, 45), (100, 2, None, 100, 50),
    (101, 2, None, 101, 50), (100, 2, 0, 0, 50), (None, 2, -50, 100, None), (-7, 2, None, None, -3),
    (100, 0, None, 100, None), (100, 0, 50, 0, 50), (100, None, 50, 100, 50), (None, 2, None, None, None),
    (100, -2, 50, -100, 50),
]


def test_measure_repair_table(spark):
    df = spark.createDataFrame([m[:3] for m in MEASURES], "a int, q int, p int")
    out = cleanse.repair_measures(df, "a", "q", "p").collect()
    assert [(r["a"], r["p"]) for r in out] == [(m[3], m[4]) for m in MEASURES]
    assert [r["q"] for r in out] == [m[1] for m in MEASURES]


def test_newest_record_per_id(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2021, 1, 1), "b"), (1, None, "c"), (2, None, "d"), (None, None, "e")]
    df = spark.createDataFrame(rows, "id long, d date, v string")
    out = history.latest_per_key(cleanse.drop_null_keys(df, ["id"]), ["id"], "d").orderBy("id").collect()
    assert [(r["id"], r["v"]) for r in out] == [(1, "b"), (2, "d")]


def test_validity_from_next_start(spark):
    rows = [(1, "K", dt.datetime(2020, 1, 1)), (2, "K", dt.datetime(2020, 3, 1)),
            (3, "S", dt.datetime(2020, 1, 1)), (4, "s ", dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id long, k string, s timestamp_ntz").withColumn("e", F.lit(None).cast("date"))
    out = {r["id"]: r["e"] for r in history.close_validity(df, fold("k"), "s", "e", ["id"]).collect()}
    # Same-day versions of one folded key end the day before they start.
    assert out == {1: dt.date(2020, 2, 29), 2: None, 3: dt.date(2019, 12, 31), 4: None}


def test_category_move_gives_two_current_products_and_two_fact_rows(spark):
    raw = spark.createDataFrame(
        [(1, "AA-AA-P1", "x", 1, "M", dt.datetime(2020, 1, 1), None), (2, "BB-BB-P1", "x", 1, "M", dt.datetime(2021, 1, 1), None)],
        "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    cats = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    prods = gold.dim_products(silver.clean_products(raw), silver.clean_categories(cats))
    assert prods.count() == 2
    sales = spark.createDataFrame(
        [("SO1", "p1", 5, 20200101, 20200102, 20200103, 10, 1, 10)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    custs = spark.createDataFrame([], "customer_id long, customer_key long")
    fact = gold.fact_sales(silver.clean_sales(sales), custs, prods).collect()
    assert len(fact) == 2 and {r["customer_key"] for r in fact} == {None}


def test_gender_fallback_and_key_folding(spark):
    cust = spark.createDataFrame(
        [(1, "CU1", "A", "B", "M", "M", None), (2, "CU2", "C", "D", "S", None, None), (3, "CU3", "E", "F", "S", None, None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    demo = spark.createDataFrame([("CU1", None, "F"), ("cu2 ", None, "F"), (" CU3", None, "F")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([], "cid string, cntry string")
    d = silver.clean_demographics(demo)
    written = {r["customer_id"]: r["gender"] for r in gold.customer_rows(silver.clean_customers(cust), d, silver.clean_locations(loc)).collect()}
    assert written == {1: "Male", 2: U, 3: U}
    fixed = gold.customer_rows(
        silver.clean_customers(cust, unknown="Unavailable"), d, silver.clean_locations(loc, unknown="Unavailable")
    ).collect()
    # "cu2 " matches CU2 (case and trailing spaces ignored); " CU3" does not (leading space).
    assert {r["customer_id"]: r["gender"] for r in fixed} == {1: "Male", 2: "Female", 3: "Unavailable"}


def test_fan_out_of_repeated_erp_rows(spark):
    cust = spark.createDataFrame([(1, "CU1", None, None, None, None, None)],
                                 "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date")
    demo = spark.createDataFrame([("NASCU1", None, "F"), ("CU1", None, "M")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([], "cid string, cntry string")
    rows = gold.customer_rows(silver.clean_customers(cust), silver.clean_demographics(demo), silver.clean_locations(loc))
    assert rows.count() == 2


def test_numbering_orders(spark):
    c = spark.createDataFrame([(30,), (10,), (20,)], "customer_id long")
    got = {r["customer_id"]: r["k"] for r in number_rows(c, [F.col("customer_id").asc()], "k").collect()}
    assert got == {30: 3, 10: 1, 20: 2}
    p = spark.createDataFrame([(dt.date(2020, 1, 1), "B"), (dt.date(2020, 1, 1), "A"), (None, "C")], "s date, n string")
    got = {r["n"]: r["k"] for r in number_rows(p, [F.col("s").asc_nulls_first(), F.col("n").asc()], "k").collect()}
    assert got == {"B": 3, "A": 2, "C": 1}


def test_numbering_and_prefix_sums_across_many_partitions(spark):
    # Built rows with repeated values and NULLs, spread over many partitions.
    rows = [(i % 37 if i % 11 else None, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "v long, id long").repartition(13)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = sorted((r["k"], r["v"], r["id"]) for r in number_rows(df, order, "k").collect())
    expected = sorted(rows, key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert [(v, i) for _, v, i in got] == expected
    assert [k for k, _, _ in got] == list(range(1, 2001))
    sums = {r["id"]: r["before"] for r in running_sum(df.fillna(0, ["v"]), order, "v", "before").collect()}
    acc = 0
    for v, i in sorted([(v or 0, i) for v, i in rows], key=lambda t: (t[0], t[1])):
        assert sums[i] == acc
        acc += v


def test_lookup_can_require_unique_keys(spark):
    left = spark.createDataFrame([("a",)], "k string")
    right = spark.createDataFrame([("A", 1), ("a ", 2)], "k string, v int")
    assert lookup(left, right, fold("k"), fold("k"), ["v"]).count() == 2
    with pytest.raises(DuplicateLookupKey):
        lookup(left, right, fold("k"), fold("k"), ["v"], require_unique=True)


def test_salted_lookup_equals_plain_left_join(spark):
    from starloom.operators.lookup import hot_keys, salted_lookup
    from tests.compare import normalise

    # Built rows: key 1 holds a third of the left side, key 2 repeats on the right, NULL keys on both sides.
    left = spark.createDataFrame([(1, i) for i in range(3000)] + [(i % 500 + 3, i) for i in range(6000)] + [(None, -1), (2, -2), (2, -2)],
                                 "k long, v long")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "n")] + [(i, f"x{i}") for i in range(3, 400)],
                                  "k long, attr string")
    plain = normalise([tuple(r) for r in lookup(left, right, F.col("k"), F.col("k"), ["attr"], key_name="k").select("k", "v", "attr").collect()])
    hot = hot_keys(left.withColumn("one", F.lit("x")), ["k", "one"], min_share=0.05)
    assert hot == {"k": [1], "one": ["x"]}
    for keys in (hot["k"], [1, 2], []):
        found = salted_lookup(left, right, "k", F.col("k"), ["attr"], keys, salts=4).select("k", "v", "attr")
        assert normalise([tuple(r) for r in found.collect()]) == plain


def test_salting_spreads_hot_and_missing_keys(spark):
    from starloom.operators.lookup import salted_lookup

    left = spark.createDataFrame([(1, i) for i in range(4000)] + [(None, i) for i in range(4000)], "k long, v long")
    right = spark.createDataFrame([(1, "a")], "k long, attr string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = salted_lookup(left, right, "k", F.col("k"), ["attr"], [1])
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert sum(sizes) == 8000 and max(sizes) < 3000


def test_profiles_group_large_tables_in_small_parts(spark, monkeypatch):
    rows = [(i % 40, "x" if i % 3 else None) for i in range(120)] + [(None, " ")] * 5
    df = spark.createDataFrame(rows, "k int, s string")
    small = profile.repeat_summary(df, "t").collect(), profile.column_profile(df, "t").collect()
    monkeypatch.setattr(profile, "PART_ROWS", 10)
    assert profile.in_parts(df).rdd.getNumPartitions() == 13
    assert (profile.repeat_summary(df, "t").collect(), profile.column_profile(df, "t").collect()) == small
