"""Warehouse runs: repeatable refresh, publication switch, failure and resume."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import layers, loads
from starloom.plans.warehouse import Warehouse, new_run_id
from starloom.schemas import SchemaMismatch
from tests.compare import normalise


def _rows(df, drop=("dwh_create_date",)):
    return normalise([tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()])


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="starloom-wh-")


def test_refresh_twice_publishes_identical_rows(spark, small_dir, root):
    wh, first = loads.refresh(spark, small_dir, root)
    before = {t: _rows(wh.read("gold", t)) for t in loads.GOLD_TABLES}
    silver_before = {t: _rows(wh.read("silver", t)) for t in wh.current("silver")}
    wh, second = loads.refresh(spark, small_dir, root)
    assert first != second
    assert {t: _rows(wh.read("gold", t)) for t in loads.GOLD_TABLES} == before
    assert {t: _rows(wh.read("silver", t)) for t in wh.current("silver")} == silver_before
    assert _rows(wh.read("gold", "fact_sales")) == _rows(layers.fact_sales(spark, small_dir))


def test_failed_write_keeps_previous_publication_and_is_audited(spark, small_dir, root):
    wh, _ = loads.refresh(spark, small_dir, root)
    published = wh.current("gold")
    run_id = new_run_id()
    silver = loads.write_silver(wh, small_dir, run_id)

    def broken(counted):
        raise RuntimeError("interrupted for the test")

    with pytest.raises(RuntimeError):
        wh.write(run_id, "gold", "dim_customers", broken)
    assert wh.current("gold") == published
    failed = wh.audit_log().where((F.col("run_id") == run_id) & (F.col("status") == "failed")).collect()
    assert [r["table_name"] for r in failed] == ["dim_customers"]
    assert "interrupted for the test" in failed[0]["error"]
    assert len(silver) == 6


def test_restart_resumes_only_unfinished_tables(spark, small_dir, root):
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    partial = loads.write_silver(wh, small_dir, run_id, tables=("crm_cust_info", "crm_prd_info"))
    first_paths = {t: sorted(w.parts) for t, w in partial.items()}
    wh, same = loads.refresh(spark, small_dir, root, run_id=run_id)
    assert same == run_id
    assert {t: p for t, p in wh.current("silver").items() if t in first_paths} == first_paths
    ok = wh.audit_log().where((F.col("run_id") == run_id) & (F.col("status") == "ok"))
    assert ok.groupBy("layer", "table_name").count().where("count > 1").count() == 0
    assert _rows(wh.read("gold", "fact_sales")) == _rows(layers.fact_sales(spark, small_dir))


def test_wrong_column_type_fails_before_anything_is_published(spark, small_dir, root, monkeypatch):
    loads.refresh(spark, small_dir, root)
    before = Warehouse(spark, root).newest()
    fact = loads.gold.fact_sales
    monkeypatch.setattr(loads.gold, "fact_sales", lambda *args: fact(*args).withColumn("price", F.col("price").cast("string")))
    with pytest.raises(SchemaMismatch, match="price"):
        loads.refresh(spark, small_dir, root)
    assert Warehouse(spark, root).newest() == before


def test_load_silver_counts(spark, small_dir):
    got = {r["table_name"]: (r["rows_in"], r["rows_out"]) for r in loads.load_silver(spark, small_dir).collect()}
    raw = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in got}
    for t, (rows_in, rows_out) in got.items():
        assert rows_in == raw[t].count()
        if t == "crm_cust_info":
            assert rows_out == raw[t].where("cst_id IS NOT NULL").select("cst_id").distinct().count()
        else:
            assert rows_out == rows_in


def test_load_bronze_outcomes(spark, odd_dir):
    out = {r["source_file"]: r for r in loads.load_bronze(spark, odd_dir, max_rejects=10).collect()}
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    per_file = {r[0]: r[1] for r in lines.where("line_no > 1").groupBy("source_file").count().collect()}
    assert set(out) == set(per_file)
    for f, r in out.items():
        assert r["data_lines"] == per_file[f]
        assert r["status"] == ("failed" if r["rejected"] > 10 else "loaded")
        assert r["loaded"] == (0 if r["status"] == "failed" else r["data_lines"] - r["rejected"])


@pytest.fixture(scope="module")
def published(spark, small_dir):
    return loads.refresh(spark, small_dir, tempfile.mkdtemp(prefix="starloom-wh-"))[0]


@pytest.mark.parametrize(
    "name",
    ["revenue_by_country_year", "top_products_by_revenue", "customer_lifetime_value",
     "product_margin", "crm_erp_gender_conflicts", "demographic_mix_by_country", "order_summary"],
)
def test_reports_over_published_tables_match_reports_from_raw(spark, small_dir, published, name):
    from starloom.plans import reports

    fn = getattr(reports, name)
    assert _rows(fn(spark, published)) == _rows(fn(spark, small_dir))


def test_reader_keeps_the_publication_it_started_with(spark, small_dir, root):
    loads.refresh(spark, small_dir, root)
    reader = Warehouse(spark, root)
    fact = reader.read("gold", "fact_sales").inputFiles()
    loads.refresh(spark, small_dir, root)
    run = fact[0].split("run=")[1].split("/")[0]
    assert all(f"run={run}/" in f for f in reader.read("gold", "dim_customers").inputFiles())
    assert all(f"run={run}/" not in f for f in Warehouse(spark, root).read("gold", "dim_customers").inputFiles())
