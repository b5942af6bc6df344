"""Loading CSV files from storage: line numbers, faults, and the warehouse built from them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import loads
from starloom.schemas import RAW_SCHEMAS
from starloom.sources.csv import read_lines


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="csv-")


def _write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = f"{folder}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_lines_are_numbered_across_splits(spark, folder):
    files = {
        "a/long name+1.csv": "".join(f"line {i}\n" + "\n" * (i % 7 == 0) for i in range(5000)),
        "a/b/open.csv": "\ufeffh\r\nx\ry\n\nlast", "empty.csv": "", "feeds.csv": "\n\n",
    }
    _write(folder, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        names, lines = read_lines(spark, folder)
        found = {r.source_file: {} for r in names.collect()}
        for r in lines.collect():
            found[r.source_file][r.line_no] = r.line
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, text in files.items():
        expected = text.removesuffix("\n").split("\n") if text else []
        assert [found[name][i + 1].lstrip("\ufeff") for i in range(len(found[name]))] == [t.lstrip("\ufeff") for t in expected]
    assert set(found) == set(files)


# Files made up for the test: good lines, every fault, a header alone, an empty file, and a file with too many faults.
FILES = {
    "new/source_crm/cust_info_1.csv": "header\n1,CX1, Ana ,Lee,M,F,2020-01-01\n\nx,CX3,Cy,Dee,M,M,2020-01-01\n2,CX2,Ger\rmany,,S,,\r\n4,CX4\n"
    f"5,CX5,{'n' * 51},Gu,S,F,2020-01-01",
    "new/source_crm/cust_info_2.csv": "header\n7,CX7,Bo,,S,,\n",
    "new/source_crm/prd_info_1.csv": "header\n",
    "new/source_erp/LOC_A101.csv": "CID,CNTRY\r\n" + "bad\r\n" * 3,
    "new/source_erp/CUST_AZ12.csv": "",
    "new/notes.csv": "a\nb\n",
}


def test_warehouse_from_files_equals_refresh_of_the_same_rows(spark, folder, small_dir):
    names = {
        "crm_cust_info": "source_crm/cust_info.csv", "crm_prd_info": "source_crm/prd_info.csv", "crm_sales_details": "source_crm/sales_details.csv",
        "erp_cust_az12": "source_erp/CUST_AZ12.csv", "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
    }
    rows = {}
    for table, name in names.items():
        texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RAW_SCHEMAS[table].names]
        rows[table] = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{small_dir}/{table}.parquet").limit(3000)
        _write(folder, {name: "header\n" + "".join(r[0] + "\n" for r in rows[table].select(F.concat_ws(",", *texts)).collect())})
    wh, _ = loads.refresh_from_files(spark, folder, tempfile.mkdtemp(prefix="wh-"), max_rejects=10**6)
    assert wh.read("bronze", "erp_loc_a101").count() == 0
    loaded = {t: wh.read("bronze", t) for t in RAW_SCHEMAS}
    assert loaded["crm_sales_details"].count() == rows["crm_sales_details"].count()
    plain, _ = loads.refresh(spark, loaded, tempfile.mkdtemp(prefix="wh-"))
    for table in loads.GOLD_TABLES:
        assert sorted(map(str, wh.read("gold", table).collect())) == sorted(map(str, plain.read("gold", table).collect()))
