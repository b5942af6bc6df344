"""Storage locations."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starloom.session import warehouse_root


def session(master: str, **conf: str) -> SimpleNamespace:
    """The parts of a Spark session that tell where tables go."""
    return SimpleNamespace(
        sparkContext=SimpleNamespace(master=master), conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default))
    )


@pytest.mark.parametrize("master", ["local[4]", "yarn", "spark://host:7077"])
def test_tables_go_to_the_sessions_warehouse_whatever_its_name(master):
    for folder in ("hdfs://host/spark-warehouse", "file:/shared/tables/"):
        found = warehouse_root(session(master, **{"spark.sql.warehouse.dir": folder}))
        assert found == folder.rstrip("/") + "/starloom"


def test_an_explicit_folder_wins():
    conf = {"spark.sql.warehouse.dir": "/shared/spark-warehouse", "starloom.warehouse.dir": "/tables/"}
    assert warehouse_root(session("yarn", **conf)) == "/tables"
