"""Shared fixtures: one local session, the table folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from adtide.session import RECOMMENDED_CONF

TABLES = ["event_log", "impression_log", "report_base", "rollup_prev", "job_runs", "enriched_prev"]


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("adtide-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine: when no shared folder is configured, use a
    # fresh local one for checkpoints and written results.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adtide-tests-"))
    yield session
    session.stop()


@pytest.fixture
def tmp_root():
    return tempfile.mkdtemp(prefix="adtide-test-")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, (int, float, Decimal)):
        return (1, f"{float(v):.6g}")
    if isinstance(v, (list, tuple)):
        return (2, repr([_norm(x) for x in v]))
    if hasattr(v, "isoformat"):
        return (3, v.isoformat())
    return (5, str(v))


def normalized(rows) -> list:
    """Rows as sortable tuples (numbers compared to six significant digits)."""
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{sf_dir}/{t}.parquet"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
