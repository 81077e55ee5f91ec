"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest

TABLES = ("charges", "group_members", "group_scopes", "group_defs", "carriers", "programs",
          "countries", "origins", "proxies", "legacy_members", "legacy_groups", "legacy_items",
          "deliveries", "ship_points", "fiscal_calendar")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from freightlens.session import get_spark

    scratch = tempfile.mkdtemp(prefix="freightlens-test-")
    session = get_spark("local[4]", "freightlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def source_dir() -> str:
    return data_dir("sf0.01")


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.000001"))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def assert_same_rows(df, con, sql: str) -> int:
    """Both engines return the same columns, in order, and the same bag of rows."""
    assert list(df.columns) == duck_columns(con, sql)
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return sum(got.values())
