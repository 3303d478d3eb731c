"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

TABLES = [
    "purchases", "purchase_history", "product_items", "products", "accounts", "commissions", "coupons",
    "exchange_rates", "subscriptions", "segment_history", "customer_events", "enrollments", "affiliations",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from vitrine.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", 8, checkpoints, app_name="vitrine-tests")
    yield session
    session.stop()


def duck_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
