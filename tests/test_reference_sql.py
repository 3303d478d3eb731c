"""Every query that has reference SQL beside its code must return exactly the SQL's rows.

The SQL is evaluated by DuckDB over the same Parquet files; results are compared
as multisets of rows with the same column names in the same order.
"""

from __future__ import annotations

from pathlib import Path

import pytest

import vitrine
from vitrine import jobs
from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck_views

SQL_FILES = sorted(Path(vitrine.__file__).parent.rglob("*.sql"))
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_reference_sql(spark, sql_file, dataset):
    tables_dir = str(data_root() / dataset)
    if not Path(tables_dir).exists():
        pytest.skip(f"no {dataset} tables")
    name = sql_file.stem
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = rows_of_duck(duck_views(tables_dir), sql_file.read_text())
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_incremental_feature_table_equals_the_feature_sql(spark, dataset):
    tables_dir = str(data_root() / dataset)
    if not Path(tables_dir).exists():
        pytest.skip(f"no {dataset} tables")
    sql = (Path(vitrine.__file__).parent / "plans" / "purchase_features.sql").read_text()
    cols, expected = rows_of_duck(duck_views(tables_dir), sql)
    got = rows_of_spark(jobs.purchase_features_incremental(spark, tables_dir).select(*cols))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_feature_rows_with_buyer_slots_are_the_features_joined_with_the_slots(spark, dataset):
    tables_dir = str(data_root() / dataset)
    if not Path(tables_dir).exists():
        pytest.skip(f"no {dataset} tables")
    df = jobs.features_with_buyer_slots(spark, tables_dir)
    features, slots = jobs.purchase_features(spark, tables_dir), jobs.transaction_buyer_slots(spark, tables_dir)
    added = [c for i in range(1, 5) for c in (f"user{i}", f"user{i}_date")]
    expected = rows_of_spark(features.join(slots.select("purchase_transaction", *added), "purchase_transaction", "left")
                             .select(*df.columns))
    assert df.columns == features.columns + added
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
