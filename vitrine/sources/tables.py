"""Declared schemas of the marketplace tables and a schema-enforcing loader.

Tables are Parquet datasets named ``<tables_dir>/<name>.parquet`` (a single file
or a directory of part files). Reading with the declared schema lets the Parquet
scan prune columns and push filters; :func:`check_schema` compares the stored
schema of every file with the declared one before a job relies on it. Files that
carry other column names are read through a mapping of stored to declared names.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
_MONEY = T.DecimalType(18, 2)
_RATE = T.DecimalType(12, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("purchase_id", _ID), ("purchase_bucket", _ID), ("buyer_id", _ID), ("buyer_bucket", _ID),
        ("item_id", _ID), ("item_bucket", _ID), ("affiliation_id", _ID), ("transaction_code", _STR),
        ("ordered_at", _TS), ("order_date", _DATE), ("released_at", _TS), ("release_date", _DATE),
        ("status", _STR), ("payment_type", _STR), ("installments", _INT),
        ("base_value", _MONEY), ("total_value", _MONEY), ("currency", _STR),
        ("costs", _schema(("vat", _MONEY), ("interest", _MONEY))),
        ("extra_info", _schema(("coupon_id", _ID), ("coupon_bucket", _ID))),
        ("recurrence", _schema(("recurrence_id", _ID), ("recurrence_number", _INT))),
        ("payment_method", _STR), ("payment_engine", _STR), ("sale_type", _STR),
        ("bump_type", _STR), ("parent_id", _ID),
    ),
    "purchase_history": _schema(
        ("purchase_id", _ID), ("transaction_code", _STR), ("buyer_id", _ID), ("buyer_bucket", _ID),
        ("status", _STR), ("ordered_at", _TS), ("released_at", _TS), ("updated_at", _TS),
    ),
    "product_items": _schema(
        ("item_id", _ID), ("item_bucket", _ID), ("product_id", _ID), ("product_bucket", _ID),
        ("subscription_id", _ID), ("subscription_bucket", _ID), ("offer_code", _STR),
    ),
    "products": _schema(
        ("product_id", _ID), ("product_bucket", _ID), ("producer_id", _ID), ("producer_bucket", _ID),
        ("product_name", _STR), ("format_id", _INT), ("activation_form", _INT),
        ("distribution_form", _INT), ("topic", _STR), ("category", _STR), ("subcategory", _STR),
        ("created_at", _TS), ("rating", _schema(("answers", _ID), ("average", T.DoubleType()))),
    ),
    "accounts": _schema(
        ("user_id", _ID), ("user_bucket", _ID), ("created_at", _TS), ("created_date", _DATE),
        ("country", _STR), ("office", _STR),
        ("roles", T.ArrayType(_schema(("role_id", _INT), ("granted_at", _TS)), True)),
    ),
    "commissions": _schema(
        ("user_id", _ID), ("producer_value", _MONEY), ("coproducer_value", _MONEY),
        ("affiliate_value", _MONEY), ("accumulated_at", _TS),
    ),
    "coupons": _schema(
        ("coupon_id", _ID), ("coupon_bucket", _ID), ("producer_id", _ID), ("coupon_code", _STR),
        ("discount_value", _MONEY), ("created_at", _TS),
    ),
    "exchange_rates": _schema(
        ("rate_date", _DATE), ("from_currency", _STR), ("to_currency", _STR), ("rate", _RATE),
    ),
    "subscriptions": _schema(
        ("subscription_id", _ID), ("plan_id", _ID), ("status", _STR), ("recurring_value", _MONEY),
        ("billing_period", _INT), ("due_day", _INT), ("started_at", _TS), ("cancelled_at", _TS),
        ("last_paid_at", _TS), ("last_attempt_at", _TS), ("features", T.ArrayType(_STR, True)),
    ),
    "segment_history": _schema(
        ("user_id", _ID), ("user_bucket", _ID), ("month_key", _STR), ("segment", _STR),
        ("is_active", _INT),
    ),
    "customer_events": _schema(
        ("event_id", _ID), ("transaction_code", _STR), ("event_type_id", _INT), ("device_id", _ID),
        ("device_name", _STR), ("occurred_at", _TS), ("received_at", _TS), ("page_url", _STR),
    ),
    "enrollments": _schema(
        ("member_id", _ID), ("area_id", _ID), ("buyer_id", _ID), ("product_id", _ID),
        ("is_complete", T.BooleanType()), ("completed_at", _TS), ("joined_at", _TS),
        ("status", _STR), ("last_access_at", _TS),
    ),
    "affiliations": _schema(
        ("affiliation_id", _ID), ("affiliate_id", _ID), ("product_id", _ID), ("status", _STR),
        ("commission_percent", _INT), ("created_at", _TS),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a marketplace table with its declared schema (lazy; nothing is scanned yet)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def renamed_schema(name: str, renames: Mapping[str, str]) -> T.StructType:
    """Schema of table ``name`` under other column names: ``renames`` maps stored to declared names.

    Declared columns that the mapping leaves out are left out here too.
    """
    declared = SCHEMAS[name]
    return T.StructType([T.StructField(stored, declared[column].dataType) for stored, column in renames.items()])


def load_renamed(spark: SparkSession, path: str, name: str, renames: Mapping[str, str]) -> DataFrame:
    """Read files of table ``name`` stored under other column names and give the columns their declared names."""
    rows = spark.read.schema(renamed_schema(name, renames)).parquet(path)
    return rows.select(*[F.col(f"`{stored}`").alias(column) for stored, column in renames.items()])


def _same_shape(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        have = {f.name: f.dataType for f in stored.fields}
        return all(f.name in have and _same_shape(have[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_shape(stored.elementType, declared.elementType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    return stored == declared


def storage_of(uri: str) -> tuple:
    """pyarrow's file system for an address as Spark writes it, and the path on it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def stored_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct schema found among the Parquet files under ``path`` (as JSON), with one file that has it.

    Tasks open the files' footers only. They use pyarrow, so the storage must be
    one that pyarrow reaches by its address (local or shared folders, HDFS, S3, GCS).
    """
    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import parquet
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = []
            for file in batch["path"]:
                storage, location = storage_of(file)
                schema = parquet.read_schema(location, filesystem=storage)
                found.append(from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
            yield pd.DataFrame({"file": batch["path"], "schema": found})

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInPandas(read_footers, "file string, schema string").groupBy("schema").agg(
        F.min("file").alias("file"))


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``ValueError`` when any file under ``path`` lacks a declared column or stores it in another type.

    The message names the file and its columns. No data is scanned, and only the
    distinct schemas reach the caller, not one row per file.
    """
    problems = []
    for row in stored_schemas(spark, path).collect():
        have = {f.name: f.dataType for f in T.StructType.fromJson(json.loads(row.schema)).fields}
        bad = [
            f"{f.name}: declared {f.dataType.simpleString()}, stored "
            + (have[f.name].simpleString() if f.name in have else "missing")
            for f in declared.fields
            if f.name not in have or not _same_shape(have[f.name], f.dataType)
        ]
        if bad:
            problems.append(f"{row.file} ({'; '.join(bad)})")
    if problems:
        raise ValueError("files that do not conform to their declared schema: " + ", ".join(sorted(problems)))
