"""Small hand-built tables with the declared schemas; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitrine.sources import SCHEMAS


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def role(role_id, granted_at="2021-01-01 00:00:00"):
    return {"role_id": role_id, "granted_at": t(granted_at)}
