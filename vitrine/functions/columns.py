"""Row-level column expressions used across the jobs.

All are built from Spark's own functions, so they stay on the JVM, fold into
whole-stage codegen and, where they compare stored columns with literals, reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig


def ts(text: str) -> Column:
    """A zone-less timestamp literal; compares with ``timestamp_ntz`` columns without conversion."""
    return F.lit(text).cast("timestamp_ntz")


def in_window(cfg: StudyConfig = DEFAULT, released: str = "released_at", ordered: str = "ordered_at") -> Column:
    """Released between the window bounds (both inclusive) and ordered on or after the start.

    The end bound is a midnight timestamp, so on the last day only a release at
    exactly midnight qualifies. A NULL time in either column excludes the row.
    """
    start, end = ts(cfg.window_start), ts(cfg.window_end)
    return (F.col(released) >= start) & (F.col(released) <= end) & (F.col(ordered) >= start)


def month_key(col: str | Column) -> Column:
    """Year and month of a date or zone-less timestamp as ``yyyy-MM`` text.

    Read from the value's own text form, so no session time zone is involved.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 7)


def timestamp_text(col: str | Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text (fraction dropped, NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 19)


def bucket_key(col: str | Column, buckets: int = 10) -> Column:
    """The id's remainder modulo ``buckets``, the companion key stored beside ids."""
    c = F.col(col) if isinstance(col, str) else col
    return c % F.lit(buckets).cast("bigint")


def format_label(col: str | Column = "format_id", labels: Mapping[int, str] | None = None) -> Column:
    """Decode a product format code to its label; unknown codes and NULL give NULL."""
    labels = DEFAULT.format_labels if labels is None else labels
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in labels.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def club_flag(cfg: StudyConfig = DEFAULT) -> Column:
    """``club`` for membership-club products (format, activation and distribution codes all match)."""
    fmt, act, dist = cfg.club_rule
    hit = (F.col("format_id") == fmt) & (F.col("activation_form") == act) & (F.col("distribution_form") == dist)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("club")).otherwise(F.lit("not_club"))


def presence_label(value: str | Column, present: str, absent: str) -> Column:
    """``present`` when the value is not NULL, else ``absent``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.isNotNull(), F.lit(present)).otherwise(F.lit(absent))


def buyer_type(pure: str | Column, has_commission: str | Column, signups: str | Column) -> Column:
    """Classify a buyer; the first matching rule wins and no rule gives NULL.

    pure buyer flag -> ``pure_buyer``; else commission earner -> ``buyer_with_sales``;
    else exactly one producer sign-up -> ``buyer_signup_no_sales``; else no sign-up
    at all among its role grants -> ``pure_buyer``.
    """
    p = F.col(pure) if isinstance(pure, str) else pure
    c = F.col(has_commission) if isinstance(has_commission, str) else has_commission
    s = F.col(signups) if isinstance(signups, str) else signups
    return (
        F.when(p, F.lit("pure_buyer"))
        .when(c, F.lit("buyer_with_sales"))
        .when(s == 1, F.lit("buyer_signup_no_sales"))
        .when(s == 0, F.lit("pure_buyer"))
    )


def first_of(order: Sequence[tuple[str | Column, str]], payload: Sequence[str]) -> Column:
    """Aggregate picking the first row of a group under a total order, as a struct.

    ``order`` lists (column, direction) pairs with direction one of ``asc``,
    ``asc_nulls_last``, ``desc`` and ``desc_nulls_last`` (numeric columns) and
    ``desc_time`` (zone-less timestamps). The result is ``min`` over a struct whose leading
    fields encode the order, so Spark computes it with partial (map-side)
    aggregation: a hot group never reaches one task as a whole. Read the
    payload columns back with ``.getField(name)``.
    """
    fields: list[Column] = []
    for i, (col, how) in enumerate(order):
        c = F.col(col) if isinstance(col, str) else col
        if how.endswith("nulls_last"):
            fields.append(c.isNull().alias(f"_n{i}"))
        if how == "desc_time":
            c = -F.timestamp_diff("MICROSECOND", ts("1970-01-01 00:00:00"), c)
        elif how.startswith("desc"):
            c = -c
        fields.append(c.alias(f"_k{i}"))
    fields.extend(F.col(p).alias(p) for p in payload)
    return F.min(F.struct(*fields))
