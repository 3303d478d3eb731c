"""Column expressions: pure, row-local, evaluated inside whole-stage codegen."""

from vitrine.functions.columns import (
    bucket_key,
    buyer_type,
    club_flag,
    first_of,
    format_label,
    in_window,
    month_key,
    presence_label,
    timestamp_text,
    ts,
)

__all__ = [
    "bucket_key",
    "buyer_type",
    "club_flag",
    "first_of",
    "format_label",
    "in_window",
    "month_key",
    "presence_label",
    "timestamp_text",
    "ts",
]
