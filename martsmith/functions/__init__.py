"""Scalar column expressions shared by the models and the masking policies."""

from martsmith.functions.scalar import (
    REDACTED,
    is_empty,
    month_start,
    net_amount,
    redact,
    safe_divide,
    sha256_hex,
    to_date,
    to_money,
)

__all__ = [
    "REDACTED",
    "is_empty",
    "month_start",
    "net_amount",
    "redact",
    "safe_divide",
    "sha256_hex",
    "to_date",
    "to_money",
]
