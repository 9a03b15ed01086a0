"""Scalar column expressions.

Every function returns a built-in Spark ``Column`` expression, so all of them stay
inside whole-stage code generation; none of them calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money type for prices, quantities, balances and rates: every source value is
# a whole number of cents, so two decimal places hold it without loss.
MONEY = "decimal(12,2)"

# The text that replaces a value the reader may not see.
REDACTED = "***"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Cast a floating-point amount to the exact ``decimal(12,2)`` money type."""
    return _col(c).cast(MONEY)


def to_date(c: Column | str) -> Column:
    """Calendar date of a timestamp without time zone; the time of day is dropped.

    A ``timestamp_ntz`` value casts to the date it shows, independent of the session
    time zone.
    """
    return _col(c).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a ``date`` (not a timestamp)."""
    return F.trunc(_col(d), "month")


def net_amount(price: Column | str, discount: Column | str) -> Column:
    """Price after discount, ``price * (1 - discount)``, exact; NULL if either is NULL.

    With ``decimal(12,2)`` inputs the result is ``decimal(26,4)``. Discounts outside
    0..1 are not clipped.
    """
    return _col(price) * (F.lit(1) - _col(discount))


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """``numerator / divisor`` that gives NULL instead of raising for a zero divisor."""
    return _col(numerator) / F.nullif(_col(divisor), F.lit(0))


def sha256_hex(c: Column | str) -> Column:
    """Unsalted SHA-256 of the UTF-8 bytes of a text, as 64 lowercase hex characters.

    NULL gives NULL. Equal texts give equal digests, so hashed columns can still be
    joined and grouped. An unsalted hash of a small vocabulary (such as place names)
    can be reversed by guessing, so it hides nothing from a determined reader.
    """
    return F.sha2(_col(c), 256)


def is_empty(c: Column | str) -> Column:
    """True for the empty string, false for any other text (a blank is not empty),
    NULL for NULL. Nothing is trimmed."""
    return F.length(_col(c)) == 0


def redact(c: Column | str) -> Column:
    """Replace a value by ``'***'``, keeping the empty string.

    NULL is redacted too, since the empty test is not true for NULL. The length of
    the value is not kept.
    """
    col = _col(c)
    return F.when(is_empty(col), col).otherwise(F.lit(REDACTED))
