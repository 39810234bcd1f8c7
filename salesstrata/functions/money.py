"""Line pricing in exact decimals.

The divisor is the integer 100, so the expression stays DECIMAL end to end:
DECIMAL(21,2) gross times DECIMAL(10,6) keeps all eight decimals exactly
before the single rounding to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, before discount (INT x DECIMAL(10,2) -> DECIMAL(21,2))."""
    return _col(quantity) * _col(unit_price)


def net_amount(
    quantity: Column | str, unit_price: Column | str, discount_pct: Column | str
) -> Column:
    """Gross less a percentage discount, rounded half away from zero to cents."""
    gross = gross_amount(quantity, unit_price)
    return F.round(gross * (F.lit(1) - _col(discount_pct) / F.lit(100)), 2)
