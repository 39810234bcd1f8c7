"""Column expressions: lenient text casts and line-amount pricing."""

from salesstrata.functions.money import gross_amount, net_amount
from salesstrata.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_int,
    strip_blanks,
    trim_spaces,
)

__all__ = [
    "gross_amount",
    "net_amount",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "strip_blanks",
    "trim_spaces",
]
