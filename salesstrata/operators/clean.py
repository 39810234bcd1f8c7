"""Row-wise cleaning: casts, trims and code normalization (no shuffle)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.functions.parsing import (
    or_fail,
    parse_date,
    parse_decimal,
    parse_int,
    trim_spaces,
)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast text columns to 'date', 'int' or 'decimal(p,s)'.

    Text that does not have the type's shape becomes NULL instead of failing
    the job, so one bad field never stops a load; with `strict` it does.
    """
    exprs = {}
    for name, type_name in types.items():
        t = type_name.strip().lower()
        if t == "date":
            exprs[name] = parse_date(name)
        elif t == "int":
            exprs[name] = parse_int(name)
        elif t.startswith("decimal(") and t.endswith(")"):
            precision, scale = (int(x) for x in t[len("decimal(") : -1].split(","))
            exprs[name] = parse_decimal(name, precision, scale)
        else:
            raise ValueError(f"unsupported cast target {type_name!r} for {name}")
    if strict:
        exprs = {name: or_fail(parsed, name, f"a {types[name]}") for name, parsed in exprs.items()}
    return df.withColumns(exprs)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from the given text columns."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def normalize_codes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim spaces and upper-case code columns such as a status."""
    return df.withColumns({c: F.upper(trim_spaces(c)) for c in cols})
