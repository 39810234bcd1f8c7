"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after counting it.

    The count is one cheap job over a dimension-sized table (for example one
    row per delivered file). Above the bound the plain frame is returned and
    the join is left to a shuffle join, which adaptive execution splits when
    one key is skewed.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
