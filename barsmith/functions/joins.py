"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a rule or settings table that are broadcast to every task without
# question; a larger table is joined the ordinary way.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows,
    else unchanged, leaving the join strategy to the planner (adaptive
    execution still broadcasts it if its measured size is small). The check
    reads at most ``max_rows + 1`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of ``one_row``, a global aggregate (exactly one
    row), to every row of ``df``. The single row is broadcast; no rows are
    paired, so the output has exactly the rows of ``df``."""
    return df.crossJoin(F.broadcast(one_row))
