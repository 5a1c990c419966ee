"""Join helpers for tables whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 500_000


def stored_side(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """A summary table, computed once and checkpointed; marked for a broadcast join if it has few rows.

    Beyond ``most_rows`` the planner joins it by shuffle, like any table.
    """
    kept = df.checkpoint(eager=True)
    return F.broadcast(kept) if kept.count() <= most_rows else kept
