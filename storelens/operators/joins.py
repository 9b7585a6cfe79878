"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension (rows) that is shipped to every executor. Registries
# of configured apps are a few hundred rows; anything bigger is joined with
# a regular shuffle join instead.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The check runs a limited count, which reads at most ``max_rows + 1``
    rows of the (small) dimension, never the fact table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
