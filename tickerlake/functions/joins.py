"""Broadcasting only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import materialize

# Dimension tables (lexicon, events, crosswalks, catalogs, per-day series)
# are broadcast only below this many rows; above it the join shuffles and
# adaptive execution decides at run time.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, derived: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the table turns out to be large; a large table is returned
    unchanged and joined by shuffle instead.  ``derived=True`` first writes a
    computed table once to the checkpoint folder, so the count and the join
    read it instead of computing it twice.
    """
    if derived:
        df = materialize(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
