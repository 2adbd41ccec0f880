"""Broadcasting only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is replicated to every task. Above it the join falls
# back to a shuffle join, where adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it to at most ``max_rows`` rows and ``max_bytes`` bytes (as JSON text).

    The count scans only the lookup side, which is a compacted changelog or a
    dictionary. Streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).cast("long")
    rows, used = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and used <= max_bytes else df
