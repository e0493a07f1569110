"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes of its values, that is shipped whole to every
# executor. Above it the join shuffles both sides on the join keys instead.
BROADCAST_BYTES = 32 << 20


def value_bytes(df: DataFrame) -> int:
    """Bytes that the table's values take: text and binary as long as they are, others 8 each, and 16 for a row."""
    sizes = [F.lit(16)]
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(column), F.lit(0)) + 8)
        elif kind.startswith(("array", "map", "struct")):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)) + 8)
        else:
            sizes.append(F.lit(8))
    return df.agg(F.sum(sum(sizes[1:], sizes[0]))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its values take at most ``max_bytes``.

    A larger side is returned unchanged, and Spark plans a join by shuffle. The
    size is measured by running ``df`` once, so pass a table that is cheap to
    read again, such as one written or checkpointed before.
    """
    return F.broadcast(df) if value_bytes(df) <= max_bytes else df
