"""Size checks that decide whether a side of a join may be broadcast.

A broadcast copies a table to every executor, so it is only safe for a table whose size
has been measured. The check scans the (small) candidate side once and adds up the bytes
of the columns the join will carry; it never looks at the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast limit for a join side, as measured bytes of its carried columns.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Rough per-row cost of a hashed row beyond its values.
_ROW_OVERHEAD = 32


def _fixed_width(data_type: T.DataType) -> int:
    if isinstance(data_type, T.DecimalType):
        return 16
    if isinstance(data_type, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(data_type, (T.ShortType, T.ByteType, T.BooleanType)):
        return 2
    return 8


def carried_bytes(df: DataFrame) -> int:
    """Bytes of the values of ``df``'s rows: strings by their UTF-8 length, other
    types by their fixed width. One aggregate over ``df``."""
    parts = [F.lit(_ROW_OVERHEAD)]
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(col), F.lit(0)))
        else:
            parts.append(F.lit(_fixed_width(field.dataType)))
    total = df.select(sum(parts[1:], parts[0]).alias("b")).agg(F.sum("b")).first()[0]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df``, marked for a broadcast when its measured size is within ``limit_bytes``. Beyond
    that a join shuffles, and adaptive execution splits the partitions of hot keys."""
    return F.broadcast(df) if fits_broadcast(df, limit_bytes) else df


def fits_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df``'s measured size is within ``limit_bytes``."""
    return carried_bytes(df) <= limit_bytes
