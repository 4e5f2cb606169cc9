"""Shared steps of the vector operators: valid vectors, and cuts of a sorted sequence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys sampled for each block of a sequence; only the balance of the blocks depends on it.
KEYS_PER_BLOCK = 20


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL, not zero, and all its components are finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def cuts(keyed: DataFrame, rows: int, block: int, *keys: str) -> list[tuple]:
    """Keys that cut the sorted sequence of ``rows`` into blocks of about ``block`` rows each."""
    count = -(-rows // block)
    sample = keyed.select(*keys).orderBy(F.xxhash64(*keys)).limit(count * KEYS_PER_BLOCK).collect()
    ordered = sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in sample)
    return sorted(set(ordered[KEYS_PER_BLOCK::KEYS_PER_BLOCK]))
