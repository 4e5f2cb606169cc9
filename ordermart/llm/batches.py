"""Bounded pieces of Arrow batches.

Spark fills a batch by rows, so a batch of long texts can be large. Kernels that need
several times the size of their input work on pieces of a bounded number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


#: Rows of a piece, so that a row's number fits 16 bits.
MOST_ROWS = 1 << 16


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces whose ``column`` holds up to ``most_bytes``.

    A row is never cut: a longer value comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + MOST_ROWS, int(np.searchsorted(ends, before + most_bytes, "right"))))
            yield batch.slice(start, stop - start)
            start = stop
