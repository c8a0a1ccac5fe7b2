"""Cutting Arrow batches into blocks of bounded text, so that task memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one block holds; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in order, in slices of at most ``max_bytes`` of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(lengths):
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + BLOCK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop
