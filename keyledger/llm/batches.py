"""Cuts batches of texts into pieces that a Python worker holds easily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 4_000_000


def text_slices(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` bytes together; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, end
        start = end
