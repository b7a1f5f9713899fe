"""Arrow batches cut by the size of their texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 8 << 20


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `SLICE_BYTES` of text in the given column, so that
    a task's memory does not depend on how long texts are. Empty batches are left out."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
