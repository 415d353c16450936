"""Arrow batches of bounded size, however long the texts are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4_000_000


def by_text_bytes(batches, column: int, limit: int = BATCH_BYTES):
    """Cut batches so that the texts in ``column`` of each part take about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
