"""Arrow columns of text handled as one piece of memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def offsets_and_data(texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Where each text of a column without nulls begins in its data, and where
    the last one ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    return np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1], data or pa.py_buffer(b"")


def concatenate(texts: pa.Array, edges: np.ndarray) -> pa.Array:
    """One text for the neighbours between each two edges, over the same data."""
    offsets, data = offsets_and_data(texts)
    ends = pa.py_buffer(offsets[edges].astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, ends, data])
