"""Hand the texts of a table to numpy code in groups of bounded size.

Batches stay in Arrow, so ids pass through a task unchanged, next to nulls too
(pandas would turn them into doubles, which round above 2 ** 53).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_groups(batches: Iterable[pa.RecordBatch], size: int = 1 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches whose texts (or binary values) take at most ``size`` bytes; a longer one comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def texts_of(part: pa.RecordBatch) -> list[str]:
    """The texts of a slice, null as an empty one."""
    return pc.fill_null(part.column("text"), "").to_pylist()


def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one behind the other in ``values``; each ends before the given element.

    ``pa.array`` over a list of memory views would never free what they show.
    """
    offsets = np.append(0, values.itemsize * ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def elements_of(column: pa.Array, kind: str) -> np.ndarray:
    """The elements of all binary values of a column, one value behind the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
