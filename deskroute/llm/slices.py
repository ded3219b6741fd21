"""Reading the texts of an Arrow batch without holding all of them as Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def in_slices(values: pa.Array, size: int = 256) -> Iterator:
    """The values of ``values``, of which ``size`` at a time become Python objects.

    In the end Arrow gives back what earlier batches have left in its memory pool.
    """
    for at in range(0, len(values), size):
        yield from values.slice(at, size).to_pylist()
    pa.default_memory_pool().release_unused()
