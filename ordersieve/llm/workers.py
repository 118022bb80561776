"""Memory of the Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def give_back_memory() -> None:
    """Return memory that is free inside this process to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def leaves_no_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The same function on batches, whose worker is small again after each task."""
    @wraps(run)
    def task(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            give_back_memory()
    return task
