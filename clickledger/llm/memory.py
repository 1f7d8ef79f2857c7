"""Memory of Python workers, which live on from one task to the next."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Hand memory that is no longer used back to the machine, so that a task does not hold what earlier ones needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim is not None:
        trim(0)
