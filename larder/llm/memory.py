"""Memory of Python workers, which outlive their tasks and share an executor's memory."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_unused() -> None:
    """Give freed memory back to the system, so that it doesn't add up over a job's stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
