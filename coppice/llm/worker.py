"""What a Python worker keeps between tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_held: dict = {}


def release_memory() -> None:
    """Give memory that is no longer used back to the machine."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):  # only some C libraries offer it
        pass


def held_by_worker(build: Callable) -> Callable:
    """Keep the last thing that any function so marked has built, and drop what was kept before.

    Spark reuses workers from stage to stage; tables of an earlier operator would stay in memory.
    """
    @wraps(build)
    def get(*args):
        key = build.__qualname__, build.__module__, args
        if key not in _held:
            _held.clear()
            release_memory()
            _held[key] = build(*args)
        return _held[key]

    return get
