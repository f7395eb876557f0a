"""Memory of Python workers.

A worker lives on between tasks, and its allocators keep what arrays have freed.
That memory is then missing for Spark's own work on the same executor.  So is what
a worker keeps on purpose, such as a vocabulary, once it does other work.
"""

from __future__ import annotations

import ctypes
import gc
import time
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

# Giving memory back takes some milliseconds; shorter calls leave little behind.
WORTH_SECONDS = 0.1
# By module, the cache that it fills in a worker.
_kept: dict[str, Callable] = {}


def kept_for_own_work(cached: Callable) -> Callable:
    """``cached``, an ``lru_cache`` that a worker keeps between tasks until it begins
    work of another module."""
    _kept[cached.__module__] = cached
    return cached


def begin_work(module: str) -> None:
    """Lets go of what this worker keeps for other modules."""
    others = [c for m, c in _kept.items() if m != module and c.cache_info().currsize]
    for cached in others:
        cached.cache_clear()
    if others:
        gc.collect()
        release_memory()


def release_memory() -> None:
    """Returns freed memory to the system, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releases_memory(function: Callable) -> Callable:
    """``function``, of one argument, which after a longer call returns the memory
    that it has freed, and before it what is kept for other work."""

    @wraps(function)
    def run(rows):
        begin_work(function.__module__)
        began = time.monotonic()
        result = function(rows)
        if time.monotonic() - began > WORTH_SECONDS:
            release_memory()
        return result

    return run
