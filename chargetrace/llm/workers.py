"""Caching and memory cleanup for Python workers.

Spark reuses its workers for the whole session, so memory retained by each stage of a long pipeline accumulates.
"""

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa

Built = TypeVar("Built")

_worker_cache: dict[Hashable, Any] = {}
_used: set[Hashable] = set()


def get_or_build_cached(factory: Callable[[Any], Built], source: Hashable) -> Built:
    """Return ``factory(source)``, cached for as long as consecutive tasks keep requesting it."""
    key = (factory, source)
    if key not in _worker_cache:
        _worker_cache[key] = factory(source)
    _used.add(key)
    return _worker_cache[key]


@contextmanager
def task_memory() -> Iterator[None]:
    """On task exit, evict the cache entries it did not use and release freed memory to the OS."""
    try:
        yield
    finally:
        for key in _worker_cache.keys() - _used:
            del _worker_cache[key]
        _used.clear()
        release_memory()


def release_memory() -> None:
    """Release freed memory that the Arrow and system allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
