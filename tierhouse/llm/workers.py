"""Prevent memory from accumulating across steps when Spark reuses a Python worker."""

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa

_cache_clear_callbacks: list[Callable[[], None]] = []


def cached_for_step[T](make: Callable[..., T]) -> Callable[..., T]:
    """Cache a function's most recent result across consecutive tasks of the same step on this worker."""
    cached = functools.lru_cache(maxsize=1)(make)
    _cache_clear_callbacks.append(cached.cache_clear)
    return cached


@functools.lru_cache(maxsize=1)
def begin_step(step: str) -> None:
    """Clear the caches and release memory if the worker's previous task belonged to a different step.

    The Arrow and glibc allocators both retain freed memory until it is explicitly released.
    """
    for clear_cache in _cache_clear_callbacks:
        clear_cache()
    _release_memory()


def returning_memory[T](step: Callable[..., Iterable[T]]) -> Callable[..., Iterator[T]]:
    """Wrap a step to release memory after each task, since the worker may then be idle.

    During the task, Arrow uses the same allocator as NumPy so each can reuse memory the other has freed.
    """

    @functools.wraps(step)
    def wrapper(*args, **kwargs) -> Iterator[T]:
        previous_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from step(*args, **kwargs)
        finally:
            pa.set_memory_pool(previous_pool)
            _release_memory()

    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)
