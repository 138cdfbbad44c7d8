"""NumPy helpers for ragged arrays, stored as a flat values array plus an offsets array."""

import numpy as np
import pyarrow as pa

from tierhouse.llm.workers import cached_for_step

_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd pseudorandom 64-bit multipliers that are deterministic across machines."""
    return mix64((np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * _BASE) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    values = np.sort(np.concatenate(arrays))
    return values[run_offsets(values)[:-1]]


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned 64-bit hashes in ascending order and return them with their original indices.

    Sorting with the indices packed into the low bits is much faster than ``argsort`` and needs little correction.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    indices = keys.view(np.int64)
    hashes = hashes.take(indices)
    if np.any(hashes[1:] < hashes[:-1]):
        order = np.argsort(hashes, kind="stable")
        return hashes[order], indices[order]
    return hashes, indices


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices. A slice may exceed ``limit``, but by less than the size of its last item."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group and start."""
    stride = int(ends.max(initial=0)) + 1
    base = groups.astype(np.int64) * stride
    sorted_starts = np.sort(base + starts)
    sorted_ends = np.sort(base + ends)
    gaps = np.ones(len(sorted_starts) + 1, bool)
    gaps[1:-1] = sorted_starts[1:] > sorted_ends[:-1]
    groups, starts = np.divmod(sorted_starts[gaps[:-1]], stride)
    return groups, starts, sorted_ends[gaps[1:]] % stride


def unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


class RollingHash:
    """Computes the polynomial hash of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        count = len(data) + 1
        powers, self._inverses = (
            _cached_powers() if count <= _CACHED_POWERS else _powers(count)
        )
        self._totals = np.zeros(count, np.uint64)
        np.cumsum((data + 1) * powers[: len(data)], out=self._totals[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._totals[ends] - self._totals[starts]) * self._inverses[starts]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = (
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (_BASE, pow(_BASE, -1, 2**64))
    )
    return powers * _BASE, inverses


@cached_for_step
def _cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_CACHED_POWERS)
