import numpy as np
import pytest

from tierhouse.llm.arrays import sort_with_indices
from tierhouse.llm.packets import pack_matrix, unpack_matrix


@pytest.mark.parametrize("shared", [0, 2])
@pytest.mark.parametrize("columns", [1, 1000])
def test_matrix_serialization_round_trip(shared, columns):
    hashes = np.random.default_rng(0).integers(2**64, size=columns, dtype=np.uint64)
    matrix = np.stack(
        [hashes, np.sort(hashes), hashes % 300, hashes * 0, hashes | (2**64 - 1)]
    )
    actual = unpack_matrix(pack_matrix(matrix, shared))
    assert actual.dtype == np.uint64 and np.array_equal(actual, matrix)


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_sorts_hashes_that_differ_only_in_low_bits(count):
    hashes = np.random.default_rng(0).integers(2**64, size=count, dtype=np.uint64) & (
        2**63 + 15
    )
    sorted_hashes, indices = sort_with_indices(hashes)
    assert np.array_equal(sorted_hashes, np.sort(hashes)) and np.array_equal(
        indices, np.argsort(hashes, kind="stable")
    )
