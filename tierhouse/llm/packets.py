"""Compact serialization of uint64 matrices, used to shuffle many small records as a single value."""

import numpy as np
import pyarrow as pa
import zstandard

from tierhouse.llm.arrays import lengths_to_offsets


def pack_matrix(matrix: np.ndarray, n_dict_rows: int = 0) -> bytes:
    """Compress a matrix losslessly, encoding the last ``n_dict_rows`` rows with a shared dictionary.

    Strictly increasing rows are delta-encoded. Every row is stored as byte planes, omitting all-zero high planes.
    """
    rows = [np.zeros(0, np.uint64), *matrix]
    if n_dict_rows:
        encoded = pa.array(matrix[-n_dict_rows:].ravel()).dictionary_encode()
        (
            rows[0],
            rows[-n_dict_rows:],
        ) = encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
            n_dict_rows, -1
        )
    header, planes = [n_dict_rows, len(rows)], []
    for row in rows:
        is_increasing = bool(np.all(row[1:] > row[:-1]))
        row = np.concatenate((row[:1], np.diff(row))) if is_increasing else row
        width = (int(row.max(initial=0)).bit_length() + 7) // 8
        header += len(row), width, is_increasing
        planes += [
            (row >> 8 * byte_index).astype(np.uint8) for byte_index in range(width)
        ]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [np.array(header, "<i8"), *planes]
    blocks = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def unpack_matrix(packet: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    n_dict_rows, n_rows = np.frombuffer(data, "<i8", 2).tolist()
    lengths, widths, delta_flags = (
        np.frombuffer(data, "<i8", 3 * n_rows, 16).reshape(-1, 3).T
    )
    planes = np.split(
        np.frombuffer(data, np.uint8)[16 + 24 * n_rows :],
        lengths_to_offsets(lengths * widths)[1:-1],
    )
    rows = []
    for row_planes, length, width, is_delta_encoded in zip(
        planes, lengths, widths, delta_flags
    ):
        row = np.zeros(length, "<u8")
        for byte_index, plane in enumerate(row_planes.reshape(width, length)):
            row.view(np.uint8)[byte_index::8] = plane
        rows.append(np.cumsum(row) if is_delta_encoded else row)
    first_dict_row = len(rows) - n_dict_rows
    return np.stack(
        [
            *rows[1:first_dict_row],
            *(rows[0].take(row.view(np.int64)) for row in rows[first_dict_row:]),
        ]
    )
