"""Read and write a tokenized corpus as range-coded files.

``<folder>/part-NNNNN.tokens`` holds one shard: ``MAGIC`` followed by blocks of whole documents. The
range coder's model is reset for each block, so blocks can be decoded independently. The block layout is:

    header      document count (u32), body size in bytes (u64), CRC-32 of the body, CRC-32 of the ids as u32
    header CRC  CRC-32 of the header
    body        each document's id (i64), null flag (u8) and token count (u32), then the encoded ids

All numbers are little-endian. ``<folder>/index`` is a Parquet table of the files and their counts.
Spark commits it once every file is complete, and readers only read the files it lists.
"""

import itertools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm import range_coder
from tierhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tierhouse.llm.files import DamagedFile, require_empty_folder, new_file, open_file
from tierhouse.llm.shards import SHARD_BYTES
from tierhouse.llm.tasks import Batches, Columns, rebatch_by_size, map_batches
from tierhouse.llm.tokens import unpack_token_ids, tokenize_in_order
from tierhouse.storage import Folder, escape_glob_path

MAGIC = b"TOKENS01"
BLOCK_BYTES = 2**22
INDEX_SCHEMA = "file string, shard int, n_docs bigint, n_tokens bigint, n_bytes bigint"

_HEADER = struct.Struct("<IQII")
_HEADER_CRC = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])


def write_tokens(
    docs: DataFrame,
    path: str | os.PathLike,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` to an empty folder in ``doc_id`` order, and return the index.

    Each file covers about ``shard_bytes`` of text and each block about ``block_bytes`` of uncompressed
    ids. The ids are shuffled once. Task retries are idempotent: they write the same bytes to the same file.

    Null or empty text is written as just ``end_id``, and a long text enlarges its block. Duplicate rows
    are kept. Ties on ``doc_id`` are broken by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces an empty index.
    """
    folder = require_empty_folder(docs.sparkSession, path)
    tokens_df = tokenize_in_order(docs, tokenizer_path, end_id, shard_bytes)
    index_df = map_batches(
        tokens_df,
        _write_shard,
        INDEX_SCHEMA,
        folder=folder.uri,
        block_bytes=block_bytes,
    )
    index_df.write.parquet((folder / "index").uri)
    return _read_index(docs.sparkSession, folder)


def read_tokens(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each file is decoded block by block in its own
    task, which raises ``DamagedFile`` if the file is truncated or fails a checksum.
    """
    folder = Folder.at(spark, path)
    index_df = _read_index(spark, folder)
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    files_df = index_df.withColumn("start", start_offset).repartitionById(
        max(index_df.count(), 1), "shard"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(files_df, _read_files, schema, folder=folder.uri)


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(
        escape_glob_path((folder / "index").uri)
    )


def _write_shard(batches: Batches, folder: str, block_bytes: int) -> Iterator[Columns]:
    blocks = rebatch_by_size(batches, "ids", block_bytes)
    for shard, shard_blocks in itertools.groupby(
        blocks, lambda block: block["shard"][0].as_py()
    ):
        file_name = f"part-{shard:05d}.tokens"
        n_docs = 0
        n_tokens = 0
        with new_file(f"{folder}/{file_name}") as file:
            n_bytes = file.write(MAGIC)
            for block in shard_blocks:
                n_bytes += file.write(_encode_block(block))
                n_docs += len(block)
                n_tokens += block["n_tokens"].sum().as_py()
        yield [file_name], [shard], [n_docs], [n_tokens], [n_bytes]


def _encode_block(block: pa.RecordBatch) -> bytes:
    ids, offsets = unpack_token_ids(block)
    documents = np.empty(len(block), _DOCUMENT_DTYPE)
    documents["doc_id"] = block["key"].field("doc_id").fill_null(0)
    documents["no_id"] = block["key"].field("no_id").to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets)
    body = documents.tobytes() + range_coder.encode(ids)
    header = _HEADER.pack(len(block), len(body), zlib.crc32(body), zlib.crc32(ids))
    return header + _HEADER_CRC.pack(zlib.crc32(header)) + body


def _read_files(batches: Batches, folder: str) -> Iterator[Columns]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        uri, n_tokens = f"{folder}/{entry['file']}", 0
        for documents, ids in _decode_blocks(uri):
            offsets = lengths_to_offsets(documents["n_tokens"])
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            )
            yield doc_ids, entry["start"] + n_tokens + offsets[:-1], np.diff(
                offsets
            ), to_binary_array(ids, offsets)
            n_tokens += len(ids)
        if n_tokens != entry["n_tokens"]:
            raise DamagedFile(
                f"{uri} holds {n_tokens} ids, but its index says {entry['n_tokens']}"
            )


def _decode_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    with open_file(uri) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise DamagedFile(f"{uri} is not a token file")
        while header := file.read(_HEADER.size):
            if file.read(_HEADER_CRC.size) != _HEADER_CRC.pack(zlib.crc32(header)):
                raise DamagedFile(f"a block header of {uri} fails its checksum")
            n_docs, body_bytes, body_crc, ids_crc = _HEADER.unpack(header)
            body = file.read(body_bytes)
            if zlib.crc32(body) != body_crc:
                raise DamagedFile(f"a block of {uri} fails its checksum")
            documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs)
            ids = range_coder.decode(
                body[documents.nbytes :], int(documents["n_tokens"].sum())
            )
            if zlib.crc32(ids) != ids_crc:
                raise DamagedFile(
                    f"a block of {uri} does not decode to the ids that were written"
                )
            yield documents, ids
