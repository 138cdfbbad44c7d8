"""File corruption in these tests is simulated."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    create_test_df,
    edge_case_documents,
    by_id,
    generate_text,
    tokenize_documents,
    unpack_token_ids,
)
from tierhouse.errors import TableExists
from tierhouse.llm import range_coder
from tierhouse.llm.token_files import MAGIC, read_tokens, write_tokens
from tierhouse.llm.tokens import resolve_tokenizer_path


def bits_per_id(ids: np.ndarray) -> float:
    encoded = range_coder.encode(ids)
    assert range_coder.decode(encoded, len(ids)).tolist() == ids.tolist()
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize(
    "count", [1, 2, range_coder.IDS_PER_LANE, range_coder.IDS_PER_LANE + 1, 60_000]
)
@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trips_token_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    bits_per_id(rng.integers(vocabulary, size=count))
    bits_per_id(vocabulary - 1 - rng.zipf(1.5, count) % vocabulary)


def test_each_context_order_improves_compression_of_predictable_ids():
    rng = np.random.default_rng(1)
    assert bits_per_id(1000 * rng.integers(16, size=200_000)) < 4.6

    first, second = rng.integers(16, size=(2, 100_000))
    order1_ids = np.column_stack((first, 100 + first)).ravel()
    order2_ids = np.column_stack(
        (first, 100 + second, 200 + (first + second) % 16)
    ).ravel()
    independent_ids = np.column_stack(
        (first, 100 + second, 200 + rng.permutation(first))
    ).ravel()
    assert bits_per_id(order1_ids) < bits_per_id(rng.permutation(order1_ids)) - 2
    assert bits_per_id(order2_ids) < bits_per_id(independent_ids) - 1.2


def test_rejects_ids_outside_max_vocabulary():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([range_coder.MAX_VOCABULARY]))


def test_edge_case_documents_round_trip_in_order_across_shards_and_blocks(
    spark, tmp_path
):
    rng = random.Random(3)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    documents = [
        (id_, generate_text(rng, 20)) for id_ in rng.sample(range(999), 100)
    ] + edge_case_documents()
    docs_df = create_test_df(spark, documents)
    size_options = {"shard_bytes": 30_000, "block_bytes": 10_000}
    shards = write_tokens(
        docs_df, tmp_path / "a b", tokenizer_path, end_id=0, **size_options
    ).collect()
    rows = read_tokens(spark, tmp_path / "a b").orderBy("start").collect()

    actual = [(row.doc_id, unpack_token_ids(row.ids)) for row in rows]
    assert actual == sorted(actual, key=by_id)
    assert sorted(actual, key=repr) == sorted(
        tokenize_documents(tokenizer_path, documents, 0), key=repr
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert len(shards) > 3 and sum(shard.n_bytes for shard in shards) < sum(
        shard.n_tokens for shard in shards
    )

    write_tokens(
        docs_df.repartition(5),
        tmp_path / "again",
        tokenizer_path,
        end_id=0,
        **size_options,
    )
    assert all(
        (tmp_path / "again" / shard.file).read_bytes()
        == (tmp_path / "a b" / shard.file).read_bytes()
        for shard in shards
    )


def test_read_raises_on_corrupt_file(spark, tmp_path):
    write_tokens(
        create_test_df(spark, [(1, "Some words.")]),
        tmp_path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    (shard_path,) = Path(tmp_path).glob("*.tokens")
    original = shard_path.read_bytes()

    def flip_bit(offset: int) -> bytes:
        return (
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )

    for corrupted in (
        flip_bit(0),
        flip_bit(len(MAGIC) + 5),
        flip_bit(len(original) - 9),
        original[:-1],
        MAGIC,
    ):
        shard_path.write_bytes(corrupted)
        with pytest.raises(PythonException, match="DamagedFile"):
            read_tokens(spark, tmp_path).collect()


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    args = (
        create_test_df(spark, []),
        tmp_path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    assert write_tokens(*args).collect() == read_tokens(spark, tmp_path).collect() == []
    with pytest.raises(TableExists):
        write_tokens(*args)
