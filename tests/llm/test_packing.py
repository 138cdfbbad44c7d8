import itertools
import random

import pytest

from tests.llm.corpus import (
    create_test_df,
    edge_case_documents,
    by_id,
    generate_text,
    tokenize_documents,
    unpack_token_ids,
)
from tierhouse.errors import ConfigError
from tierhouse.llm.packing import (
    CutPenalties,
    find_optimal_cuts,
    pack,
    assemble_sequences,
)
from tierhouse.llm.tokens import resolve_tokenizer_path

EOS_ID = 2


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng, length = random.Random(1), 12
    for _ in range(300):
        positions = [0, *itertools.accumulate(rng.choices(range(1, 10), k=9))]
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}

        def compute_cost(cuts: list[int]) -> float:
            sizes = [end - start for start, end in zip(cuts, cuts[1:])]
            padding = (
                sum(length - size for size in sizes)
                if max(sizes) <= length
                else float("inf")
            )
            return padding + sum(penalties[cut] for cut in cuts[1:])

        cut_subsets = (
            subset
            for count in range(9)
            for subset in itertools.combinations(positions[1:-1], count)
        )
        min_cost = min(
            compute_cost([0, *subset, positions[-1]]) for subset in cut_subsets
        )
        actual = find_optimal_cuts(positions, list(penalties.values()), length)
        assert (actual[0], actual[-1], compute_cost(actual)) == (
            0,
            positions[-1],
            min_cost,
        )


def test_packs_every_token_once_and_in_order_including_edge_cases(spark, tokenizer):
    rng = random.Random(2)
    documents = [
        (id_, generate_text(rng, rng.randrange(1, 60)))
        for id_ in rng.sample(range(999), 150)
    ]
    documents += [(1000, "ba " * 3000), *edge_case_documents()]
    packed_df = pack(
        create_test_df(spark, documents),
        tokenizer,
        EOS_ID,
        length=512,
        shard_bytes=60_000,
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    reconstructed, sequence_lengths = [], {}
    for chunk in chunks:
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, []))
        doc_id, token_ids = reconstructed[-1]
        assert (chunk.doc_id, chunk.start, chunk.offset) == (
            doc_id,
            len(token_ids),
            sequence_lengths.get(chunk.sequence_id, 0),
        )
        token_ids += unpack_token_ids(chunk.ids)
        assert chunk.start + chunk.length == len(token_ids) <= chunk.doc_tokens
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert reconstructed == sorted(reconstructed, key=by_id)
    assert sorted(reconstructed, key=repr) == sorted(
        tokenize_documents(tokenizer, documents, EOS_ID), key=repr
    )
    assert max(sequence_lengths.values()) <= 512 and sum(
        sequence_lengths.values()
    ) > 0.94 * 512 * len(sequence_lengths)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 3


@pytest.mark.parametrize(
    "penalty, expected",
    [
        (1, [(1, 0, 0, 5), (2, 0, 0, 3), (2, 3, 1, 4), (3, 0, 1, 4)]),
        (99, [(1, 0, 0, 5), (2, 0, 1, 7), (3, 0, 2, 4)]),
    ],
    ids=["a cheap cut saves a sequence", "a dear one does not"],
)
def test_splits_at_sentence_boundary_only_when_it_reduces_cost(
    spark, tokenizer, penalty, expected
):
    docs = create_test_df(spark, [(1, "a b c d"), (2, "a b. c d."), (3, "a b c")])
    packed_df = pack(
        docs,
        tokenizer,
        EOS_ID,
        length=8,
        penalties=CutPenalties(penalty, within_sentence=999),
    )
    assert (
        packed_df.select("doc_id", "start", "sequence_id", "length").collect()
        == expected
    )


def test_pads_sequences_to_target_length(spark, tokenizer):
    documents = [(1, "a b"), (2, None)]
    (row,) = assemble_sequences(
        pack(create_test_df(spark, documents), tokenizer, EOS_ID, length=6),
        pad_id=7,
        length=6,
    ).collect()
    token_ids = [
        id_
        for _, doc_tokens in tokenize_documents(tokenizer, documents, EOS_ID)
        for id_ in doc_tokens
    ]
    assert (row.n_tokens, row.piece_offsets, unpack_token_ids(row.ids)) == (
        4,
        [0, 3],
        [*token_ids, 7, 7],
    )


def test_handles_empty_input_and_rejects_zero_length(spark, tokenizer):
    assert pack(create_test_df(spark, []), tokenizer, EOS_ID).collect() == []
    with pytest.raises(ConfigError):
        pack(create_test_df(spark, []), tokenizer, EOS_ID, length=0)
