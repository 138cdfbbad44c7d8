import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import Document, create_test_df, edge_case_documents, words
from tests.support import assert_rows
from tierhouse.errors import ConfigError
from tierhouse.llm.bayes_pruning import (
    HASHES,
    SimilarityConfig,
    posterior,
    shingle_sets,
    minhash_signatures,
    prune_candidate_pairs,
)
from tierhouse.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tierhouse.llm.tiles import TEXTS_PER_PART, Tiling


def shingles(text: str | None, size: int = 5) -> frozenset:
    tokens = (text or "").lower().split()
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_similarity_classes(documents: list[Document]) -> list[tuple]:
    doc_shingles = [shingles(text) for _, text in documents]
    classes = [{row} for row in range(len(doc_shingles))]
    link_counts = [0] * len(doc_shingles)
    for i, j in itertools.combinations(range(len(doc_shingles)), 2):
        if jaccard(doc_shingles[i], doc_shingles[j]) >= 0.8:
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            for row in (merged := classes[i] | classes[j]):
                classes[row] = merged
    ids = [id_ for id_, _ in documents]
    class_ids = [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in classes
    ]
    return list(zip(ids, class_ids, link_counts))


@pytest.fixture(scope="module")
def documents() -> list[Document]:
    """Return a corpus with a large cluster spanning the similarity threshold, a chain, duplicates and borderline pairs."""
    rng = random.Random(7)

    def replace_random_words(tokens: list[str], num_edits: int) -> str:
        positions = rng.sample(range(len(tokens)), num_edits)
        return " ".join(
            f"new{rng.random()}" if position in positions else word
            for position, word in enumerate(tokens)
        )

    base_words = words(rng, 150)
    chain_words = words(rng, 300)
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(replace_random_words(base_words, rng.randrange(4)) for _ in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(unique_words[:count]) for count in (104, 84, 67)),
        *(" ".join(chain_words[:60] + words(rng, 60)) for _ in range(20)),
        *("Two words", " two\nWORDS", "two words more", "\t".join(base_words).upper()),
    ]
    return list(zip(rng.sample(range(999), len(texts)), texts)) + edge_case_documents()


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for matches, num_compared in ((0, 0), (20, 32), (30, 32), (95, 128)):
        likelihood = similarity**matches * (1 - similarity) ** (num_compared - matches)
        assert posterior(matches, num_compared, 0.8) == pytest.approx(
            likelihood[80_000:].sum() / likelihood.sum()
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(num_shared: int) -> int:
        texts = [
            " ".join(f"{pair}-{n}" for n in range(size))
            for pair in range(500)
            for size in (100, num_shared)
        ]
        signatures = minhash_signatures(*shingle_sets(pa.array(texts), 1))
        matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
        similarity = num_shared / 100
        assert matches.mean() == pytest.approx(HASHES * similarity, rel=0.02)
        assert matches.var() == pytest.approx(
            HASHES * similarity * (1 - similarity), rel=0.2
        )
        return prune_candidate_pairs(
            np.arange(1000).reshape(-1, 2).T,
            signatures,
            np.zeros(1000, int),
            SimilarityConfig(),
        ).shape[1]

    assert (count_retained_pairs(80), count_retained_pairs(40)) == (500, 0)


@pytest.mark.parametrize(
    "part_texts", [TEXTS_PER_PART, 9], ids=["whole buckets", "tiles"]
)
def test_classes_and_link_counts_match_brute_force(spark, documents, part_texts):
    assert_rows(
        similarity_classes(create_test_df(spark, documents), part_texts=part_texts),
        brute_force_similarity_classes(documents),
    )


def test_deduplication_keeps_same_rows_with_oversized_buckets(spark, documents):
    regular_docs = [
        row for row in documents if row[0] is not None and 0 <= row[0] < 999
    ]
    deduplicated_df = drop_near_duplicates(
        create_test_df(spark, regular_docs), part_texts=9
    ).select("doc_id")
    assert_rows(
        deduplicated_df,
        {
            (class_id,)
            for _, class_id, _ in brute_force_similarity_classes(regular_docs)
        },
    )


def test_links_thousands_of_near_duplicates_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_assignments, original = [], Tiling.seats
    monkeypatch.setattr(
        Tiling,
        "seats",
        lambda *args: tile_assignments.append(original(*args)) or tile_assignments[0],
    )
    template = " ".join(words(random.Random(9), 200))
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id div 2) AS text"
    )
    assert_rows(
        similarity_classes(docs).groupBy("class_id", "n_links").count(),
        [(0, 4999, 5000)],
    )
    assert tile_assignments[0].count == 0


def test_pairs_match_brute_force_at_custom_threshold(spark, documents):
    regular_docs = sorted(
        row for row in documents if row[0] is not None and 0 <= row[0] < 999
    )
    min_ids = {shingles(text, 3): id_ for id_, text in reversed(regular_docs)}
    pairs = [
        (*sorted((min_ids[a], min_ids[b])), jaccard(a, b))
        for a, b in itertools.combinations(min_ids, 2)
    ]
    result_df = similar_pairs(
        create_test_df(spark, regular_docs),
        SimilarityConfig(shingle_words=3, threshold=0.5),
        part_texts=20,
    )
    assert_rows(result_df, [pair for pair in pairs if pair[2] >= 0.5])


def test_keeps_one_complete_row_per_class(spark):
    text = " ".join(words(random.Random(8), 80))
    rows = [
        (5, text + " more"),
        (3, text),
        (3, text),
        (None, text),
        (3, "other"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    docs = create_test_df(spark, rows)
    expected_df = create_test_df(
        spark, [(3, text), (3, "other"), (None, "alone"), (7, None)]
    )
    assert_rows(drop_near_duplicates(docs), expected_df.collect())


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert similarity_classes(create_test_df(spark, [])).collect() == []
    with pytest.raises(ConfigError):
        SimilarityConfig(threshold=0.05)
