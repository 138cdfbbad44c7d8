import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_test_df, edge_case_documents
from tests.support import assert_rows
from tierhouse.llm.fingerprints import (
    SAMPLES,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)


def generalised_jaccard(first: str, second: str) -> float:
    weights_a, weights_b = (
        Counter({w: 1 + math.log(n) for w, n in Counter(text.split()).items()})
        for text in (first, second)
    )
    return (weights_a & weights_b).total() / (weights_a | weights_b).total()


def estimate_similarities(
    spark, pairs: list[tuple[str, str]], samples: int
) -> list[float]:
    pairs_df = create_test_df(spark, pairs, "first string, second string")
    similarity = fingerprint_similarity(
        fingerprint(spark, "first", samples), fingerprint(spark, "second", samples)
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


def test_collision_rate_matches_generalised_jaccard(spark):
    pairs = [
        ("a b c", "c b a"),
        ("a b", "c d"),
        ("a b c", "b c d"),
        ("a", "a " * 50),
        ("a b b b " * 9, "a a b c"),
    ]
    for pair, estimate in zip(pairs, estimate_similarities(spark, pairs, samples=3000)):
        assert estimate == pytest.approx(generalised_jaccard(*pair), abs=0.03)


def test_samples_are_unbiased_and_independent(spark):
    rng = random.Random(9)
    word_counts = [(rng.randrange(6), rng.randrange(6)) for _ in range(40)]

    def build_text(pair: int, side: int) -> str:
        return " ".join(
            f"p{pair}w{word}"
            for word, counts in enumerate(word_counts)
            for _ in range(counts[side])
        )

    pairs = [(build_text(pair, 0), build_text(pair, 1)) for pair in range(600)]
    exact = generalised_jaccard(*pairs[0])
    estimates = estimate_similarities(spark, pairs, SAMPLES)
    assert statistics.mean(estimates) == pytest.approx(exact, abs=0.006)
    assert statistics.variance(estimates) == pytest.approx(
        exact * (1 - exact) / SAMPLES, rel=0.2
    )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = "ba ki " * 300_000
    documents = [
        *edge_case_documents(),
        (1, long_text),
        (2, long_text + "and the very end"),
        (3, "X"),
        (4, "..."),
    ]
    docs = create_test_df(spark, documents)
    rows = fingerprint_documents(docs).collect()
    assert [row.doc_id for row in rows] == [id_ for id_, _ in documents]
    assert_rows(fingerprint_documents(docs.repartition(7)), rows)

    fingerprints = {text: row.fingerprint for (_, text), row in zip(documents, rows)}
    assert (
        fingerprints[None]
        == fingerprints[""]
        == fingerprints["..."]
        == "0000" * SAMPLES
    )
    assert (
        fingerprints["X"] == fingerprints["x"]
        and fingerprints[long_text] != fingerprints[long_text + "and the very end"]
    )


def test_handles_empty_input_and_incompatible_fingerprints(spark):
    assert fingerprint_documents(create_test_df(spark, [])).collect() == []
    incompatible = F.lit("00000000"), F.lit(None).cast("string")
    assert spark.range(1).select(
        *(fingerprint_similarity(F.lit("0000"), other) for other in incompatible)
    ).first() == (None, None)
