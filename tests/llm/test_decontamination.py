import itertools
import random
import re

import pytest

from tests.llm.corpus import create_test_df, edge_case_documents, generate_text, words
from tests.support import assert_rows
from tierhouse.errors import ConfigError
from tierhouse.llm import decontamination
from tierhouse.llm.bloom import MAX_FILTER_BITS
from tierhouse.llm.decontamination import (
    PLACES_PER_SEED,
    OverlapConfig,
    decontaminate,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = (
    "één two three four five six seven eight nine ten eleven twelve thirteen".split()
)


def overlaps(text: str | None, item: str | None) -> bool:
    """Check for overlap by comparing every word window of the benchmark item with every window of the text."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", (side or "").lower()) for side in (text, item)
    )
    size, max_mismatches = (13, 3) if len(item_words) >= 13 else (len(item_words), 0)
    windows = (
        [side[start : start + size] for start in range(len(side) - size + 1)]
        for side in (text_words, item_words)
    )
    return size >= 7 and any(
        sum(map(str.__ne__, a, b)) <= max_mismatches
        for a, b in itertools.product(*windows)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of document words in each alignment passed to verification."""
    word_counts = []
    original_verify = decontamination._verified

    def verify_spy(aligned, overlap):
        word_counts.extend(
            size for (size,) in aligned.selectExpr("size(words)").collect()
        )
        return original_verify(aligned, overlap)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    return word_counts


@pytest.mark.parametrize(
    "places", [PLACES_PER_SEED, 0], ids=["plain seeds", "every seed crowded"]
)
def test_window_matches_with_any_three_substitutions_but_not_four(
    spark, monkeypatch, places
):
    monkeypatch.setattr(decontamination, "PLACES_PER_SEED", places)
    patterns = [
        *itertools.combinations(range(13), 3),
        *itertools.combinations(range(13), 4),
    ]
    texts = [
        " ".join(
            "other" if n in replaced else word for n, word in enumerate(ITEM_WORDS)
        )
        for replaced in patterns
    ]
    result_df = find_contamination(
        create_test_df(spark, enumerate(texts)),
        create_test_df(spark, [(1, " ".join(ITEM_WORDS))], BENCHMARK_SCHEMA),
    )
    assert_rows(
        result_df.select("doc_id", "contaminated"),
        enumerate(len(replaced) == 3 for replaced in patterns),
    )


@pytest.mark.parametrize(
    "filter_bits, places",
    [(MAX_FILTER_BITS, PLACES_PER_SEED), (64, PLACES_PER_SEED), (MAX_FILTER_BITS, 0)],
    ids=["roomy filter", "saturated filter", "every seed crowded"],
)
def test_detected_items_match_brute_force(spark, monkeypatch, filter_bits, places):
    monkeypatch.setattr("tierhouse.llm.bloom.MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "PLACES_PER_SEED", places)
    rng = random.Random(10)
    items = [words(rng, count) for count in (5, 7, 10, 13, 14, 25, 40)]

    def generate_leaked_text() -> str:
        passage = rng.choice(items)[rng.choice([0, 0, 3]) :]
        perturbed = [word if rng.random() < 0.85 else "other" for word in passage]
        return " ".join(
            [*words(rng, rng.randrange(9)), *perturbed, *words(rng, rng.randrange(9))]
        )

    texts = [
        f"{generate_leaked_text()}, {generate_leaked_text()}" for _ in range(60)
    ] + [" ".join(items[3][:7]), " ".join(items[3][7:])]
    benchmark = [(id_, " ".join(item)) for id_, item in enumerate(items)]
    expected = [
        (id_, [n for n, item in benchmark if overlaps(text, item)])
        for id_, text in enumerate(texts)
    ]
    assert 10 < sum(bool(item_ids) for _, item_ids in expected) < 55
    result_df = find_contamination(
        create_test_df(spark, enumerate(texts)),
        create_test_df(spark, benchmark, BENCHMARK_SCHEMA),
    )
    assert_rows(result_df.select("doc_id", "item_ids"), expected)


def test_shared_template_does_not_inflate_candidate_pairs(spark, compared):
    template = "which one of the following is the most likely"
    items = [
        (id_, " ".join([template, *(f"q{id_}w{n}" for n in range(10))]))
        for id_ in range(200)
    ]
    texts = [
        (id_, f"Ask {template} cause of this, that and the other, {id_} times.")
        for id_ in range(200)
    ]
    docs = create_test_df(spark, [*texts, (999, items[7][1].replace("q7w0", "other"))])
    contaminated_df = find_contamination(
        docs, create_test_df(spark, items, BENCHMARK_SCHEMA)
    ).filter("contaminated")
    assert_rows(contaminated_df.select("doc_id", "item_ids"), [(999, [7])])
    assert len(compared) == 1


def test_compares_each_word_once_when_page_contains_entire_benchmark(spark, compared):
    items = [(id_, " ".join(f"q{id_}w{n}" for n in range(20))) for id_ in range(500)]
    page_df = create_test_df(spark, [(1, "\n".join(text for _, text in items))])
    assert find_contamination(
        page_df, create_test_df(spark, items, BENCHMARK_SCHEMA)
    ).first().item_ids == list(range(500))
    assert compared == [20] * 500


def test_locates_passage_at_end_of_long_text_among_edge_cases(spark):
    passage = (
        "ÉÉN two; three — FOUR five (six) other eight\nnine ten eleven twelve thirteen"
    )
    prefix = generate_text(random.Random(11), 18_000) + " "
    docs = create_test_df(
        spark, [*[(1, prefix + passage + ".")] * 2, *edge_case_documents()]
    )
    benchmark = create_test_df(
        spark,
        [*[(7, " ".join(ITEM_WORDS))] * 2, (8, None), (None, ""), (9, "x")],
        BENCHMARK_SCHEMA,
    )
    span = [len(prefix), len(prefix + passage), 7, 13, 1]
    expected = [
        *[(1, True, [7], [span])] * 2,
        *((id_, False, [], []) for id_, _ in edge_case_documents()),
    ]
    actual = [
        (*row[:3], list(map(list, row.overlaps)))
        for row in find_contamination(docs, benchmark).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_rows(
        decontaminate(docs, benchmark),
        create_test_df(spark, edge_case_documents()).collect(),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, " ".join(ITEM_WORDS))]
    assert (
        find_contamination(
            create_test_df(spark, []), create_test_df(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        create_test_df(spark, rows), create_test_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, False, [], [])]


@pytest.mark.parametrize(
    "settings", [{"masks": ("111111",)}, {"substitutions": 4}, {"masks": ("0110",)}]
)
def test_rejects_masks_that_could_miss_an_overlap(settings):
    with pytest.raises(ConfigError):
        OverlapConfig(**settings)
