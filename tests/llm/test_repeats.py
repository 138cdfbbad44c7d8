import itertools
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    Document,
    create_test_df,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows
from tierhouse.llm.deep_shallow import sort_suffixes
from tierhouse.llm.repeats import MAX_BUCKET_SEGMENTS, remove_repeats

parametrize_bucket_segments = pytest.mark.parametrize(
    "bucket_segments", [MAX_BUCKET_SEGMENTS, 3], ids=["by anchor", "crowded anchors"]
)


def brute_force_repeats(documents: list[Document], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    rows = []
    for (id_, _), text in zip(documents, texts):
        spans = []
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append([span_start, start + length])
        bounds = [0, *itertools.chain(*spans), len(text)]
        rows.append(
            (
                id_,
                len(text),
                spans,
                b"".join(
                    text[start:end] for start, end in itertools.batched(bounds, 2)
                ),
            )
        )
    return rows


def assert_matches_brute_force(
    spark, documents: list[Document], length: int, bucket_segments: int
) -> None:
    actual_df = remove_repeats(
        create_test_df(spark, documents), length, bucket_segments
    )
    actual_df = actual_df.selectExpr(
        "doc_id",
        "n_bytes",
        "transform(removed, span -> array(span.start, span.end))",
        "kept",
    )
    assert_rows(actual_df, brute_force_repeats(documents, length))


@pytest.mark.parametrize("shallow_depth", [0, 8, 32])
def test_deep_shallow_sort_returns_suffix_array(shallow_depth):
    rng = random.Random(shallow_depth)
    block = bytes(rng.choices(b"\x00a\xff", k=150))
    for text in (
        b"",
        b"a" * 300,
        b"ab" * 150 + b"b",
        block + b"x" + block + block[:90],
        rng.randbytes(300),
    ):
        suffixes = [text[start:] for start in range(len(text) + 1)] * 2
        assert sort_suffixes(suffixes, shallow_depth) == sorted(
            range(len(suffixes)), key=suffixes.__getitem__
        )


@parametrize_bucket_segments
@pytest.mark.parametrize("length", [1, 12])
def test_handles_repeats_near_length_threshold_with_two_letter_alphabet(
    spark, length, bucket_segments
):
    rng = random.Random(length)
    documents = [
        (id_, "".join(rng.choices("ab", k=rng.randrange(60)))) for id_ in range(60)
    ]
    assert_matches_brute_force(
        spark, [*documents, (60, "xay")], length, bucket_segments
    )


@parametrize_bucket_segments
def test_handles_shared_passages_duplicates_and_edge_cases(spark, bucket_segments):
    rng = random.Random(6)
    passage, exact_length, too_short, split_text = generate_text(rng, 12), *(
        rng.randbytes(n).hex() for n in (100, 100, 150)
    )

    def replace_random_char(text: str) -> str:
        pos = rng.randrange(len(text))
        return text[:pos] + "#" + text[pos + 1 :]

    texts = [
        *(
            generate_text(rng, 2)
            + replace_random_char(passage[rng.randrange(99) :])
            + generate_text(rng, 1)
            for _ in range(40)
        ),
        *(
            f"<{exact_length}>",
            f"[{exact_length}]",
            f"<{too_short[1:]}>",
            f"[{too_short[1:]}]",
        ),
        *(split_text[:150], split_text[150:], split_text),
        *(
            "z" * 200,
            "y" * 201,
            "é" * 900 + generate_text(rng, 3),
            generate_text(rng, 9) * 2,
            "short copy",
            "short copy",
        ),
        *[generate_text(rng, 9) + passage[:300]] * 3,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_documents()], 200, bucket_segments
    )


def test_handles_long_text_with_anchor_at_every_position(spark):
    assert_matches_brute_force(
        spark,
        [(1, "<" + "x" * 300_000 + ">"), (2, "word " * 60_000 + "end")],
        200,
        MAX_BUCKET_SEGMENTS,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_test_df(spark, [])).collect() == []
