"""The toxic terms in these tests are made-up words."""

import math
import random

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    create_test_df,
    edge_case_documents,
    generate_text,
    words,
)
from tierhouse.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_STEMS = ["grôx", "splut"]


def generate_toxic_sentence(rng: random.Random) -> str:
    """Generate a sentence containing a toxic stem with a random suffix."""
    word = rng.choice(TOXIC_STEMS) + "".join(rng.choices(SYLLABLES, k=2))
    return " ".join([*words(rng, 3), rng.choice([word, word.upper()]), *words(rng, 3)])


def generate_corpus(seed: int, count: int) -> list[tuple[int, str, str | None]]:
    """Generate (doc_id, text, toxic sentence or None) rows. Every fifth document is toxic."""
    rng, rows = random.Random(seed), []
    for id_ in range(count):
        sentence = generate_toxic_sentence(rng) if id_ % 5 == 0 else None
        rows.append(
            (
                id_,
                f"{generate_text(rng, 6)} {sentence or 'Fine'}. {generate_text(rng, 6)}",
                sentence,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on data that includes edge-case rows and labels, such as an empty text labelled toxic."""
    rows = generate_corpus(1, 300)
    labels = [(id_, int(bool(sentence))) for id_, _, sentence in rows]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9003, 0),
        (9003, 0),
        (12345, 1),
    ]
    docs_df = create_test_df(spark, [row[:2] for row in rows] + edge_case_documents())
    return train_toxicity(docs_df, create_test_df(spark, labels, LABEL_SCHEMA))


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rows = generate_corpus(2, 200)
    scored_rows = (
        score_toxicity(create_test_df(spark, [row[:2] for row in rows]), model)
        .orderBy("doc_id")
        .collect()
    )
    for (_, text, sentence), row in zip(rows, scored_rows, strict=True):
        assert (row.score >= 0.5) == bool(sentence)
        actual = [(text[span.start : span.end], span.text) for span in row.offending]
        assert actual == ([(sentence, sentence)] if sentence else [])


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = ToxicityModel(model.features, model.weights / 2, leak=-3.0)
    sentences = ["a splutba here", "nothing here", "grôxki"]
    texts = ["", *sentences, "! ".join(sentences), "\n".join(sentences)]
    scored_rows = (
        score_toxicity(create_test_df(spark, enumerate(texts)), scaled_model)
        .orderBy("doc_id")
        .collect()
    )
    leak_prob, *sentence_scores, joined_score, multiline_score = (
        row.score for row in scored_rows
    )
    assert (
        sentence_scores[1] == leak_prob == pytest.approx(1 / (1 + math.exp(3)))
        and 0.1 < sentence_scores[0] < 0.9
    )
    assert (
        joined_score
        == multiline_score
        == pytest.approx(
            1 - math.prod(1 - score for score in sentence_scores) / (1 - leak_prob) ** 2
        )
    )


def test_edge_cases_are_non_toxic_and_long_documents_are_not_truncated(spark, model):
    documents = edge_case_documents()
    scored_rows = score_toxicity(
        create_test_df(spark, [*documents, (1, documents[-1][1] + " You splutzu")]),
        model,
    ).collect()
    assert len(scored_rows) == len(documents) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [
        (row.doc_id, row.offending[0].text) for row in scored_rows if row.score >= 0.5
    ] == [(1, "You splutzu")]
    assert score_toxicity(create_test_df(spark, []), model).collect() == []


def test_learns_toxic_term_that_only_cooccurs_with_more_frequent_term(spark):
    rng, rows = random.Random(5), []
    for id_ in range(300):
        toxic_terms = ["Grôx.", "Splut."][: (id_ % 5 == 0) + (id_ % 10 == 0)]
        rows.append(
            (
                id_,
                " ".join([generate_text(rng, 6), *toxic_terms]),
                int(bool(toxic_terms)),
            )
        )
    docs_df = create_test_df(spark, [row[:2] for row in rows])
    labels_df = create_test_df(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    scored_df = score_toxicity(
        create_test_df(spark, enumerate(["Splut.", "Fine."])),
        train_toxicity(docs_df, labels_df),
    )
    assert [row.score >= 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        True,
        False,
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = generate_corpus(3, 200)
    docs_df = create_test_df(spark, [row[:2] for row in rows])
    labels_df = create_test_df(
        spark, [(id_, int(bool(sentence))) for id_, _, sentence in rows], LABEL_SCHEMA
    )
    config = TrainingConfig(max_documents=100, max_features=50, steps=50)
    baseline_model, repartitioned_model = (
        train_toxicity(df, labels_df, config)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert (
        0 < len(baseline_model.features) <= 50
        and baseline_model.weights.tolist() == repartitioned_model.weights.tolist()
    )
    assert (
        len(train_toxicity(docs_df, labels_df, TrainingConfig(max_bytes=10)).features)
        == 0
    )


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_single_class_or_empty_labels(spark, labels, toxic):
    docs_df = create_test_df(spark, [(1, "Some words.")])
    (row,) = score_toxicity(
        docs_df, train_toxicity(docs_df, create_test_df(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert (row.score >= 0.5, row.offending) == (toxic, [])
