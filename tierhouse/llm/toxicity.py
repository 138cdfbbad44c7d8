"""Detect toxic documents and their offending sentences, training on document-level labels only.

This is multiple-instance learning. A logistic model scores each sentence from its words and their
prefixes, which serve as language-agnostic stems. A document is toxic if any sentence is, so its
score is the noisy-OR ``1 - (1 - leak) * product(1 - sentence score)``. A sentence with no weighted
features scores exactly 0, and the leak term accounts for labels that no sentence explains, so length
alone never raises a document's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    byte_lookup_table,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    sorted_union,
)
from tierhouse.llm.documents import select_keyed_text
from tierhouse.llm.tasks import Batches, Columns, chunks, map_batches
from tierhouse.llm.words import Words, letter_or_digit
from tierhouse.scratch import stage

PREFIX_BYTES = range(3, 12)
OFFENDING_THRESHOLD = 0.5

_BASELINE_LOGIT = -4.0
_INITIAL_LEAK_LOGIT = -6.0
_DROPOUT_SEED = 0
_SENTENCE_TERMINATORS = byte_lookup_table(b".!?")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the toxicity model.

    Training uses a hash-based sample of labeled documents, capped at ``max_documents`` and ``max_bytes``.
    Only the ``max_features`` features most associated with toxic documents get a weight. Weights are
    non-negative, so benign words cannot offset an insult; ``l1`` keeps them sparse and ``l2`` keeps them
    evenly spread. A false negative costs ``toxic_weight`` times as much as a false positive.

    One insult is enough to explain a label, so the noisy-OR alone would never learn co-occurring ones.
    Each step therefore masks a ``dropout`` fraction of the sentences in toxic documents.
    """

    max_documents: int = 20_000
    max_bytes: int = 2**26
    max_features: int = 2000
    l1: float = 0.5
    l2: float = 0.5
    dropout: float = 0.5
    toxic_weight: float = 2.0
    steps: int = 400
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Trained parameters: feature hashes, their weights, and the logit of the leak probability."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model to ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    Null labels and ids are ignored, conflicting labels resolve to the maximum, and identical texts are
    deduplicated. If there are no toxic examples, the model flags nothing.
    """
    with stage(
        _sample_training_docs(docs, labels, config), toxic=F.sum("toxic")
    ) as sample:
        if not sample.measures["toxic"]:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        features = _select_features(
            sample.rows,
            sample.measures["toxic"] / (sample.count + 1),
            config.max_features,
        )
        schema = (
            "text_hash bigint, toxic int, sentences array<int>, features array<int>"
        )
        bags = (
            map_batches(sample.rows, _build_feature_bags, schema, features=features)
            .toArrow()
            .sort_by("text_hash")
        )
    weights, leak = _fit(bags.combine_chunks().to_batches()[0], len(features), config)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1] based only on its text, and its ``offending`` sentences.

    Offending sentences are those scoring at least 0.5 or, if a toxic document has none, its top-scoring
    ones. Each has ``start`` and ``end`` character offsets, a ``score`` and its ``text``. Scoring takes
    a single pass with no shuffle.

    Null or empty text has no sentences and scores the leak probability; long text is not truncated.
    Duplicate rows and null ids are kept. Other columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id bigint, score double, offending array<struct<start: int, end: int, score: double, text: string>>"
    return map_batches(select_keyed_text(docs), _score_batches, schema, model=model)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labeled documents using only hashes and sizes, so that only the sampled texts are shuffled."""
    texts_df = select_keyed_text(docs).select("key.doc_id", "key.text_hash", "text")
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(boolean(toxic))) AS toxic"))
    )
    sizes_df = texts_df.select(
        "doc_id", "text_hash", F.octet_length("text").alias("size")
    ).join(doc_labels_df, "doc_id")
    deduplicated_df = sizes_df.groupBy("text_hash").agg(
        F.max("toxic").alias("toxic"), F.max("size").alias("size")
    )
    sampled_df = deduplicated_df.orderBy("text_hash").limit(config.max_documents)
    sampled_df = sampled_df.withColumn(
        "size", F.sum("size").over(Window.orderBy("text_hash"))
    )
    selected_df = F.broadcast(sampled_df.filter(F.col("size") <= config.max_bytes))
    return (
        texts_df.join(selected_df, "text_hash")
        .select("text_hash", "toxic", "text")
        .dropDuplicates(["text_hash"])
    )


def _select_features(
    sample_df: DataFrame, base_rate: float, max_features: int
) -> np.ndarray:
    """Select the features overrepresented in toxic documents, ranked by a likelihood-ratio test."""
    counts_df = map_batches(
        sample_df, _count_features, "feature bigint, toxic bigint, clean bigint"
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = n_toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        n_clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    top_df = (
        totals_df.filter((n_toxic >= 2) & (toxic_rate > base_rate))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in top_df.collect()], np.int64)


class _Sentences:
    """Sentences in a batch of texts, split at newlines and at terminal punctuation followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, letter_or_digit)
        whitespace_idx = np.flatnonzero(words.data[1:] <= ord(" ")) + 1
        boundaries = whitespace_idx[
            (words.data[whitespace_idx] == ord("\n"))
            | _SENTENCE_TERMINATORS[words.data[whitespace_idx - 1]]
        ]
        self.offsets = sorted_union(
            np.searchsorted(words.starts, boundaries), words.offsets
        )
        self.texts = words.texts[self.offsets[:-1]]
        self.per_text = np.searchsorted(self.texts, np.arange(len(texts) + 1))

        encoded = pa.array(words.hashes).dictionary_encode()
        self._kinds = encoded.indices.to_numpy()
        representative_idx = np.empty(len(encoded.dictionary), np.int64)
        representative_idx[self._kinds] = np.arange(len(self._kinds))
        starts = words.starts[representative_idx, None]
        ends = words.ends[representative_idx, None]
        prefix_ends = starts + np.array(PREFIX_BYTES)
        prefix_hashes = mix64(
            ~words.rolling.between(starts, np.minimum(prefix_ends, ends))
        )
        self._features = np.column_stack(
            (words.hashes[representative_idx], prefix_hashes)
        ).view(np.int64)
        self._present = np.column_stack(
            (np.ones(len(representative_idx), bool), prefix_ends <= ends)
        )

    def vocabulary(self) -> np.ndarray:
        return sorted_union(self._features[self._present])

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence and vocabulary indices for the in-vocabulary features of each sentence's distinct words."""
        vocab_idx = pc.index_in(self._features.ravel(), pa.array(vocabulary)).fill_null(
            -1
        )
        vocab_idx = vocab_idx.to_numpy().reshape(self._features.shape)
        in_vocab = self._present & (vocab_idx >= 0)
        features_per_word = in_vocab.sum(axis=1)
        sentence_idx, word_ids = _deduplicate_pairs(
            parent_indices(self.offsets), self._kinds
        )
        counts = features_per_word[word_ids]
        return (
            np.repeat(sentence_idx, counts),
            vocab_idx[in_vocab][
                ranges(lengths_to_offsets(features_per_word)[word_ids], counts)
            ],
        )

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's character offsets in its text, from the start of its first word to the end of its last."""
        words = self.words
        doc_idx = self.texts[sentence_idx]
        starts = words.starts[self.offsets[sentence_idx]]
        ends = words.ends[self.offsets[sentence_idx + 1] - 1]
        return words.characters_before(starts, doc_idx), words.characters_before(
            ends, doc_idx
        )


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_union(first << 32 | second)
    return pairs >> 32, pairs & (2**32 - 1)


def _count_features(batches: Batches) -> Iterator[Columns]:
    for chunk in chunks(batches):
        sentences = _Sentences(chunk["text"])
        vocabulary = sentences.vocabulary()
        sentence_idx, feature_idx = sentences.occurrences(vocabulary)
        doc_idx, feature_idx = _deduplicate_pairs(
            sentences.texts[sentence_idx], feature_idx
        )
        is_toxic = chunk["toxic"].to_numpy()[doc_idx] == 1
        yield vocabulary, *(
            np.bincount(feature_idx[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )


def _build_feature_bags(batches: Batches, features: np.ndarray) -> Iterator[Columns]:
    for chunk in chunks(batches):
        sentences = _Sentences(chunk["text"])
        sentence_idx, feature_idx = sentences.occurrences(features)
        offsets = np.searchsorted(sentence_idx, sentences.per_text)
        local_sentence_idx = (
            sentence_idx - sentences.per_text[sentences.texts[sentence_idx]]
        )
        yield chunk["text_hash"], chunk["toxic"], to_list_array(
            local_sentence_idx, offsets
        ), to_list_array(feature_idx, offsets)


def _fit(
    bags: pa.RecordBatch, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Maximize the likelihood of the document labels with Adam, constraining the weights to be non-negative.

    A sentence's hazard is ``-log(1 - score)``, so hazards are additive within a document under the noisy-OR.
    """
    is_toxic = bags["toxic"].to_numpy() == 1
    feature_idx = bags["features"].flatten().to_numpy()
    occurrence_doc_idx = parent_indices(bags["features"].offsets.to_numpy())
    sentence_offsets = run_offsets(
        occurrence_doc_idx, bags["sentences"].flatten().to_numpy()
    )
    sentence_idx = parent_indices(sentence_offsets)
    doc_idx = occurrence_doc_idx[sentence_offsets[:-1]]

    in_clean_doc = ~is_toxic[doc_idx]
    rng = np.random.default_rng(_DROPOUT_SEED)
    parameters = np.append(np.zeros(n_features), _INITIAL_LEAK_LOGIT)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        weights, leak = parameters[:-1], parameters[-1]
        weight_sums = np.bincount(sentence_idx, weights[feature_idx])
        keep_mask = in_clean_doc | (rng.random(len(doc_idx)) >= config.dropout)
        doc_hazards = _softplus(leak) + np.bincount(
            doc_idx, keep_mask * _compute_hazards(weight_sums), len(bags)
        )
        doc_grad = np.where(
            is_toxic,
            -config.toxic_weight
            * np.exp(-doc_hazards)
            / _hazard_to_probability(doc_hazards),
            1.0,
        )
        sentence_grad = (
            keep_mask * doc_grad[doc_idx] * _logistic(_BASELINE_LOGIT + weight_sums)
        )
        weight_grad = (
            np.bincount(feature_idx, sentence_grad[sentence_idx], n_features)
            + config.l1
            + config.l2 * weights
        )
        gradient = np.append(weight_grad, doc_grad.sum() * _logistic(leak))

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.98**step)) + 1e-3
        )
        parameters -= (
            config.learning_rate * min(1, 4 * (1 - step / config.steps)) * direction
        )
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return the logistic model's sentence hazards, minus the baseline hazard of a sentence with no features."""
    return _softplus(_BASELINE_LOGIT + weight_sums) - _softplus(_BASELINE_LOGIT)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return np.abs(np.expm1(-hazards))


def _score_batches(batches: Batches, model: ToxicityModel) -> Iterator[Columns]:
    for chunk in chunks(batches):
        sentences = _Sentences(chunk["text"])
        doc_idx = sentences.texts
        sentence_idx, feature_idx = sentences.occurrences(model.features)
        hazards = _compute_hazards(
            np.bincount(sentence_idx, model.weights[feature_idx], len(doc_idx))
        )
        doc_scores = _hazard_to_probability(
            _softplus(model.leak) + np.bincount(doc_idx, hazards, len(chunk))
        )

        sentence_scores = _hazard_to_probability(hazards)
        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        is_candidate = (
            sentence_scores >= np.minimum(max_scores[doc_idx], OFFENDING_THRESHOLD)
        ) & (hazards > 0)
        offending_idx = np.flatnonzero(
            is_candidate & (doc_scores[doc_idx] >= OFFENDING_THRESHOLD)
        )
        starts, ends = sentences.spans(offending_idx)
        doc_texts = {
            i: chunk["text"][i].as_py() for i in set(doc_idx[offending_idx].tolist())
        }
        snippets = pa.array(
            [
                doc_texts[i][start:end]
                for i, start, end in zip(doc_idx[offending_idx], starts, ends)
            ],
            pa.string(),
        )
        offending = pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[offending_idx], snippets],
            ["start", "end", "score", "text"],
        )
        yield chunk["key"].field("doc_id"), doc_scores, to_list_array(
            offending, np.searchsorted(offending_idx, sentences.per_text)
        )
