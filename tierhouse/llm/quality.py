"""Filter documents by perplexity under a Kneser-Ney language model trained on trusted text.

The model predicts each word from the preceding words. Its lowest order backs off to a byte-level
spelling model of the trusted vocabulary, so out-of-vocabulary words with unusual spellings cost more.
Text is tokenized on whitespace, or per character for scripts written without spaces.

N-gram models assign low perplexity to repetitive text. To compensate, a word counts toward a text's cost
but not its length if it repeats the previous word, or if it ends a sequence of ``LOOP_WORDS`` words that
has already occurred twice in the text.

Texts are split into two folds by hash, and each fold is scored by the model trained on the other. This
prevents data leakage, so the scores of trusted texts are a valid baseline for unseen text.
"""

import functools
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    split_by_size,
    ranges,
    sort_with_indices,
    segment_sums,
)
from tierhouse.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_text,
    filter_by_ids,
    exclude_keys,
)
from tierhouse.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, estimate_kneser_ney
from tierhouse.llm.packets import pack_matrix, unpack_matrix
from tierhouse.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    rebatch_by_size,
    map_batches,
    estimate_row_sizes,
)
from tierhouse.llm.word_grams import (
    COUNT_PASSES,
    LOOKUP_PASSES,
    REQUEST_SCHEMA,
    COUNTS_SCHEMA,
    WordNgramModels,
    estimate_word_models,
    count_ngrams,
    build_ngram_requests,
    aggregate_counts,
    split_into_passes,
    compute_word_bits,
)
from tierhouse.llm.words import sequence_hashes
from tierhouse.scratch import LARGE_VALUE_WRITE_OPTIONS, stage, stage_and_release

MAX_SPELLING_ORDER = 5
LOOP_WORDS = 8
BLOCK_BYTES = 2**23
SHARD_BYTES = 2**22
SLICE_SYMBOLS = 2**20

# End-of-word marker and start padding. Neither byte occurs in valid UTF-8.
END, START = 0xFE, 0xFF

# A byte n-gram and its cost in bits are packed into one integer. Costs are fixed-point, so sums are exact.
_COST_BITS = 63 - 8 * MAX_SPELLING_ORDER
_COST_SCALE = 2**16

# Cap the bits per word so that perplexities and their thresholds do not overflow.
_MAX_BITS = 1000

_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_COUNT_SCHEMA = "model int, gram bigint, count bigint"
_TEXT_COLUMNS = ["fold", "vocabulary", "words"]
_BLOCK_SCHEMA = (
    f"fold int, size bigint, keys array<{KEY_TYPE}>, langs array<string>, "
    "vocabulary binary, words binary, grams array<bigint>"
)


@dataclass(frozen=True)
class LanguageModel:
    words: WordNgramModels
    spelling: KneserNey


@dataclass(frozen=True)
class PerplexityThreshold:
    """Per-language threshold: ``margin`` times the given ``quantile`` of trusted document perplexities.

    The margin keeps the filter from rejecting a fixed fraction of good text. Languages with fewer than
    ``min_documents`` trusted documents, and the null language, fall back to the global quantile.
    """

    quantile: float = 0.99
    margin: float = 1.5
    min_documents: int = 20


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_symbols``, ``perplexity``, ``max_perplexity`` and a ``keep`` flag per row.

    The model and thresholds are fitted on all documents whose ``doc_id`` is in ``trusted_ids``. To use an
    external trusted corpus, combine ``train``, ``compute_perplexities`` and ``apply_thresholds``.

    Null or blank texts get a null perplexity and are rejected; long texts are not truncated. The threshold
    is inclusive, and if there are no trusted documents, every scored text is kept. Duplicate rows and rows
    with null ids are each counted and returned. Other columns are ignored. Empty input gives empty output.
    """
    classified = _classify_folds(docs, trusted_ids, order, threshold)
    return classified.select(
        "key.doc_id", "lang", "n_symbols", "perplexity", "max_perplexity", "keep"
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Drop the rows that ``classify_quality`` rejects, preserving all input columns."""
    return exclude_keys(
        docs,
        stage(
            _classify_folds(docs, trusted_ids, order, threshold)
            .filter("NOT keep")
            .select("key")
        ).rows,
    )


def train(
    trusted_docs: DataFrame, order: int = 3, spelling_order: int = 4
) -> LanguageModel:
    """Train one model per fold on word n-grams of size ``order`` and within-word byte n-grams of size ``spelling_order``.

    N-gram counts are pre-aggregated in each task before the shuffle. The spelling model is trained on
    deduplicated words, since out-of-vocabulary words resemble rare ones.
    """
    if order < 1:
        raise ConfigError("the order must be at least 1")
    if not 1 <= spelling_order <= MAX_SPELLING_ORDER:
        raise ConfigError(
            f"the spelling order must be between 1 and {MAX_SPELLING_ORDER}"
        )
    texts = select_keyed_text(
        trusted_docs.filter("text != ''"), F.lit("").alias("lang")
    )
    with stage(
        map_batches(texts, _compress_blocks, _BLOCK_SCHEMA),
        LARGE_VALUE_WRITE_OPTIONS,
        size=F.sum("size"),
    ) as staged:
        blocks = staged.rows.select(*_TEXT_COLUMNS)
        shards = 1 + (staged.measures["size"] or 0) // SHARD_BYTES
        vocabulary = map_batches(
            blocks, _extract_vocabularies, "model int, word binary"
        ).distinct()
        spelling_counts = map_batches(
            vocabulary, _count_spelling_ngrams, _COUNT_SCHEMA, order=spelling_order
        )
        spelling_model = estimate_kneser_ney(spelling_counts, spelling_order)
        highest_order_counts = []
        for wave in split_into_passes(shards, COUNT_PASSES):
            counts = map_batches(
                blocks,
                _count_word_ngrams,
                COUNTS_SCHEMA,
                order=order,
                shards=shards,
                wave=wave,
            )
            highest_order_counts.append(aggregate_counts(counts, order, shards))
    return LanguageModel(
        estimate_word_models(highest_order_counts, order, shards), spelling_model
    )


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, *, last_use: bool = False
) -> DataFrame:
    """Return ``key``, ``lang``, ``n_symbols`` and the per-word ``perplexity`` for each row.

    ``n_symbols`` includes the end-of-text token and excludes repeats.

    Texts are staged in compressed blocks. Each block emits one lookup request per distinct byte or word
    n-gram. Requests are joined with the model, and the results are joined back to their block. Even the
    most frequent n-gram is therefore requested only once per block, and no task loads the whole model.

    If ``last_use`` is set, the model's word counts are deleted after the lookup to free disk space.
    """
    word_model = model.words
    spelling_model = model.spelling
    lookup_results = []
    texts = select_keyed_text(docs, F.col("lang").cast("string"))
    blocks = map_batches(
        texts, _compress_blocks, _BLOCK_SCHEMA, spelling_order=spelling_model.order
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    with ExitStack() as stack:
        blocks = stack.enter_context(stage(blocks, LARGE_VALUE_WRITE_OPTIONS)).rows
        for wave in split_into_passes(word_model.shards, LOOKUP_PASSES):
            request_kwargs = {
                "order": word_model.order,
                "shards": word_model.shards,
                "wave": wave,
            }
            requests = map_batches(
                blocks.select("block", *_TEXT_COLUMNS),
                _build_word_requests,
                REQUEST_SCHEMA,
                **request_kwargs,
            )
            lookup_results.append(
                stack.enter_context(word_model.look_up(requests, wave)).rows
            )
        if last_use:
            word_model.discard()
        ngram_counts = functools.reduce(DataFrame.union, lookup_results)
        ngram_counts = ngram_counts.groupBy("block").agg(
            F.collect_list("tallies").alias("tallies")
        )

        requests = blocks.selectExpr(
            "block", "1 - fold AS model", "explode(grams) AS gram"
        )
        cost_expr = f"least(bigint(round(-log2(probability) * {_COST_SCALE})), {2**_COST_BITS - 1}) AS cost"
        with stage(requests.select("model", "gram").distinct()) as ngrams:
            costs = stack.enter_context(
                stage(
                    spelling_model.probabilities(ngrams.rows).selectExpr(
                        "model", "gram", cost_expr
                    )
                )
            )
        packed_costs = F.expr(
            f"collect_list(shiftleft(gram, {_COST_BITS}) | cost) AS answers"
        )
        block_costs = (
            requests.join(costs.rows, ["model", "gram"])
            .groupBy("block")
            .agg(packed_costs)
        )

        schema = f"key {KEY_TYPE}, lang string, n_symbols bigint, perplexity double"
        joined = blocks.drop("grams").join(block_costs.hint("merge"), "block", "left")
        joined = joined.join(ngram_counts.hint("merge"), "block", "left")
        score_kwargs = {
            "order": word_model.order,
            "spelling_order": spelling_model.order,
            "rates": word_model.rates,
        }
        scores = map_batches(
            joined, _score_blocks, schema, shards=word_model.shards, **score_kwargs
        )
        return stage_and_release(scores).rows


def apply_thresholds(
    scores: DataFrame,
    trusted_scores: DataFrame,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Add ``max_perplexity`` and ``keep`` columns to ``scores``, using thresholds derived from ``trusted_scores``.

    Quantiles are computed over all trusted documents. Log-perplexities are first rounded to a thousandth
    of a bit, which bounds the aggregation state per language regardless of the number of documents.
    """
    quantile_bits = F.percentile(F.round(F.log2("perplexity"), 3), threshold.quantile)
    max_perplexity = (threshold.margin * F.pow(2, quantile_bits)).alias(
        "max_perplexity"
    )
    global_threshold = F.lit(trusted_scores.agg(max_perplexity).first()[0]).cast(
        "double"
    )
    lang_stats = trusted_scores.groupBy("lang").agg(
        max_perplexity, F.count("perplexity").alias("documents")
    )
    lang_thresholds = stage(
        lang_stats.filter(F.col("documents") >= threshold.min_documents).drop(
            "documents"
        )
    ).rows
    joined = scores.join(lang_thresholds, "lang", "left").withColumn(
        "max_perplexity", F.coalesce("max_perplexity", global_threshold)
    )
    return joined.withColumn(
        "keep", F.expr("coalesce(perplexity <= max_perplexity, perplexity IS NOT NULL)")
    )


def _classify_folds(
    docs: DataFrame, trusted_ids: DataFrame, order: int, threshold: PerplexityThreshold
) -> DataFrame:
    """Classify documents, scoring the folds sequentially so that only one fold's model and blocks are on disk at a time."""
    trusted_docs = filter_by_ids(docs.select("doc_id", "text"), trusted_ids)
    fold_col = document_key()["text_hash"].bitwiseAND(1)
    fold0_scores, fold1_scores = (
        compute_perplexities(
            docs.filter(fold_col == fold),
            train(trusted_docs.filter(fold_col != fold), order),
            last_use=True,
        )
        for fold in (0, 1)
    )
    scores = fold0_scores.union(fold1_scores)
    return apply_thresholds(
        scores,
        filter_by_ids(scores.select("key.doc_id", "lang", "perplexity"), trusted_ids),
        threshold,
    )


def _iter_blocks(
    batches: Batches,
) -> Iterator[tuple[int, pa.RecordBatch, list[bytes], np.ndarray]]:
    """Split a partition into single-fold blocks of about ``BLOCK_BYTES``, yielding (fold, documents, vocabulary, word ids)."""
    buffers: list[list[tuple[pa.RecordBatch, int]]] = [[], []]

    def flush(fold: int) -> tuple[int, pa.RecordBatch, list[bytes], np.ndarray]:
        documents = pa.concat_batches([batch for batch, _ in buffers[fold]])
        buffers[fold].clear()
        return fold, documents, *_encode_words(documents["text"])

    for chunk in chunks(batches):
        folds = chunk["key"].field("text_hash").to_numpy() & 1
        for fold in np.unique(folds).tolist():
            batch = chunk.filter(folds == fold)
            buffers[fold].append((batch, estimate_row_sizes(batch["text"]).sum()))
            if sum(size for _, size in buffers[fold]) >= BLOCK_BYTES:
                yield flush(fold)
    yield from (flush(fold) for fold in (0, 1) if buffers[fold])


def _encode_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Tokenize and dictionary-encode texts into (vocabulary, word ids). Id 0 is the empty word and terminates each text."""
    word_chunks, lengths = [], []
    for text_slice in split_by_size(estimate_row_sizes(texts), CHUNK_BYTES):
        tokens = pc.utf8_split_whitespace(
            pc.replace_substring_regex(texts[text_slice], _UNSPACED, r" \0 ")
        )
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        word_chunks.append(tokens.flatten().filter(non_empty).cast(pa.large_binary()))
        lengths.append(segment_sums(non_empty, tokens.offsets.to_numpy()))
    encoded = pa.chunked_array(word_chunks).dictionary_encode().chunks
    vocabulary = (
        encoded[-1].dictionary.to_numpy(zero_copy_only=False) if encoded else []
    )
    indices = pa.chunked_array(
        [chunk.indices for chunk in encoded], pa.int32()
    ).to_numpy()
    return [b"", *vocabulary], np.insert(
        indices + 1, np.cumsum(np.concatenate(lengths)), 0
    )


def _pad_word_hashes(
    vocabulary: Sequence[bytes], word_ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with each text left-padded by empty words as context, and a mask of the non-padding positions."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    starts = np.repeat(_text_offsets(word_ids)[:-1], order - 1)
    return hashes.take(np.insert(word_ids, starts, 0)), np.insert(
        np.ones(len(word_ids), bool), starts, False
    )


def _text_offsets(word_ids: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(word_ids == 0) + 1))


def _flag_repeats(word_ids: np.ndarray) -> np.ndarray:
    """Flag words that repeat the previous word or end a ``LOOP_WORDS``-word sequence already seen twice in the same text."""
    offsets = _text_offsets(word_ids)
    is_repeat = (word_ids == np.roll(word_ids, 1)) & (word_ids != 0)
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - LOOP_WORDS, 0))
    hashes = sequence_hashes(
        mix64((parent_indices(offsets) << 32 | word_ids).view(np.uint64)),
        range(LOOP_WORDS),
    )[starts]
    hashes, sort_indices = sort_with_indices(hashes)
    is_repeat[starts[sort_indices[2:][hashes[2:] == hashes[:-2]]] + LOOP_WORDS - 1] = (
        True
    )
    return is_repeat


def _encode_symbols(vocabulary: Sequence[bytes], order: int) -> np.ndarray:
    """Encode each word as ``START`` padding, its bytes and an ``END`` marker."""
    padding = bytes([START] * (order - 1))
    end = bytes([END])
    return np.frombuffer(padding + (end + padding).join(vocabulary) + end, np.uint8)


def _iter_byte_ngrams(
    vocabulary: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte n-gram ending at each symbol and the n-gram count per word, in chunks of whole words."""
    symbols = _encode_symbols(vocabulary, order)
    offsets = np.concatenate(([0], np.flatnonzero(symbols == END) + 1))
    lengths = np.diff(offsets)
    for word_slice in split_by_size(lengths, SLICE_SYMBOLS):
        chunk = symbols[offsets[word_slice.start] : offsets[word_slice.stop]]
        windows = np.ndarray(
            len(chunk),
            ">i8",
            np.concatenate((np.zeros(7, np.uint8), chunk)),
            strides=(1,),
        )
        yield (windows & (2 ** (8 * order) - 1))[chunk != START], lengths[
            word_slice
        ] - (order - 1)


def _count_byte_ngrams(vocabulary: Sequence[bytes], order: int) -> pa.RecordBatch:
    """Return the vocabulary's distinct byte n-grams in ascending order, with their counts."""
    partial_counts = (
        pa.RecordBatch.from_struct_array(pc.value_counts(ngrams))
        for ngrams, _ in _iter_byte_ngrams(vocabulary, order)
    )
    totals = (
        pa.Table.from_batches(partial_counts)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return (
        totals.sort_by("values")
        .rename_columns(["gram", "count"])
        .combine_chunks()
        .to_batches()[0]
    )


def _extract_vocabularies(batches: Batches) -> Iterator[Columns]:
    for _, fold, vocabulary, _ in _decompress_blocks(batches):
        yield np.full(len(vocabulary), fold), vocabulary


def _count_spelling_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "word", BLOCK_BYTES):
        folds = batch["model"].to_numpy()
        for fold in np.unique(folds).tolist():
            counts = _count_byte_ngrams(
                batch["word"].filter(folds == fold).to_pylist(), order
            )
            yield np.full(len(counts), fold), counts["gram"], counts["count"]


def _count_word_ngrams(
    batches: Batches, order: int, shards: int, wave: range
) -> Iterator[Columns]:
    for _, fold, vocabulary, word_ids in _decompress_blocks(batches):
        yield count_ngrams(
            fold, *_pad_word_hashes(vocabulary, word_ids, order), order, shards, wave
        )


def _compress_blocks(
    batches: Batches, spelling_order: int | None = None
) -> Iterator[Columns]:
    """Yield one compressed row per block, including its distinct byte n-grams if ``spelling_order`` is set."""
    for fold, documents, vocabulary, word_ids in _iter_blocks(batches):
        list_offsets = np.array([0, len(documents)])
        ngrams = (
            _count_byte_ngrams(vocabulary, spelling_order)["gram"]
            if spelling_order
            else np.zeros(0, np.int64)
        )
        yield (
            [fold],
            [pc.sum(pc.binary_length(documents["text"])).as_py()],
            to_list_array(documents["key"], list_offsets),
            to_list_array(documents["lang"], list_offsets),
            [zstandard.compress(b" ".join(vocabulary))],
            [pack_matrix(word_ids[None])],
            to_list_array(ngrams, np.array([0, len(ngrams)])),
        )


def _decompress_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, int, list[bytes], np.ndarray]]:
    """Decompress each block and yield (block, fold, vocabulary, word ids)."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        vocabulary = zstandard.decompress(block["vocabulary"][0].as_buffer()).split(
            b" "
        )
        yield block, block["fold"][0].as_py(), vocabulary, unpack_matrix(
            block["words"][0].as_buffer()
        )[0].astype(np.int32)


def _build_word_requests(
    batches: Batches, order: int, shards: int, wave: range
) -> Iterator[Columns]:
    for block, fold, vocabulary, word_ids in _decompress_blocks(batches):
        padded_hashes, _ = _pad_word_hashes(vocabulary, word_ids, order)
        yield from build_ngram_requests(
            block["block"][0].as_py(), 1 - fold, padded_hashes, order, shards, wave
        )


def _spelling_bits(
    vocabulary: Sequence[bytes], packed_costs: np.ndarray, order: int
) -> np.ndarray:
    ngram_keys = pa.array(packed_costs >> _COST_BITS)
    costs = packed_costs & (2**_COST_BITS - 1)
    totals = [
        segment_sums(
            costs.take(pc.index_in(ngrams, ngram_keys).to_numpy()),
            lengths_to_offsets(lengths),
        )
        for ngrams, lengths in _iter_byte_ngrams(vocabulary, order)
    ]
    return np.concatenate(totals) / _COST_SCALE


def _score_blocks(
    batches: Batches,
    order: int,
    spelling_order: int,
    shards: int,
    rates: Mapping[tuple[int, int], Sequence[float]],
) -> Iterator[Columns]:
    for block, fold, vocabulary, word_ids in _decompress_blocks(batches):
        padded_hashes, word_mask = _pad_word_hashes(vocabulary, word_ids, order)
        spelling_bits = np.zeros(len(padded_hashes))
        spelling_bits[word_mask] = _spelling_bits(
            vocabulary, block["answers"].flatten().to_numpy(), spelling_order
        )[word_ids]
        discounts = [
            rates.get((1 - fold, n), FALLBACK_DISCOUNTS) for n in range(1, order + 1)
        ]
        word_bits = compute_word_bits(
            padded_hashes, spelling_bits, block["tallies"].flatten(), discounts, shards
        )[word_mask]
        offsets = _text_offsets(word_ids)
        totals = segment_sums(
            np.rint(word_bits * _COST_SCALE).astype(np.int64), offsets
        )
        del padded_hashes, word_mask, spelling_bits, word_bits
        n_symbols = segment_sums(~_flag_repeats(word_ids), offsets)
        perplexity = np.exp2(np.minimum(totals / n_symbols / _COST_SCALE, _MAX_BITS))
        yield block["keys"].flatten(), block["langs"].flatten(), n_symbols, pa.array(
            perplexity, mask=n_symbols == 1
        )
