"""Interpolated modified Kneser-Ney word n-gram models with sharded counting and lookup.

Words and n-grams are identified by 64-bit hashes. N-grams are sharded by their full hash, so frequent
words cause no skew, and the shard count scales with the corpus. Rare n-grams are not pruned. N-grams
are shuffled as packets: compressed matrices with a column per n-gram, one for each producer and shard.

Each n-gram has five counters. The first is its count or, below the highest order, its continuation
count (the number of distinct preceding words). The other four describe it as a context: the total
count of its successors, and the number of words that follow it once, twice, and three or more times.

During counting, an n-gram is represented by its hash, its count and all its words except the first.
The hash is a polynomial of the word hashes, so the context hash can be derived from it and the last word.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    run_offsets,
    sort_with_indices,
    segment_sums,
    sorted_union,
)
from tierhouse.llm.kneser_ney import estimate_discounts
from tierhouse.llm.packets import pack_matrix, unpack_matrix
from tierhouse.llm.tasks import Batches, Columns, map_batches
from tierhouse.scratch import (
    LARGE_VALUE_WRITE_OPTIONS,
    Staged,
    stage,
    stage_and_release,
)

MERGE_BATCH_NGRAMS = 2**20
SLICE_WORDS = 2**15
COUNT_PASSES = 2
MERGE_PASSES = 3
LOOKUP_PASSES = 4
PACKET_SCHEMA = "model int, n int, shard int, packet binary"
COUNTS_SCHEMA = f"{PACKET_SCHEMA}, kind int, seen array<bigint>"
REQUEST_SCHEMA = f"{PACKET_SCHEMA}, block bigint"

_SHARD_KEY = ["model", "n", "shard"]
_NUM_COUNTERS = 5
_HASH_MULTIPLIER = 0x94D049BB133111EB

# Packet types: partial n-gram counts, partial context counters, and a shard's final table.
_COUNTS, _CONTEXTS, _TABLE = range(3)


@dataclass(frozen=True)
class WordNgramModels:
    """Sharded lookup tables and discounts for a set of word n-gram models.

    ``tables`` holds one packet of sorted hashes and their counters per ``model``, order ``n`` and ``shard``.
    ``rates`` holds the discounts for each model and order.
    """

    tables: Sequence[Staged]
    rates: Mapping[tuple[int, int], Sequence[float]]
    order: int
    shards: int

    def look_up(self, requests: DataFrame, shard_range: range) -> Staged:
        """Return counter packets for one pass of ``build_ngram_requests``. Each task loads one shard at a time."""
        table = _filter_to_pass(_union_parts(self.tables), shard_range).drop(
            "kind", "seen"
        )
        packets = table.unionByName(requests, allowMissingColumns=True).repartition(
            *_SHARD_KEY
        )
        results = map_batches(
            packets.sortWithinPartitions(*_SHARD_KEY, F.asc_nulls_first("block")),
            _lookup_ngrams,
            REQUEST_SCHEMA,
        )
        return stage_and_release(
            results.selectExpr("block", "struct(n, shard, packet) AS tallies"),
            LARGE_VALUE_WRITE_OPTIONS,
        )

    def discard(self) -> None:
        for table in self.tables:
            table.folder.discard()


def split_into_passes(shards: int, max_passes: int) -> list[range]:
    """Split the shards into at most ``max_passes`` ranges, to be shuffled one at a time to limit disk usage."""
    pass_size = -(-shards // max_passes)
    return [
        range(start, min(start + pass_size, shards))
        for start in range(0, shards, pass_size)
    ]


def count_ngrams(
    model: int,
    words: np.ndarray,
    end_mask: np.ndarray,
    order: int,
    shards: int,
    shard_range: range,
) -> Columns:
    """Build count packets for the n-grams in ``shard_range`` that end at the word hashes flagged by ``end_mask``."""
    *_, hashes = _hash_ngrams(words, order)
    positions = np.flatnonzero(end_mask & _is_in_pass(hashes, shards, shard_range))
    suffix_words = [words[positions - lag] for lag in reversed(range(order - 1))]
    ngrams = _sum_by_hash(
        hashes[positions], [np.ones(len(positions), bool)], suffix_words
    )
    return _build_partial_packets(model, order, _COUNTS, ngrams, shards)


def aggregate_counts(packets: DataFrame, order: int, shards: int) -> Staged:
    """Aggregate packets into shard tables and partial packets for the next lower order.

    ``packets`` must include every packet for the shards it covers.
    """
    packets = packets.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY, "kind")
    return stage_and_release(
        map_batches(
            packets, _merge_shard_counts, COUNTS_SCHEMA, order=order, shards=shards
        ),
        LARGE_VALUE_WRITE_OPTIONS,
    )


def estimate_word_models(
    parts: Sequence[Staged], order: int, shards: int
) -> WordNgramModels:
    """Estimate models from the highest-order output of ``aggregate_counts``, then delete that staged input.

    Each order is aggregated from the distinct n-grams of the order above, of which only the tables are retained.
    """
    is_table, tables = F.col("kind") == _TABLE, []
    for n in range(order, 0, -1):
        df, input_parts = _union_parts(parts), parts
        # Unigrams are few enough to aggregate in a single pass.
        packets_by_pass = [
            _filter_to_pass(df.filter(~is_table), shard_range)
            for shard_range in split_into_passes(shards, MERGE_PASSES if n > 2 else 1)
        ]
        try:
            parts = [
                aggregate_counts(packets, order, shards) for packets in packets_by_pass
            ]
            tables.append(stage(df.filter(is_table), LARGE_VALUE_WRITE_OPTIONS))
        finally:
            for part in input_parts:
                part.folder.discard()
    tables += parts
    counts_of_counts = (
        _union_parts(tables)
        .groupBy("model", "n")
        .agg(F.array(*(F.sum(F.col("seen")[index]) for index in range(4))))
    )
    discounts = {
        (model, n): estimate_discounts(histogram)
        for model, n, histogram in counts_of_counts.collect()
    }
    return WordNgramModels(tables, discounts, order, shards)


def build_ngram_requests(
    block_id: int,
    model: int,
    words: np.ndarray,
    order: int,
    shards: int,
    shard_range: range,
) -> Iterator[Columns]:
    """Yield lookup request packets for the distinct n-grams of ``words``, of every order, in ``shard_range``."""
    for n, hashes in enumerate(_hash_ngrams(words, order)):
        packets = _split_into_packets(
            model,
            n,
            sorted_union(hashes.compress(_is_in_pass(hashes, shards, shard_range)))[
                None
            ],
            shards,
        )
        yield *packets, np.full(len(packets[0]), block_id)


def compute_word_bits(
    words: np.ndarray,
    spelling_bits: np.ndarray,
    lookup_results: pa.Array,
    discounts: Sequence[Sequence[float]],
    shards: int,
) -> np.ndarray:
    """Return each word's negative log2 probability given its context. ``discounts`` starts at order 1.

    The lowest order backs off to the word's spelling probability. That underflows for long words, so
    its backoff weight is tracked separately from the n-gram probability and the terms are added in log space.
    """
    results = lookup_results.to_pylist()
    scores = np.zeros(len(words))
    spelling_weights = np.ones(len(words))
    slices = [
        slice(start, start + SLICE_WORDS) for start in range(0, len(words), SLICE_WORDS)
    ]
    context_ranks = context_normalizers = context_backoffs = None
    for n, hashes in enumerate(_hash_ngrams(words, len(discounts))):
        ngram_ranks, shard_offsets = _rank_hashes(hashes, shards)
        num_contexts = shard_offsets[-1] if n < len(discounts) else 0
        discounted_counts = np.zeros(shard_offsets[-1])
        normalizers = np.zeros(num_contexts)
        backoffs = np.ones(num_contexts)
        for result in (result for result in results if result["n"] == n):
            hits, counts, *context_counters = unpack_matrix(result["packet"]).view(
                np.int64
            )
            hits += shard_offsets[result["shard"]]
            if n:
                discounted_counts[hits] = counts - np.array(
                    [0, *discounts[n - 1]]
                ).take(counts, mode="clip")
            if context_counters:
                totals, *successor_counts = context_counters
                discount_mass = sum(
                    discount * row
                    for discount, row in zip(discounts[n], successor_counts)
                )
                normalizers[hits] = (totals > 0) / np.maximum(totals, 1)
                backoffs[hits] = np.where(
                    totals > 0, discount_mass / np.maximum(totals, 1), 1
                )
        for chunk in slices if n else ():
            backoff = context_backoffs.take(context_ranks[chunk])
            spelling_weights[chunk] *= backoff
            scores[chunk] = scores[chunk] * backoff + discounted_counts.take(
                ngram_ranks[chunk]
            ) * context_normalizers.take(context_ranks[chunk])
        context_ranks = np.roll(ngram_ranks, 1)
        context_normalizers = normalizers
        context_backoffs = backoffs
        del ngram_ranks, discounted_counts
    with np.errstate(divide="ignore"):
        for chunk in slices:
            scores[chunk] = -np.logaddexp2(
                np.log2(scores[chunk]),
                np.log2(spelling_weights[chunk]) - spelling_bits[chunk],
            )
    return scores


def _union_parts(parts: Sequence[Staged]) -> DataFrame:
    return functools.reduce(DataFrame.union, (part.rows for part in parts))


def _filter_to_pass(packets: DataFrame, shard_range: range) -> DataFrame:
    return packets.filter(F.col("shard").between(shard_range[0], shard_range[-1]))


def _hash_ngrams(words: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 0 to ``order``. The sequence wraps around."""
    yield np.zeros(len(words), np.uint64)
    yield (hashes := words)
    for _ in range(order - 1):
        hashes = np.roll(hashes, 1)
        hashes *= _HASH_MULTIPLIER
        hashes += words
        yield hashes


def _get_shard_lower_bound(shard: int, shards: int) -> int:
    """Return a shard's lowest hash. Shards are hash ranges, so sorting by hash also sorts by shard."""
    return (shard << 64) // shards


def _is_in_pass(hashes: np.ndarray, shards: int, shard_range: range) -> np.ndarray:
    return (hashes >= _get_shard_lower_bound(shard_range.start, shards)) & (
        hashes <= _get_shard_lower_bound(shard_range.stop, shards) - 1
    )


def _get_shard_offsets(sorted_hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return each shard's start offset in ``sorted_hashes``, followed by the last shard's end offset."""
    lower_bounds = np.array(
        [_get_shard_lower_bound(shard, shards) for shard in range(shards)], np.uint64
    )
    return np.append(np.searchsorted(sorted_hashes, lower_bounds), len(sorted_hashes))


def _rank_hashes(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's zero-based dense rank and the shard offsets into the sorted distinct hashes."""
    sorted_hashes, sort_indices = sort_with_indices(hashes)
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    ranks = np.empty(len(hashes), np.int32)
    ranks[sort_indices] = np.cumsum(is_first, dtype=np.int32)
    del sort_indices
    return ranks - 1, _get_shard_offsets(sorted_hashes[is_first], shards)


def _sum_by_hash(
    hashes: np.ndarray, counters: Sequence[np.ndarray], words: Sequence[np.ndarray] = ()
) -> np.ndarray:
    """Group by hash and return a matrix whose rows are the sorted distinct hashes, summed counters and words."""
    hashes, sort_indices = sort_with_indices(hashes)
    offsets = run_offsets(hashes)
    result = np.empty((1 + len(counters) + len(words), len(offsets) - 1), np.uint64)
    first_indices = sort_indices.take(offsets[:-1])
    result[0] = hashes.take(offsets[:-1])
    for row, counter in enumerate(counters, 1):
        result[row] = segment_sums(counter.take(sort_indices), offsets)
    for row, word in enumerate(words, 1 + len(counters)):
        result[row] = word.take(first_indices)
    return result


def _split_into_packets(
    model: int, n: int, matrix: np.ndarray, shards: int, words: int = 0
) -> Columns:
    """Split a matrix into one packet per non-empty shard. The first row must hold sorted hashes."""
    offsets = _get_shard_offsets(matrix[0], shards)
    nonempty_shards = np.flatnonzero(np.diff(offsets))
    packets = [
        pack_matrix(matrix[:, offsets[shard] : offsets[shard + 1]], words)
        for shard in nonempty_shards
    ]
    return [model] * len(packets), [n] * len(packets), nonempty_shards, packets


def _build_partial_packets(
    model: int, n: int, packet_type: int, matrix: np.ndarray, shards: int
) -> Columns:
    packets = _split_into_packets(
        model, n, matrix, shards, words=n - 1 if packet_type == _COUNTS else 0
    )
    return *packets, [packet_type] * len(packets[0]), [None] * len(packets[0])


def _group_by_shard(batches: Batches) -> Iterable[tuple[tuple, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, lambda row: tuple(row[name] for name in _SHARD_KEY))


def _sum_packets(rows: Iterable[dict], num_counters: int) -> np.ndarray:
    """Sum packets by hash, merging incrementally to save memory because every producer emits the frequent n-grams."""

    def merge_buffer(buffer: list[np.ndarray]) -> np.ndarray:
        matrix = np.hstack(buffer)
        buffer.clear()
        return _sum_by_hash(
            matrix[0], matrix[1 : 1 + num_counters], matrix[1 + num_counters :]
        )

    buffer, num_pending = [], 0
    for row in rows:
        if num_pending >= MERGE_BATCH_NGRAMS:
            buffer, num_pending = [merge_buffer(buffer)], 0
        buffer.append(unpack_matrix(row["packet"]))
        num_pending += buffer[-1].shape[1]
    return merge_buffer(buffer)


def _merge_shard_counts(batches: Batches, order: int, shards: int) -> Iterator[Columns]:
    """Yield each shard's table and its partial counts for the next lower order."""
    for (model, n, shard), rows in _group_by_shard(batches):
        ngrams, contexts = np.zeros((2, 0), np.uint64), np.zeros(
            (_NUM_COUNTERS, 0), np.uint64
        )
        for packet_type, group in itertools.groupby(rows, lambda row: row["kind"]):
            if packet_type == _COUNTS:
                ngrams = _sum_packets(group, 1)
            else:
                contexts = _sum_packets(group, _NUM_COUNTERS - 1)
        counts_of_counts = [
            np.count_nonzero(ngrams[1] == count) for count in (1, 2, 3, 4)
        ]
        yield [model], [n], [shard], [
            pack_matrix(ngrams[:2] if n == order else _table(ngrams, contexts))
        ], [_TABLE], [counts_of_counts]
        if ngrams.size:
            yield from _count_lower_order_ngrams(model, n, ngrams, shards)


def _table(ngrams: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    hashes = sorted_union(ngrams[0], contexts[0])
    table = np.zeros((1 + _NUM_COUNTERS, len(hashes)), np.uint64)
    table[0] = hashes
    for source, target in ((ngrams[:2], table[1:2]), (contexts, table[2:])):
        target[
            :,
            (
                np.searchsorted(hashes, source[0])
                if source.shape[1] < len(hashes)
                else slice(None)
            ),
        ] = source[1:]
    return table


def _count_lower_order_ngrams(
    model: int, n: int, ngrams: np.ndarray, shards: int
) -> Iterator[Columns]:
    """Yield partial packets for order ``n - 1``.

    Each n-gram adds one to its suffix's continuation count and contributes its count to its context's counters.
    """
    hashes, counts, *words = ngrams
    context_hashes = np.zeros_like(hashes)
    if words:
        suffix_hashes = functools.reduce(
            lambda acc, word: acc * _HASH_MULTIPLIER + word, words
        )
        yield _build_partial_packets(
            model,
            n - 1,
            _COUNTS,
            _sum_by_hash(suffix_hashes, [counts > 0], words[1:]),
            shards,
        )
        context_hashes = (hashes - words[-1]) * pow(_HASH_MULTIPLIER, -1, 2**64)
    yield _build_partial_packets(
        model,
        n - 1,
        _CONTEXTS,
        _sum_by_hash(context_hashes, [counts, counts == 1, counts == 2, counts > 2]),
        shards,
    )


def _lookup_ngrams(batches: Batches) -> Iterator[Columns]:
    """Yield a packet per request with matches: the matched n-grams' indices in the request, then their counters."""
    for (model, n, shard), rows in _group_by_shard(batches):
        table = None
        for row in rows:
            if row["block"] is None:
                table = unpack_matrix(row["packet"])
            elif table is not None:
                (requested_hashes,) = unpack_matrix(row["packet"])
                positions = np.searchsorted(table[0, :-1], requested_hashes)
                if len(
                    hits := np.flatnonzero(table[0].take(positions) == requested_hashes)
                ):
                    matches = table.take(positions[hits], axis=1)
                    matches[0] = hits
                    yield [model], [n], [shard], [pack_matrix(matches)], [row["block"]]
