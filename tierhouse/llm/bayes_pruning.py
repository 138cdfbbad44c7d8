"""MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierhouse.errors import ConfigError
from tierhouse.llm.arrays import (
    hash_multipliers,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)
from tierhouse.llm.words import Words, not_space, sequence_hashes

HASHES = 128
HASHES_PER_ROUND = 32

_MINHASH_SEED = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``tolerance`` bounds two false-negative probabilities: that a pair at the threshold shares no LSH band,
    and that a pair pruned by signature comparison actually meets the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ConfigError(
                "shingles need a word, and threshold and tolerance must lie between 0 and 1"
            )
        if self.miss_chance(1) > self.tolerance:
            raise ConfigError(
                f"{HASHES} hashes cannot find pairs at so low a threshold within the tolerance"
            )

    def miss_chance(self, band_width: int) -> float:
        return (1 - self.threshold**band_width) ** (HASHES // band_width)

    @property
    def band_hashes(self) -> int:
        """The largest band width that satisfies the tolerance. Wider bands produce fewer false positives."""
        return next(
            width for width in (8, 4, 2, 1) if self.miss_chance(width) <= self.tolerance
        )


def posterior(matches: int, compared: int, threshold: float) -> float:
    """Return the probability that the similarity meets the threshold, given the matches so far and a uniform prior.

    The posterior distribution is Beta(matches + 1, mismatches + 1), whose tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@functools.cache
def least_matches(compared: int, similarity: SimilarityConfig) -> int:
    """Return the minimum number of matches needed for a pair's posterior to reach the tolerance."""
    passing_counts = (
        m
        for m in range(compared)
        if posterior(m, compared, similarity.threshold) >= similarity.tolerance
    )
    return next(passing_counts, compared)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Short texts are padded to a single shingle."""
    words = Words(texts, not_space)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], lengths)] = words.hashes
    counts = np.diff(padded_offsets) - shingle_words + 1
    shingles = sequence_hashes(padded, range(shingle_words))[
        ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    run_bounds = run_offsets(parent_indices(offsets), shingles)
    return shingles[run_bounds[:-1]], np.searchsorted(run_bounds, offsets)


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one signature row per set: the low 16 bits of its minimum under each of ``HASHES`` permutations."""
    values = (shingles >> 32).astype(np.uint32)
    factors = hash_multipliers(HASHES, _MINHASH_SEED).astype(np.uint32)
    return np.column_stack(
        [np.minimum.reduceat(values * factor, offsets[:-1]) for factor in factors]
    ).astype("<u2")


def prune_candidate_pairs(
    pairs: np.ndarray,
    signatures: np.ndarray,
    bands: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Compare signatures in rounds, pruning the pairs of rows that are unlikely to meet the threshold.

    ``bands`` holds the LSH band that each row was bucketed by. Pairs that also match in an earlier band
    are dropped too, so each pair is processed only once across all tasks.
    """
    width = similarity.band_hashes
    matches = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, HASHES, HASHES_PER_ROUND):
        round_hashes = np.ascontiguousarray(
            signatures[:, start : start + HASHES_PER_ROUND]
        )
        mismatches = round_hashes.take(pairs[0], axis=0) != round_hashes.take(
            pairs[1], axis=0
        )
        matches += HASHES_PER_ROUND - np.bitwise_count(mismatches.view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )
        is_earlier_band = (
            np.arange(start // width, (start + HASHES_PER_ROUND) // width)
            < bands[pairs[0], None]
        )
        matched_earlier = ((mismatches.view(f"u{width}") == 0) & is_earlier_band).any(
            axis=1
        )
        keep_mask = ~matched_earlier & (
            matches >= least_matches(start + HASHES_PER_ROUND, similarity)
        )
        pairs = pairs[:, keep_mask]
        matches = matches[keep_mask]
    return pairs
