"""Text fingerprinting with improved consistent weighted sampling (Ioffe, 2010).

Each text is treated as a set of weighted terms: its lowercased words, each with weight ``1 + ln(occurrences)``.
The probability that two fingerprints match in a given sample equals the generalised Jaccard similarity of
the weights, ``sum(min) / sum(max)``, plus a 1 in 65,536 chance of a hash collision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.columns import let
from tierhouse.llm.arrays import mix64, hash_multipliers, split_by_size, run_offsets
from tierhouse.llm.documents import sanitize_text
from tierhouse.llm.tasks import CHUNK_BYTES, prepare_workers, estimate_row_sizes
from tierhouse.llm.words import Words, letter_or_digit

SAMPLES = 128

_SAMPLE_SEED = 3


def fingerprint_documents(docs: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each input row, in a single pass without a shuffle.

    A fingerprint depends only on the full, untruncated text, so identical texts get identical fingerprints.
    Texts with no words, including null and empty ones, get an all-zero fingerprint. Duplicate rows and null
    ids each produce an output row. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id",
        fingerprint(docs.sparkSession, "text", num_samples).alias("fingerprint"),
    )


def fingerprint(
    spark: SparkSession, text: Column | str, num_samples: int = SAMPLES
) -> Column:
    """Compute the fingerprint of a text column, encoded as four hexadecimal digits per sample."""
    prepare_workers(spark)

    @F.arrow_udf("string")
    def weighted_samples(texts: pa.Array) -> pa.Array:
        chunks = (
            _weighted_minhash(texts[chunk_slice], num_samples)
            for chunk_slice in split_by_size(estimate_row_sizes(texts), CHUNK_BYTES)
        )
        return pa.array(
            [signature.tobytes().hex() for chunk in chunks for signature in chunk],
            pa.string(),
        )

    return weighted_samples(sanitize_text(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""

    def match_fraction(pair: Column) -> Column:
        left, right = pair["one"], pair["other"]
        positions = F.sequence(F.lit(1), F.length(left), F.lit(2))
        matches = F.filter(
            positions,
            lambda pos: F.substring(left, pos, 2) == F.substring(right, pos, 2),
        )
        return F.when(
            F.length(left) == F.length(right), 2 * F.size(matches) / F.length(left)
        )

    return let(
        F.struct(F.unhex(first).alias("one"), F.unhex(second).alias("other")),
        match_fraction,
    )


def _weighted_minhash(texts: pa.Array, num_samples: int) -> np.ndarray:
    """Compute one signature row per text. Draws for each distinct (term, weight) pair are shared across texts."""
    words = Words(texts, letter_or_digit)
    terms = pa.array(words.hashes).dictionary_encode()
    occurrences = np.sort(words.texts << 32 | terms.indices.to_numpy())
    bounds = run_offsets(occurrences)
    text_indices = occurrences[bounds[:-1]] >> 32
    term_indices = occurrences[bounds[:-1]] & (2**32 - 1)
    weighted_terms, inverse_indices = np.unique(
        np.diff(bounds) << 32 | term_indices, return_inverse=True
    )
    hashes = terms.dictionary.to_numpy()[weighted_terms & (2**32 - 1)]
    seeds = hashes.astype(np.uint32)
    log_weights = np.log1p(np.log(weighted_terms >> 32)).astype(np.float32)

    text_starts = run_offsets(text_indices)[:-1]
    indices = np.arange(len(weighted_terms))
    signatures = np.zeros((len(texts), num_samples), ">u2")
    for sample, factors in enumerate(
        hash_multipliers(5 * num_samples, _SAMPLE_SEED)
        .astype(np.uint32)
        .reshape(num_samples, 5)
    ):
        ranks, levels = _draw_sample(seeds, log_weights, factors)
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum rank and its index.
        packed_ranks = ranks.view(np.int32).astype(np.int64) << 32 | indices
        argmins = np.minimum.reduceat(
            packed_ranks.take(inverse_indices), text_starts
        ) & (2**32 - 1)
        signatures[text_indices[text_starts], sample] = (
            mix64(hashes[argmins] + levels[argmins].astype(np.uint64) + factors[0])
            >> 48
        )
    return signatures


def _draw_sample(
    seeds: np.ndarray, log_weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's rank and level for one sample. Random draws depend on the term, not its weight.

    ``step`` and ``scale`` follow Gamma(2, 1), sampled as the negative log of the product of two uniform variates.
    """
    uniform = [
        (seeds * factor >> 8 | 1).view(np.int32).astype(np.float32) * 2.0**-24
        for factor in factors
    ]
    step = -np.log(uniform[0] * uniform[1])
    scale = -np.log(uniform[2] * uniform[3])
    shift = uniform[4]
    levels = np.floor(log_weights / step + shift)
    return scale * np.exp(step * (shift - levels - 1)), levels
