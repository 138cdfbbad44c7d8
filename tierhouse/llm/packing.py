"""Pack documents, in order, into fixed-length token sequences, minimizing padding and cut penalties."""

import os
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.llm.arrays import (
    to_binary_array,
    parent_indices_at,
    ranges,
    sorted_union,
)
from tierhouse.llm.shards import SHARD_BYTES
from tierhouse.llm.tasks import Batches, Columns, rebatch_by_size, map_batches
from tierhouse.llm.tokens import unpack_token_ids, tokenize_in_order

PLANNING_BATCH_BYTES = 2**23
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class CutPenalties:
    """Cost of each type of cut, measured in padding tokens. Cuts at document boundaries have no penalty.

    A sentence longer than ``truncation_step`` tokens may also be cut at each multiple of that step.
    """

    between_sentences: int = 16
    within_sentence: int = 128
    truncation_step: int = 128


def pack(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    length: int = 4096,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per document piece.

    Each document is tokenized and terminated with ``end_id``. Sorting the pieces by ``sequence_id`` and
    ``offset`` reproduces all documents in ``doc_id`` order. ``start`` is the piece's token offset within
    its document, and ``ids`` holds its token ids as little-endian uint32 values. Sequence ids are
    deterministic and increasing, with a gap after each shard.

    Token ids are shuffled once, into shards. Cuts minimize the sum of padding and penalties within each
    batch of a few million tokens. Each batch starts a new sequence.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Duplicate
    rows are all packed. Rows with the same ``doc_id`` are ordered by text hash, and null ids sort last.
    When cuts tie on cost, the later one is chosen. Other columns are ignored, and empty input produces
    empty output.
    """
    if length < 1 or penalties.truncation_step < 1:
        raise ConfigError(
            "the sequence length and the truncation step must be positive"
        )
    tokens = tokenize_in_order(
        docs, tokenizer_path, end_id, shard_bytes, sentences=True
    )
    return map_batches(
        tokens, _pack_shard, PIECE_SCHEMA, length=length, penalties=penalties
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Concatenate pieces into training sequences, with ``ids`` padded to ``length`` and each piece's start offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, F.lit(4 * length), F.lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the cuts from ascending ``positions`` that minimize padding plus penalties.

    The first and last positions are always selected. A window from i to j costs
    ``length - (positions[j] - positions[i]) + penalties[j]``. Tracking cost plus position makes the
    optimum at j the minimum over all reachable i plus a constant. A monotonic queue provides that
    sliding-window minimum in constant time.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _pack_shard(
    batches: Batches, length: int, penalties: CutPenalties
) -> Iterator[Columns]:
    sequences_emitted = 0
    for batch in rebatch_by_size(batches, "ids", PLANNING_BATCH_BYTES):
        ids, doc_offsets = unpack_token_ids(batch)
        ends = batch["sentence_ends"]
        sentence_ends = ends.flatten().to_numpy() + np.repeat(
            doc_offsets[:-1], ends.value_lengths().to_numpy()
        )
        positions, costs = _find_candidate_cuts(
            doc_offsets, sentence_ends, length, penalties
        )
        cuts = np.array(find_optimal_cuts(positions.tolist(), costs.tolist(), length))

        piece_bounds = sorted_union(cuts, doc_offsets)
        starts = piece_bounds[:-1]
        doc_indices = parent_indices_at(starts, doc_offsets)
        sequence_indices = parent_indices_at(starts, cuts)
        yield (
            batch["key"].field("doc_id").take(doc_indices),
            starts - doc_offsets[doc_indices],
            np.diff(piece_bounds),
            np.diff(doc_offsets)[doc_indices],
            (batch["shard"][0].as_py() << 32) + sequences_emitted + sequence_indices,
            starts - cuts[sequence_indices],
            to_binary_array(ids, piece_bounds),
        )
        sequences_emitted += len(cuts) - 1


def _find_candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    length: int,
    penalties: CutPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions, at most ``length`` apart, and the penalty for each."""
    boundaries = sorted_union(doc_offsets, sentence_ends)
    step = min(penalties.truncation_step, length)
    counts = (np.diff(boundaries) - 1) // step
    mid_sentence_cuts = np.repeat(boundaries[:-1], counts) + step * ranges(
        np.ones_like(counts), counts
    )
    positions = sorted_union(boundaries, mid_sentence_cuts)
    costs = np.full(len(positions), penalties.between_sentences)
    costs[np.searchsorted(positions, mid_sentence_cuts)] = penalties.within_sentence
    costs[np.searchsorted(positions, doc_offsets)] = 0
    return positions, costs
