"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near-duplicates.

1. Texts with identical shingle sets are counted and deduplicated to their minimum key.
2. Representatives that share a MinHash band are partitioned into tiles of bounded size.
3. Within a tile, Bayesian pruning drops the pairs that are unlikely to reach the threshold. Only the
   texts in the remaining candidate pairs are fetched, once per tile.
4. Candidate pairs are verified against the full shingle sets. Each tile emits one link count and one
   edge per text, so the pairs themselves are never shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from tierhouse.llm.bayes_pruning import (
    HASHES,
    SimilarityConfig,
    shingle_sets,
    minhash_signatures,
)
from tierhouse.llm.components import connected_components, find_local_roots
from tierhouse.llm.documents import KEY_TYPE, select_keyed_text, exclude_keys
from tierhouse.llm.skew import aggregate_for_skew_join
from tierhouse.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    map_batches,
    chunk_by_group,
)
from tierhouse.llm.tiles import (
    TEXTS_PER_PART,
    Tiling,
    partition_by_tile,
    find_candidate_pairs,
)
from tierhouse.scratch import stage


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other similar rows) for each row.

    Two rows are linked if their similarity is at or above the threshold. A class is a connected
    component of linked rows, identified by its minimum ``doc_id``. Text is lowercased and split on
    whitespace. There are no false positives, and ``similarity.tolerance`` bounds the probability of
    missing a link.

    Exact duplicates add no extra cost. Neither do texts within half the maximum distance of a common
    pivot: Jaccard distance satisfies the triangle inequality, so they are all linked. The rest of a
    large group is compared pairwise, distributed across tasks.

    A text shorter than one shingle is linked to texts with the same words. Null, empty and blank texts
    are linked to each other. Long texts are not truncated. Duplicate rows are linked and each produces
    an output row, as do rows with null ids. ``class_id`` is null only if every id in the class is null.
    Other columns are ignored, and empty input produces empty output.
    """
    classes = _assign_classes(
        docs, similarity, part_texts, core_similarity=(1 + similarity.threshold) / 2
    )
    return classes.selectExpr(
        "key.doc_id AS doc_id", "root.doc_id AS class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Keep one row per class of ``similarity_classes``: the one with the minimum ``doc_id``, with all columns.

    Exact link counts are not needed here, so texts linked to the same pivot are not compared further.
    """
    classes = _assign_classes(
        docs, similarity, part_texts, core_similarity=similarity.threshold
    )
    return exclude_keys(
        docs,
        classes.filter("key != root"),
        once=classes.filter("key = root AND n_links > 0"),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Return each similar pair of distinct shingle sets once, as each set's minimum ``doc_id`` and their ``jaccard``."""
    with _stage_candidates(
        docs, similarity, part_texts, core_similarity=None
    ) as candidates:
        schema = f"one {KEY_TYPE}, other {KEY_TYPE}, jaccard double"
        pairs = stage(
            map_batches(
                candidates.tiles, _find_tile_pairs, schema, similarity=similarity
            )
        ).rows
    return pairs.selectExpr(
        "least(one, other).doc_id AS left_id",
        "greatest(one, other).doc_id AS right_id",
        "jaccard",
    )


def _assign_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    part_texts: int,
    core_similarity: float,
) -> DataFrame:
    """Return each row's ``key``, its class's ``root`` key and ``n_links``, which includes all other rows in its core."""
    with _stage_candidates(docs, similarity, part_texts, core_similarity) as (
        sketches,
        sets,
        cores,
        tiles,
    ):
        schema = f"node {KEY_TYPE}, root {KEY_TYPE}, n_links bigint"
        tile_edges = map_batches(tiles, _summarise_tiles, schema, similarity=similarity)
        with (
            stage(tile_edges.union(_summarise_cores(cores, sets))) as edges,
            connected_components(edges.rows.select("node", "root")) as components,
        ):
            degrees = edges.rows.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            set_classes = sets.join(degrees, "node", "left").join(
                components.rows, "node", "left"
            )
            set_classes = set_classes.selectExpr(
                "set_id",
                "coalesce(root, node) AS root",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
            )
            return stage(
                sketches.join(set_classes, "set_id").select("key", "root", "n_links")
            ).rows


class _Candidates(NamedTuple):
    """Per-row sketches, distinct shingle sets, cores, and tiles holding the texts that remain after pruning."""

    sketches: DataFrame
    sets: DataFrame
    cores: DataFrame
    tiles: DataFrame


@contextmanager
def _stage_candidates(
    docs: DataFrame,
    similarity: SimilarityConfig,
    part_texts: int,
    core_similarity: float | None,
) -> Iterator[_Candidates]:
    texts = select_keyed_text(docs)
    schema = f"key {KEY_TYPE}, set_id binary, size int, signature binary"
    dedup_aggs = F.min("key").alias("node"), F.count("*").alias("copies")
    with (
        stage(
            map_batches(texts, _compute_sketches, schema, similarity=similarity)
        ) as sketches,
        stage(
            sketches.rows.groupBy("set_id", "size", "signature").agg(*dedup_aggs)
        ) as sets,
    ):
        tiling = Tiling(
            texts.withColumnRenamed("key", "node"), sets.rows, similarity, part_texts
        )
        with tiling.members() as members:
            cores = tiling.cores(members, core_similarity)
            tile_assignments = tiling.seats(members, cores)
        with tile_assignments:
            yield _Candidates(
                sketches.rows,
                sets.rows,
                cores,
                partition_by_tile(tiling.with_texts(tile_assignments)),
            )


def _summarise_cores(cores: DataFrame, sets: DataFrame) -> DataFrame:
    members = cores.join(sets.select("node", "copies"), "node")
    totals = aggregate_for_skew_join(members, "pivot", F.sum("copies").alias("total"))
    return members.join(totals, "pivot").selectExpr(
        "node", "pivot AS root", "total - copies AS n_links"
    )


def _compute_sketches(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for chunk in chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        set_ids = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        signatures = to_binary_array(
            minhash_signatures(shingles, offsets).ravel(),
            HASHES * np.arange(len(offsets)),
        )
        yield chunk["key"], set_ids, np.diff(offsets), signatures


def _verified(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles with the row indices and exact Jaccard similarity of each verified pair."""
    for batch in chunk_by_group(batches, "tile", "text", CHUNK_BYTES):
        sets = [
            shingle_sets(chunk["text"], similarity.shingle_words)
            for chunk in chunks([batch])
        ]
        encoded = pa.array(
            np.concatenate([shingles for shingles, _ in sets])
        ).dictionary_encode()
        sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        shingles, offsets = encoded.indices.to_numpy(), lengths_to_offsets(sizes)

        left, right = find_candidate_pairs(batch, similarity)
        pair_offsets = np.searchsorted(left, np.arange(len(batch) + 1))
        overlap = np.zeros(len(left), np.int64)
        last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)
        for row in np.flatnonzero(np.diff(pair_offsets)).tolist():
            pairs = slice(pair_offsets[row], pair_offsets[row + 1])
            last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
            right_shingles = shingles.take(
                ranges(offsets[right[pairs]], sizes[right[pairs]])
            )
            overlap[pairs] = segment_sums(
                last_seen_row.take(right_shingles) == row,
                lengths_to_offsets(sizes[right[pairs]]),
            )
        jaccard = overlap / (sizes[left] + sizes[right] - overlap)
        is_match = jaccard >= similarity.threshold
        yield batch, left[is_match], right[is_match], jaccard[is_match]


def _find_tile_pairs(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch, left, right, jaccard in _verified(batches, similarity):
        yield batch["node"].take(left), batch["node"].take(right), jaccard


def _summarise_tiles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch, left, right, _ in _verified(batches, similarity):
        copies = batch["copies"].to_numpy()
        n_rows = len(batch)
        n_links = (
            np.bincount(left, copies[right], n_rows)
            + np.bincount(right, copies[left], n_rows)
        ).astype(np.int64)
        linked = np.flatnonzero(n_links)
        yield batch["node"].take(linked), batch["node"].take(
            find_local_roots(n_rows, left, right)[linked]
        ), n_links[linked]
