"""Exact substring deduplication across a corpus using sparse suffix arrays.

A window is a substring of ``length`` bytes. Its anchor (minimizer) is the shorter substring within it
that has the smallest hash, so identical windows have the same anchor at the same offset. Consecutive
windows usually share an anchor and are merged into a segment. Only segments with a repeated anchor are
shuffled, partitioned by anchor. Each task sorts the suffixes that start at its anchors and the reversed
prefixes that end there. Two windows are identical if and only if, in both sort orders, they fall in the
same run of entries with a long enough common prefix. Hashes only select candidates; removal is always
based on a byte comparison.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.llm import arrays
from tierhouse.llm.deep_shallow import common_prefix, sort_suffixes
from tierhouse.llm.documents import KEY_TYPE, select_keyed_text
from tierhouse.llm.skew import aggregate_for_skew_join
from tierhouse.llm.tasks import Batches, Columns, chunks, map_batches, chunk_by_group
from tierhouse.scratch import stage

MAX_BUCKET_SEGMENTS = 50_000
SORT_BATCH_BYTES = 2**21
MAX_CACHED_SEGMENTS = 100_000

_SPAN_SCHEMA = "start bigint, end bigint"


def remove_repeats(
    docs: DataFrame, length: int = 200, max_bucket_segments: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings
    never cross document boundaries. Each output row has ``doc_id``, ``n_bytes``, ``removed`` (maximal UTF-8
    byte spans, end exclusive) and ``kept``, which is binary because a span can end inside a character.

    To avoid skew, only one copy of each identical text is searched, windows whose anchor has more than
    ``max_bucket_segments`` occurrences are partitioned by their own hash instead, and each task emits the
    content of a frequent segment only twice.

    Null texts are treated as empty. Texts shorter than ``length`` are unchanged, and long texts are searched
    in full. Duplicate rows count as repeats of each other and each produce an output row, as do rows with
    null ids. Other columns are ignored. Empty input gives empty output.
    """
    if length < 1:
        raise ConfigError("the length of a repeat must be positive")
    texts = select_keyed_text(docs)
    duplicates = _find_exact_duplicates(texts, length)
    deduplicated = texts.join(duplicates.filter("key != first_key"), "key", "left_anti")
    candidates = texts.join(
        _find_repeated_anchors(deduplicated, length, max_bucket_segments), "key"
    )

    schema = (
        f"bucket bigint, key {KEY_TYPE}, {_SPAN_SCHEMA}, anchor int, segment binary"
    )
    # Sort so that a retried task emits the same two occurrences even if its rows arrive in a different order.
    segments = map_batches(
        candidates.sortWithinPartitions("key"), _extract_segments, schema, length=length
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    spans = map_batches(
        buckets, _find_repeated_spans, f"key {KEY_TYPE}, {_SPAN_SCHEMA}", length=length
    )
    spans = spans.unionByName(
        duplicates.selectExpr("key", "0L AS start", "n_bytes AS end")
    )

    spans_by_key = spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = f"doc_id bigint, n_bytes bigint, removed array<struct<{_SPAN_SCHEMA}>>, kept binary"
    return map_batches(texts.join(spans_by_key, "key", "left"), _remove_spans, schema)


def _find_exact_duplicates(texts: DataFrame, length: int) -> DataFrame:
    """Return the keys of duplicate texts of at least ``length`` bytes, each with the smallest key in its duplicate group."""
    digests = texts.selectExpr(
        "key",
        "unhex(sha2(text, 256)) AS digest",
        "bigint(octet_length(text)) AS n_bytes",
    )
    with stage(digests.filter(F.col("n_bytes") >= length)) as eligible:
        first_key = F.min("key").alias("first_key")
        copy_count = F.count("*").alias("copies")
        duplicate_groups = aggregate_for_skew_join(
            eligible.rows, "digest", first_key, copy_count
        ).filter("copies > 1")
        return stage(
            eligible.rows.join(duplicate_groups, "digest")
            .select("key", "first_key", "n_bytes")
            .distinct()
        ).rows


def _find_repeated_anchors(
    texts: DataFrame, length: int, max_bucket_segments: int
) -> DataFrame:
    """Return each key's repeated anchor hashes, and the skewed subset with more than ``max_bucket_segments`` occurrences."""
    anchors = map_batches(
        texts, _extract_anchors, f"key {KEY_TYPE}, hashes array<bigint>", length=length
    )
    counts = aggregate_for_skew_join(
        anchors.select(F.explode("hashes").alias("hash")),
        "hash",
        F.count("*").alias("count"),
    )
    doc_anchors = anchors.select(
        "key", F.explode(F.array_distinct("hashes")).alias("hash")
    )
    repeated = doc_anchors.join(counts.filter("count > 1"), "hash")
    skewed_hash = F.when(F.col("count") > max_bucket_segments, F.col("hash"))
    return repeated.groupBy("key").agg(
        F.collect_set("hash").alias("recurring"),
        F.collect_set(skewed_hash).alias("crowded"),
    )


def _get_anchor_length(length: int) -> int:
    return -(-length // 3)


class _Segments:
    """Segments of a batch of texts. ``starts``, ``ends`` and ``anchors`` are byte offsets into ``data``."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = arrays.unpack(texts)
        anchor_length = _get_anchor_length(length)
        num_hashes = len(self.data) + length - anchor_length
        rolling_hash = arrays.RollingHash(
            np.concatenate((self.data, np.zeros(length, np.uint8)))
        )
        hashes = rolling_hash.between(
            slice(0, num_hashes), slice(anchor_length, num_hashes + anchor_length)
        )
        anchor_positions = _sliding_argmin(hashes, length - anchor_length + 1)

        window_limits = np.maximum(self.offsets[1:] - length + 1, self.offsets[:-1])
        bounds = arrays.sorted_union(
            arrays.run_offsets(anchor_positions), self.offsets, window_limits
        )
        starts, stops = bounds[:-1], bounds[1:]
        text_indices = arrays.parent_indices_at(starts, self.offsets)
        in_bounds = starts < window_limits[text_indices]
        self.texts = text_indices[in_bounds]
        self.starts = starts[in_bounds]
        self.ends = stops[in_bounds] + length - 1
        self.anchors = anchor_positions[self.starts].astype(np.int64)
        self.hashes = hashes[self.anchors].view(np.int64)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``window_size`` hashes."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _extract_anchors(batches: Batches, length: int) -> Iterator[Columns]:
    for chunk in chunks(batches):
        segments = _Segments(chunk["text"], length)
        yield chunk["key"], arrays.to_list_array(
            segments.hashes, np.searchsorted(segments.texts, np.arange(len(chunk) + 1))
        )


def _extract_segments(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield segments with a repeated anchor. Those already emitted twice are known duplicates, so only their spans are emitted."""
    seen_counts: dict[bytes, int] = {}
    for chunk in chunks(batches):
        segments = _Segments(chunk["text"], length)
        candidates, duplicate_spans = [], []
        for bucket, start, anchor, content in _iter_candidates(segments, chunk, length):
            seen_counts[content] = count = seen_counts.get(content, 0) + 1
            if count <= 2:
                candidates.append(
                    (bucket, start, start + len(content), anchor, content)
                )
            elif duplicate_spans and start < duplicate_spans[-1][1]:
                duplicate_spans[-1][1] = start + len(content)
            else:
                duplicate_spans.append([start, start + len(content)])
        if len(seen_counts) > MAX_CACHED_SEGMENTS:
            seen_counts = {
                content: 2 for content, count in seen_counts.items() if count > 2
            }

        if candidates:
            buckets, starts, ends, anchors, contents = zip(*candidates)
            text_indices = arrays.parent_indices_at(starts, segments.offsets)
            text_starts = segments.offsets[text_indices]
            yield buckets, chunk["key"].take(
                text_indices
            ), starts - text_starts, ends - text_starts, anchors, contents
        if duplicate_spans:
            starts, ends = np.array(duplicate_spans).T
            text_indices, starts, ends = arrays.merge_spans(
                arrays.parent_indices_at(starts, segments.offsets), starts, ends
            )
            keys = chunk["key"].take(text_indices)
            text_starts = segments.offsets[text_indices]
            nulls = [None] * len(text_indices)
            yield keys.field(
                "text_hash"
            ), keys, starts - text_starts, ends - text_starts, nulls, nulls


def _iter_candidates(
    segments: _Segments, chunk: pa.RecordBatch, length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (bucket, start, anchor offset, content) per candidate segment, or per window if the anchor is skewed."""
    data = segments.data.tobytes()
    repeated_mask, skewed_mask = (
        np.isin(segments.hashes, chunk[name].flatten())
        for name in ("recurring", "crowded")
    )
    rows = np.column_stack(
        (segments.hashes, segments.starts, segments.ends, segments.anchors, skewed_mask)
    )[repeated_mask]
    for bucket, start, end, anchor, is_skewed in map(np.ndarray.tolist, rows):
        if is_skewed:
            for position in range(start, end - length + 1):
                window = data[position : position + length]
                yield xxhash.xxh3_64_intdigest(
                    window
                ) >> 1, position, anchor - position, window
        else:
            yield bucket, start, anchor - start, data[start:end]


def _find_repeated_spans(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield the repeated spans in each bucket. Identical segments are repeated in full, so only one copy needs sorting."""
    for batch in chunk_by_group(batches, "bucket", "segment", SORT_BATCH_BYTES):
        yield batch.filter(batch["segment"].is_null()).select(
            ["key", "start", "end"]
        ).columns
        batch = batch.filter(batch["segment"].is_valid())
        content_ids = batch["segment"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        bucket_sizes = np.diff(
            arrays.run_offsets(batch["bucket"].to_numpy()[first_indices])
        )
        candidate_ids = np.flatnonzero(np.repeat(bucket_sizes, bucket_sizes) > 1)
        candidates = batch.take(first_indices[candidate_ids])

        starts, ends = np.zeros((2, len(first_indices)), np.int64)
        segments = candidates["segment"].to_numpy(zero_copy_only=False)
        anchors = candidates["anchor"].to_numpy()
        starts[candidate_ids], ends[candidate_ids] = _find_shared_spans(
            segments, anchors, length
        )
        segment_starts = batch["start"].to_numpy()
        is_duplicate = counts[content_ids] > 1
        starts = np.where(
            is_duplicate, segment_starts, segment_starts + starts[content_ids]
        )
        ends = np.where(
            is_duplicate, batch["end"].to_numpy(), segment_starts + ends[content_ids]
        )
        matched_rows = np.flatnonzero(ends > starts)
        yield batch["key"].take(matched_rows), starts[matched_rows], ends[matched_rows]


def _find_shared_spans(
    segments: Sequence[bytes], anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's span of windows shared with another segment. They all overlap at the anchor, so it is contiguous."""
    anchor_length = _get_anchor_length(length)
    forward = _SuffixArray(
        [segment[anchor:] for segment, anchor in zip(segments, anchors.tolist())]
    )
    backward = _SuffixArray(
        [
            segment[anchor + anchor_length - 1 :: -1]
            for segment, anchor in zip(segments, anchors.tolist())
        ]
    )
    starts, ends = np.zeros((2, len(segments)), np.int64)
    for offset in range(length - anchor_length + 1):
        rows = np.flatnonzero(
            (forward.longest_match >= length - offset)
            & (backward.longest_match >= offset + anchor_length)
        )
        window_ids = forward.groups(length - offset, rows) * (
            len(segments) + 1
        ) + backward.groups(offset + anchor_length, rows)
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        rows = rows[counts[inverse] > 1]
        starts[rows] = anchors[rows] - offset
        ends[rows] = np.maximum(ends[rows], starts[rows] + length)
    return starts, ends


class _SuffixArray:
    """Suffix ranks and the longest common prefix (LCP) array, which compares each sorted suffix with its predecessor."""

    def __init__(self, suffixes: list[bytes]):
        order = sort_suffixes(suffixes)
        sorted_suffixes = [suffixes[index] for index in order]
        self._ranks = np.argsort(order)
        self._shared = np.array(
            [0, *map(common_prefix, sorted_suffixes, sorted_suffixes[1:]), 0]
        )
        self.longest_match = np.maximum(
            self._shared[self._ranks], self._shared[self._ranks + 1]
        )

    def groups(self, prefix_length: int, rows: np.ndarray) -> np.ndarray:
        """Return a group id per row. Suffixes with the same first ``prefix_length`` bytes get the same id."""
        return np.cumsum(self._shared < prefix_length)[self._ranks[rows]]


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for chunk in chunks(batches):
        data, offsets = arrays.unpack(chunk["text"])
        spans = chunk["spans"].flatten()
        text_indices = np.repeat(
            np.arange(len(chunk)), chunk["spans"].value_lengths().fill_null(0)
        )
        text_indices, starts, ends = arrays.merge_spans(
            text_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
        removed = arrays.to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        )

        bounds = (np.column_stack((starts, ends)) + offsets[text_indices, None]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        remaining_bytes = arrays.to_binary_array(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        )
        yield chunk["key"].field("doc_id"), np.diff(offsets), removed, remaining_bytes
