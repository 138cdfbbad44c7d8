"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions there. Benchmark seeds are joined with corpus seeds. Each hit aligns a benchmark
item with a document, and the alignment is then verified word by word.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.llm.arrays import to_list_array, merge_spans, lengths_to_offsets, ranges
from tierhouse.llm.bloom import BloomFilter
from tierhouse.llm.documents import KEY_TYPE, select_keyed_text, exclude_keys
from tierhouse.llm.skew import aggregate_for_skew_join
from tierhouse.llm.tasks import Batches, Columns, chunks, map_batches
from tierhouse.llm.words import Words, letter_or_digit, sequence_hashes
from tierhouse.scratch import stage

FILTER_BITS_PER_SEED = 256
PLACES_PER_SEED = 16

_SEEDS_SCHEMA = "seeds array<struct<seed: bigint, place: int>>"
_WORD_COLUMNS = ("words", "starts", "ends")


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` consecutive words of an item, at most ``substitutions`` of them substituted.

    To guarantee that no overlap is missed, some mask placement must avoid the substituted words for
    every combination of their positions. This is validated on construction.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1110111",
        "10011111",
        "111010011",
        "1101000111",
        "11100001011",
    )

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - set("01") or mask.strip("0") != mask or not mask
            for mask in self.masks
        ):
            raise ConfigError(
                "masks consist of ones and zeros, and begin and end with a one"
            )
        placements = [
            {pos + step for step in steps}
            for steps in self.steps
            for pos in range(self.window - steps[-1])
        ]
        for replaced in itertools.combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ConfigError(
                    f"no mask fits a window whose words {replaced} are replaced"
                )

    @property
    def steps(self) -> list[list[int]]:
        return [
            [step for step, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and the ``overlaps`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits.
    Each overlap has ``start`` and ``end`` character offsets in the document, ``item_id``, ``n_words`` and
    ``n_substituted``. Items shorter than the window must match in full with no substitutions, and items
    shorter than every mask cannot be detected.

    Full texts are not shuffled. A Bloom filter of at most 32 MB selects candidate seeds and their
    surrounding words. A larger benchmark only adds false positives, which the join removes. A phrase
    common to many items, such as a question template, does not pair a document with all of them.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate rows and
    null ids each produce an output row; duplicate items count once. Other columns are ignored. Empty
    ``docs`` gives an empty result, and an empty benchmark leaves every document marked as uncontaminated.
    """
    overlap_struct = F.struct("start", "end", "item_id", "n_words", "n_substituted")
    overlaps_by_key = (
        _find_overlaps(docs, benchmark, overlap)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(overlap_struct)).alias("found"))
    )
    joined_df = select_keyed_text(docs).join(overlaps_by_key, "key", "left")
    overlaps = F.coalesce("found", F.array())
    return joined_df.select(
        "key.doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.sort_array(F.array_distinct(overlaps["item_id"])).alias("item_ids"),
        overlaps.alias("overlaps"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    return exclude_keys(docs, _find_overlaps(docs, benchmark, overlap))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    item_texts = select_keyed_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).dropDuplicates(["key"])
    items_df = map_batches(
        item_texts,
        _extract_item_seeds,
        f"item {KEY_TYPE}, words array<bigint>, {_SEEDS_SCHEMA}",
        overlap=overlap,
    )
    with stage(items_df, seeds=F.sum(F.size("seeds"))) as items:
        item_seeds = items.rows.select(F.inline("seeds"))
        seed_filter = BloomFilter.of(
            item_seeds,
            F.col("seed"),
            FILTER_BITS_PER_SEED * (items.measures["seeds"] or 0),
        )
        bloom = docs.sparkSession.sparkContext.broadcast(seed_filter)
        schema = f"key {KEY_TYPE}, region int, words array<bigint>, starts array<int>, ends array<int>, {_SEEDS_SCHEMA}"
        with stage(
            map_batches(
                select_keyed_text(docs),
                _find_candidate_regions,
                schema,
                overlap=overlap,
                bloom=bloom,
            )
        ) as regions:
            return stage(
                _verified(_align_regions(regions.rows, items.rows, overlap), overlap)
            ).rows


def _align_regions(
    regions: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return one row per alignment, with ``item_words`` and the region ``words`` aligned from item offset ``skipped``.

    Regions are sliced to the aligned part, because a page that lists an entire benchmark is a single region.
    """
    hits = _hits(regions, items.withColumn("item_size", F.size("words")), overlap)
    alignments = hits.selectExpr(
        "key", "region", "item", "item_size", "place - item_place AS shift"
    ).distinct()
    slice_template = (
        "slice({0}, greatest(shift, 0) + 1, item_size + least(shift, 0)) AS {0}"
    )
    df = alignments.join(regions, ["key", "region"])
    df = df.selectExpr(
        "key",
        "item",
        "greatest(-shift, 0) AS skipped",
        *map(slice_template.format, _WORD_COLUMNS),
    )
    return df.join(items.selectExpr("item", "words AS item_words"), "item")


def _hits(regions: DataFrame, items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Join regions and items on seed and return the matching positions.

    Hot seeds, with over ``PLACES_PER_SEED`` occurrences in the benchmark, are extended by one word before the join.
    """
    region_seeds, item_seeds = (
        df.select("*", F.inline("seeds")).drop("seeds") for df in (regions, items)
    )
    hot_seeds = stage(
        item_seeds.groupBy("seed")
        .count()
        .filter(F.col("count") > PLACES_PER_SEED)
        .select("seed")
    )
    region_side = region_seeds.drop("words")
    item_side = item_seeds.drop("words")
    if hot_seeds.count:
        extended_seeds = _extend_seeds(
            region_seeds, hot_seeds.rows, overlap
        ).withColumn("seed", F.explode("longer"))
        rarest_seeds = _select_rarest_seeds(
            _extend_seeds(item_seeds, hot_seeds.rows, overlap), overlap
        )
        region_side = region_side.join(hot_seeds.rows, "seed", "left_anti").unionByName(
            extended_seeds.drop("longer")
        )
        item_side = item_side.join(hot_seeds.rows, "seed", "left_anti").unionByName(
            rarest_seeds
        )
    return region_side.join(item_side.withColumnRenamed("place", "item_place"), "seed")


def _extend_seeds(
    seeds: DataFrame, crowded: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Filter to the hot seeds listed in ``crowded`` and add their extended seeds as the ``longer`` array.

    The array has one entry for each word that can share a window with the seed, in word order.
    """
    radius = overlap.window - 1
    df = seeds.withColumn("before", F.expr(f"least(place, {radius})"))
    df = df.withColumn(
        "words", F.expr(f"slice(words, place - before + 1, before + {radius} + 1)")
    )
    extended_seeds = F.expr(
        "transform(words, (word, i) -> xxhash64(seed, i - before, word))"
    )
    return (
        df.join(crowded, "seed")
        .withColumn("longer", extended_seeds)
        .drop("words", "before")
    )


def _select_rarest_seeds(
    extended_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select the ``substitutions + 1`` rarest extended seeds per window, so every overlap matches at least one."""
    df = extended_seeds.select(
        "*", F.posexplode("longer").alias("rank", "long_seed")
    ).drop("longer")
    df = df.join(
        aggregate_for_skew_join(df, "long_seed", F.count("*").alias("places")),
        "long_seed",
    )
    ordered_seeds = F.expr(
        "sort_array(collect_list(struct(rank, struct(places, long_seed) AS entry))).entry AS near"
    )
    windows = f"sequence(1, greatest(size(near) - {overlap.window} + 1, 1))"
    rarest = f"slice(sort_array(slice(near, start, {overlap.window})), 1, {overlap.substitutions + 1}).long_seed"
    selected = F.expr(
        f"explode(array_distinct(flatten(transform({windows}, start -> {rarest}))))"
    )
    return (
        df.groupBy("item", "item_size", "place", "seed")
        .agg(ordered_seeds)
        .withColumn("seed", selected)
        .drop("near")
    )


def _verified(aligned: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """For each alignment with qualifying windows, return the span from their first to their last matching word."""
    window = f"least({overlap.window}, size(item_words))"
    min_matches = f"if(size(item_words) < {overlap.window}, size(item_words), {overlap.window - overlap.substitutions})"
    df = aligned.withColumn("needed", F.expr(min_matches)).filter(
        f"size(words) >= {window}"
    )
    match_positions = "filter(sequence(0, size(words) - 1), i -> get(words, i) = get(item_words, i + skipped)) AS equal"
    start_ranks = f"transform(equal, (place, rank) -> if(get(equal, rank + needed - 1) - place < {window}, rank, null))"
    bounds = f"transform(array({start_ranks}), r -> struct(array_min(r) AS first, array_max(r) + needed - 1 AS last))"
    df = df.selectExpr("*", match_positions).selectExpr(
        "*", f"inline(filter({bounds}, r -> r.first IS NOT NULL))"
    )
    return df.selectExpr(
        "key",
        "item.doc_id AS item_id",
        "starts[equal[first]] AS start",
        "ends[equal[last]] AS end",
        "equal[last] - equal[first] + 1 AS n_words",
        "equal[last] - equal[first] - (last - first) AS n_substituted",
    )


def _extract_seeds(
    words: Words, overlap: OverlapConfig, bloom: BloomFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hashes for all masks and their starting word positions, sorted by position.

    Seeds that cross a text boundary or fail the optional Bloom filter are dropped.
    """
    all_seeds, all_positions = [], []
    for steps in overlap.steps:
        seeds = sequence_hashes(words.hashes, steps)
        positions = bloom.passing(seeds) if bloom else np.arange(len(seeds))
        positions = positions[
            positions + steps[-1] < words.offsets[words.texts[positions] + 1]
        ]
        all_seeds.append(seeds[positions])
        all_positions.append(positions)
    positions = np.concatenate(all_positions)
    order = np.argsort(positions, kind="stable")
    return np.concatenate(all_seeds)[order].view(np.int64), positions[order]


def _build_seed_lists(
    seeds: np.ndarray, positions: np.ndarray, span_starts: np.ndarray
) -> pa.Array:
    """Group seeds into one list per word span, with positions relative to the start of the span."""
    offsets = np.append(np.searchsorted(positions, span_starts), len(positions))
    relative_positions = positions - np.repeat(span_starts, np.diff(offsets))
    return to_list_array(
        pa.StructArray.from_arrays([seeds, relative_positions], ["seed", "place"]),
        offsets,
    )


def _extract_item_seeds(batches: Batches, overlap: OverlapConfig) -> Iterator[Columns]:
    for chunk in chunks(batches):
        words = Words(chunk["text"], letter_or_digit)
        seeds = _build_seed_lists(*_extract_seeds(words, overlap), words.offsets[:-1])
        yield chunk["key"], to_list_array(
            words.hashes.view(np.int64), words.offsets
        ), seeds


def _find_candidate_regions(
    batches: Batches, overlap: OverlapConfig, bloom: Broadcast
) -> Iterator[Columns]:
    """Yield the merged word spans within one window of any seed that passes the Bloom filter."""
    for chunk in chunks(batches):
        words = Words(chunk["text"], letter_or_digit)
        seeds, positions = _extract_seeds(words, overlap, bloom.value)
        text_indices = words.texts[positions]
        starts = np.maximum(positions - overlap.window, words.offsets[text_indices])
        text_indices, starts, ends = merge_spans(
            text_indices,
            starts,
            np.minimum(positions + overlap.window, words.offsets[text_indices + 1]),
        )
        word_indices = ranges(starts, ends - starts)
        offsets = lengths_to_offsets(ends - starts)
        yield (
            chunk["key"].take(text_indices),
            starts - words.offsets[text_indices],
            to_list_array(words.hashes[word_indices].view(np.int64), offsets),
            to_list_array(
                words.characters_before(
                    words.starts[word_indices], words.texts[word_indices]
                ),
                offsets,
            ),
            to_list_array(
                words.characters_before(
                    words.ends[word_indices], words.texts[word_indices]
                ),
                offsets,
            ),
            _build_seed_lists(seeds, positions, starts),
        )
