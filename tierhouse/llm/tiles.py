"""Group texts that share an LSH signature band into bounded-size tiles for pairwise comparison.

Texts that match in a band belong to the same bucket. An oversized (``crowded``) bucket is split into
parts, and each pair of parts forms a tile; any other bucket is a single tile. Each member is
assigned to every tile that includes its part.

An oversized bucket usually contains many near-duplicates of one text. Those similar enough to a
central member, the pivot, form a core and need no pairwise comparison, so no tiles are generated
between parts of a bucket's main core. This keeps the cost of such a cluster linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    parent_indices,
    split_by_size,
    ranges,
    run_offsets,
    unpack,
)
from tierhouse.llm.bayes_pruning import (
    HASHES,
    SimilarityConfig,
    shingle_sets,
    prune_candidate_pairs,
)
from tierhouse.llm.documents import KEY_TYPE, might_contain
from tierhouse.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    map_batches,
    chunk_by_group,
)
from tierhouse.scratch import Staged, stage

TEXTS_PER_PART = 1024
SHINGLES_PER_PART = 2**19
PAIR_BATCH_SIZE = 2**16

_NO_CORE = 0
_TILE_ASSIGNMENT_SCHEMA = f"tile long, part long, facing long, band int, core long, node {KEY_TYPE}, copies long, size int"


@dataclass(frozen=True)
class Tiling:
    """Assigns texts to buckets, cores and tiles.

    ``texts`` has columns ``node`` and ``text``. ``sets`` has one row per shingle set, with columns
    ``node``, ``copies``, ``size`` and ``signature``.
    """

    texts: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig
    part_texts: int = TEXTS_PER_PART

    def members(self) -> Staged:
        """Stage the members of all non-singleton buckets. The ``crowded`` measure is true if any bucket is oversized."""
        band_width = self.similarity.band_hashes
        bands_df = self.sets.withColumn(
            "band", F.expr(f"explode(sequence(0, {HASHES // band_width - 1}))")
        )
        bucket_sql = f"xxhash64(band, substring(signature, band * {2 * band_width} + 1, {2 * band_width})) AS bucket"
        members_df = bands_df.selectExpr("node", "size", "band", bucket_sql)
        is_oversized = F.expr(
            f"{self._parts_sql('count(*)', 'sum(size)')} > 1 AS crowded"
        )
        buckets_df = members_df.groupBy("bucket").agg(
            F.count("*").alias("members"), is_oversized
        )
        with stage(buckets_df.filter("members > 1").drop("members")) as shared_buckets:
            prefiltered_df = members_df.filter(might_contain(shared_buckets, "bucket"))
            return stage(
                prefiltered_df.join(shared_buckets.rows, "bucket"),
                crowded=F.bool_or("crowded"),
            )

    def cores(self, members: Staged, least: float | None) -> DataFrame:
        """Return each ``node`` in an oversized bucket whose similarity to its ``pivot`` is >= ``least``.

        Returns no rows if ``least`` is None. Pivots are ranked by the number of oversized buckets they
        belong to, since a text that appears in more of them has more in common with the other texts.
        """
        if least is None or not members.measures["crowded"]:
            return members.rows.selectExpr("node", "node AS pivot").limit(0)
        node_buckets_df = (
            members.rows.filter("crowded")
            .groupBy("node")
            .agg(F.collect_list("bucket").alias("buckets"))
        )
        ranked_df = node_buckets_df.selectExpr(
            "node", "struct(size(buckets), node) AS rank", "explode(buckets) AS bucket"
        )
        with stage(
            ranked_df.groupBy("bucket").agg(F.max("rank").alias("best"))
        ) as top_ranked:
            pivots = stage(
                ranked_df.join(top_ranked.rows, "bucket")
                .groupBy("node")
                .agg(F.max("best")["node"].alias("pivot"))
            )
        with pivots, stage(
            pivots.rows.selectExpr("pivot AS node").distinct()
        ) as pivot_nodes:
            pairs_df = self.with_texts(pivots).join(
                stage(self.with_texts(pivot_nodes)).rows.toDF("pivot", "other"), "pivot"
            )
            schema = f"node {KEY_TYPE}, pivot {KEY_TYPE}"
            shingle_words = self.similarity.shingle_words
            return stage(
                map_batches(
                    pairs_df,
                    _filter_similar_to_pivot,
                    schema,
                    shingle_words=shingle_words,
                    least=least,
                )
            ).rows

    def seats(self, members: Staged, cores_df: DataFrame) -> Staged:
        """Stage the tile assignments of texts that appear in a candidate pair after pruning."""
        core_id = F.when(F.col("pivot").isNull(), _NO_CORE).otherwise(
            F.xxhash64("pivot")
        )
        df = members.rows.join(cores_df, "node", "left").withColumn("core", core_id)
        layouts_df = self._layouts(df.filter("crowded"))
        df = df.join(
            (
                stage(layouts_df).rows
                if members.measures["crowded"]
                else layouts_df.limit(0)
            ),
            "bucket",
            "left",
        )
        df = df.fillna({"outer_parts": 1, "inner_parts": 0}).selectExpr(
            "*",
            "core <=> main_core AS inside",
            "if(inside, outer_parts, 0) + pmod(xxhash64(node), if(inside, inner_parts, outer_parts)) AS part",
            "outer_parts + if(inside, 0, inner_parts) AS faced",
        )
        df = df.filter("faced > 0").join(
            self.sets.select("node", "copies", "signature"), "node"
        )
        df = df.withColumn("facing", F.expr("explode(sequence(0L, faced - 1))"))
        tile_sql = (
            "xxhash64(bucket, least(part, facing), greatest(part, facing)) AS tile"
        )
        df = df.selectExpr(
            tile_sql,
            "part",
            "facing",
            "band",
            "core",
            "node",
            "copies",
            "size",
            "signature",
        )
        schema = f"{_TILE_ASSIGNMENT_SCHEMA}, signature binary"
        return stage(
            map_batches(
                partition_by_tile(df),
                _filter_paired_rows,
                schema,
                similarity=self.similarity,
            )
        )

    def with_texts(self, nodes: Staged) -> DataFrame:
        """Join each row to its ``text``, prefiltering the texts to minimize the shuffle."""
        matched_df = self.texts.filter(might_contain(nodes, "node")).join(
            nodes.rows.select("node"), "node", "left_semi"
        )
        return nodes.rows.join(matched_df.dropDuplicates(["node"]), "node")

    def _layouts(self, members_df: DataFrame) -> DataFrame:
        """Return each bucket's ``main_core`` and the part counts inside (``inner_parts``) and outside it (``outer_parts``)."""
        cores_df = members_df.groupBy("bucket", "core").agg(
            F.count("*").alias("texts"), F.sum("size").alias("size")
        )
        main_core = F.expr(
            f"max(if(core = {_NO_CORE}, NULL, struct(texts, size, core))) AS main"
        )
        buckets_df = cores_df.groupBy("bucket").agg(
            F.sum("texts").alias("texts"), F.sum("size").alias("size"), main_core
        )
        core_count = "coalesce(main.texts, 0)"
        core_size = "coalesce(main.size, 0)"
        inner_sql = self._parts_sql(core_count, core_size)
        outer_sql = self._parts_sql(f"(texts - {core_count})", f"(size - {core_size})")
        layouts_df = buckets_df.selectExpr("bucket", "main.core", inner_sql, outer_sql)
        return layouts_df.toDF("bucket", "main_core", "inner_parts", "outer_parts")

    def _parts_sql(self, n_texts: str, n_shingles: str) -> str:
        return f"least({n_texts}, ceil(greatest({n_texts} / {self.part_texts}, {n_shingles} / {SHINGLES_PER_PART})))"


def partition_by_tile(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.repartition("tile").sortWithinPartitions(
        "tile", "part", "node"
    )


def find_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the row index pairs that survive pruning in a batch of complete tiles, ordered by first index."""
    tile_ids, part_ids, sizes, bands, core_ids = (
        tiles[name].to_numpy() for name in ("tile", "part", "size", "band", "core")
    )
    signatures = unpack(tiles["signature"])[0].view("<u2").reshape(-1, HASHES)
    tile_offsets = run_offsets(tile_ids)
    part_offsets = run_offsets(tile_ids, part_ids)
    row_indices = np.arange(len(tiles))
    first_candidate = np.where(
        part_ids == tiles["facing"].to_numpy(),
        row_indices + 1,
        part_offsets[parent_indices(part_offsets) + 1],
    )
    counts = tile_offsets[parent_indices(tile_offsets) + 1] - first_candidate

    pair_batches = []
    for row_slice in split_by_size(counts, PAIR_BATCH_SIZE):
        pairs = np.stack(
            (
                np.repeat(row_indices[row_slice], counts[row_slice]),
                ranges(first_candidate[row_slice], counts[row_slice]),
            )
        )
        passes_size_filter = (
            sizes[pairs].min(axis=0) / sizes[pairs].max(axis=0) >= similarity.threshold
        )
        needs_comparison = (core_ids[pairs[0]] != core_ids[pairs[1]]) | (
            core_ids[pairs[0]] == _NO_CORE
        )
        pair_batches.append(
            prune_candidate_pairs(
                pairs[:, passes_size_filter & needs_comparison],
                signatures,
                bands,
                similarity,
            ).astype(np.int32)
        )
    return np.hstack(pair_batches)


def _filter_paired_rows(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch in chunk_by_group(batches, "tile", "signature", CHUNK_BYTES):
        is_paired = np.zeros(len(batch), bool)
        is_paired[find_candidate_pairs(batch, similarity)] = True
        yield batch.filter(is_paired).columns


def _filter_similar_to_pivot(
    batches: Batches, shingle_words: int, least: float
) -> Iterator[Columns]:
    for chunk in chunks(chunks(batches), "other"):
        shingled_columns = [
            shingle_sets(chunk[name], shingle_words) for name in ("text", "other")
        ]
        pairs = zip(
            *(
                np.split(shingles, offsets[1:-1])
                for shingles, offsets in shingled_columns
            )
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(node_set, pivot_set, assume_unique=True))
                for node_set, pivot_set in pairs
            ]
        )
        jaccard = intersection_sizes / (
            sum(np.diff(offsets) for _, offsets in shingled_columns)
            - intersection_sizes
        )
        yield chunk.select(["node", "pivot"]).filter(jaccard >= least).columns
