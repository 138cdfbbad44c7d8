"""Cut a corpus, in order of its keys, into shards of about equal size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import split_by_size
from tierhouse.llm.documents import KEY_TYPE
from tierhouse.llm.tasks import ROW_OVERHEAD_BYTES
from tierhouse.operators.ranges import RangeBounds
from tierhouse.scratch import stage

SHARD_BYTES = 2**24
MAX_SHARDS = 2**14
SAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class ShardPlan:
    """``first_keys`` is an array that holds the smallest key of each shard."""

    first_keys: Column
    count: int

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``shard``, which counts from 0."""
        rows = RangeBounds(self.first_keys, self.count.bit_length()).numbered(
            rows, "key", "shard"
        )
        return rows.withColumn("shard", F.expr("greatest(shard - 1, 0)"))

    def in_order(self, rows: DataFrame) -> DataFrame:
        """One partition per shard, sorted by key."""
        return (
            self.numbered(rows)
            .repartitionById(self.count, "shard")
            .sortWithinPartitions("key")
        )


def plan_shards(texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardPlan:
    """Shards of about ``shard_bytes`` of keyed text; larger ones where that would make over ``MAX_SHARDS``.

    The limits come from a bounded sample that is drawn by hash, with chances in proportion to size.
    Unlike those of a range shuffle they follow bytes instead of rows, and are the same in every run.
    """
    sizes = texts.select(
        "key",
        (F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
    )
    with stage(sizes, total=F.sum("size"), first=F.to_json(F.min("key"))) as staged:
        shard_bytes = max(shard_bytes, (staged.measures["total"] or 0) // MAX_SHARDS)
        step = F.lit(max(1, shard_bytes // SAMPLES_PER_SHARD))
        drawn = staged.rows.filter(F.pmod(F.xxhash64("key"), step) < F.col("size"))
        weighted = drawn.groupBy("key").agg(
            F.sum(F.greatest("size", step)).alias("size")
        )
        sample = weighted.select(
            "key.*", "size", F.to_json("key").alias("json")
        ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    later = [
        sample["json"][shard.start].as_py()
        for shard in split_by_size(sample["size"].to_numpy(), shard_bytes)[1:]
    ]
    first_keys = [staged.measures["first"] or "null", *later]
    return ShardPlan(
        F.from_json(F.lit(f"[{','.join(first_keys)}]"), f"array<{KEY_TYPE}>"),
        len(first_keys),
    )
