"""Bloom filter for pre-filtering rows, without a shuffle, against a key set too large to broadcast.

The filter uses about two bytes per key and is stored as a small table. A key's hash selects one
64-bit word and a few bits within it. There are no false negatives. The false positive rate is
about 1 in 200, and increases once the filter has reached its maximum size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.scratch import stage

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
BLOCK_WORDS = 32
MAX_BLOCKS = 2**18

_MIGHT_CONTAIN = "__passes"


@dataclass(frozen=True)
class BloomFilter:
    """``table`` stores the ``__words`` of each non-empty ``__block``. Hashes are bigint SQL expressions."""

    table: DataFrame
    blocks: int

    @property
    def size(self) -> int:
        """Approximate number of bytes broadcast each time the filter is used."""
        return 8 * BLOCK_WORDS * self.blocks

    def split(
        self, rows: DataFrame, hashes: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches on any of the hashes and definite non-matches."""
        rows = rows.withColumn(_MIGHT_CONTAIN, F.lit(False))
        block_index, word_index, bit_mask = _bit_location_sql(self.blocks)
        for hash_expr in hashes:
            rows = rows.withColumn("__hash", F.expr(hash_expr))
            rows = rows.join(
                self.table.hint("broadcast"), F.expr(f"__block = {block_index}"), "left"
            )
            might_contain = F.expr(
                f"{_MIGHT_CONTAIN} OR ({bit_mask} & ~__words[{word_index}]) <=> 0"
            )
            rows = rows.withColumn(_MIGHT_CONTAIN, might_contain).drop(
                "__hash", "__block", "__words"
            )
        return rows.filter(_MIGHT_CONTAIN).drop(_MIGHT_CONTAIN), rows.filter(
            f"NOT {_MIGHT_CONTAIN}"
        ).drop(_MIGHT_CONTAIN)


@contextmanager
def sieve_of(
    rows: DataFrame, hashes: Sequence[str], row_count: int
) -> Iterator[BloomFilter]:
    """Build a Bloom filter from all hashes of every row. Its staged table is deleted when the context exits."""
    num_blocks = min(
        1 + row_count * len(hashes) // (KEYS_PER_WORD * BLOCK_WORDS), MAX_BLOCKS
    )
    key_hashes = rows.selectExpr(f"explode(array({', '.join(hashes)})) AS __hash")
    bit_locations = key_hashes.selectExpr(*_bit_location_sql(num_blocks)).toDF(
        "__block", "word", "bits"
    )
    words = bit_locations.groupBy("__block", "word").agg(F.expr("bit_or(bits) AS bits"))
    sparse_blocks = words.groupBy("__block").agg(
        F.expr("map_from_entries(collect_list(struct(word, bits))) AS filled")
    )
    dense_words_expr = f"transform(sequence(0, {BLOCK_WORDS - 1}), word -> coalesce(try_element_at(filled, word), 0))"
    with stage(
        sparse_blocks.selectExpr("__block", f"{dense_words_expr} AS __words")
    ) as staged:
        yield BloomFilter(staged.rows, num_blocks)


def _bit_location_sql(num_blocks: int) -> tuple[str, str, str]:
    """Return SQL for the block index, word index and bit mask, each derived from a separate part of ``__hash``."""
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(__hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    high_bits = f"shiftrightunsigned(__hash, {6 * BITS_PER_KEY})"
    return (
        f"({high_bits} div {BLOCK_WORDS} % {num_blocks})",
        f"int({high_bits} % {BLOCK_WORDS})",
        f"({bit_mask})",
    )
