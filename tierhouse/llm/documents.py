"""Shared helpers for keying, sanitizing and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.bloom import BloomFilter
from tierhouse.scratch import Staged, stage

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"
BROADCAST_IDS = 4_000_000
FILTER_BITS_PER_KEY = 16


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes different texts with the same id.

    Duplicate rows share a key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document ``key``, the sanitized ``text`` and any extra columns."""
    return docs.select(
        document_key().alias("key"), sanitize_text().alias("text"), *extra_cols
    )


def might_contain(keys: Staged, column: str = "key") -> Column:
    """Return a Bloom filter predicate that matches every staged value of ``column``, with few false positives."""
    bloom = BloomFilter.of(
        keys.rows, F.xxhash64(column), FILTER_BITS_PER_KEY * keys.count
    )
    return bloom.may_hold(keys.rows.sparkSession, F.xxhash64(column))


def exclude_keys(
    docs: DataFrame, excluded_keys: DataFrame, once: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose ``key`` is in ``excluded_keys`` and deduplicate those whose key is in ``once``.

    All columns are preserved. Rows that the Bloom filter rules out of both sets skip the shuffle.
    """
    keys = excluded_keys.selectExpr("key", "false AS once")
    keys = stage(
        (
            keys if once is None else keys.union(once.selectExpr("key", "true"))
        ).distinct()
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    is_candidate = might_contain(keys)
    joined_df = keyed_df.filter(is_candidate).join(keys.rows, "key", "left")
    result_df = keyed_df.filter(~is_candidate).union(
        joined_df.filter("once IS NULL").drop("once")
    )
    if once is not None:
        result_df = result_df.union(
            joined_df.filter("once").drop("once").dropDuplicates(["key"])
        )
    return result_df.select("row.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. Up to ``BROADCAST_IDS`` distinct ids, a broadcast avoids shuffling them."""
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    distinct_ids = stage(ids.select(F.col("doc_id").cast("bigint")).distinct())
    if distinct_ids.count <= BROADCAST_IDS:
        return docs.join(F.broadcast(distinct_ids.rows), "doc_id", "left_semi")
    return docs.filter(might_contain(distinct_ids, "doc_id")).join(
        distinct_ids.rows, "doc_id", "left_semi"
    )
