import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import create_test_df, by_id, generate_text, tokenize_documents
from tests.support import assert_rows, get_executed_plan, with_settings
from tierhouse.llm.arrays import merge_spans
from tierhouse.llm.bloom import MAX_FILTER_BITS
from tierhouse.llm.components import connected_components, find_local_roots
from tierhouse.llm.documents import (
    select_keyed_text,
    might_contain,
    filter_by_ids,
    exclude_keys,
)
from tierhouse.llm.shards import plan_shards
from tierhouse.llm.skew import aggregate_for_skew_join
from tierhouse.llm.tasks import rebatch_by_size, map_batches, chunk_by_group
from tierhouse.llm.tokens import PieceTokenizer, resolve_tokenizer_path
from tierhouse.llm.words import Words, letter_or_digit, not_space
from tierhouse.llm.workers import begin_step, cached_for_step
from tierhouse.scratch import LARGE_VALUE_WRITE_OPTIONS, stage

TEXT_FRAGMENTS = [
    *"aZéíŉЖ×7.,!'<- \n\t\r\x1c\x85\xa0 　́Σ日😀",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_tokenization_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.tokens.CACHED_PIECES", 500)
    rng = random.Random(name)
    path = resolve_tokenizer_path(name)
    tokenizer = PieceTokenizer(Path(path).read_bytes(), end_id=2)
    assert tokenizer.cuts_words
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(5000)
        ]
        ids, offsets, _ = tokenizer.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert list(enumerate(actual)) == tokenize_documents(path, enumerate(texts), 2)


def test_encodes_full_text_when_tokenizer_merges_across_words():
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer = PieceTokenizer(reference.to_str().encode(), end_id=70_000)
    text = "One, two.\n\nThree"
    assert not tokenizer.cuts_words
    assert tokenizer.encode(pa.array([text]))[0].tolist() == [
        *reference.encode(text).ids,
        70_000,
    ]


@pytest.mark.parametrize(
    "in_word, pattern", [(not_space, r"\S+"), (letter_or_digit, r"[^\W_]+")]
)
def test_splits_words_in_any_unicode_script(in_word, pattern):
    texts = ["", "Ab, ab AB", "x", "«Été»\xa0—日本語。fin_2 ", "  ", "ab"]
    words = Words(pa.array(texts), in_word)
    spans = (
        words.characters_before(offsets, words.texts).tolist()
        for offsets in (words.starts, words.ends)
    )
    expected = [
        (index, *match.span())
        for index, text in enumerate(texts)
        for match in re.finditer(pattern, text)
    ]
    assert list(zip(words.texts.tolist(), *spans)) == expected
    lowercased = [texts[index][start:end].lower() for index, start, end in expected]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_worker_cache_is_invalidated_when_step_changes():
    values = []
    get_value = cached_for_step(lambda: object())
    for step in ("one", "one", "other", "one"):
        begin_step(step)
        values.append(get_value())
    assert values[0] is values[1] and len(set(values)) == 3


def test_arrow_and_numpy_share_an_allocator_in_every_step(spark):
    def get_allocator_names(batches):
        for _ in batches:
            yield ([pa.default_memory_pool().backend_name],)

    assert_rows(
        map_batches(spark.range(1), get_allocator_names, "name string"), [("system",)]
    )


def test_stages_large_values_in_small_uncompressed_row_groups(spark):
    df = spark.range(0, 30, 1, 1).selectExpr(
        f"binary(rpad(string(id), {2**20}, 'x')) AS value"
    )
    with stage(df, LARGE_VALUE_WRITE_OPTIONS) as staged:
        (file,) = staged.rows.inputFiles()
        row_groups = pq.read_metadata(file).to_dict()["row_groups"]
    assert sum(group["num_rows"] for group in row_groups) == 30
    assert all(
        group["num_rows"] <= 8 and group["columns"][0]["compression"] == "UNCOMPRESSED"
        for group in row_groups
    )


def test_merges_spans_only_within_a_group():
    groups, starts, ends = np.array(
        [(1, 0, 9), (0, 5, 9), (0, 0, 2), (1, 2, 3), (0, 2, 4)]
    ).T
    assert np.column_stack(merge_spans(groups, starts, ends)).tolist() == [
        [0, 0, 4],
        [0, 5, 9],
        [1, 0, 9],
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 4, 100])
def test_rebatching_preserves_all_rows(rows_per_batch):
    table = pa.table({"group": [0, 0, 1, 2, 2, 2, 2, 2, 3, 4], "text": ["x" * 36] * 10})
    batches = table.to_batches(rows_per_batch)
    assert [len(batch) for batch in rebatch_by_size(batches, "text", 250)] == [
        3,
        3,
        3,
        1,
    ]
    groups = [
        batch["group"].to_pylist()
        for batch in chunk_by_group(batches, "group", "text", 250)
    ]
    assert sum(groups, []) == table["group"].to_pylist()
    assert sum(len(set(batch)) for batch in groups) == 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        might_contain(stage(spark.range(0, 100_000, 50)), "id")
    )
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 < filtered_df.count() < 3000
    )


@pytest.mark.parametrize(
    "filter_bits", [MAX_FILTER_BITS, 64], ids=["roomy filter", "saturated filter"]
)
def test_id_and_key_filters_are_exact_without_broadcast(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr("tierhouse.llm.bloom.MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr("tierhouse.llm.documents.BROADCAST_IDS", 0)
    docs = create_test_df(
        spark,
        [(id_, None) for id_ in [None, *range(300)]] * 2,
        "doc_id int, text string",
    )
    drop_keys = select_keyed_text(docs.filter("doc_id < 100"))
    dedup_keys = select_keyed_text(docs.filter("doc_id >= 200 OR doc_id IS NULL"))
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            filter_by_ids(docs, spark.range(100).toDF("doc_id")).select("doc_id"),
            zip([*range(100)] * 2),
        )
        assert_rows(
            exclude_keys(docs, drop_keys, dedup_keys).select("doc_id"),
            zip([None, *range(100, 300), *range(100, 200)]),
        )


def test_join_with_aggregate_splits_skewed_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with with_settings(spark, settings):
        skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, "key", F.count("*").alias("rows")), "key"
        )
        assert Counter(row.rows for row in joined_df.collect()) == {
            10_000: 10_000,
            1: 20_000,
        }
        assert "skew=true" in get_executed_plan(joined_df)


def test_shards_are_ordered_balanced_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    ids = [
        *range(400),
        *[7] * 400,
        *[None] * 200,
        *(2**power for power in range(10, 60)),
    ]
    texts_df = select_keyed_text(
        create_test_df(spark, [(id_, generate_text(rng, 2)) for id_ in ids])
    )

    def collect_shard_assignments(df) -> list:
        sharded_df = plan_shards(df, shard_bytes=20_000).in_order(df)
        return sharded_df.select(
            "key.doc_id", "shard", F.spark_partition_id()
        ).collect()

    rows = collect_shard_assignments(texts_df)
    assert (
        rows
        == collect_shard_assignments(texts_df.repartition(5))
        == sorted(rows, key=by_id)
    )
    shard_sizes = Counter(shard for _, shard, partition in rows if shard == partition)
    assert (
        shard_sizes.total() == len(ids)
        and len(shard_sizes) >= 7
        and max(shard_sizes.values()) < 220
    )


def test_connected_components_of_long_chain_star_and_self_loop(frame):
    chain = random.Random(2).sample(range(1, 60), 59)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(70, 99)), (65, 65)]
    expected = [
        *((node, 1) for node in range(2, 60)),
        *((node, 70) for node in range(71, 100)),
    ]
    assert_rows(connected_components(frame(edges, "a int, b int")).rows, expected)
    roots = find_local_roots(100, *np.array(edges).T).tolist()
    assert [(node, root) for node, root in enumerate(roots) if node != root] == expected
