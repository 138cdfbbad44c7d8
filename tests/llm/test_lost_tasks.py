"""Test that retries are idempotent when a task fails after producing its output, as on executor loss."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    create_test_df,
    generate_text,
    tokenize_documents,
    unpack_token_ids,
)
from tests.llm.test_jaccard import brute_force_similarity_classes
from tests.support import assert_rows
from tierhouse.llm import jaccard, tasks, token_files, warc
from tierhouse.llm.tokens import resolve_tokenizer_path


@pytest.fixture
def documents(monkeypatch) -> list[tuple]:
    """Return documents with exact and near duplicates, and make each Python task fail on its first attempt."""

    def flaky_map_batches(df, function, schema, **kwargs):
        def fail_first_attempt(batches):
            yield from function(batches, **kwargs)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

        return tasks.map_batches(df, fail_first_attempt, schema)

    for module in (jaccard, token_files, warc):
        monkeypatch.setattr(module, "map_batches", flaky_map_batches)
    texts = [generate_text(random.Random(seed), 12) for seed in range(6)]
    return list(enumerate([*texts, *texts[:2], texts[2] + " more"]))


def test_retry_does_not_duplicate_archive_records(spark, tmp_path, documents):
    pages_df = create_test_df(spark, documents).selectExpr(
        "doc_id AS page_id", "NULL AS url", "text AS payload"
    )
    assert sum(
        row.responses + row.revisits
        for row in warc.write_archives(pages_df, tmp_path).collect()
    ) == len(documents)
    records_df = warc.resolve_revisits(warc.read_archives(spark, tmp_path))
    assert_rows(records_df.selectExpr("page_id", "string(payload)"), documents)


def test_retry_does_not_duplicate_token_ids(spark, tmp_path, documents):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    token_files.write_tokens(
        create_test_df(spark, documents),
        tmp_path,
        tokenizer_path,
        end_id=0,
        shard_bytes=3000,
    )
    rows = sorted(
        token_files.read_tokens(spark, tmp_path).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, unpack_token_ids(row.ids)) for row in rows
    ] == tokenize_documents(tokenizer_path, documents, 0)


def test_retry_does_not_double_count_links(spark, documents):
    assert_rows(
        jaccard.similarity_classes(create_test_df(spark, documents)),
        brute_force_similarity_classes(documents),
    )
