"""Validate the queries and pipeline on the sample tables against reference SQL, plain Python and labels."""

import itertools
import random
import re
import struct
import zlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    generate_text,
    tokenize_documents,
    unpack_token_ids,
)
from tests.llm.test_pseudonyms import passes_luhn
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_input_dir,
    fetch_sql_rows,
    write_parquet,
)
from tierhouse.llm import queries
from tierhouse.llm.tokens import resolve_tokenizer_path
from tierhouse.scratch import stage

QUERIES_AND_SQL = {
    queries.archived_pages: queries.RECORD_PER_PAGE_SQL,
    queries.removed_repeats: queries.REPEAT_REMOVAL_SQL,
    queries.near_duplicate_classes: queries.SHINGLE_CLUSTERS_SQL,
}


@pytest.fixture(scope="module")
def small() -> str:
    return get_input_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(small) -> list[tuple]:
    return fetch_sql_rows(small, "SELECT doc_id, text FROM documents ORDER BY doc_id")


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def test_packing_plan(spark, small, documents):
    tokens_by_doc = dict(
        tokenize_documents(resolve_tokenizer_path("word_bpe_49k.json"), documents, 2)
    )
    chunks = queries.packing_plan(spark, small).collect()
    for doc_id, start, length, crc, doc_tokens, _, offset in chunks:
        assert (crc, doc_tokens) == (
            checksum(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
        assert offset + length <= 4096
    total_tokens = sum(chunk.length for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.96 * 4096 * len({chunk.sequence_id for chunk in chunks})
    )


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small, query):
    assert_matches_sql(query(spark, small), small, QUERIES_AND_SQL[query])


def test_pseudonymized_documents(spark, small, documents):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    actual = queries.pseudonymized_documents(spark, small).orderBy("doc_id").collect()
    for (_, text), row in zip(documents, actual, strict=True):
        values = pii_pattern.findall(text)
        valid_flags = [
            not value.isdigit() or (value[0] in "23456" and passes_luhn(value))
            for value in values
        ]
        assert pii_pattern.split(row.text) == pii_pattern.split(
            text
        ) and row.n_replaced == sum(valid_flags)
        assert [value not in row.text for value in values] == valid_flags
    assert any(row.n_replaced for row in actual)


def test_document_quality(spark, small):
    predictions = {
        row.doc_id: row.keep for row in queries.document_quality(spark, small).collect()
    }
    labels = fetch_sql_rows(small, "SELECT doc_id, quality = 1 FROM labels")
    assert sum(predictions[id_] == label for id_, label in labels) >= 0.97 * len(labels)


def test_stored_tokens(spark, small, documents):
    encoded = tokenize_documents(
        resolve_tokenizer_path("byte_bpe_50k.json"), documents, 0
    )
    starts = itertools.accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (id_, start, len(ids), checksum(ids))
        for (id_, ids), start in zip(encoded, starts)
    ]
    assert_rows(queries.stored_tokens(spark, small), expected)


def test_toxicity_scores(spark):
    data_dir = get_input_dir("sf0.1")
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, data_dir).drop("offending").collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(id_).encode()) % 5 == 0)
        for id_, row in rows_by_id.items()
    )
    for label in (0, 1):
        ids = fetch_sql_rows(
            data_dir, f"SELECT doc_id FROM labels WHERE toxic = {label}"
        )
        correct = [
            rows_by_id[id_].predicted == label
            for (id_,) in ids
            if rows_by_id[id_].held_out
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_benchmark_overlaps(spark, small, documents):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in fetch_sql_rows(small, "SELECT text FROM benchmark")
        )
    )
    expected = [
        (id_, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for id_, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_overlaps(spark, small).select("doc_id", "contaminated"),
        expected,
    )


def write_corpus(data_dir, documents: list[tuple], benchmark_text: str) -> str:
    extra_columns = CONFLICTING_COLUMNS.split()
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    rows = [
        (id_, text, "xx" if id_ else None, None, None, *extra_columns)
        for id_, text in documents
    ]
    write_parquet(
        data_dir / "documents.parquet",
        rows,
        schema + ", ".join(f"`{name}` string" for name in extra_columns),
    )
    write_parquet(
        data_dir / "labels.parquet",
        [(id_, 1) for id_ in range(60)],
        "doc_id bigint, quality int",
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        [(1, benchmark_text), (None, None)],
        "item_id bigint, text string",
    )
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    """The card number and the low-quality text are synthetic."""
    rng = random.Random(12)
    card = "4111 1111 1111 1111"
    benchmark_text = generate_text(rng, 3)
    clean_docs = [(id_, generate_text(rng, 15)) for id_ in range(80)]
    edge_cases = [row for row in edge_case_documents() if len(row[1] or "") > 50]
    low_quality_docs = [
        (100, "BUY!!! NOW$$$ " * 30),
        *(row for row in edge_case_documents() if row not in edge_cases),
    ]
    duplicates = [(101, clean_docs[0][1]), (102, clean_docs[1][1] + " Ne ra.")]
    contaminated_doc = (103, f"{generate_text(rng, 9)} {benchmark_text}")
    pii_doc = (104, f"{generate_text(rng, 30)} {card}")
    data_dir = write_corpus(
        tmp_path,
        [
            *clean_docs,
            *edge_cases,
            *low_quality_docs,
            *duplicates,
            contaminated_doc,
            pii_doc,
        ],
        benchmark_text,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = stage(stage_fn(spark, docs_df, data_dir)).rows
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(docs_df.select("doc_id", "text"))
    assert_rows(
        stage_outputs[0],
        [*clean_docs, *edge_cases, *duplicates, contaminated_doc, pii_doc],
    )
    assert_rows(
        stage_outputs[1], [*clean_docs, *set(edge_cases), contaminated_doc, pii_doc]
    )
    assert_rows(stage_outputs[2], [*clean_docs, *set(edge_cases), pii_doc])
    assert_rows(
        stage_outputs[3].filter("NOT doc_id <=> 104"), [*clean_docs, *set(edge_cases)]
    )
    ((text,),) = stage_outputs[3].filter("doc_id = 104").select("text").collect()
    assert card not in text and text[: -len(card)] == pii_doc[1][: -len(card)]

    chunks = (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    )
    expected = tokenize_documents(
        resolve_tokenizer_path("word_bpe_49k.json"), stage_outputs[3].collect(), 2
    )
    assert sorted(
        id_ for chunk in chunks for id_ in unpack_token_ids(chunk.ids)
    ) == sorted(sum(list(zip(*expected))[1], []))


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item")).collect()
        == []
    )
