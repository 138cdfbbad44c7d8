"""Queries that run each operator on a full corpus stored as a directory of Parquet tables.

The tables are ``documents``, ``labels`` (``quality`` and ``toxic`` for some documents), ``benchmark``
and ``pages``. Queries that can be expressed in DuckDB are followed by the equivalent SQL.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.decontamination import find_contamination
from tierhouse.llm.jaccard import similarity_classes
from tierhouse.llm.packing import pack
from tierhouse.llm.pseudonyms import detect_pii_types, pseudonymize
from tierhouse.llm.quality import classify_quality
from tierhouse.llm.repeats import remove_repeats
from tierhouse.llm.token_files import read_tokens, write_tokens
from tierhouse.llm.tokens import resolve_tokenizer_path
from tierhouse.llm.toxicity import OFFENDING_THRESHOLD, score_toxicity, train_toxicity
from tierhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tierhouse.queries.inputs import CLOCK, read_input
from tierhouse.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.tierhouse.pseudonyms.secret"
DEMO_SECRET = "for trials only"


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the session config, or warn and fall back to the public demo secret."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning("%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY)
    return DEMO_SECRET


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack document chunks into 4096-token sequences and add a checksum of each chunk's token ids."""
    packed = pack(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, length=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_with_checksums(read_input(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read back each page's record metadata."""
    output_dir = create_scratch_folder(spark).uri
    captures = read_input(spark, data_dir, "pages").select(
        "page_id", "url", F.col("html").alias("payload")
    )
    write_archives(captures, output_dir, min_bytes=0, clock=CLOCK)
    records = resolve_revisits(read_archives(spark, output_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


RECORD_PER_PAGE_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string(list_transform(range(32), lambda place: substr(
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + ((('0x' || substr(sha1(payload), 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31),
               1
           )), '') AS payload_digest,
           CASE WHEN row_number() OVER copies = 1 THEN 'response' ELSE 'revisit' END AS record_type,
           CASE WHEN row_number() OVER copies > 1 THEN first(page_id) OVER copies END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
"""


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with the number of replacements."""
    docs = read_input(spark, data_dir, "documents")
    with_pii_counts = docs.select(
        "doc_id", "text", F.size(detect_pii_types(F.col("text"))).alias("n_replaced")
    )
    return pseudonymize(with_pii_counts, get_pseudonym_secret(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag, using a model trained on documents labelled high quality."""
    return classify_quality(
        read_input(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files, then read them back and return each one's position and checksum."""
    output_dir = create_scratch_folder(spark).uri
    write_tokens(
        read_input(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeats(read_input(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEAT_REMOVAL_SQL = """
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(strlen(text), 0) AS n_bytes, encode(text) AS bytes
        FROM documents
    ),
    places AS (
        SELECT row_no, place, bytes[place:place] AS byte,
               place + 199 <= n_bytes AND count(*) OVER (PARTITION BY bytes[place:place + 199]) > 1 AS recurs
        FROM (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM texts)
    ),
    judged AS (
        SELECT *, bool_or(recurs) OVER (own ROWS 199 PRECEDING) AS removed,
               bool_or(recurs) OVER (own ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows_removed
        FROM places WINDOW own AS (PARTITION BY row_no ORDER BY place)
    )
    SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
           sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM texts LEFT JOIN judged USING (row_no) GROUP BY row_no, doc_id, n_bytes
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of the labels for evaluation."""
    docs = read_input(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_input(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= OFFENDING_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return similarity_classes(read_input(spark, data_dir, "documents"))


SHINGLE_CLUSTERS_SQL = r"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id,
               list_distinct(list_transform(range(greatest(len(words) - 4, 1)), lambda n: words[n + 1:n + 5])) AS own
        FROM (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents)
    ),
    shingles AS (SELECT row_no, len(own) AS size, array_to_string(unnest(own), ' ') AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.row_no, other.row_no AS partner FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY one.row_no, other.row_no, one.size, other.size HAVING 9 * count(*) >= 4 * (one.size + other.size)
    ),
    reached AS (
        SELECT row_no, doc_id FROM sets UNION SELECT partner, doc_id FROM reached JOIN links USING (row_no)
    )
    SELECT doc_id, class_id, n_links FROM sets
    JOIN (SELECT row_no, min(doc_id) AS class_id FROM reached GROUP BY row_no) USING (row_no)
    JOIN (SELECT row_no, count(*) - 1 AS n_links FROM links GROUP BY row_no) USING (row_no)
"""


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and locate benchmark contamination in each document."""
    return find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
