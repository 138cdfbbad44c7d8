"""Read and write deduplicated WARC archives, where duplicate payloads are stored as revisit records."""

import gzip
import io
import itertools
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.clock import Moment, utc
from tierhouse.llm import warc_records
from tierhouse.llm.files import DamagedFile, require_empty_folder, new_file, open_file
from tierhouse.llm.skew import aggregate_for_skew_join
from tierhouse.llm.tasks import Batches, Columns, chunks, map_batches
from tierhouse.scratch import stage
from tierhouse.storage import Folder, escape_glob_path

ARCHIVE_BYTES = 2**30
READ_BYTES = 2**22
GZIP_LEVEL = 3
RECORD_SCHEMA = (
    "archive string, record_type string, record_id string, page_id bigint, url string, warc_date string, "
    "refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    captures: DataFrame,
    path: str | os.PathLike,
    min_bytes: int = 0,
    clock: Moment | None = None,
    content_type: str = "text/html; charset=utf-8",
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per capture to an empty folder and return a manifest of the archives.

    ``captures`` must have ``page_id``, ``url`` and ``payload`` columns. Payloads of at least
    ``min_bytes`` are deduplicated: the capture with the highest page ID becomes the response and the
    rest become revisits that refer to it. Smaller payloads are always responses. Each record gets new
    headers, timestamped with ``clock``, and is a separate gzip member. ``_SUCCESS`` marks completion.

    To avoid skew from frequent payloads, only headers are shuffled by digest, after partial
    aggregation. Payloads are partitioned by capture hash. Task retries are idempotent: they write
    the same archives under the same names.

    Null payloads are written as empty, text is encoded as UTF-8, and payloads are never truncated.
    Null page IDs sort lowest, ties are broken by the greatest URL, and only one of a set of duplicate
    rows is chosen as the response. A missing URL becomes ``about:blank``. Other columns are ignored,
    and empty input produces no archives.
    """
    folder = require_empty_folder(captures.sparkSession, path)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(F.col("url").cast("string"))
    captures = (
        captures.select(
            F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    writer = _ArchiveWriter(
        folder.uri, f"{utc(clock):%Y-%m-%dT%H:%M:%SZ}", content_type, archive_bytes
    )
    with stage(
        captures.filter(F.length("payload") >= min_bytes).drop("payload")
    ) as headers:
        records = captures.join(
            _find_original_captures(headers.rows), "capture", "left"
        )
        records = records.withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("capture").orderBy("capture")),
        )
        schema = "archive string, responses bigint, revisits bigint, n_bytes bigint"
        archives = stage(map_batches(records, writer.write, schema)).rows
    folder.write_once("_SUCCESS", "")
    return archives


def read_archives(
    spark: SparkSession, path: str | os.PathLike, payloads: bool = True
) -> DataFrame:
    """Recursively read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a folder.

    For responses, the digest (base32 SHA-1, no prefix) and length are computed from the payload.
    Revisits use their declared digest and have a null payload and length. Archives are streamed; a
    truncated archive or a digest mismatch raises ``DamagedFile`` in the task that reads it.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = reader.load(escape_glob_path(Folder.at(spark, path).uri)).select("path")
    records = map_batches(archives, _read_archives, RECORD_SCHEMA, payloads=payloads)
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's length and payload from the response with the same digest.

    ``refers_to`` is set to that response's page ID. If several responses match, the one with the
    highest page ID is used. Unmatched revisits keep their nulls and have ``resolved`` set to false.
    Pass resolved records back to ``write_archives`` to merge several crawls into one deduplicated set.
    """
    records = stage(records).rows
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.filter("record_type = 'response'")
    original = F.max(F.struct("page_id", "record_id", *payload_columns)).alias(
        "original"
    )
    originals = stage(responses.groupBy("payload_digest").agg(original)).rows
    revisits = records.filter("record_type = 'revisit'").join(
        originals, "payload_digest", "left"
    )
    revisits = revisits.withColumns(
        {name: F.col("original")[name] for name in payload_columns}
        | {
            "refers_to": F.col("original.page_id"),
            "resolved": F.col("original").isNotNull(),
        }
    )
    responses = responses.withColumns(
        {"refers_to": F.lit(None).cast("bigint"), "resolved": F.lit(True)}
    )
    return responses.unionByName(revisits.drop("original"))


def _find_original_captures(headers: DataFrame) -> DataFrame:
    """Map each capture of a duplicated payload to the header of the capture that stores the payload."""
    original = F.max(F.struct("page_id", "url", "capture")).alias("original")
    duplicates = aggregate_for_skew_join(
        headers, "digest", original, F.count("*").alias("captures")
    ).filter("captures > 1")
    return (
        headers.select("capture", "digest")
        .distinct()
        .join(duplicates, "digest")
        .select("capture", "original")
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    content_type: str
    archive_bytes: int

    def write(self, batches: Batches) -> Iterator[Columns]:
        rows = (
            row for chunk in chunks(batches, "payload") for row in chunk.to_pylist()
        )
        for archive_index, first_row in enumerate(rows):
            name = f"part-{TaskContext.get().partitionId():05d}-{archive_index:03d}.warc.gz"
            counts = {"response": 0, "revisit": 0}
            with new_file(f"{self.folder}/{name}") as file:
                bytes_written = file.write(self._member(*self._info(name)))
                for row in itertools.chain([first_row], rows):
                    fields, block = self._record(row)
                    bytes_written += file.write(self._member(fields, block))
                    counts[fields["WARC-Type"]] += 1
                    if bytes_written >= self.archive_bytes:
                        break
            yield [name], [counts["response"]], [counts["revisit"]], [bytes_written]

    def _info(self, name: str) -> tuple[dict[str, Any], bytes]:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(f"{self.folder}/{name}"),
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return fields, b"software: tierhouse\r\nformat: WARC File Format 1.1\r\n"

    def _record(self, row: dict[str, Any]) -> tuple[dict[str, Any], bytes]:
        http_header = warc_records.format_http_header(
            self.content_type, len(row["payload"])
        )
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(row["capture"], row["copy"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc_records.format_target_uri(row["url"]),
            "WARC-Page-ID": row["page_id"],
            "WARC-Payload-Digest": f"sha1:{warc_records.encode_base32(row['digest'])}",
            "Content-Type": warc_records.HTTP_RESPONSE,
        }
        original = row["original"]
        if original is None or (original["capture"], 1) == (
            row["capture"],
            row["copy"],
        ):
            return fields, http_header + row["payload"]
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original["capture"]),
            "WARC-Refers-To-Target-URI": warc_records.format_target_uri(
                original["url"]
            ),
            "WARC-Refers-To-Date": self.date,
            "WARC-Truncated": "length",
        }
        return fields | revisit_fields, http_header

    def _record_id(self, name: str, copy_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date} {name} {copy_number}').urn}>"

    @staticmethod
    def _member(fields: dict[str, Any], block: bytes) -> bytes:
        return gzip.compress(
            warc_records.format_record(fields, block), GZIP_LEVEL, mtime=0
        )


def _read_archives(batches: Batches, payloads: bool) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        for *header, payload in _read_archive(uri):
            rows.append((*header, payload if payloads else None))
            batch_bytes += len(uri) + len(payload or b"")
            if batch_bytes >= READ_BYTES:
                yield list(zip(*rows))
                rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_archive(uri: str) -> Iterator[tuple]:
    try:
        with open_file(uri) as file:
            stream = gzip.open(file) if uri.endswith(".gz") else io.BufferedReader(file)
            for fields, block in warc_records.parse_records(stream):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield uri, *_record_to_row(fields, block)
    except (DamagedFile, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise DamagedFile(f"{uri}: {error}") from error


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = declared_digest if algorithm == "SHA1" else None
    if declared_digest and len(declared_digest) == 40:
        declared_digest = warc_records.encode_base32(bytes.fromhex(declared_digest))
    payload_values = declared_digest, None, None
    if fields["warc-type"] == "response":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_records.extract_http_payload(block) if is_http else block
        payload_values = warc_records.sha1_base32(payload), len(payload), payload
        if declared_digest not in (None, payload_values[0]):
            raise DamagedFile(
                f"the payload of {fields.get('warc-record-id')} does not have its stated digest"
            )
    page_id = fields.get("warc-page-id", "")
    return (
        fields["warc-type"],
        fields.get("warc-record-id"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        *payload_values,
    )
