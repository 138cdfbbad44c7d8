"""The pages and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import create_test_df
from tests.support import assert_rows, with_settings
from tierhouse.llm.warc import read_archives, resolve_revisits, write_archives

SCHEMA = "page_id bigint, url string, payload string"
WARC_LIKE_PAYLOAD = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
LARGE_PAYLOAD = "<li>item</li>" * 200_000
PAGES = [
    (1, "http://example.com/a", WARC_LIKE_PAYLOAD),
    (3, "http://example.com/a b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
    (2, None, WARC_LIKE_PAYLOAD),
    (4, "http://example.com/empty", ""),
    (5, "http://example.com/none", None),
    (None, None, None),
    *[(6, "http://example.com/twice", "twice")] * 2,
    (7, "http://example.com/long", LARGE_PAYLOAD),
]


def digest(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def members(archive: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Parse each gzip member into (headers, block), asserting that it holds exactly one WARC record."""
    records = []
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        raw_headers, _, body = decompressor.decompress(archive).partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (version, body[int(headers["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        records.append((headers, body[:-4]))
        archive = decompressor.unused_data
    return records


@pytest.mark.parametrize(
    "min_bytes, originals",
    [(0, [3, None, 3, 5, None, 5, None, 6, None]), (6, [3, None, 3, *[None] * 6])],
)
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, originals):
    write_archives(create_test_df(spark, PAGES, SCHEMA), tmp_path / "a b", min_bytes)
    records_df = resolve_revisits(read_archives(spark, tmp_path / "a b"))
    expected = [
        (
            id_,
            "revisit" if original_id else "response",
            original_id,
            digest(text),
            payload,
            len(payload),
        )
        for (id_, _, text), original_id in zip(PAGES, originals)
        for payload in [(text or "").encode()]
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload",
        "payload_bytes",
    )
    assert_rows(records_df.select(*columns), expected)


def test_revisit_references_original_response_and_omits_payload(spark, tmp_path):
    manifest = write_archives(
        create_test_df(spark, PAGES, SCHEMA),
        tmp_path,
        clock="2025-03-01",
        archive_bytes=1500,
    ).collect()
    archives = [members((tmp_path / row.archive).read_bytes()) for row in manifest]
    assert len(archives) > 2 and {
        archive[0][0]["WARC-Type"] for archive in archives
    } == {"warcinfo"}
    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for archive in archives
        for headers, block in archive[1:]
    }
    revisits = [
        (headers, block)
        for headers, block in records.values()
        if headers["WARC-Type"] == "revisit"
    ]
    assert (len(records), len(revisits), sum(row.revisits for row in manifest)) == (
        len(PAGES),
        5,
        5,
    )
    for headers, block in revisits:
        original, _ = records[headers["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            headers["WARC-Payload-Digest"],
        )
        assert headers["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        assert (
            headers["WARC-Refers-To-Date"]
            == original["WARC-Date"]
            == "2025-03-01T00:00:00Z"
        )
        assert block.index(b"\r\n\r\n") == len(block) - 4


def test_skewed_payload_is_distributed_across_tasks(spark, tmp_path):
    pages_df = spark.range(2000).selectExpr(
        "id AS page_id", "NULL AS url", "'Not found' AS payload"
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_archives(pages_df, tmp_path).collect()
    assert sum(row.responses for row in manifest) == 1
    assert max(row.revisits for row in manifest) < 400


def test_merging_crawls_deduplicates_payloads(spark, tmp_path):
    write_archives(
        create_test_df(spark, [(1, "a", "x"), (2, "b", "x")], SCHEMA),
        tmp_path / "crawls" / "first",
    )
    write_archives(
        create_test_df(spark, [(3, "c", "x"), (4, "d", "y")], SCHEMA),
        tmp_path / "crawls" / "second",
    )
    write_archives(
        resolve_revisits(read_archives(spark, tmp_path / "crawls")), tmp_path / "merged"
    )
    merged_df = resolve_revisits(
        read_archives(spark, tmp_path / "merged", payloads=False)
    )
    assert_rows(
        merged_df.select("url", "refers_to"),
        [("a", 3), ("b", 3), ("c", None), ("d", None)],
    )


def test_reads_third_party_archives_and_rejects_corrupt_ones(spark, tmp_path):
    header_template = f"WARC/1.0\r\nwarc-type: {{}}\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(b'x').hexdigest()}\r\n"
    revisit = (
        header_template.format("revisit") + "Content-Length: 0\r\n\r\n\r\n\r\n"
    ).encode()
    (tmp_path / "plain.warc").write_bytes(revisit)
    unresolved_df = resolve_revisits(read_archives(spark, tmp_path))
    assert_rows(
        unresolved_df.select("payload_digest", "payload", "resolved"),
        [(digest("x"), None, False)],
    )

    bad_digest_record = (
        header_template.format("response") + "Content-Length: 1\r\n\r\ny\r\n\r\n"
    ).encode()
    for corrupted in (
        gzip.compress(bad_digest_record),
        gzip.compress(revisit[:-2]),
        gzip.compress(revisit)[:-12],
    ):
        (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
        with pytest.raises(PythonException, match="DamagedFile.*damaged.warc.gz"):
            read_archives(spark, tmp_path).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_test_df(spark, [], SCHEMA), tmp_path).collect() == []
    assert resolve_revisits(read_archives(spark, tmp_path)).collect() == []
