import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import create_df, generate_text, write_tables
from tillhouse.llm import jobs, warc
from tillhouse.llm.content_archive import ContentArchive
from tillhouse.llm.specs import spec_sql

# Synthetic pages. Page 9 mimics a WARC record, and the URL of page 10 attempts header injection.
PAGES = [
    *[(page_id, f"http://shop.example/{page_id}", "é" * 500) for page_id in (3, 1, 2)],
    *[(page_id, None, "x" * 999) for page_id in (4, 5)],
    (6, "", None),
    (7, "http://shop.example/ü ö", ""),
    (8, "http://shop.example/long", generate_text(400_000, 1)),
    (
        9,
        "http://shop.example/9",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0",
    ),
    (10, "http://shop.example/\r\nWARC-Page-ID: 11", "<p>ten</p>"),
]


def make_third_party_record(record_type: str, block: bytes, *headers: str) -> bytes:
    """Build a synthetic WARC record with another crawler's header formatting."""
    lines = [
        "WARC/1.0",
        f"warc-type:   {record_type}",
        *headers,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def base32_digest(algorithm: str, payload: bytes) -> str:
    return f"WARC-Payload-Digest: {algorithm}:{base64.b32encode(hashlib.new(algorithm, payload).digest()).decode()}"


def build_archive(
    spark, crawl_dir: Path, content: bytes, *previous_archives: str
) -> ContentArchive:
    crawl_dir.mkdir(exist_ok=True)
    (crawl_dir / "crawl.warc").write_bytes(content)
    return ContentArchive.store(
        warc.read_warc(spark, str(crawl_dir)),
        str(crawl_dir / "archive"),
        previous_archives,
    )


def test_sample_matches_sql(spark, shops):
    assert_matches_sql(
        jobs.warc_archive(spark, shops["small"]).toArrow(),
        spec_sql("warc_archive"),
        shops["small"],
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_sql(spark, tmp_path, pages):
    data_dir = write_tables(tmp_path, pages=pages)
    assert_matches_sql(
        jobs.warc_archive(spark, data_dir).toArrow(), spec_sql("warc_archive"), data_dir
    )


def test_duplicate_rows_and_null_ids_with_broadcast_disabled(
    spark, tmp_path, no_broadcasts
):
    pages = [
        (page_id, "http://shop.example/", "y" * 1000) for page_id in (2, 2, 1, 1, None)
    ]
    result_df = jobs.warc_archive(spark, write_tables(tmp_path, pages=pages))
    expected = (
        [(1, "revisit", 2)] * 2 + [(2, "response", None)] * 2 + [(None, "revisit", 2)]
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "record_type", "refers_to")
        == expected
    )


def test_records_round_trip_through_standard_gzip_files(spark, tmp_path):
    page_over_16_mib = (11, None, "z" * 17_000_000)
    records_df = warc.build_page_records(
        create_df(
            spark, [*PAGES, page_over_16_mib], "page_id long, url string, html string"
        )
    )
    warc.write_warc(records_df, str(tmp_path / "out"), records_per_file=2)
    expected = records_df.collect()
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert len(decompressed) == sum(
        len(head) + len(payload) + 4 for head, payload in expected
    )
    assert decompressed.count(("é" * 500).encode()) == 1
    assert_same_rows(
        warc.read_warc(spark, str(tmp_path / "out"))
        .select("head", "payload")
        .collect(),
        expected,
    )


def test_streaming_read_preserves_payloads_containing_record_markers(spark, tmp_path):
    rng = random.Random(1)
    fragments = [b"\nWARC/", b"\nWARC", b"\r\n\r\n", b"\n", b"\xff\xfe", b"\0"]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(3000))) for _ in range(60)
    ]
    records = [make_third_party_record("resource", payload) for payload in payloads]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    result_df = warc.read_warc(spark, str(tmp_path)).select("position", "payload")
    assert_same_rows(result_df.collect(), list(enumerate(payloads)) * 3)


def test_gzip_chunks_passed_to_python_do_not_exceed_record_size(
    spark, tmp_path, monkeypatch
):
    record = make_third_party_record("resource", random.Random(2).randbytes(10_000))
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record) * 100)
    monkeypatch.setattr(warc, "map_partitions", lambda chunks_df, *_: chunks_df)
    assert max(
        len(row.piece) for row in warc.read_warc(spark, str(tmp_path)).collect()
    ) <= len(record)


@pytest.mark.parametrize("fault", ["cut member", "cut record", "wrong checksum"])
def test_corrupt_gzip_error_includes_file_name(spark, tmp_path, fault):
    record = make_third_party_record("resource", b"some text")
    member = gzip.compress(record)
    corrupt_members = {
        "cut member": member[:-12],
        "cut record": gzip.compress(record[:5]),
        "wrong checksum": member[:-8] + bytes(4) + member[-4:],
    }
    (tmp_path / "crawl.warc.gz").write_bytes(member + corrupt_members[fault])
    with pytest.raises(Exception, match="crawl.warc.gz"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_rebuilds_third_party_records_byte_for_byte_from_deduplicated_payloads(
    spark, tmp_path
):
    image = bytes(range(256)) * 4
    content_type = "Content-Type: application/http;msgtype=response"
    original = make_third_party_record("warcinfo", b"software: none\r\n")
    original += make_third_party_record(
        "response",
        b"HTTP/1.0 200 OK\r\nX-Odd: \xff\r\n\r\n" + image,
        content_type,
        "X-Own:  a\r\n  b",
    )
    original += (
        make_third_party_record(
            "response", b"HTTP/1.1 200 OK\n\n" + image, content_type
        )
        * 2
    )
    archive = build_archive(spark, tmp_path, original)
    rebuilt = archive.records().orderBy("position").collect()
    assert (
        b"".join(record.head + record.payload + b"\r\n\r\n" for record in rebuilt)
        == original
    )
    assert archive.payloads.count() == 2
    assert (
        collect_sorted_rows(archive.captures(), "payload_sha1")
        == [(hashlib.sha1(image).hexdigest(),)] * 3
    )


def test_digest_validation_accepts_any_valid_format_and_skips_truncated_payloads(
    spark, tmp_path
):
    header_sets = [
        [base32_digest(algorithm, b"text")]
        for algorithm in ("md5", "sha1", "sha256", "sha3_256")
    ]
    header_sets += [
        [f"WARC-Payload-Digest: SHA-1:{hashlib.sha1(b'text').hexdigest().upper()}"]
    ]
    header_sets += [[base32_digest("sha1", b"text and more"), "WARC-Truncated: length"]]
    archive = build_archive(
        spark,
        tmp_path,
        b"".join(
            make_third_party_record("resource", b"text", *headers)
            for headers in header_sets
        ),
    )
    assert archive.heads.count() == len(header_sets)


def test_incremental_crawl_stores_only_new_payloads(spark, tmp_path):
    old_record = make_third_party_record("resource", b"old")
    new_record = make_third_party_record("resource", b"new")
    first_archive = build_archive(spark, tmp_path / "first", old_record)
    combined_archive = build_archive(
        spark,
        tmp_path / "second",
        old_record + new_record + new_record,
        first_archive.folder,
    )
    assert collect_sorted_rows(
        ContentArchive(spark, combined_archive.folder).payloads, "payload"
    ) == [(b"new",)]
    assert_same_rows(
        combined_archive.records().select("payload").collect(),
        [(b"old",), (b"new",)] * 2,
    )


def test_detects_corrupt_and_missing_payloads(spark, tmp_path):
    archive = build_archive(
        spark, tmp_path, make_third_party_record("resource", b"true")
    )
    # Write deliberately corrupted copies of the archive.
    for fault, hashed_payload, stored_payload in ("damaged", b"true", b"false"), (
        "missing",
        b"other",
        b"other",
    ):
        archive.heads.write.parquet(str(tmp_path / fault / "heads"))
        payloads = pa.table(
            {
                "digest": [hashlib.sha256(hashed_payload).hexdigest()],
                "payload": [stored_payload],
            }
        )
        pq.write_table(payloads, tmp_path / fault / "payloads")
        with pytest.raises(Exception, match=f"is {fault}"):
            ContentArchive(spark, str(tmp_path / fault)).records().collect()


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            make_third_party_record("resource", b"cut short")[:-7],
            "crawl.warc is damaged",
        ),
        (
            make_third_party_record(
                "resource", b"text", "WARC-Payload-Digest: sha256:" + "0" * 64
            ),
            "declared digest is wrong",
        ),
        (
            make_third_party_record(
                "resource", b"text", base32_digest("sha1", b"other")
            ),
            "declared digest is wrong",
        ),
    ],
    ids=["truncated", "wrong digest", "wrong Base32 digest"],
)
def test_rejects_corrupt_files(spark, tmp_path, content, complaint):
    with pytest.raises(Exception, match=complaint):
        build_archive(spark, tmp_path, content)
