import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from orderloom.llm import capture_index, files, warc_records
from orderloom.llm.warc import WebArchive
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic URLs and payloads that could be mistaken for WARC syntax.
EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "no url",
    "http://a.test/x y\r\nWARC-Type: revisit",
    "http://é.example",
]
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4


def create_archive(spark, archive_dir, rows, **kwargs):
    archive = WebArchive(spark, str(archive_dir))
    archive.write(
        with_conflicting_columns(
            make_df(spark, rows, PAGES_SCHEMA), "digest", "page", "file"
        ),
        **kwargs,
    )
    return archive


def create_urls_df(spark, *urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, as_if_large):
    payloads = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_HEADERS,
        "x" * 99,
        "é" * 50,
        *(generate_text(n, 40) for n in range(40)),
    ]
    urls = [*EDGE_CASE_URLS, *["https://hot.example/"] * 10]
    urls += [f"http://www.site{n % 4}.example/{n}" for n in range(15)]
    rows = [(-n, urls[n % 31], payloads[n % 53]) for n in range(400)]
    rows.append((7, "http://long.example", generate_text(1, 200_000)))
    archive = create_archive(
        spark, tmp_path / "an archive", rows, file_bytes=5000, block_lines=7
    )
    records = archive.fetch(make_df(spark, rows, PAGES_SCHEMA))

    expected, first_ids = [], {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, *type_and_ref, len(payload), digest, payload))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    resolved = archive.with_revisited_payloads(records).select(columns)
    assert [tuple(row) for row in collect_sorted_by_id(resolved, "page_id")] == expected
    assert records.filter("record_type = 'revisit' AND payload IS NOT NULL").isEmpty()


def test_duplicate_rows_and_tied_ids_produce_one_response_record(spark, tmp_path):
    rows = [
        (None, "u", EMBEDDED_WARC_HEADERS),
        (2, "v", EMBEDDED_WARC_HEADERS),
        *[(2, "u", EMBEDDED_WARC_HEADERS)] * 3,
        *[(None, "u", "s")] * 2,
    ]
    records = (
        create_archive(spark, tmp_path, rows)
        .fetch(create_urls_df(spark, "u", "v", "u", "unknown"))
        .collect()
    )
    assert Counter(
        (row.page_id, row.url, row.record_type, row.refers_to) for row in records
    ) == {
        (2, "u", "response", None): 1,
        (2, "u", "revisit", 2): 2,
        (2, "v", "revisit", 2): 1,
        (None, "u", "revisit", 2): 1,
        (None, "u", "response", None): 2,
    }


def test_writes_standard_warc_files_deterministically(spark, tmp_path):
    rows = [(1, "http://a.example/", "p" * 100), (2, "http://b.example/", "p" * 100)]
    outputs = []
    for name in ("first", "second"):
        create_archive(
            spark, tmp_path / name, rows, captured_at=datetime(2024, 5, 6, tzinfo=UTC)
        )
        outputs.append(
            {f.name: f.read_bytes() for f in (tmp_path / name / "records").iterdir()}
        )
    assert outputs[0] == outputs[1]

    records = (
        gzip.decompress(b"".join(outputs[0].values()))
        .decode()
        .split("WARC/1.1\r\n")[1:]
    )
    headers = (record.split("\r\n\r\n")[0].split("\r\n") for record in sorted(records))
    response, revisit = (
        dict(line.split(": ") for line in header) for header in headers
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Date"] == "2024-05-06T00:00:00Z"


def test_lookup_reads_only_the_index_block_covering_its_key(
    spark, tmp_path, monkeypatch
):
    rows = [(n, f"http://site.example/{n:03}", "") for n in range(500)]
    create_archive(spark, tmp_path, rows, block_lines=10)
    (index_file,) = (tmp_path / "index").glob("*.cdx.gz")
    reads, read = [], files.read_ranges
    monkeypatch.setattr(
        files,
        "read_ranges",
        lambda path, ranges: reads.extend(ranges) or read(path, ranges),
    )
    keys = ["aaa", "example,site)/25", "example,site)/253", "example,site)/257", "zzz"]
    lines = capture_index.matching_lines(
        f"file:{index_file.parent}", index_file.name, keys
    )
    assert [line.split(" ")[1] for line in lines] == ["253", "257"] and len(reads) == 1


def test_url_key_canonicalizes_url_and_reverses_host(spark):
    keys = {
        "https://User@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://news.example.com": "com,example,news)/",
        "http://example.com:8080/?": "com,example:8080)/",
        "not a url": "not%20a%20url",
        None: "-",
    }
    assert (
        dict(
            create_urls_df(spark, *keys)
            .select("url", capture_index.url_key("url"))
            .collect()
        )
        == keys
    )


def test_empty_archive_has_no_records_and_rejects_overwrite(spark, tmp_path):
    assert (
        create_archive(spark, tmp_path, []).fetch(create_urls_df(spark, "u")).isEmpty()
    )
    with pytest.raises(FileExistsError):
        create_archive(spark, tmp_path, [])


def test_decode_raises_on_corrupt_record():
    record = warc_records.encode(
        warc_records.Page(1, "u", b"abc", "0", False, None, None), "now"
    )
    # Both inputs are deliberately corrupt: one is truncated, the other is missing a payload byte.
    with pytest.raises(zlib.error):
        warc_records.decode(record[:-3])
    with pytest.raises(ValueError, match="stated length"):
        warc_records.decode(
            gzip.compress(gzip.decompress(record).replace(b"\nabc", b"\nab"))
        )
