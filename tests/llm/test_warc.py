"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest

from cryoledger.llm.warc import (
    archive_pages,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support.tables import to_multiset, make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(number, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x:{number}\r\n"
    )
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("large", [False, True])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    htmls = [
        *EDGE_CASE_TEXTS,
        make_warc_record(0, b"x").decode(),
        random_text(random.Random(1), 300_000),
        *["<p>"] * 90,
    ]
    urls = [None, "http://a.example/é \r\nWARC-Type: x", "http://b.example/?q=1"]
    rows = [(50 - n, urls[n % 3], html) for n, html in enumerate(htmls)]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, "<p>"),
        (None, None, "alone"),
        (2**63 - 1, "", "one"),
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, rows), "digest", "payload", "original"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        original_id = min(matching_ids, default=page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, len(payload), digest, *type_and_reference

    result = archive_pages(spark, str(tmp_path)).drop("url")
    assert to_multiset(result) == to_multiset(
        make_expected_row(page_id, html) for page_id, _, html in rows
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(1, "a", "éé"), (2, "b", "éé"), (3, "c", "abc"), (4, "d", "abc")],
    )
    write_archives(pages.coalesce(1), str(tmp_path), min_revisit_bytes=4)
    (archive,) = tmp_path.glob("*.warc.gz")
    text = gzip.decompress(archive.read_bytes()).decode()
    assert (
        text.count("éé"),
        text.count("\r\nabc"),
        text.count("WARC-Type: revisit"),
    ) == (1, 2, 1)
    assert f"WARC-Record-ID: {text.split('WARC-Refers-To: ')[1].split()[0]}" in text


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    rng = random.Random(2)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        *map(rng.randbytes, [3 * 2**20, *range(40)]),
    ]
    records = [make_warc_record(number, block) for number, block in enumerate(blocks)]
    (tmp_path / "a crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    output_dir = tmp_path / "out"
    report = normalise_archives(spark, str(tmp_path), str(output_dir))

    archive_bytes = (output_dir / "a crawl.warc.gz").read_bytes()
    index = read_index(spark, str(output_dir))
    assert report.collect() == [
        ("a crawl.warc.gz", len(records), len(archive_bytes), None)
    ]
    entries = index.orderBy("offset").collect()
    assert [
        gzip.decompress(archive_bytes[e.offset : e.offset + e.length]) for e in entries
    ] == records
    fetched = read_records(
        index.filter("url <> 'urn:x:5'"), str(output_dir), bytes_per_split=2000
    )
    assert dict(fetched.select("url", "payload").collect()) == {
        f"urn:x:{number}": block for number, block in enumerate(blocks) if number != 5
    }


def test_recovers_valid_records_from_corrupt_archives(spark, tmp_path):
    valid_records = make_warc_record(1, b"abc") + make_warc_record(2, b"def")
    cases = {
        "members": (
            gzip.compress(valid_records) + gzip.compress(b"\r\n" + valid_records),
            4,
            False,
        ),
        "empty": (gzip.compress(b""), 0, False),
        "cut": (
            gzip.compress(
                valid_records + make_warc_record(3, random.Random(3).randbytes(10**6))
            )[:-99],
            2,
            True,
        ),
        "wrong_length": (
            gzip.compress(
                valid_records + make_warc_record(3, b"abc").replace(b": 3", b": 2")
            ),
            2,
            True,
        ),
        "foreign": (gzip.compress(b"<html>"), 0, True),
        "not_gzip": (valid_records, 0, True),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report = normalise_archives(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {row.archive: (row.records, bool(row.error)) for row in report} == {
        f"{name}.warc.gz": case[1:] for name, case in cases.items()
    }
    output_dir = str(tmp_path / "out")
    assert read_records(read_index(spark, output_dir), output_dir).count() == 8


def test_empty_input_returns_no_records(spark, tmp_path):
    make_dataframe(spark, PAGES_SCHEMA, []).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archive_pages(spark, str(tmp_path)).count() == 0
