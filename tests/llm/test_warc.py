"""Tests that read WARC archives back, both through the index and by parsing the raw bytes."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stampbook.llm.capture_index import build_index, find_captures, url_key
from stampbook.llm.warc import read_records, write_archives
from tests.support import collect_sorted_rows

# The second payload deliberately mimics the start of another WARC record.
LARGE = "é" * 500
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
PAGES = [
    (1, "https://www.example.com/a/", LARGE),
    (9, "http://example.com/a#top", LARGE),
    (9, "http://example.com/a#top", LARGE),
    (None, "http://example.com/ab", LARGE),
    (2, "http://blog.example.com/", LARGE[1:] + "x"),
    (3, "http://example.com:81/", LARGE[1:] + "x"),
    (4, None, None),
    (5, "http://examples.com/a b\r\nWARC-Type: ü", TRICKY),
    (6, "http://example.org/" + "long" * 500, "x" * 2_000_000),
    *(
        (page_id, "http://hot.example.net/", str(page_id))
        for page_id in range(100, 130)
    ),
]


def write_test_archive(
    spark: SparkSession, rows: list[tuple], archive_dir: Path
) -> str:
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "digest": pa.string(),
        }
    )
    pages_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    captures_df = write_archives(
        pages_df.coalesce(2),
        str(archive_dir),
        datetime(2024, 1, 1, tzinfo=UTC),
        file_bytes=4000,
    )
    build_index(captures_df, str(archive_dir), block_lines=4, shards=3)
    return str(archive_dir)


def make_urls_df(spark: SparkSession, *urls: str | None) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string())})
    ).coalesce(1)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    return write_test_archive(
        spark, PAGES, tmp_path_factory.mktemp("archive") / "a folder"
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://a.b.example.org:8080", "org,example,b,a:8080)/"),
        ("example.com/é x", "com,example)/%c3%a9%20x"),
        (None, "about:blank)/"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert url_key(url) == key


def test_round_trip_preserves_all_rows_and_payloads(spark, archive):
    records_df = read_records(
        find_captures(make_urls_df(spark, *(url for _, url, _ in PAGES)), archive),
        archive,
    )
    actual = collect_sorted_rows(
        records_df, "page_id", "payload", "record_type", "refers_to"
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    assert [(row[0], *row[2:]) for row in actual if row[2:] != ("response", None)] == [
        (1, "revisit", 9)
    ]


def test_archive_files_contain_well_formed_warc_records(archive):
    records = []
    for path in Path(archive, "records").iterdir():
        data = gzip.decompress(path.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            content_length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[content_length : content_length + 4] == b"\r\n\r\n"
            )
            data = data[content_length + 4 :]
    (revisit,) = (record for record in records if record["WARC-Type"] == "revisit")
    assert len(records) == len(PAGES) and int(revisit["Content-Length"]) < 200
    assert {
        record["Page-ID"]
        for record in records
        if record["WARC-Record-ID"] == revisit["WARC-Refers-To"]
    } == {"9"}


@pytest.mark.parametrize(
    ("match", "sought", "expected"),
    [
        ("exact", ["example.com/a", "example.com/none"], [1, 9, 9]),
        ("prefix", ["example.com/a", "example.com/ab"], [1, 9, 9, None]),
        ("host", ["blog.example.com/any"], [2]),
        ("domain", ["example.com"], [1, 2, 3, 9, 9, None]),
    ],
)
def test_finds_captures_by_match_type(spark, archive, match, sought, expected):
    assert collect_sorted_rows(
        find_captures(make_urls_df(spark, *sought), archive, match), "page_id"
    ) == [(page_id,) for page_id in expected]


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path):
    archive = write_test_archive(
        spark,
        [(page_id, f"example.com/{page_id}", "") for page_id in range(10, 50)],
        tmp_path,
    )
    # Corrupt every block whose key range excludes the lookup key, so that reading one would fail.
    for index_path in Path(archive, "index").glob("*.idx"):
        with index_path.with_suffix(".cdxj.gz").open("r+b") as cdxj_file:
            for first_key, last_key, offset, length in map(
                str.split, index_path.read_text().splitlines()
            ):
                if not first_key <= "com,example)/33" <= last_key:
                    cdxj_file.seek(int(offset))
                    cdxj_file.write(b"?" * int(length))
    assert collect_sorted_rows(
        find_captures(make_urls_df(spark, "example.com/33"), archive), "page_id"
    ) == [(33,)]


def test_empty_archive_returns_no_records(spark, tmp_path):
    archive = write_test_archive(spark, [], tmp_path)
    assert (
        read_records(
            find_captures(make_urls_df(spark, "example.com"), archive), archive
        ).collect()
        == []
    )
