"""Tests for WARC round trips and random access to records in normalised archives."""

import gzip
import json
import zlib
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest

from depositlens.llm import warc
from depositlens.llm.jobs import archived_pages
from depositlens.llm.shared_files import SharedFileSystem
from tests.llm.corpora import assert_matches_sql, table, write_corpus
from tests.support.comparing import to_multiset, collect_rows


def read_file_bytes(path: str) -> bytes:
    return Path(path.removeprefix("file:")).read_bytes()


def build_resource_record(content: bytes) -> bytes:
    """Build a synthetic WARC resource record in the style of a third-party writer."""
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: {len(content)}\r\n\r\n"
    )
    return header.encode() + content + b"\r\n\r\n"


def reference_archive_records(pages):
    """Yield the expected records for (id, url, html) rows using brute-force pairwise comparison."""
    for page_id, _, html in pages:
        payload = html.encode()
        max_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id < max_id
            else ("response", None)
        )
        yield page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture
def mounted_folder(spark, tmp_path):
    """Yield a directory URI that resolves only through Hadoop's ViewFs mount table."""
    config_key = "fs.viewfs.mounttable.crawl.link./web/archives"
    spark.conf.set(config_key, tmp_path.as_uri())
    yield "viewfs://crawl/web/archives"
    spark.conf.unset(config_key)


def test_archives_on_viewfs_mount_match_reference(spark, tmp_path, mounted_folder):
    choice = Random(3).choice
    pages = [
        (n, None, choice("abé") * choice([0, 499, 500, 999, 1000, 4000]))
        for n in range(-9, 90)
    ]
    actual = archived_pages(
        spark, write_corpus(spark, tmp_path, pages=pages), mounted_folder
    )
    assert to_multiset(actual) == to_multiset([*reference_archive_records(pages)])
    assert list((tmp_path / "seekable").glob(f"*{warc.INDEX_SUFFIX}"))


def test_resolves_paths_to_backing_filesystem():
    # The hosts and buckets are fictitious.
    filesystem = SharedFileSystem(
        {
            "a.link./web": "s3a://bucket/crawl/",
            "a.link./web/old": "hdfs://cold/",
            "a.linkFallback": "hdfs://main/rest",
            "default.linkMergeSlash": "file:///data",
        }
    )
    expected = {
        "viewfs://a/web/x #1.gz": "s3://bucket/crawl/x #1.gz",
        "viewfs://a/web/old/y/z": "hdfs://cold/y/z",
        "viewfs://a/website/x": "hdfs://main/rest/website/x",
        "viewfs:/x": "file:///data/x",
        "viewfs://unknown/x": "viewfs://unknown/x",
        "s3n://bucket/x": "s3://bucket/x",
        "/plain/s3a:x": "/plain/s3a:x",
    }
    assert {path: filesystem.resolve(path) for path in expected} == expected


def test_revisit_records_and_edge_case_rows(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    cases = [
        (1, large, 3),
        (None, large, 3),
        *[(3, large, None)] * 2,
        (4, small, None),
        (-5, small, None),
        (6, None, None),
        (7, "", None),
        *[(None, "y" * 1000, None)] * 2,
        (8, build_resource_record(b"inner").decode(), None),
        (9, "long " * 2_000_000, None),
    ]
    urls = [None, "https://example.org/a b\r\nContent-Length: 0"]
    pages = [(page_id, urls[n % 2], html) for n, (page_id, html, _) in enumerate(cases)]
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in cases
    ]
    expected = [
        (
            page_id,
            len(data),
            sha1(data).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, data, original_id in payloads
    ]
    assert to_multiset(
        archived_pages(spark, write_corpus(spark, tmp_path, pages=pages))
    ) == to_multiset(expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archived_pages(spark, write_corpus(spark, tmp_path, pages=[])).count() == 0


def test_generated_pages_match_reference_sql(spark, sample_book):
    assert_matches_sql(spark, archived_pages, sample_book)


def test_normalise_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    pages = [
        (n, f"https://example.org/{n}", Random(n).randbytes(20_000).hex())
        for n in range(40)
    ]
    output_dir = f"{tmp_path}/with space"
    archives = warc.write_archives(
        table(spark, "pages", pages), output_dir, archive_bytes=100_000
    )
    seekable = warc.normalise_archives(archives, f"{tmp_path}/seekable")
    assert seekable.count() > 4

    for source, path, record_count, error in collect_rows(seekable):
        source_bytes = zlib.decompress(read_file_bytes(source), 31)
        index = map(json.loads, read_file_bytes(path + warc.INDEX_SUFFIX).splitlines())
        members = [
            read_file_bytes(path)[entry["offset"] :][: entry["length"]]
            for entry in index
        ]
        assert (len(members), error) == (record_count, None)
        assert (
            b"".join(zlib.decompress(member, 31) for member in members) == source_bytes
        )

    filtered_index = warc.read_index(seekable).where("url = 'https://example.org/17'")
    assert collect_rows(warc.read_records(filtered_index).select("payload")) == [
        (pages[17][2].encode(),)
    ]


def test_handles_third_party_and_corrupt_archives(spark, tmp_path):
    records = [build_resource_record(Random(n).randbytes(50_000)) for n in range(3)]
    # The last three files are intentionally corrupt.
    files = {
        "plain": (b"".join(records), 3),
        "members": (b"".join(map(gzip.compress, records)), 3),
        "empty": (b"", 0),
        "cut stream": (gzip.compress(b"".join(records))[:-20_000], 2),
        "cut record": (gzip.compress(b"".join(records)[:70_000]), 1),
        "no archive": (b"hello", 0),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    paths = [(str(tmp_path / name),) for name in files] * 2 + [(None,)]
    archives = spark.createDataFrame(paths, "path string")
    seekable = warc.normalise_archives(archives, f"{tmp_path}/new")

    actual = [
        (Path(row.source).name, row.records, bool(row.error))
        for row in seekable.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [(name, count, " " in name) for name, (_, count) in files.items()]
    )
    records_df = warc.read_records(warc.read_index(seekable))
    assert to_multiset(records_df.selectExpr("record_type", "length(payload)")) == {
        ("resource", 50_000): 9
    }
