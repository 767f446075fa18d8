"""Write WARC archives, make them seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalisation decompresses the stream once, writes each record as a separate gzip member, and stores
a sidecar index of member offsets. Any record can then be read with a single seek, and any number of
tasks can read the same archive.

Each task attempt writes to unique file names and reports them as rows of a manifest that Spark
commits. Only files in the manifest are valid, so orphaned files from a lost executor are harmless.
Files are opened through `SharedFileSystem`, in a folder that all executors must be able to access.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    unhex,
    when,
)

from depositlens.llm.shared_files import SharedFileSystem
from depositlens.llm.staging import broadcast_if_small, stage
from depositlens.llm.warc_records import (
    WarcError,
    build_page_record,
    extract_payload,
    split_records,
)
from depositlens.llm.workers import BATCH_BYTES, Columns, map_partitions
from depositlens.operators.joins import skew_safe_join
from depositlens.sources.folders import qualify_path

INDEX_SUFFIX = ".idx.jsonl"

_GZIP_WBITS = 31
_ENTRY_BYTES = 256
_INDEX_SCHEMA = "path string, offset long, length long, record_type string, url string"
_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_record string, "
    "url string, page_id long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, each archive as a single gzip stream.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is written as a response and the others as revisits of it. Rows tied for the highest id are
    all responses, and null ids rank lowest. Null `html` becomes an empty payload, a null `url`
    becomes `about:blank`, and other columns are ignored. A page is one record regardless of size,
    and the writer rolls over to a new archive once `archive_bytes` is reached. Returns the manifest
    (`path`, `records`), which is empty for empty input.
    """
    folder, fs = qualify_path(pages.sparkSession, folder), SharedFileSystem.of(
        pages.sparkSession
    )
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", unhex(sha1("payload")))
    large_df = payloads_df.where(length("payload") >= min_revisit_bytes)
    digest_counts_df = large_df.groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")
    )
    originals_df = stage(digest_counts_df.where("n > 1").drop("n"), "repeated-payloads")
    is_original = col("first").isNotNull() & col("page_id").eqNullSafe(col("first"))
    # Revisits recompute their original's record id, so only non-originals get a unique `copy` number.
    records_df = skew_safe_join(
        payloads_df, broadcast_if_small(originals_df), ["digest"]
    ).withColumns(
        {
            "refers_to": when(~is_original, col("first")),
            "copy": when(~is_original, monotonically_increasing_id()),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = _rows(batches)
        for first_row in rows:
            path, count = f"{folder}/{uuid4().hex}.warc.gz", 0
            with (
                fs.create(path) as file,
                gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
            ):
                for count, page in enumerate(chain([first_row], rows), 1):
                    stream.write(build_page_record(page, date))
                    if file.tell() >= archive_bytes:
                        break
            yield {"path": [path], "records": [count]}

    return _commit(
        map_partitions(records_df, write_partition, "path string, records long"), folder
    )


def normalise_archives(
    archives: DataFrame, folder: str, *, level: int = 1
) -> DataFrame:
    """Rewrite the archive at each `path` with one gzip member per record, and index it.

    An archive may be single-member gzip, multi-member gzip or uncompressed. It is streamed, so
    neither the archive nor a record has to fit in memory. Returns the manifest (`source`, `path`,
    `records`, `error`). For a corrupt archive, the records before the corruption are kept and the
    cause is reported in `error`. Null paths are skipped and duplicate paths are read once.
    """
    folder, fs = qualify_path(archives.sparkSession, folder), SharedFileSystem.of(
        archives.sparkSession
    )
    sources_df = stage(archives.select("path").dropna().distinct(), "archives")

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _rows(batches):
            path = f"{folder}/{uuid4().hex}.warc.gz"
            count, error = _rewrite_archive(fs, row["path"], path, level)
            yield {
                "source": [row["path"]],
                "path": [path],
                "records": [count],
                "error": [error],
            }

    one_per_task_df = sources_df.repartitionByRange(max(sources_df.count(), 1), "path")
    schema = "source string, path string, records long, error string"
    return _commit(map_partitions(one_per_task_df, normalise_partition, schema), folder)


def read_index(archives: DataFrame) -> DataFrame:
    """Read the index (`path`, `offset`, `length`, `record_type`, `url`) of normalised archives."""
    fs = SharedFileSystem.of(archives.sparkSession)

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _rows(batches):
            with io.BufferedReader(fs.open(row["path"] + INDEX_SUFFIX)) as index_file:
                yield from (row | json.loads(line) for line in index_file)

    paths_df = archives.select("path").dropna()
    return map_partitions(
        paths_df, lambda batches: _batch_rows(iter_entries(batches)), _INDEX_SCHEMA
    )


def read_records(index: DataFrame, *, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records for some or all entries from `read_index`, seeking to each by offset.

    Archives are divided into splits of `split_bytes`, which may be read by different tasks. The
    columns are `path`, `offset`, `record_type`, `record_id`, `refers_to_record`, `url`, `page_id`
    and `payload`. Missing fields are null, and revisit records have an empty payload.
    """
    fs = SharedFileSystem.of(index.sparkSession)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, entries in groupby(_rows(batches), itemgetter("path")):
            with io.BufferedReader(fs.open(path), 1 << 18) as file:
                for entry in entries:
                    file.seek(entry["offset"])
                    yield entry | _parse_member(file.read(entry["length"]))

    # Set the partition count explicitly: index entries are small, so AQE would coalesce partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_id = floor(col("offset") / split_bytes)
    entries_df = index.select("path", "offset", "length").repartition(
        num_partitions, "path", split_id
    )
    sorted_df = entries_df.sortWithinPartitions("path", "offset")
    return map_partitions(
        sorted_df, lambda batches: _batch_rows(iter_records(batches)), _RECORD_SCHEMA
    )


def _rewrite_archive(
    fs: SharedFileSystem, source: str, target: str, level: int
) -> tuple[int, str | None]:
    """Copy an archive with one gzip member per record. Return the indexed count and any error."""
    count = 0
    with (
        io.BufferedReader(fs.open(source), 1 << 20) as file,
        fs.create(target) as archive,
        fs.create(target + INDEX_SUFFIX) as index,
    ):
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )
        try:
            for fields, chunks in split_records(stream):
                offset, compressor = archive.tell(), zlib.compressobj(
                    level, wbits=_GZIP_WBITS
                )
                for chunk in chunks:
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                entry = {
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                count += 1
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return count, str(error)
    return count, None


def _parse_member(member: bytes) -> dict:
    fields, chunks = next(
        split_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS)))
    )
    page_id = fields.get("warc-page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload": extract_payload(fields, chunks),
    }


def _commit(manifest: DataFrame, folder: str) -> DataFrame:
    """Run the job and save its output as the folder's manifest, which must not already exist."""
    path = f"{folder}/manifest.parquet"
    manifest.write.parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_rows(rows: Iterator[dict]) -> Iterator[Columns]:
    for first_row in rows:
        batch, size = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            size += _ENTRY_BYTES + len(row.get("payload", b""))
            if size >= BATCH_BYTES:
                break
        yield {name: [row[name] for row in batch] for name in first_row}
