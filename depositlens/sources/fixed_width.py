"""A Spark data source for fixed-width text files, with byte-range splits and filter pushdown.

Each record is a line of UTF-8 text, and widths are measured in code points. Spaces around a field
are padding, and a blank field is null. Double-quoting a field preserves its spaces or denotes an
empty string.

Every field is read as a string, so malformed records never fail the read. Each record also has its
`raw_record` and a `field_count`: the number of complete fields, or the expected count plus one if
the line is too long. A record belongs to the split it starts in, so the result does not depend on
the split size.
"""

from __future__ import annotations

import io
import json
import operator
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.functions import col

from depositlens.sources.folders import qualify_path
from depositlens.sources.schemas import to_ddl
from depositlens.sources.shipping import ship_package

SPLIT_BYTES = 128 << 20

Widths = Mapping[str, int]

_BLOCK_BYTES = 4 << 20
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda field, values: field.isin(values) & field.is_valid(),
    datasource.IsNull: lambda field, _: field.is_null(),
    datasource.IsNotNull: lambda field, _: field.is_valid(),
    datasource.StringStartsWith: pc.starts_with,
}


def read_fixed_width(
    spark: SparkSession,
    path: str,
    widths: Widths,
    split_bytes: int = SPLIT_BYTES,
    *,
    push_filters: bool = False,
) -> DataFrame:
    """Read a fixed-width file or directory, skipping directory entries that start with `.` or `_`.

    If only Hadoop can open the path, fall back to Spark's text reader for the lines and splits.

    With `push_filters`, records are filtered before they reach the JVM. This requires
    `spark.sql.python.filterPushdown.enabled`, and the DataFrame must then be used only once: Spark
    4.1 retains pushed filters on a Python data source and would apply them to its other uses too.
    """
    if split_bytes < 1 or min(widths.values()) < 1:
        raise ValueError("the widths and the split size must be at least 1")
    ship_package(spark)
    path, widths = qualify_path(spark, path), dict(widths)
    try:
        _locate(path)
    except (pa.ArrowException, OSError):
        lines_df = spark.read.text(path).select(col("value").cast("binary"))
        return lines_df.mapInArrow(
            lambda batches: (
                parse_records(batch[0].to_pylist(), widths) for batch in batches
            ),
            _build_schema_ddl(widths),
        )
    spark.dataSource.register(FixedWidthSource)
    options = {
        "widths": json.dumps(widths),
        "split_bytes": split_bytes,
        "filters": push_filters,
    }
    return spark.read.format(FixedWidthSource.name()).load(path, **options)


def parse_records(lines: list[bytes], widths: Widths) -> pa.RecordBatch:
    """Parse lines into their fields, `field_count` and `raw_record`. Truncated fields are null."""
    decoded_lines = pa.array(
        [line.decode("utf-8", "replace") for line in lines], pa.string()
    )
    line_lengths = pc.utf8_length(decoded_lines).to_numpy()
    end_offsets = list(accumulate(widths.values()))
    columns = {}
    for (name, width), end in zip(widths.items(), end_offsets, strict=True):
        field = pc.utf8_trim(
            pc.utf8_slice_codeunits(decoded_lines, end - width, end), " "
        )
        has_value = (line_lengths >= end) & (pc.binary_length(field).to_numpy() > 0)
        unquoted = pc.replace_substring_regex(field, r'(?s)^"(.*)"$', r"\1")
        columns[name] = pc.if_else(has_value, unquoted, None)
    field_counts = np.searchsorted(
        [*end_offsets, end_offsets[-1] + 1], line_lengths, side="right"
    ).astype(np.int32)
    return pa.record_batch(
        columns
        | {"field_count": field_counts, "raw_record": pa.array(lines, pa.binary())}
    )


class FixedWidthSource(datasource.DataSource):
    """The `fixed_width` data source. Options are `widths` (JSON), `split_bytes` and `filters`."""

    @classmethod
    def name(cls) -> str:
        return "fixed_width"

    def schema(self) -> str:
        return _build_schema_ddl(json.loads(self.options["widths"]))

    def reader(self, schema: object) -> datasource.DataSourceReader:
        # Spark rejects a reader that implements `pushFilters` unless the session enables pushdown.
        push_filters = self.options.get("filters", "false").lower() == "true"
        return (_FilterPushdownReader if push_filters else _FixedWidthReader)(
            self.options
        )


@dataclass
class _FileSplit(datasource.InputPartition):
    file: str
    start: int
    end: int


class _FixedWidthReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.widths = json.loads(options["widths"])
        self.split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self.conditions: list[pc.Expression] = []

    def partitions(self) -> list[_FileSplit]:
        file_system, path = _locate(self.path)
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name[0] not in "._"
            ]
        return [
            _FileSplit(file.path, start, min(start + self.split_bytes, file.size))
            for file in files
            for start in range(0, file.size, self.split_bytes)
        ]

    def read(self, partition: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        file_system, _ = _locate(self.path)
        with io.BufferedReader(file_system.open_input_file(partition.file)) as stream:
            for lines in read_lines_in_range(stream, partition.start, partition.end):
                records = pa.table(parse_records(lines, self.widths))
                for condition in self.conditions:
                    records = records.filter(condition)
                yield from records.to_batches()


class _FilterPushdownReader(_FixedWidthReader):
    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported_filters = [
            predicate
            for predicate in filters
            if type(predicate) not in _FILTER_OPERATORS
        ]
        self.conditions = [
            _FILTER_OPERATORS[type(predicate)](
                pc.field(*predicate.attribute), getattr(predicate, "value", None)
            )
            for predicate in filters
            if type(predicate) in _FILTER_OPERATORS
        ]
        return unsupported_filters


def read_lines_in_range(
    stream: io.BufferedIOBase, start: int, end: int
) -> Iterator[list[bytes]]:
    """Yield blocks of the lines that start in the byte range [start, end), without line endings."""
    if start:
        stream.seek(start - 1)
        stream.readline()
    while (position := stream.tell()) < end:
        block = stream.read(min(_BLOCK_BYTES, end - position))
        if not block:
            raise OSError("the file is shorter than when it was listed")
        if not block.endswith(b"\n"):
            block += stream.readline()
        block = block if position else block.removeprefix(BOM_UTF8)
        yield block.replace(b"\r\n", b"\n").removesuffix(b"\n").split(b"\n")


def _build_schema_ddl(widths: Widths) -> str:
    return to_ddl(
        {
            **dict.fromkeys(widths, "string"),
            "field_count": "int",
            "raw_record": "binary",
        }
    )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it.

    Local paths bypass URI parsing: Hadoop leaves them unencoded, but Arrow would URL-decode them.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)
