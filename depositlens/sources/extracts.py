"""Lossless CSV and fixed-width text extracts, with per-record validation on read.

Both formats have one record per line and no header. Nulls are written as empty fields. Strings are
double-quoted to preserve empty strings and spaces. The few characters that could terminate a field
or a line are percent-encoded. Files are therefore splittable at any line boundary, and a malformed
record can never corrupt the next one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_csv,
    greatest,
    is_valid_utf8,
    length,
    lit,
    lpad,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    replace,
    struct,
    when,
)

from depositlens.sources.fixed_width import SPLIT_BYTES, read_fixed_width
from depositlens.sources.schemas import Schema, to_ddl

CSV = "csv"
FIXED_WIDTH = "fixed_width"
FILE_FORMATS = (CSV, FIXED_WIDTH)

OK = "ok"
INCOMPLETE = "incomplete"
BAD_VALUE = "bad_value"

# Callback that takes a serialized record, its file format and layout, and returns the output text.
RecordEdit = Callable[[Column, str, "Layout"], Column]

_MIN_WIDTH = 8
# Characters that must be escaped in strings, mapped to their percent-encodings.
_ESCAPE_SEQUENCES = {"%": "%25", '"': "%22", "\n": "%0A", "\r": "%0D", "\0": "%00"}
# The required format of each data type. Spark's casts alone would accept, and round, much more.
_DATE_PATTERN = "[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    "bigint": "-?[0-9]+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}
# No escaped string can equal this `nullValue`, so only an unquoted empty field is read as null.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "nullValue": "%null"}


@dataclass(frozen=True)
class Layout:
    """The record layout of an extract: its schema and its field widths in a fixed-width file."""

    schema: Schema
    widths: Mapping[str, int]

    @classmethod
    def fitting(
        cls,
        df: DataFrame,
        schema: Schema,
        csv_path: str | None = None,
        edit: RecordEdit | None = None,
    ) -> Layout:
        """Infer a layout whose fields are wide enough for every row of `df`.

        CSV needs no widths, so the pass that computes them can also write the rows to `csv_path`.
        The widths are unknown until that pass ends, and are `None` in the layout passed to `edit`.
        """
        serialized_df = _serialize_fields(df, schema)
        width_aggs = [
            greatest(F.max(length(name)), lit(_MIN_WIDTH)).alias(name)
            for name in schema
        ]
        if csv_path is None:
            return cls(schema, serialized_df.agg(*width_aggs).first().asDict())
        csv_layout = cls(schema, dict.fromkeys(schema))
        observation = Observation()
        csv_layout._write_records(
            serialized_df.observe(observation, *width_aggs), csv_path, CSV, edit
        )
        return cls(schema, observation.get)

    def write(
        self, df: DataFrame, path: str, file_format: str, edit: RecordEdit | None = None
    ) -> None:
        """Write `df` as UTF-8 files in a new directory. A value that is too wide fails the job."""
        self._write_records(_serialize_fields(df, self.schema), path, file_format, edit)

    def read(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        split_bytes: int = SPLIT_BYTES,
    ) -> DataFrame:
        """Read each record's fields and `verdict`, plus `reason` and `raw_record` if malformed.

        The verdict is `incomplete` if fields are missing, and `bad_value` if the record has extra
        fields, is invalid UTF-8, or has a field that does not match its type. Fields that cannot be
        parsed are null.
        """
        if file_format == CSV:
            records_df = self._csv_records(spark.read.text(path))
        else:
            records_df = read_fixed_width(spark, path, self.widths, split_bytes)
        parsed_values = struct(
            *(
                _parse_field(name, data_type).alias(name)
                for name, data_type in self.schema.items()
            )
        )
        validated_df = records_df.withColumn("_values", parsed_values).withColumn(
            "reason", self._reason()
        )
        is_malformed = col("reason").isNotNull()
        verdict = when(col("field_count") < len(self.schema), INCOMPLETE)
        raw_text = make_valid_utf8(col("raw_record").cast("string"))
        return validated_df.select(
            "_values.*",
            verdict.when(is_malformed, BAD_VALUE).otherwise(OK).alias("verdict"),
            "reason",
            when(is_malformed, raw_text).alias("raw_record"),
        )

    def _write_records(
        self,
        serialized_df: DataFrame,
        path: str,
        file_format: str,
        edit: RecordEdit | None,
    ) -> None:
        if file_format == CSV:
            record = concat_ws(",", *self.schema)
        else:
            record = concat(*(self._padded(col(name), name) for name in self.schema))
        records_df = serialized_df.select(record.alias("record"))
        if edit:
            records_df = records_df.select(edit(col("record"), file_format, self))
        records_df.write.text(path)

    def _padded(self, field: Column, name: str) -> Column:
        width = self.widths[name]
        overflow_error = raise_error(f"{name} does not fit in {width} characters")
        return when(length(field) <= width, lpad(field, width, " ")).otherwise(
            overflow_error
        )

    def _csv_records(self, lines_df: DataFrame) -> DataFrame:
        """Parse CSV lines into the same columns that the fixed-width source returns."""
        fields = from_csv(
            "value", to_ddl(dict.fromkeys(self.schema, "string")), _CSV_OPTIONS
        )
        delimiter_count = length(regexp_replace("value", '"[^"]*"?|[^",]+', ""))
        return lines_df.select(fields.alias("fields"), "value").select(
            "fields.*",
            (delimiter_count + 1).alias("field_count"),
            col("value").cast("binary").alias("raw_record"),
        )

    def _reason(self) -> Column:
        field_count = col("field_count")
        expected_count = len(self.schema)
        reason = (
            when(
                field_count < expected_count,
                format_string(f"has %d of {expected_count} fields", field_count),
            )
            .when(
                field_count > expected_count, f"has more than {expected_count} fields"
            )
            .when(~is_valid_utf8(col("raw_record").cast("string")), "is not UTF-8 text")
        )
        for name, data_type in self.schema.items():
            parse_failed = col(name).isNotNull() & col("_values")[name].isNull()
            reason = reason.when(parse_failed, f"{name} is not a {data_type}")
        return reason


def _serialize_fields(df: DataFrame, schema: Schema) -> DataFrame:
    """Serialize each column to a string once, so length checks and padding reuse the result."""
    return df.select(
        *(
            _serialize_field(name, data_type).alias(name)
            for name, data_type in schema.items()
        )
    )


def _serialize_field(name: str, data_type: str) -> Column:
    if data_type != "string":
        return coalesce(col(name).cast("string"), lit(""))
    escaped = col(name)
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        escaped = replace(escaped, lit(character), lit(escape_sequence))
    return coalesce(concat(lit('"'), escaped, lit('"')), lit(""))


def _parse_field(name: str, data_type: str) -> Column:
    """Parse a field as `data_type`, or return null if it is not in `_serialize_field`'s format."""
    field = col(name)
    if data_type == "string":
        unescaped = field
        for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
            unescaped = replace(unescaped, lit(escape_sequence), lit(character))
        return when(
            ~field.rlike(f'"|(?!{"|".join(_ESCAPE_SEQUENCES.values())})%'), unescaped
        )
    if scale_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type):
        pattern = rf"-?[0-9]+(\.[0-9]{{0,{scale_match[1]}}})?"
    else:
        pattern = _PATTERNS_BY_TYPE[data_type]
    return when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))
