"""The report template: line definitions, labels and ordering."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from depositlens.functions.money import AMOUNT_TYPE, is_home_currency
from depositlens.functions.text import label
from depositlens.operators.rows import append, create_literal_df, with_line_numbers
from depositlens.plans.book import INDIVIDUAL
from depositlens.sources.schemas import Schema
from depositlens.sources.tables import BankTables


class Section(IntEnum):
    """The four report sections, identified by `section_no`."""

    DEMAND = 1
    CONTRACTS = 2
    ORGANISATIONS = 3
    INDIVIDUALS = 4


ALL_SECTIONS = tuple(Section)

# Amounts are joined to lines on this key, never on the label. Headers have a null `line_code`.
LINE_KEY = ("section_no", "line_code")
DOMESTIC_LINE = "VND"
FOREIGN_LINE = "foreign"

REPORT_SCHEMA: Schema = {
    "line_no": "int",
    "section": "string",
    "item": "string",
    "opening_amount": AMOUNT_TYPE,
    "opening_pct": AMOUNT_TYPE,
    "closing_amount": AMOUNT_TYPE,
    "closing_pct": AMOUNT_TYPE,
}

# Display headings for the report columns.
HEADINGS = {
    "section": "TIÊU CHÍ CHUNG",
    "item": "TIÊU CHÍ",
    "opening_amount": "SỐ TIỀN 1",
    "opening_pct": "TỶ LỆ 1",
    "closing_amount": "SỐ TIỀN 2",
    "closing_pct": "TỶ LỆ 2",
}

# Display labels for the lines. `place` is the sort order within a section, and is 0 for its header.
_LINE_COLUMNS = ("section_no", "place", "line_code", "section", "item")
HEADERS = (
    (1, 0, None, "THEO LOẠI TIỀN GỬI", "TIỀN GỬI KHÔNG KỲ HẠN"),
    (2, 0, None, " ", "TIỀN GỬI CÓ KỲ HẠN"),
    (3, 0, None, "", "TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ"),
)
CURRENCY_LINES = (
    (
        1,
        1,
        DOMESTIC_LINE,
        "TIỀN GỬI KHÔNG KỲ HẠN",
        "I.1 Tiền gửi không kỳ hạn bằng VND",
    ),
    (
        1,
        2,
        FOREIGN_LINE,
        "TIỀN GỬI KHÔNG KỲ HẠN",
        "I.2 Tiền gửi không kỳ hạn bằng ngoại tệ",
    ),
    (2, 1, DOMESTIC_LINE, "TIỀN GỬI CÓ KỲ HẠN", "II.1 Tiền gửi có kỳ hạn bằng VND"),
    (2, 2, FOREIGN_LINE, "TIỀN GỬI CÓ KỲ HẠN", "II.2 Tiền gửi có kỳ hạn bằng ngoại tệ"),
)
CURRENCY_LINES_AS_WRITTEN = (
    (
        1,
        1,
        DOMESTIC_LINE,
        "TIỀN GỬI KHÔNG KỲ HẠN",
        "I..1Tiền gửi không kỳ hạn bằng VND",
    ),
    (
        1,
        2,
        FOREIGN_LINE,
        "TIỀN GỬI KHÔNG KỲ HẠN",
        "I..2 Tiền gửi không kỳ hạn bằng ngoại tệ",
    ),
    (2, 1, "VND", "TIỀN GỬI CÓ KỲ HẠN", "II..1 Tiền gửi có kỳ hạn bằng VND"),
    (2, 2, "USD", "TIỀN GỬI CÓ KỲ HẠN", "II..2 Tiền gửi có kỳ hạn bằng ngoại tệ"),
    (2, 3, "EUR", "TIỀN GỬI CÓ KỲ HẠN", "II..2 Tiền gửi có kỳ hạn bằng ngoại tệ"),
)
TYPE_LINES_SECTION = "TIỀN GỬI THEO ĐỐI TƯỢNG LOẠI HÌNH DOANH NGHIỆP"
INDIVIDUALS_LINE = (
    4,
    1,
    INDIVIDUAL,
    "TIỀN GỬI THEO ĐỐI TƯỢNG CÁ NHÂN",
    "TIỀN GỬI CỦA CÁC CÁ NHÂN",
)


def in_section(section: Section) -> Column:
    """Return whether a row belongs to the given section."""
    return col("section_no") == section.value


def is_header() -> Column:
    """Return whether a template line is a section header."""
    return col("place") == 0


def is_type_line() -> Column:
    """Return whether a template line is an enterprise type line."""
    return in_section(Section.ORGANISATIONS) & ~is_header()


def is_section_total() -> Column:
    """Return whether a line is its section's total, which always shows 100%."""
    return is_header() | in_section(Section.INDIVIDUALS)


def currency_line_code() -> Column:
    """Map a row's currency to its `line_code` in sections I and II."""
    return when(is_home_currency(), DOMESTIC_LINE).otherwise(FOREIGN_LINE)


def type_label() -> Column:
    """Build the label for an enterprise type line."""
    return label(lit("III."), "type_id", lit(" "), "type_name")


def build_fixed_lines(spark: SparkSession, lines: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from the given static line definitions."""
    return create_literal_df(spark, _LINE_COLUMNS, lines)


def build_type_lines(enterprise_types: DataFrame) -> DataFrame:
    """Build one section III line per enterprise type."""
    return enterprise_types.select(
        lit(Section.ORGANISATIONS.value).alias("section_no"),
        lit(1).alias("place"),
        col("type_code").alias("line_code"),
        lit(TYPE_LINES_SECTION).alias("section"),
        type_label().alias("item"),
        "type_id",
        "type_name",
    )


def build_report_template(
    tables: BankTables,
    sections: Collection[Section] = ALL_SECTIONS,
    *,
    headers: bool = True,
    currency_lines: Sequence[tuple] = CURRENCY_LINES,
) -> DataFrame:
    """Build the template lines for the given sections, unordered and without amounts."""
    line_definitions = (
        *(HEADERS if headers else ()),
        *currency_lines,
        INDIVIDUALS_LINE,
    )
    dfs = []
    if fixed_lines := [line for line in line_definitions if line[0] in sections]:
        dfs.append(build_fixed_lines(tables.spark, fixed_lines))
    if Section.ORGANISATIONS in sections:
        dfs.append(build_type_lines(tables.types))
    return append(*dfs)


def with_report_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`, ordering headers before their details and enterprise types by `type_id`."""
    sort_cols = ("section_no", "place", "type_id", "line_code", "type_name")
    return with_line_numbers(
        lines, [name for name in sort_cols if name in lines.columns]
    )
