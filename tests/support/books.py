"""Small deposit datasets written as Parquet. All names and figures are synthetic."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from depositlens.sources.schemas import TABLE_SCHEMAS
from depositlens.sources.tables import table_path

# Rows keyed by table name. Dates, timestamps and amounts may be given as strings.
Dataset = Mapping[str, Sequence[tuple]]

_ARROW_TYPES_AND_PARSERS = {
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
}


def append_table_file(data_dir: Path | str, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    columns = {}
    for index, (column, sql_type) in enumerate(TABLE_SCHEMAS[name].items()):
        arrow_type, parse = _ARROW_TYPES_AND_PARSERS[sql_type]
        values = [
            None if row[index] is None else parse(str(row[index])) for row in rows
        ]
        columns[column] = pa.array(values, arrow_type)
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_dataset(data_dir: Path, dataset: Dataset) -> str:
    """Write a dataset to `data_dir` and return the path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(data_dir, name, dataset.get(name, []))
    return str(data_dir)


def build_ledger_rows(*rows: tuple) -> list[tuple]:
    """Add a sequential ID and a load timestamp to (account, currency, time, balance) rows."""
    return [(row_number, *row, "2025-01-01") for row_number, row in enumerate(rows, 1)]


def add_row_numbers(*rows: tuple) -> list[tuple]:
    """Prepend a 1-based row number to each row."""
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


# A dataset small enough to compute both the legacy and corrected reports by hand.
WORKED_EXAMPLE: Dataset = {
    "demand_ledger": build_ledger_rows(
        ("A1", "VND", "2023-11-01 09:00", "500000.00"),
        ("A1", "VND", "2023-12-15 09:00", "1000000.00"),
        ("A1", "VND", "2024-03-01 09:00", "1500000.00"),
        ("A2", "USD", "2023-12-31 00:00", "100.00"),
        ("A2", "USD", "2024-06-30 10:00", "300.00"),
        ("A3", "VND", "2023-10-01 09:00", "200000.30"),
        ("A3", "USD", "2024-05-01 09:00", "20.00"),
        ("A4", "EUR", "2024-02-01 09:00", "10.00"),
    ),
    "savings_deposits": add_row_numbers(
        ("C3", "VND", "3000000.00", "2023-07-01", "2024-07-01"),
        ("C3", "VND", "1000000.00", "2023-09-01", "2024-03-01"),
        ("C4", "EUR", "30.00", "2023-01-01", "2023-12-31"),
        ("C5", "USD", "40.00", "2024-04-01", "2024-10-01"),
    ),
    "term_deposits": add_row_numbers(
        ("C1", "VND", "4000000.00", "2023-06-01", "2024-12-01"),
        ("C1", "USD", "200.00", "2023-12-31", "2024-06-30"),
        ("C2", "VND", "2000000.00", "2023-08-01", "2024-02-01"),
        ("C2", "EUR", "100.00", "2024-01-15", "2025-01-15"),
        ("C2", "JPY", "50.00", "2023-01-01", "2025-01-01"),
    ),
    "customers": [
        ("C1", "A1", "DN", "CP", None),
        ("C2", "A2", "DN", "TNHH", None),
        ("C3", "A3", "CN", None, None),
        ("C4", "A4", "CN", None, None),
        ("C5", None, "CN", None, None),
    ],
    "enterprise_types": [
        (1, "CP", "Công ty cổ phần"),
        (2, "TNHH", "Công ty TNHH"),
        (3, "HTX", "Hợp tác xã"),
    ],
}

_EDGE_CASE_TYPES = [
    (1, "LTD", "Ltd"),
    (1, "LTD", "Ltd"),
    (2, "LTD1", "Ltd one"),
    (3, "TWIN", "Ltd one"),
    (4, "PCT", "100% own"),
    (5, "UND", "a_b"),
    (6, "ESC", "a\\b [x]"),
    (7, "NFD", unicodedata.normalize("NFD", "Hộ")),
    (None, "NONAME", None),
    (8, None, "Orphan"),
    (9, "IDLE", "Idle Ltd"),
    (10, "PCT", "1"),
    (11, "", ""),
    (12, "ANY", "%_"),
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "X Ltd one",
    "x ltd",
    "100\nper cent own",
    "a\U0001f3e6b",
    "a\\b [x] Ltd",
    "ab",
    "Hộ Orphan",
    unicodedata.normalize("NFD", "Hộ 1"),
]
_EDGE_CASE_REQUESTS = add_row_numbers(
    ("2023-12-31", "2024-06-30"),
    ("2023-12-31", "2024-06-30"),
    ("2024-07-01", "2023-01-01"),
    ("2024-02-29", "2024-02-29"),
    ("0001-01-01", "9999-12-31"),
    ("1582-10-10", "1900-01-01"),
    ("2023-02-29", "2024-06-30"),
    ("2024-06-30\n", "2024-06-30"),
    (" 2024-06-30", "2024-6-30"),
    ("2024-06-30T00", "20240630"),
    (None, ""),
)


def generate_edge_case_dataset(seed: int) -> Dataset:
    """Generate low-cardinality random data with many nulls, ties, duplicates and boundary values."""
    choice = Random(seed).choice
    accounts = [None, "", "007", "7", *(f"A{n}" for n in range(14))]
    customers = [None, "", "é", "Ａ", "\U0001f3e6", *(f"C{n}" for n in range(16))]
    currencies = (
        ["VND"] * 6
        + ["USD"] * 3
        + ["EUR", "JPY", "usd", "USD ", "VNĐ", "VND\n", "", None]
    )
    amounts = [
        None,
        "0",
        "0.01",
        "-0.50",
        "0.50",
        "100",
        "-7000.25",
        "10000000",
        "999999999.99",
    ]
    boundaries = [
        date(2023, 1, 1),
        date(2023, 12, 31),
        date(2024, 6, 30),
        date(2024, 12, 31),
    ]
    days = [
        boundary + timedelta(offset)
        for boundary in boundaries
        for offset in (-180, -1, 0, 0, 1, 7, 30)
    ]
    days += [date(1900, 1, 1), date(2099, 12, 31)]

    def generate_timestamp() -> str:
        return f"{choice(days)} {choice(['00:00', '00:00', '00:00:00.000001', '23:59:59.999999'])}"

    def generate_contracts() -> list[tuple]:
        owners = [*customers, "stranger", *["C1"] * 20]
        dates = [*days, None]
        rows = (
            (
                choice(owners),
                choice(currencies),
                choice(amounts),
                choice(dates),
                choice(dates),
            )
            for _ in range(400)
        )
        return add_row_numbers(*rows)

    ledger = []
    for _ in range(250):
        posting = (
            choice([*accounts, *["A1"] * 8]),
            choice(currencies),
            choice([generate_timestamp()] * 15 + [None]),
        )
        for _ in range(choice([1, 1, 2, 3])):
            transaction = (choice(range(50)), *posting, choice(amounts))
            ledger += [
                (*transaction, generate_timestamp()) for _ in range(choice([1, 1, 2]))
            ] * choice([1, 1, 2])

    type_codes = [code for _, code, _ in _EDGE_CASE_TYPES if code != "IDLE"] + [
        None,
        "ltd",
    ]
    customer_types = ["CN", "CN", "DN", "DN", "cn", "", None]
    held_accounts = [*accounts[:-2], *[None] * 9, "unused"]
    customer_rows = [
        (
            choice(customers),
            choice(held_accounts),
            choice(customer_types),
            choice(type_codes),
            choice(_EDGE_CASE_NAMES),
        )
        for _ in range(36)
    ]
    rates = [None, "0", "-1", "0.55", "170.25", "24000.10", "26000"]
    quotes = [
        (choice(currencies), choice([*days[5:], None]), choice(rates))
        for _ in range(150)
    ]
    return {
        "demand_ledger": ledger,
        "savings_deposits": generate_contracts(),
        "term_deposits": generate_contracts(),
        "customers": customer_rows + customer_rows[:4],
        "enterprise_types": _EDGE_CASE_TYPES,
        "fx_rates": add_row_numbers(*quotes),
        "report_requests": _EDGE_CASE_REQUESTS,
    }
