"""Edge-case variants of the freight tables. All added rows, contacts and replies are synthetic test data."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CONFIG_TABLES = {
    "approved_values",
    "bronze_replies",
    "cleaning_rules",
    "rule_specs",
    "schema_contract",
    "user_rules",
}
FILES_PER_TABLE = 3

LONG_TEXT = (
    "x" * 30_000 + "\nwrite to a.b@c.example.,d@e.test@f.test or +999 (12) 345-678 "
)
NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    1.15,
    2.25,
    -0.04,
    2.0,
    100.0,
    2500.0,
    0.01,
    None,
]
DAYS = [
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
    ],
    *[
        "2024-01-05\n",
        " 2024-01-05 ",
        "\t2024-01-05",
        "２０２４-01-05",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:59",
    ],
    *["31/04/2024", "29.02.2024", "01/02.2024", "20240230", "20240229", "2024", ""],
]
CODES = [
    "",
    " ",
    " delivered ",
    "DELIVERED ",
    "sent",
    "Dlvd",
    "NULL",
    "it's ${env:HOME} \\",
    None,
]
EDGE_CASE_LINES = {
    "fuel_receipts.2024.csv": [
        *[",,,,", " ", "1,D1,2024-02-30,1,1", "1, D1 ,2024-02-29,-1.50,2"],
        *["+1,,,,", "1,,,1.,", "9" * 19 + ",,,,", '1,"D,1",2024-01-01,1,1'],
    ],
    "Consignments.csv": [
        *["1,D01", " ", ",,,,,,"],
        *[
            "2,D01,2024-01-01,1,1.5,true, Zoë ,surplus",
            "3,D01,2024-02-30,many,heavy,perhaps,x",
        ],
    ],
    "vehicle_trips.json": [
        *[
            '{"trip_id":1,"stops":[]}',
            '{"trip_id":2,"stops":null,"vehicle":null}',
            "{}",
        ],
        *['{"trip_id":3} and more', "{'trip_id':4}", '[{"trip_id":5}]'],
    ],
    "a b[1].txt": ["größer"],
}

# Values for the appended rows, by table and column. Other columns are copied from the table's first row.
EDGE_CASE_VALUES = {
    "freight_customers": {
        "account_ref": [
            "AC-000001000001\n",
            " ac-000001000001 ",
            "",
            "AC-١٢٣٤٥٦٧٨٩٠١٢",
            None,
        ],
        "company_name": [
            "\tCafé  & *Söhne*\r\n",
            "🚚🚚",
            "🚚🚚🚚",
            "* #",
            "½ Preis ٣",
            "x" * 81,
        ],
        "email": [
            " A@B.example\n",
            "a@b",
            "a@@b.example",
            "",
            "é@b.example",
            "a@b.example",
            "a@b.example",
        ],
        "phone": [
            "00 999 1234567",
            "+999+1234567",
            "0999 1234567",
            "+1234567",
            "+" + "1" * 16,
            "",
        ],
        "credit_limit": [
            "1E999",
            " .5",
            "5.",
            "1d",
            "NaN",
            "0x10",
            "-",
            "1,5",
            "1e",
            "7\n",
        ],
        "newsletter": [" YES ", "\tyes", "1", "2", "  ", "oui"],
        "last_seen": [
            "2024-02-30 10:00",
            "2024-01-01t23:59",
            "2024-01-01 24:00",
            "2024-01-01 10:00:00.1234567891",
        ],
        "created_at": [datetime(1969, 12, 31, 23, 59, 59, 999999), None],
    },
    "freight_orders": {
        "customer_id": [None, -1, -1, 2**63 - 1],
        "order_ref": ["FO-003000000001", " fo-003000000001", "FO-003000000001\n", " "],
        "order_date": DAYS,
        "promised_date": DAYS[::-1],
        "amount": [
            Decimal(text)
            for text in ("0.50", "-0.01", "5000.00", "5000.01", "9999999999.99", "2.50")
        ]
        + [None],
        "status": CODES,
        "country_code": ["germany", " DE", "É", "🚚🚚", None],
        "service_level": ["RARE", "standard", None],
        "parcel_count": [
            "2147483647",
            "2147483648",
            "-2147483648",
            "+7",
            " 007 ",
            "1.0",
            "1e3",
            "",
            "0" * 30 + "1",
        ],
        "weight_kg": NUMBERS,
        "is_insured": [" T", "0", "maybe", ""],
        "remarks": [LONG_TEXT, "", "+1234567 +12345678"],
        "created_at": [
            *[None, None, datetime(2030, 1, 1)],
            *[datetime(2024, 6, 30, 23, 59, 59, 999999), datetime(2024, 7, 1)],
        ],
    },
    "parcel_scans": {
        "order_id": [None, -5, -5, -5],
        "depot_code": ["ONLY-NAN", "TWO", "TWO", "SAME", "SAME", "D01\n", "", None],
        "status": CODES,
        "scanned_at": [
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            None,
            datetime(2024, 3, 31, 2, 30),
        ],
        "received_at": [
            datetime(2024, 3, 31, 2, 30),
            datetime(2024, 4, 1),
            datetime(2025, 2, 1, 0, 0, 0, 1),
        ],
        "weight_kg": NUMBERS,
        "temperature_c": NUMBERS,
        "remaining_km": [-1, 5, 6, 2**31 - 1, -(2**31), None],
        "device": [
            None,
            {"model": None, "firmware": None, "battery_pct": None},
            {"model": "", "battery_pct": -1},
        ],
        "flags": [None, [], [None], [None, "MANUAL"]],
        "note": [LONG_TEXT, "🚚", ""],
    },
    "landing_lines": {
        "file_name": [name for name, lines in EDGE_CASE_LINES.items() for _ in lines],
        "raw_line": [line for lines in EDGE_CASE_LINES.values() for line in lines],
    },
}


def write_edge_case_tables(source: Path, target: Path) -> str:
    for path in source.glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem in EDGE_CASE_VALUES:
            table = pa.concat_tables(
                [table, _make_edge_case_rows(table, EDGE_CASE_VALUES[path.stem])]
            )
        if path.stem in ("freight_orders", "parcel_scans", "rule_log"):
            table = _append_duplicate_rows(table)
        (target / path.name).mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                table.take(list(range(part, len(table), FILES_PER_TABLE))),
                target / path.name / f"{part}.parquet",
            )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    for path in source.glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in CONFIG_TABLES else table.slice(0, 0),
            target / path.name,
        )
    return str(target)


def _make_edge_case_rows(
    table: pa.Table, values_by_column: dict[str, list]
) -> pa.Table:
    template = table.slice(0, 1).to_pylist()[0]
    key_column = table.column_names[0]
    unset = object()
    rows = []
    for offset, row in enumerate(
        zip_longest(*values_by_column.values(), fillvalue=unset), start=1
    ):
        overrides = {
            name: value
            for name, value in zip(values_by_column, row)
            if value is not unset
        }
        rows.append(
            {
                **template,
                **overrides,
                key_column: max(table[key_column].to_pylist()) + offset,
            }
        )
    return pa.Table.from_pylist(rows, table.schema)


def _append_duplicate_rows(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table.take([len(table) // 2] * (len(table) // 2))])
