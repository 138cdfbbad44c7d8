"""Small synthetic input tables in which nearly every row is an edge case."""

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_parquet
from tierhouse.plans.employees import CHANGE_SCHEMA, EMPLOYEE_SCHEMA
from tierhouse.sources.topics import MESSAGE_SCHEMA

DEPARTMENTS = [
    "Sales",
    "sales",
    " Sales",
    None,
    "",
    "null",
    "007",
    "7",
    "a/b=c%2Fd",
    "a+b c",
    "Café",
    "Café",
    "~home",
    "[*?]{x}'\\",
    "__HIVE_DEFAULT_PARTITION__",
    "склад " * 60,
]
NAMES = [
    "Ann",
    " ann ",
    "Straße",
    None,
    "",
    'O\'Hara, "Jo"',
    "two\nlines",
    "мария",
    "x" * 5000,
]
SALARIES = [
    50000,
    64999,
    65000,
    74999,
    75000,
    1,
    0,
    -5,
    None,
    2147483647,
    2147483647,
    39999,
    40000,
]
HIRE_DATES = [
    "2023-01-15",
    "2023-12-31",
    "2020-02-29",
    "2024-11-30",
    "2026-01-01",
    "2021-02-30",
    "2021-1-5",
    " 2021-01-05",
    "2021-01-05 10:00:00",
    "",
    None,
]
IDS = [0, 1, 2, 0, 3, None, 0, 4, 2**40, 0, 5, -1, 0, 6, 7]


def make_employee(index: int, id_: int | None) -> tuple:
    """Build an employee row by cycling through the value lists, whose coprime lengths yield many combinations."""
    return id_, *(
        values[index % len(values)]
        for values in (NAMES, DEPARTMENTS, SALARIES, HIRE_DATES)
    )


EMPLOYEES = [
    make_employee(index, IDS[index] if index < len(IDS) else index)
    for index in range(90)
]
EMPLOYEES += (
    [make_employee(index, 0) for index in range(40)] + EMPLOYEES[:8] + [(None,) * 5]
)

# Three change batches. The second has only null employee IDs, and the third is backdated.
CHANGES = [
    (
        100 - index,
        date(2025, 1, batch_day),
        datetime(2024, 12, change_day, index % 2),
        *make_employee(index + 4, id_),
    )
    for index, (batch_day, change_day, id_) in enumerate(
        [
            (6, 20, id_)
            for id_ in (0, 0, 0, 1, 1, 2, None, 20, 21, 22, 500, 500, 501, 2**40)
        ]
        + [(13, 21, None)] * 3
        + [(20, 10, id_) for id_ in (0, 1, 23, 24, 25, 500, 502, 502, None)]
    )
]
CHANGES += CHANGES[5:8]

# Four extracts. The first and third have invalid salaries, and the last falls on a month end.
EXTRACTS = [
    *((date(2024, 12, 20), *row[:3], None, row[4]) for row in EMPLOYEES[:5]),
    *((date(2024, 12, 23), *row) for row in EMPLOYEES[:30] + EMPLOYEES[:2]),
    *((date(2024, 12, 25), *row[:3], 0, row[4]) for row in EMPLOYEES[:5]),
    *((date(2024, 12, 31), *row) for row in EMPLOYEES[1:12] + EMPLOYEES[40:60]),
]

HEADER = "id,name,department,salary,hire_date"

# Many of these CSV lines are intentionally malformed.
CSV_FILES = {
    "clean.csv": [
        HEADER,
        "1,Ann,Sales,50000,2023-01-15",
        '2,"Lee, ""Bo""",007,+75000,2023-02-28',
        "-3,,7,-0,",
    ],
    "header only.csv": [HEADER],
    "wide+%20.csv": [
        HEADER,
        "4294967296,Cy,1,1.5,2023-02-30",
        "5,back\\slash,2,1e3,2023-02-01",
        '"6","",3,"7",""',
    ],
    "broken.csv": [
        HEADER,
        "",
        " \t",
        HEADER,
        "7,Di,Sales,2147483648,2023-01-15",
        "9223372036854775808,Di,Sales,1,2023-01-15",
        "8,Ed,Sales, 100,2023-01-15",
        '9,"cut',
        '10,F"y,Sales,1,x',
        '11,"F"y,Sales,1,x',
        "12;Gus;Sales;1;x",
        "13,Hal,Sales,1,x,extra",
        "13,Hal,Sales,1,x,extra",
        "# a note",
        ",,,,",
        "14, Ivy ,Café,65000, 2023-01-15",
        "14, Ivy ,Café,65000, 2023-01-15",
    ],
}

# Many of these JSON lines are intentionally malformed.
JSON_FILES = {
    "b.json": [
        '{"event_id":1,"user_id":9,"event_type":"late copy","occurred_at":"2024-12-20T10:00:00Z"}',
        '{"event_id":5,"user_id":"9","event_type":7,"occurred_at":"2024-12-31T23:30:00-01:00","consent":"true"}',
        '{"event_id":6,"event_type":"7","occurred_at":"2024-03-10T02:30:00.5Z","duration_ms":1e3,"tags":[1,null]}',
        '{"event_id":7.0,"occurred_at":"2024-12-20T10:00:00Z","device":{"os":1,"build":2.0,"more":{"deep":true}}}',
        '{"event_id":8,"occurred_at":"2024-02-30T10:00:00Z","tags":"a","Consent":null,"mixed":1}',
        '{"event_id":9223372036854775808,"occurred_at":"2024-12-20T10:00:00","mixed":{"hidden":1}}',
    ],
    "B.json": [
        ' { "occurred_at" : "2024-12-21T00:30:00+05:30" , "event_id" : 1 , "event_type" : "v\\u0069ew" } ',
        '{"event_id":1,"user_id":2,"event_type":"second","occurred_at":"2024-12-22T10:00:00Z"}',
        '{"event_id":2,"user_id":2,"event_type":"view","occurred_at":"2024-12-20T10:00:00.123456Z",'
        '"duration_ms":12.5,"device":{"os":"web","build":4},"tags":["a"],"detail":"{\\"a\\":\\n1}","consent":true}',
        "{}",
        "",
        '{"event_id":3,"occurred_at":"2024-12-20T1',
        '{"event_id":4} trailing',
        '{"event_id":4}{"event_id":4}',
        '[{"event_id":4},{"event_id":4}]',
        "{'event_id':4}",
        "null",
        "12",
    ],
    "blank.json": ["", "\t "],
}

PAYMENTS = [
    '{"txn_id":1,"seq":3,"user_id":1,"status":"settled","amount_cents":100}',
    '{"txn_id":2,"seq":1,"user_id":1,"status":"pending","amount_cents":1.5}',
    '{"txn_id":3,"status":"no seq"}',
    '{"txn_id":1,"seq":2,"user_id":1,"status":"late","amount_cents":100}',
    '{"txn_id":"4","seq":1}',
    '{"txn_id":2,"seq":1,"status":null}',
    '{"txn_id":1,"seq":9',
    None,
    '{"txn_id":5,"seq":-1,"status":5}',
]

_EVENT_PAYLOADS = [*JSON_FILES["B.json"], *JSON_FILES["b.json"], None] * 2
_TOPIC_PAYLOADS = {
    "user_events": _EVENT_PAYLOADS,
    "transactions": PAYMENTS,
    "User_Events": _EVENT_PAYLOADS[:3],
}

MESSAGES = [
    (
        topic,
        n % 2,
        10 * n,
        datetime(2024, 12, 18) + timedelta(days=12) * n / len(payloads),
        key,
        payload,
    )
    for topic, payloads in _TOPIC_PAYLOADS.items()
    for n, (payload, key) in enumerate(
        zip(payloads, itertools.cycle(["1", "", None, "01", "1"]))
    )
]

USER_SCHEMA = (
    "user_id bigint, display_name string, email string, tier string, is_active boolean,"
    " balance decimal(12,2), created_at timestamp_ntz, about string"
)
USERS = [
    (
        1,
        "Ann",
        "ann@example.com",
        "gold",
        True,
        Decimal("9999999999.99"),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        None,
    ),
    (
        2,
        "",
        " ANN@example.com ",
        "Gold ",
        False,
        Decimal("-0.01"),
        datetime(2024, 11, 3, 1, 30),
        "é" * 40000,
    ),
    (-(2**63), None, None, None, None, None, datetime(1970, 1, 1), ""),
    (
        2**63 - 1,
        "мария",
        "",
        "",
        True,
        Decimal("0.00"),
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        " ",
    ),
]

RECEIPT_SCHEMA = (
    "receipt_id bigint, revision int, user_id bigint, store_code string, sold_at timestamp_ntz, total decimal(12,2),"
    " payment struct<method: string, approved: boolean>, seal binary,"
    " basket array<struct<sku: string, quantity: int, unit_price: decimal(12,2)>>"
)
_TEA_ITEM = {"sku": "tea", "quantity": 2, "unit_price": Decimal("1.25")}
_MAX_VALUE_ITEM = {
    "sku": "007",
    "quantity": 2147483647,
    "unit_price": Decimal("9999999999.99"),
}
_NULL_ITEM = {"sku": None, "quantity": None, "unit_price": None}
_CARD_PAYMENT = {"method": "card", "approved": True}
_YEAR_END = datetime(2024, 12, 31, 23, 59, 59, 999999)
RECEIPTS = [
    (
        1,
        1,
        1,
        "007",
        _YEAR_END,
        Decimal("2.50"),
        _CARD_PAYMENT,
        b"\x00\xff",
        [_TEA_ITEM],
    ),
    (
        1,
        1,
        1,
        "007",
        _YEAR_END,
        Decimal("2.50"),
        _CARD_PAYMENT,
        b"\x00\xff",
        [_TEA_ITEM],
    ),
    (1, 3, None, None, None, None, None, None, None),
    (
        1,
        2,
        1,
        "007",
        _YEAR_END,
        Decimal("5.00"),
        _CARD_PAYMENT,
        b"\x01",
        [_TEA_ITEM, _TEA_ITEM],
    ),
    (
        2,
        2,
        99,
        "7",
        _YEAR_END,
        Decimal("-1.25"),
        {"method": None, "approved": None},
        b"",
        [_TEA_ITEM, None, _NULL_ITEM, _TEA_ITEM],
    ),
    (
        2,
        2,
        99,
        "7",
        _YEAR_END,
        Decimal("-1.25"),
        {"method": None, "approved": None},
        b"",
        [_TEA_ITEM, None, _NULL_ITEM, _TEA_ITEM],
    ),
    (
        3,
        1,
        2,
        "",
        datetime(2024, 10, 1),
        Decimal("9999999999.99"),
        _CARD_PAYMENT,
        b"a",
        [],
    ),
    (
        4,
        1,
        2,
        "",
        datetime(2024, 10, 1),
        Decimal("9999999999.99"),
        _CARD_PAYMENT,
        b"a",
        [_MAX_VALUE_ITEM, _MAX_VALUE_ITEM, _TEA_ITEM],
    ),
    (
        5,
        1,
        -(2**63),
        "007",
        datetime(2024, 11, 3, 1, 30),
        None,
        _CARD_PAYMENT,
        b"a",
        [{**_TEA_ITEM, "quantity": -1}],
    ),
]

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Return one row per line in reverse order, since only ``line_no`` defines the ordering."""
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ][::-1]


def write_edge_case_tables(data_dir: Path) -> str:
    tables = {
        "employees": (EMPLOYEES, EMPLOYEE_SCHEMA),
        "employee_changes": (CHANGES, CHANGE_SCHEMA),
        "employee_extracts": (EXTRACTS, f"extract_date date, {EMPLOYEE_SCHEMA}"),
        "employee_csv_lines": (make_line_rows(CSV_FILES), LINE_SCHEMA),
        "event_json_lines": (make_line_rows(JSON_FILES), LINE_SCHEMA),
        "topic_messages": (MESSAGES, MESSAGE_SCHEMA),
        "app_users": (USERS, USER_SCHEMA),
        "sale_receipts": (RECEIPTS, RECEIPT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)
