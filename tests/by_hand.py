"""Naive pure-Python reference implementations used to verify the library's results."""

import calendar
import json
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime


def parse_csv_line(line: str, delimiter: str = ",") -> list[str | None] | None:
    """Parse a strict CSV line character by character. Return its fields, or None if the quoting is malformed."""
    fields, field, state = [], "", "start"
    for char in line + delimiter:
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == delimiter:
            fields = [*fields, field or None]
            field = ""
            state = "start"
        elif char == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char == '"' or state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return fields if state == "start" else None


def is_integer(text: str, bits: int) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)


def json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_kind(value: object) -> str:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {
        float: "double",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "struct",
    }[type(value)]


def json_types(objects: Iterable[dict], prefix: str = "") -> dict[str, str]:
    """Infer the type of every field path, including nested fields."""
    values_by_path = defaultdict(list)
    for obj in objects:
        for name, value in obj.items():
            values_by_path[prefix + name] += [] if value is None else [value]
    types = {}
    for path, values in values_by_path.items():
        kinds = set(map(json_kind, values))
        types[path] = (
            kinds.pop()
            if len(kinds) == 1
            else "double" if kinds == {"bigint", "double"} else "string"
        )
        if types[path] == "struct":
            types |= json_types(values, f"{path}.")
    return types


def expected_silver_rows(export: Iterable[tuple], clock: datetime) -> list[tuple]:
    def is_month_end(day: date) -> bool:
        return day.day == calendar.monthrange(day.year, day.month)[1]

    rows = []
    for id_, name, department, salary, raw_date in (
        row for row in export if (row[3] or 0) > 0
    ):
        try:
            hire_date = date(
                *map(
                    int,
                    re.fullmatch(
                        r"(\d{4})-(\d\d)-(\d\d)", raw_date or "", re.ASCII
                    ).groups(),
                )
            )
            days = (
                0
                if is_month_end(hire_date) and is_month_end(clock)
                else clock.day - hire_date.day
            )
            tenure_years = (
                clock.year
                - hire_date.year
                + (clock.month - hire_date.month + days / 31) / 12
            )
        except (AttributeError, ValueError):
            hire_date = tenure_years = None
        band = "Low" if salary < 65000 else "Medium" if salary < 75000 else "High"
        rows.append(
            (
                id_,
                name and name.upper(),
                department,
                salary,
                hire_date,
                clock,
                band,
                tenure_years,
            )
        )
    return rows


def expected_gold_rows(
    export: Iterable[tuple], clock: datetime
) -> dict[str, list[tuple]]:
    """Return the expected rows of the three gold tables, keyed by table name."""
    mean = statistics.fmean
    day = clock.date()
    rows = expected_silver_rows(export, clock)
    departments = defaultdict(list)
    bands = defaultdict(list)
    for _, _, department, salary, _, _, band, _ in rows:
        departments[department].append(salary)
        bands[band].append(salary)
    tenures = [row[7] for row in rows if row[7] is not None]
    return {
        "department_stats": [
            (name, len(s), mean(s), max(s), min(s), sum(s), day)
            for name, s in departments.items()
        ],
        "salary_band_stats": [
            (name, len(s), mean(s), day) for name, s in bands.items()
        ],
        "company_stats": [
            (len(rows), mean(row[3] for row in rows), mean(tenures), day)
        ],
    }


def expected_merge_rows(
    target: Sequence[tuple],
    source: Sequence[tuple],
    condition: Callable,
    update: Callable,
    insert: Callable,
):
    """Compute a merge with a nested-loop join. Return None if a target row matches multiple source rows."""
    matches_per_target = [
        [src for src in source if condition(tgt, src)] for tgt in target
    ]
    if any(len(matches) > 1 for matches in matches_per_target):
        return None
    rows = [
        update(tgt, *matches) if matches else tgt
        for tgt, matches in zip(target, matches_per_target)
    ]
    return rows + [
        insert(src) for src in source if not any(condition(tgt, src) for tgt in target)
    ]


def mean_file_range_coverage(values_by_file: Iterable[Sequence]) -> float:
    """Return the mean fraction of all rows strictly inside a file's min/max range, weighted by file row count."""
    files = list(values_by_file)
    all_values = [value for file in files for value in file]
    total = 0
    for file in files:
        if non_null := [value for value in file if value is not None]:
            low, high = min(non_null), max(non_null)
            total += len(file) * sum(
                value is not None and low < value < high for value in all_values
            )
    return total / len(all_values) ** 2
