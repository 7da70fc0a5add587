"""Naive reference implementation of the lab's rules, running statements serially over dicts."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from rangebook.database import Database
from rangebook.model import DATE, DURATION, ID, MARK, TABLES, TEXT, TIMESTAMP, OnDelete
from rangebook.sources.requests import (
    REPLAYABLE,
    TARGET_ID_COLUMNS,
    UPDATABLE,
    log_column,
)

Tables = dict[str, dict[tuple, dict]]

_LITERAL_PATTERNS = {
    DATE: r"\d{4}-\d\d-\d\d",
    TIMESTAMP: r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d(:\d\d)?",
    DURATION: r"\d\d?:[0-5]\d(:[0-5]\d)?",
    MARK: r"[+-]?\d+(\.\d+)?",
}


class ValidationError(Exception):
    pass


def snapshot(db: Database, names=TABLES) -> Tables:
    """Collect each table into a dict of rows indexed by primary key."""
    rows = {name: db[name].toArrow().to_pylist() for name in names}
    tables = {
        t: {tuple(row[c] for c in TABLES[t].key): row for row in rows[t]} for t in rows
    }
    assert all(
        len(tables[name]) == len(rows[name]) for name in rows
    ), "a key is stored twice"
    return tables


def require(condition: object) -> None:
    if not condition:
        raise ValidationError


def read(text: str | None, data_type: str) -> object:
    """Parse a literal as the given type, raising ``ValidationError`` if it is invalid."""
    if text is None or text == "NULL":
        return None
    if data_type in (ID, TEXT):
        return text
    text = text.strip(" ")
    require(re.fullmatch(_LITERAL_PATTERNS[data_type], text, re.ASCII))
    if data_type == MARK:
        require(Decimal(text).copy_abs() < Decimal("99.995"))
        return _round_to_two_places(Decimal(text))
    if data_type == DURATION:
        duration = timedelta(
            **dict(zip(("hours", "minutes", "seconds"), map(int, text.split(":"))))
        )
        require(duration <= timedelta(days=1))
        return duration
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise ValidationError from error
    return timestamp.date() if data_type == DATE else timestamp


def _round_to_two_places(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def build_row(table_name: str, request: dict, new_id: int) -> dict:
    row = {}
    for field in TABLES[table_name].supplied:
        literal = new_id if field.name == "id" else request.get(log_column(field))
        row[field.name] = read(
            field.default if literal is None else literal, field.type
        )
    return row


def upsert_row(tables: Tables, table_name: str, row: dict) -> None:
    """Validate a row against its table's business rules and constraints, then upsert it."""
    if table_name == "bonus_grades":
        exercise = tables["exercises"].get((row["exercise_id"],))
        require(exercise and row["bonus_grade"] is not None)
        time_budget = tables["attack_scenarios"][(exercise["attack_scenario_id"],)][
            "needed_time"
        ]
        require(exercise["end_time"] - exercise["start_time"] < time_budget)
        row |= {
            "claimed_bonus": row["bonus_grade"],
            "bonus_grade": row["bonus_grade"] + 1,
        }
    for field in TABLES[table_name].supplied:
        value = row[field.name]
        if value is None:
            require(not field.required)
        elif field.max_length:
            require(not value[field.max_length :].strip(" "))
            row[field.name] = value[: field.max_length]
        else:
            require(not field.choices or value in field.choices)
            require(not field.bounds or field.bounds[0] <= value <= field.bounds[1])
            require(not field.after or value > row[field.after])
            require(not field.parent or (value,) in tables[field.parent])
    if table_name == "grades":
        exercise_grade = row["exercise_grade"]
        report_grade = row["report_grade"]
        final_grade = (
            None
            if report_grade is None
            else _round_to_two_places((3 * exercise_grade + 2 * report_grade) / 5)
        )
        row["final_grade"] = final_grade
    if table_name == "lab_reservations" and row["lab_id"] is not None:
        for other in tables[table_name].values():
            is_disjoint = (
                other["end_time"] <= row["start_time"]
                or row["end_time"] <= other["start_time"]
            )
            require(is_disjoint or other["lab_id"] != row["lab_id"])
    for column in (field.name for field in TABLES[table_name].fields if field.unique):
        require(
            all(other[column] != row[column] for other in tables[table_name].values())
        )
    key = tuple(row[column] for column in TABLES[table_name].key)
    require("id" in row or key not in tables[table_name])
    tables[table_name][key] = row


def delete_rows(tables: Tables, table_name: str, ids: list) -> Tables:
    """Return the tables after atomically deleting the given ids and applying ON DELETE actions."""
    remaining = {t: dict(rows) for t, rows in tables.items()}
    remaining[table_name] = {
        key: row for key, row in remaining[table_name].items() if key[0] not in ids
    }
    for table in TABLES.values():
        for key, row in list(remaining[table.name].items()):
            non_null_fks = (
                field for field in table.foreign_keys if row[field.name] is not None
            )
            dangling_fks = [
                field
                for field in non_null_fks
                if (row[field.name],) not in remaining[field.parent]
            ]
            if any(field.on_delete is OnDelete.CASCADE for field in dangling_fks):
                del remaining[table.name][key]
            else:
                require(not any(field.required for field in dangling_fks))
                remaining[table.name][key] = row | {
                    field.name: None for field in dangling_fks
                }
    return remaining


def replay(tables: Tables, log: list[dict]) -> tuple[Tables, dict[int, bool]]:
    """Replay a request log and return the final tables and whether each statement was applied."""
    last_id = Counter(
        {t: max((key[0] for key in tables[t]), default=0) for t in tables}
    )
    statements, applied = defaultdict(list), {}
    for _, request in sorted(
        {request["request_id"]: request for request in log}.items()
    ):
        last_id[request["target_table"]] += request["verb"] == "insert"
        request_with_id = request | {"new_id": last_id[request["target_table"]]}
        statements[request["statement_id"]].append(request_with_id)
    for statement_id, requests in statements.items():
        try:
            tables, applied[statement_id] = _run(tables, requests), True
        except ValidationError:
            applied[statement_id] = False
    return tables, applied


def _run(original_tables: Tables, requests: list[dict]) -> Tables:
    (verb, table_name), *other_operations = {
        (request["verb"], request["target_table"]) for request in requests
    }
    require(not other_operations and table_name in REPLAYABLE.get(verb, ()))
    target_ids = [
        request.get(TARGET_ID_COLUMNS.get(table_name)) for request in requests
    ]
    if verb == "delete":
        return delete_rows(original_tables, table_name, target_ids)
    tables = original_tables | {table_name: dict(original_tables[table_name])}
    for request, target_id in zip(requests, target_ids):
        if verb == "insert":
            upsert_row(
                tables, table_name, build_row(table_name, request, request["new_id"])
            )
            continue
        update_columns = (
            column
            for column in UPDATABLE[table_name]
            if request.get(column) is not None
        )
        changes = {
            column: read(request[column], TABLES[table_name][column].type)
            for column in update_columns
        }
        if (target_id,) in tables[table_name]:
            upsert_row(tables, table_name, tables[table_name][(target_id,)] | changes)
    return tables
