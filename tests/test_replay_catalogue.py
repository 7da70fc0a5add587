"""Replaying catalogue statements from the log matches executing them serially."""

import random

import pyarrow.parquet as pq

from rangebook import Store, open_database
from rangebook.database import Database
from rangebook.model import TABLES
from rangebook.replay.claims import find_failed_claims
from rangebook.replay.job import replay_write_requests
from rangebook.sources.export import SCHEMAS
from rangebook.sources.requests import CATALOGUE_COLUMNS
from tests.support import serial
from tests.support.classroom import make_classroom_inputs
from tests.support.tables import (
    make_arrow_table,
    make_df,
    collect_with_floats,
    make_request,
    write_export,
)

# Names, rooms and vulnerabilities are fictional. The highest IDs in the classroom data are:
# instructor and group 6, lab 5, scenario 10, exercise 15, VM 108 and CVE 208.
SCENARIO = {"level": "advanced", "type": "web", "description": "", "instructor_id": 7}
ONE_HOUR_SLOT = {"start_time": "2027-01-01 09:00", "end_time": "2027-01-01 10:00"}
CVE_ROW = {"reference": "flaw 9", "name": "name 1"}

# One (expected rejection reason, operation, table, rows) tuple per statement.
SCRIPT = [
    # Set up a full course; the bonus is based on the new scenario's time budget.
    (None, "insert", "instructors", [{"first_name": "Tutor", "last_name": "No7"}]),
    (None, "insert", "student_groups", [{"instructor_id": 7}]),
    (None, "insert", "attack_scenarios", [SCENARIO | {"needed_time": "1:30"}]),
    ("unreadable", "insert", "attack_scenarios", [SCENARIO | {"needed_time": "24:01"}]),
    (None, "insert", "laboratories", [{"reference": "loft"}]),
    (None, "insert", "vms", [{"ip": "host 9", "lab_id": 6}]),
    (None, "insert", "attack_scenario_vms", [{"attack_scenario_id": 11, "vm_id": 109}]),
    (
        None,
        "insert",
        "exercises",
        [ONE_HOUR_SLOT | {"attack_scenario_id": 11, "group_id": 7, "vm_id": 109}],
    ),
    (None, "insert", "bonus_grades", [{"student_id": 1, "exercise_id": 16}]),
    # A unique key conflicts with an existing row, an earlier statement or the same statement.
    (
        "repeated_key",
        "insert",
        "attack_scenario_cves",
        [{"attack_scenario_id": 2, "cve_id": 203}],
    ),
    (
        "repeated_key",
        "insert",
        "attack_scenario_vms",
        [{"attack_scenario_id": 11, "vm_id": 109}],
    ),
    ("repeated_reference", "insert", "laboratories", [{"reference": "shed"}] * 2),
    ("repeated_ip", "insert", "vms", [{"ip": "host 9"}]),
    ("repeated_name", "insert", "cves", [CVE_ROW]),
    # Rejected rows cannot be referenced by foreign keys and do not reserve unique values.
    ("unknown_parent", "insert", "vms", [{"ip": "host 10", "lab_id": 7}]),
    (None, "insert", "laboratories", [{"reference": "shed"}]),
    (None, "insert", "vms", [{"ip": "host 10", "lab_id": 9}]),
    # A delete releases the unique values of every row it removes, including by cascade.
    (None, "delete", "cves", [{"cve_id": 201}]),
    (None, "insert", "cves", [CVE_ROW]),
    (
        None,
        "insert",
        "attack_scenario_cves",
        [{"attack_scenario_id": 11, "cve_id": 210}],
    ),
    (None, "delete", "laboratories", [{"lab_id": 6}]),
    (None, "insert", "vms", [{"ip": "host 9"}]),
    (None, "delete", "attack_scenarios", [{"attack_scenario_id": 1}]),
    (
        "unknown_parent",
        "insert",
        "attack_scenario_vms",
        [{"attack_scenario_id": 1, "vm_id": 101}],
    ),
    ("unsupported", "update", "cves", [{"cve_id": 202}]),
]


def test_catalogue_inserts_and_deletes_match_serial_execution(
    spark, tmp_path, store_dir
):
    log = [
        make_request(
            100 * statement_id + row_index, operation, table, statement_id, **values
        )
        for statement_id, (_, operation, table, rows) in enumerate(SCRIPT, 1)
        for row_index, values in enumerate(rows)
    ]
    export_dir = write_export(tmp_path / "export", **make_classroom_inputs())
    wide_log = make_arrow_table(
        f"{SCHEMAS['write_requests']}, {CATALOGUE_COLUMNS}", log + log[:6]
    )
    pq.write_table(wide_log, f"{export_dir}/write_requests.parquet")

    verdicts_df = replay_write_requests(spark, export_dir, store_dir).orderBy(
        "statement_id"
    )
    assert collect_with_floats(verdicts_df, "reason", "applied") == [
        (statement[0], statement[0] is None) for statement in SCRIPT
    ]
    initial_tables = serial.snapshot(
        Database.of_store(Store(spark, store_dir, len(TABLES)))
    )
    assert (
        serial.snapshot(open_database(spark, store_dir))
        == serial.replay(initial_tables, log)[0]
    )


def test_failed_claims_match_pairwise_comparison(spark, either_path):
    rng, claims = random.Random(0), []
    for request_id in range(300):
        turn, value = rng.randrange(-500, 500) << 33, rng.choice(
            ["hot", str(rng.randrange(30))]
        )
        claims.append(
            (request_id, turn, value, rng.choice([None, turn + (5 << 33) + 1]), "again")
        )
    expected = {
        request_id
        for request_id, turn, value, *_ in claims
        for other_id, other_turn, other_value, held_until, _ in claims
        if other_id != request_id and other_value == value
        if other_turn == turn
        or (held_until is not None and other_turn < turn < held_until)
    }
    schema = "request_id bigint, turn bigint, claim string, held_until bigint, repeats string"
    actual = collect_with_floats(
        find_failed_claims(make_df(spark, schema, claims)), "request_id"
    )
    assert sorted(actual) == [(request_id,) for request_id in sorted(expected)]
    assert 30 < len(expected) < 200
