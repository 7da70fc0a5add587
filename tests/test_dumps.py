"""Test that dumps are database-compatible CSV and that restores are lossless and atomic."""

import csv
import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rangebook import Database, Store, open_database
from rangebook.jobs.dumps import dump_store, restore_dump
from rangebook.model import TABLES
from rangebook.sources.dumps import InvalidDumpError
from rangebook.sources.export import SCHEMAS
from tests.support import serial
from tests.support.tables import make_df

# Synthetic report contents that CSV readers and writers tend to corrupt.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    '"',
    '""',
    ' "a" ',
    'a""b',
    ",",
    "\n",
    "\r",
    "a\r\nb\r",
    "\n\n#x",
    "\t",
]
EDGE_CASE_TEXTS += [
    "\\",
    '\\"',
    "\\N",
    "NULL",
    "null",
    "\x00",
    'a\x00,\x00"',
    "﻿李𝒜 ",
    "x," * 60_000,
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(2026, 3, 8, 2, 30, 0, 100),
    datetime.max,
]


@pytest.fixture(scope="module")
def original(spark, loaded_classroom, tmp_path_factory) -> Database:
    reports = [
        (100 + n, 1, 1, text, EDGE_CASE_TIMESTAMPS[n % 3], "graded")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    instructors = [
        (-(2**63), "", " ", date(1582, 10, 10)),
        (2**63 - 1, "#", '"', date(1, 1, 1)),
    ]
    db = open_database(spark, loaded_classroom)
    db = db.extended("reports", make_df(spark, SCHEMAS["reports"], reports))
    db = db.extended("instructors", make_df(spark, SCHEMAS["instructors"], instructors))
    return db.save_as(str(tmp_path_factory.mktemp("original")))


@pytest.fixture(scope="module")
def dumped(spark, original, tmp_path_factory) -> Path:
    dump_dir = tmp_path_factory.mktemp("dump")
    for _ in range(2):
        dump_store(spark, original.opened_at[0], str(dump_dir))
    return dump_dir


def read_manifest_entries(dump_dir: Path) -> dict[str, dict]:
    tables = json.loads(max(dump_dir.glob("manifest-*.json")).read_text())["tables"]
    return {entry["name"]: entry for entry in tables}


def list_dump_files(dump_dir: Path, table_name: str) -> list[Path]:
    return sorted(
        (dump_dir / read_manifest_entries(dump_dir)[table_name]["folder"]).glob("*.csv")
    )


def test_dump_writes_standard_csv(dumped, original):
    def read_csv_text(table_name: str) -> str:
        return "".join(
            path.read_bytes().decode() for path in list_dump_files(dumped, table_name)
        )

    assert list(read_manifest_entries(dumped)) == list(TABLES)
    assert read_csv_text("instructors").startswith(
        "id,first_name,last_name,date_birth\n"
    )
    assert "\n1,Tutor,No1,\n" in read_csv_text("instructors")
    assert f'\n{-(2**63)},"", ,1582-10-10\n' in read_csv_text("instructors")
    assert "\n1,beginner,web,text,01:30:00,1\n" in read_csv_text("attack_scenarios")
    content_by_id = {}
    for path in list_dump_files(dumped, "reports"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            content_by_id |= {
                int(row["id"]): row["content"] for row in csv.DictReader(csv_file)
            }
    assert [
        content_by_id[100 + n] for n in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_restore_overwrites_store_and_preserves_values(
    spark, dumped, original, classroom_store
):
    assert restore_dump(spark, str(dumped), classroom_store).count() == 56
    restored_db = open_database(spark, classroom_store)
    assert restored_db.validated and serial.snapshot(restored_db) == serial.snapshot(
        original
    )
    assert Store(spark, classroom_store).tables.keys() == TABLES.keys()


@pytest.mark.parametrize(
    ("left_out", "complaint"),
    [
        ("manifest-*", "no manifest"),
        ("grades", "files of grades"),
        ("*.csv", "do not have"),
    ],
)
def test_restore_rejects_incomplete_dump(
    spark, dumped, tmp_path, store_dir, left_out, complaint
):
    partial_dir = shutil.copytree(
        dumped, tmp_path / "dump", ignore=shutil.ignore_patterns(left_out)
    )
    with pytest.raises(InvalidDumpError, match=complaint):
        restore_dump(spark, str(partial_dir), store_dir)
    assert Store(spark, store_dir).version == 0


def test_restore_rejects_corrupted_value(spark, dumped, tmp_path, store_dir):
    corrupted_dir = shutil.copytree(
        dumped, tmp_path / "dump", ignore=shutil.ignore_patterns("*.crc")
    )
    for path in list_dump_files(corrupted_dir, "students"):
        path.write_bytes(path.read_bytes().replace(b"Pupil07", b"Pupil70"))
    with pytest.raises(
        InvalidDumpError, match="students differs from the manifest in first_name$"
    ):
        restore_dump(spark, str(corrupted_dir), store_dir)
    assert Store(spark, store_dir).version == 0


def test_restore_rejects_intact_dump_with_constraint_violations(
    spark, original, tmp_path, store_dir
):
    invalid_df = (
        original["grades"]
        .where("id = 1")
        .withColumns({"report_id": F.lit(99).cast("long")})
    )
    original.extended("grades", invalid_df).save_as(f"{tmp_path}/broken")
    dump_store(spark, f"{tmp_path}/broken", f"{tmp_path}/dump")
    with pytest.raises(
        InvalidDumpError, match="grades breaks the model: repeated_key, unknown_parent"
    ):
        restore_dump(spark, f"{tmp_path}/dump", store_dir)
    assert Store(spark, store_dir).version == 0
