"""Read and write CSV dumps of the model's tables for bulk loading into relational databases.

Files are UTF-8, each with a header. A null is an unquoted empty field. Strings that are empty or
contain a comma, quote or line break are quoted, with inner quotes doubled. Each dump is written to
a new folder and then published through a numbered manifest, so the latest manifest always points
to a complete dump.
"""

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.functions.literals import read_text
from rangebook.model import DURATION, Field, Table
from rangebook.sources.filesystem import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InvalidDumpError(Exception):
    """A dump is incomplete, does not match its manifest, or violates a model constraint."""


class Dump:
    """A folder of CSV dumps. A manifest lists each table's ``folder``, ``bytes`` and statistics."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._run = uuid4().hex

    def write(self, table: Table, rows: DataFrame) -> dict:
        """Write a table as CSV and return its manifest entry."""
        folder = f"{self._run}/{table.name}"
        serialized_df = rows.select(
            *(_serialize_field(field).alias(field.name) for field in table.published)
        )
        serialized_df.write.options(**_CSV_OPTIONS).csv(f"{self._folder.path}/{folder}")
        return {
            "name": table.name,
            "folder": folder,
            "bytes": self._folder.size(folder),
        }

    def read(self, table: Table, entry: dict) -> DataFrame:
        """Read the table for a manifest entry. Values that cannot be parsed become null."""
        folder = entry["folder"]
        if not self._folder.has(folder) or self._folder.size(folder) != entry["bytes"]:
            raise InvalidDumpError(
                f"The files of {table.name} do not have {entry['bytes']} bytes"
            )
        # By default Spark would also read "" as null and treat NUL as an escape character.
        strict_options = {
            "nullValue": uuid4().hex,
            "charToEscapeQuoteEscaping": '"',
            "enforceSchema": False,
        }
        reader = self._spark.read.options(**_CSV_OPTIONS, **strict_options)
        schema = ", ".join(f"{field.name} string" for field in table.published)
        raw_df = reader.csv(f"{self._folder.path}/{folder}", schema, multiLine=True)
        return raw_df.select(
            *(_parse_field(field).alias(field.name) for field in table.published)
        )

    def publish(self, entries: list[dict]) -> None:
        filename = f"manifest-{self._last_number() + 1:010d}.json"
        self._folder.publish_text(filename, json.dumps({"tables": entries}, indent=2))

    def manifest(self) -> list[dict]:
        """Return the manifest entries of the latest complete dump, parent tables first."""
        if not (version := self._last_number()):
            raise InvalidDumpError(f"{self._folder.path} has no manifest")
        return json.loads(self._folder.read_text(f"manifest-{version:010d}.json"))[
            "tables"
        ]

    def _last_number(self) -> int:
        filenames = self._folder.names("manifest-*.json", last=1)
        return (
            int(filenames[0].removeprefix("manifest-").removesuffix(".json"))
            if filenames
            else 0
        )


def _serialize_field(field: Field) -> Column:
    if field.type != DURATION:
        return F.col(field.name).cast("string")
    seconds = f"bigint({field.name})"
    time_parts = f"{seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60"
    return F.expr(
        f"nvl2({seconds}, format_string('%02d:%02d:%02d', {time_parts}), NULL)"
    )


def _parse_field(field: Field) -> Column:
    if field.type == DURATION:
        return read_text(field.name, DURATION)
    return F.col(field.name).try_cast(field.type)
