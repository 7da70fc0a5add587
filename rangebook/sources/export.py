"""Read an export: a folder of raw, unvalidated Parquet records.

Each input is ``<name>.parquet``, either a single file or a folder of files. Rows may violate any
model constraint and may be duplicated; rows that share a key are exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rangebook.model import Table
from rangebook.sources.filesystem import Folder

SCHEMAS = {
    "instructors": "id bigint, first_name string, last_name string, date_birth date",
    "student_groups": "id bigint, instructor_id bigint",
    "students": "id bigint, first_name string, last_name string, date_birth date, group_id bigint",
    "attack_scenarios": """
        id bigint, level string, type string, description string, needed_time string,
        instructor_id bigint""",
    "lab_assets": "id bigint, kind string, reference string, name string, ip string, lab_id bigint",
    "scenario_links": "id_attack_scenario bigint, kind string, id_asset bigint",
    "exercises": """
        id bigint, group_id bigint, attack_scenario_id bigint, vm_id bigint,
        start_time timestamp_ntz, end_time timestamp_ntz""",
    "reports": """
        id bigint, exercise_id bigint, submitted_by bigint, content string,
        submitted_at timestamp_ntz, status string""",
    "grades": """
        id bigint, exercise_id bigint, exercise_grade decimal(4,2), report_id bigint,
        report_grade decimal(4,2)""",
    "bonus_grades": "id bigint, student_id bigint, exercise_id bigint, bonus_grade decimal(4,2)",
    "lab_reservations": """
        id bigint, lab_id bigint, instructor_id bigint, start_time timestamp_ntz,
        end_time timestamp_ntz""",
    "write_requests": """
        request_id bigint, statement_id bigint, issued_at timestamp_ntz, verb string,
        target_table string, instructor_id bigint, lab_id bigint, vm_id bigint, group_id bigint,
        student_id bigint, attack_scenario_id bigint, exercise_id bigint, report_id bigint,
        grade_id bigint, bonus_id bigint, reservation_id bigint, first_name string,
        last_name string, date_birth string, start_time string, end_time string,
        submitted_at string, content string, status string, exercise_grade string,
        report_grade string, bonus_grade string""",
}

# Tables that share an input, mapped to the input name and the ``kind`` discriminator value.
SHARED_INPUTS = {
    "laboratories": ("lab_assets", "laboratory"),
    "vms": ("lab_assets", "vm"),
    "cves": ("lab_assets", "cve"),
    "attack_scenario_vms": ("scenario_links", "vm"),
    "attack_scenario_cves": ("scenario_links", "cve"),
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, by_position: bool = False
) -> DataFrame:
    """Read an input with its declared schema, matching columns by name or by position."""
    path = f"{data_dir}/{name}.parquet"
    if by_position:
        schema = StructType.fromDDL(SCHEMAS[name])
        return spark.read.parquet(path).toDF(*schema.names).to(schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input as a streaming file source."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet")
    # The braces make the path a glob, the only way a streaming file source accepts a single file.
    path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def get_input_fingerprint(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return a fingerprint that changes when a model table's input files are replaced."""
    input_name, _ = SHARED_INPUTS.get(table.name, (table.name, None))
    return Folder(spark, data_dir).describe(f"{input_name}.parquet")


def get_input_size(spark: SparkSession, data_dir: str, table: Table) -> int:
    """Return the total size in bytes of a model table's input files."""
    input_name, _ = SHARED_INPUTS.get(table.name, (table.name, None))
    return Folder(spark, data_dir).size(f"{input_name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: Table, by_position: bool = False
) -> DataFrame:
    """Read a model table's raw rows, including duplicates. Derived columns are left null."""
    input_name, kind = SHARED_INPUTS.get(table.name, (table.name, None))
    df = read_input(spark, data_dir, input_name, by_position)
    if kind:
        df = df.where(f"kind = '{kind}'")
    return df.selectExpr(
        *(
            f"CAST(NULL AS {f.type}) AS {f.name}" if f.derived else f.name
            for f in table.fields
        )
    )
