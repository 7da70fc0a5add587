"""Register staff, labs, groups and the scenario catalogue with store-generated surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import EXPORT_MARKER, VALIDATED_MARKER, Database
from rangebook.jobs.workspace import run_in_dependency_order
from rangebook.model import TABLES, Table
from rangebook.operators import validation
from rangebook.operators.constraints import row_key_exprs
from rangebook.operators.deliveries import content_hash
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.scans import order_by_integer, with_new_ids
from rangebook.operators.sieve import find_duplicate_keys
from rangebook.operators.verdicts import ACCEPTED, reject, reject_matching
from rangebook.sources.filesystem import Folder
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store, open_store

CATALOGUE_TABLES = (
    "instructors",
    "laboratories",
    "cves",
    "student_groups",
    "attack_scenarios",
    "vms",
    "attack_scenario_cves",
    "attack_scenario_vms",
)

_DEDUP_KEY = ["given", "content_hash"]

_OUTCOME = """CASE WHEN reason IS NULL THEN 'accepted'
                   WHEN reason IN ('too_long', 'missing_value', 'unknown_parent') THEN reason
                   WHEN startswith(reason, 'repeated_') THEN 'duplicate'
                   ELSE 'bad_value' END AS outcome"""


def register_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, origin: str = ""
) -> DataFrame:
    """Register an export's instructors, labs, groups, scenarios, assets and links under new ids.

    ``origin`` namespaces the source ids and defaults to the export path; see ``register_batches``.
    """
    export = Database.of_export(spark, data_dir)
    batches = {name: export.submitted(name) for name in CATALOGUE_TABLES}
    origin = origin or Folder(spark, data_dir).address
    return register_batches(open_store(spark, output_dir), batches, origin)


def register_batches(
    store: Store, batches: Mapping[str, DataFrame], origin: str, batch_id: str = ""
) -> DataFrame:
    """Insert batches into any of ``CATALOGUE_TABLES`` in dependency order, with sequential ids.

    Source ids are only used to order and link rows within one ``origin``. A foreign key is remapped
    if its parent table came from that origin with ids; otherwise it is treated as a store id. Rows
    whose id is null or belongs to a different row are rejected. Rejected rows go to
    ``<table>_registrations_quarantine``.

    Reruns are idempotent: each row, and each batch without ids, is validated once per origin. Such
    a batch is identified by its content; pass a new ``batch_id`` to submit the same rows again.

    Returns each row's source ``row_id`` and ``asset_id``, its ``outcome``, and, if it was
    accepted, its ``new_id``, ``new_parent_id`` and ``new_asset_id``.
    """
    if EXPORT_MARKER in store.marks or not batches.keys() <= set(CATALOGUE_TABLES):
        raise ValueError(
            f"Only {', '.join(CATALOGUE_TABLES)} can be registered, in a validated store"
        )

    def register_table(name: str) -> DataFrame:
        table = TABLES[name]
        batch = batches[name]
        journal_names = _get_journal_names(name)
        has_ids = set(table.key) <= set(batch.columns)
        source = (
            origin if has_ids else f"{origin}, batch {batch_id or _fingerprint(batch)}"
        )
        if has_ids or _mark(name, source) not in store.marks:
            validated = _validate_rows(
                store, table, _get_pending_rows(store, table, batch, source), origin
            )
            accepted, rejected = store.write_split(name, validated, ACCEPTED)
            journal_entries = dict(zip(journal_names, (accepted, rejected)))
            store.commit(
                append={name: accepted.select(table.columns), **journal_entries},
                marks={VALIDATED_MARKER: True, _mark(name, source): has_ids},
            )
        return _build_registration_results(_read_journal(store, name, source), table)

    with scratch_scope(store.spark):
        return union_all(
            run_in_dependency_order(store.spark, batches, register_table).values()
        )


def _fingerprint(batch: DataFrame) -> str:
    """Return a fingerprint of a batch's content that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct(*sorted(batch.columns)))).cast(
        "decimal(38,0)"
    )
    return "{} rows, {}".format(*batch.agg(F.count("*"), F.sum(row_hash)).first())


def _mark(name: str, origin: str) -> str:
    """Return the marker key that records whether an origin supplied ids for a table."""
    return f"registered {name} of {origin}"


def _get_journal_names(name: str) -> tuple[str, str]:
    return f"{name}_registrations", f"{name}_registrations_quarantine"


def _read_journal(store: Store, name: str, origin: str) -> DataFrame:
    return union_all(store[journal] for journal in _get_journal_names(name)).where(
        F.col("origin") == origin
    )


def _get_pending_rows(
    store: Store, table: Table, batch: DataFrame, origin: str
) -> DataFrame:
    """Return the deduplicated rows not yet validated, with their source key in ``given``."""
    if "id" in table.key and "id" not in batch.columns:
        batch = materialize(batch.withColumn("id", F.monotonically_increasing_id()))
    row_id, asset_id = (F.expr(column) for column in row_key_exprs(table)[1:])
    source_key = F.struct(row_id, asset_id).cast(
        "struct<row_id:bigint,asset_id:bigint>"
    )
    rows = validation.with_defaults(batch, table).withColumns(
        {
            "given": source_key,
            "content_hash": content_hash(table),
            "origin": F.lit(origin),
        }
    )
    rows, registered_dfs = rows.dropDuplicates(_DEDUP_KEY), []
    if _get_journal_names(table.name)[0] in store:
        journal = _read_journal(store, table.name, origin)
        rows, registered_dfs = rows.join(journal, _DEDUP_KEY, "left_anti"), [
            journal.where(ACCEPTED)
        ]
    if "id" not in table.key:
        return rows
    duplicate_keys = find_duplicate_keys(
        union_all(df.select("given") for df in (rows, *registered_dfs)), ["given"]
    )
    null_checked = reject(rows, [("missing_value", "id IS NULL")])
    return reject_matching(null_checked, duplicate_keys, "repeated_key")


def _validate_rows(
    store: Store, table: Table, rows: DataFrame, origin: str
) -> DataFrame:
    db = Database.of_store(store)
    validated = validation.cast_to_schema(validation.check_values(rows, table), table)
    for field in table.foreign_keys:
        id_mapping = db[field.parent].select("id", "id")
        if store.marks.get(_mark(field.parent, origin)):
            registered = _read_journal(store, field.parent, origin).where(ACCEPTED)
            id_mapping = registered.join(db[field.parent], "id", "left_semi").select(
                "given.row_id", "id"
            )
        joined = skew_join(
            validated, id_mapping.toDF(field.name, "_parent"), field.name, "left"
        )
        validated = reject(
            joined,
            [("unknown_parent", f"{field.name} IS NOT NULL AND _parent IS NULL")],
        )
        validated = validated.withColumn(
            field.name, F.coalesce("_parent", field.name)
        ).drop("_parent")
    existing_rows = db[table.name]
    if "id" in table.key:
        unique_columns = validation.unique_columns(table)
        validated = validation.reject_duplicates(
            materialize(validated), existing_rows, unique_columns, "id"
        )
        with_sort_key = (
            materialize(validated) if unique_columns else validated
        ).withColumnRenamed("id", "_order")
        validated = with_new_ids(
            with_sort_key, db.used_ids(table.name), order_by_integer("_order"), ACCEPTED
        )
    else:
        validated = reject_matching(validated, existing_rows, "repeated_key")
    return validated.select(
        *table.columns, "origin", *_DEDUP_KEY, "reason", "unreadable_values"
    )


def _build_registration_results(journal: DataFrame, table: Table) -> DataFrame:
    parent_col, asset_col, *_ = (
        *(field.name for field in table.foreign_keys),
        "NULL",
        "NULL",
    )
    new_id_exprs = {
        "id": "id" if "id" in table.key else "NULL",
        "parent_id": parent_col,
        "asset_id": asset_col,
    }
    return journal.selectExpr(
        f"'{table.name}' AS table_name",
        "given.*",
        _OUTCOME,
        *(
            f"if({ACCEPTED}, bigint({expr}), NULL) AS new_{name}"
            for name, expr in new_id_exprs.items()
        ),
    )
