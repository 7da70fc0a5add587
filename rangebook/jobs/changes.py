"""Change data capture (CDC): net changes between two store versions, for syncing a replica."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import EXPORT_MARKER, Database
from rangebook.model import MARK, TABLES, Table
from rangebook.operators.constraints import row_key_exprs
from rangebook.operators.relational import union_all
from rangebook.operators.sieve import might_contain
from rangebook.replay.job import QUEUE_TABLE, replay_write_requests
from rangebook.session import run_in_parallel, should_prefilter
from rangebook.sources.revisions import read_file_diff
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store, Written, open_existing_store, open_store

# The column in each table that counts towards results.
_GRADE_COLUMNS = {"grades": "final_grade", "bonus_grades": "bonus_grade"}


def export_model_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an export, replay its log, and compare the versions before and after the replay."""
    root = open_store(spark, output_dir).root
    replay_write_requests(spark, data_dir, root)
    versions = range(Store(spark, root).version, 0, -1)
    base_version = next(
        version
        for version in versions
        if QUEUE_TABLE not in Store(spark, root, version)
    )
    return compare_versions(spark, root, base_version, versions[0])


def compare_versions(
    spark: SparkSession, store_dir: str, old_version: int, new_version: int
) -> DataFrame:
    """List each row that was ``inserted``, ``deleted`` or ``updated`` between two versions.

    Rows that were reverted, or inserted and then deleted, are omitted. Updates list their
    ``changed_columns``, and grades and bonuses include their old and new points. The ``old`` and
    ``new`` rows are written to ``<table>_changes`` for ``apply_changes``. Files shared by both
    versions are skipped.
    """
    store = open_existing_store(spark, store_dir)
    old, new = (
        Store(spark, store_dir, version) for version in (old_version, new_version)
    )

    def write_changes(name: str) -> tuple[str, Written]:
        return f"{name}_changes", store.write(
            f"{name}_changes", compute_net_changes(old, new, name)
        )

    with scratch_scope(spark):
        changes = dict(
            run_in_parallel(spark, [partial(write_changes, name) for name in TABLES])
        )
    store.commit(replace=changes, marks={"changes between": [old_version, new_version]})
    return union_all(
        _summarize_changes(store[f"{name}_changes"], table)
        for name, table in TABLES.items()
    )


def compute_net_changes(old: Store, new: Store, name: str) -> DataFrame | Written:
    """Return the key, ``change`` type, and ``old`` and ``new`` values of each changed row.

    If both versions have the same files, return an empty ``Written`` instead.
    """
    before = old.tables.get(name)
    after = new.tables.get(name)
    if before and after:
        version_dfs = read_file_diff(new, before, after), read_file_diff(
            new, after, before
        )
    else:
        version_dfs = [Database.of_store(store)[name] for store in (old, new)]
    is_unchanged = before == after and old.marks.get(EXPORT_MARKER) == new.marks.get(
        EXPORT_MARKER
    )
    if not is_unchanged and TABLES[name].has_long_text:
        if should_prefilter(new.spark, Database.of_store(new).row_estimate(name)):
            prefilter = might_contain(
                materialize(_find_changed_keys(*version_dfs, TABLES[name]))
            )
            version_dfs = [df.where(prefilter) for df in version_dfs]
    diff_df = _diff_rows(*version_dfs, TABLES[name])
    return Written((), diff_df.schema) if is_unchanged else diff_df


def apply_changes(name: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes written by ``compare_versions`` to old ``rows`` to get the new version."""
    key = F.struct(*TABLES[name].key).alias("_key")
    unchanged = (
        rows.select("*", key)
        .join(changes.select(key), "_key", "left_anti")
        .drop("_key")
    )
    return unchanged.unionByName(changes.where("new IS NOT NULL").select("new.*"))


def _find_changed_keys(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return the keys from ``_diff_rows``, comparing long text columns by SHA-256 digest."""
    digests = {
        f.name: F.unhex(F.sha2(f.name, 256)) for f in table.fields if f.is_long_text
    }
    hashed_dfs = (df.withColumns(digests) for df in (before, after))
    return _diff_rows(*hashed_dfs, table).select(*table.key)


def _diff_rows(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    old_df, new_df = (
        df.select(
            *(F.col(name).alias(f"{side}_{name}") for name in table.key),
            F.struct(*table.columns).alias(side),
        )
        for df, side in ((before, "old"), (after, "new"))
    )
    # Use null-safe equality because unvalidated link rows can have null keys.
    # Individual key columns sort faster than a struct.
    join_condition = F.expr(
        " AND ".join(f"old_{name} <=> new_{name}" for name in table.key)
    )
    key_exprs = (f"coalesce(old_{name}, new_{name}) AS {name}" for name in table.key)
    change_type = "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated'))"
    diff_df = old_df.join(new_df, join_condition, "full").where(
        "old IS DISTINCT FROM new"
    )
    return diff_df.selectExpr(*key_exprs, f"{change_type} AS change", "old", "new")


def _summarize_changes(changes: DataFrame, table: Table) -> DataFrame:
    columns = sorted(field.name for field in table.published)
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
    )
    grade_col = _GRADE_COLUMNS.get(table.name)
    return changes.selectExpr(
        *row_key_exprs(table),
        "change",
        f"if(change = 'updated', concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
        *(
            (
                f"{side}.{grade_col} AS {side}_points"
                if grade_col
                else f"CAST(NULL AS {MARK}) AS {side}_points"
            )
            for side in ("old", "new")
        ),
    )
