"""Validation of exported rows, which carry ids and may be duplicated or precede their parents.

For large tables, cross-row checks run on the key columns only. A full row is shuffled for
validation only if its key is flagged; all other rows pass straight through from the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.model import Field, Table
from rangebook.operators import validation
from rangebook.operators.constraints import find_missing_parents
from rangebook.operators.grading import IS_EARLY, add_early_bonus, scenario_budgets
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.sieve import might_contain, find_duplicate_keys
from rangebook.operators.verdicts import ACCEPTED, reject, reject_matching
from rangebook.session import filter_limit, should_prefilter
from rangebook.sources.filesystem import Folder
from rangebook.sources.scratch import materialize, materialize_all, new_scratch_path

# SQL predicate for quarantined rows that may be retried later.
IS_PENDING = "reason = 'unknown_parent'"

# Defaults for per-key findings: missing parent, already stored, and number of copies seen before.
_FINDING_DEFAULTS = {"_orphan": "false", "_stored": "false", "_seen": "0L"}
_FINAL_REJECTION_RULES = [("unknown_parent", "_orphan"), ("repeated_key", "_stored")]


def dedup_key(table: Table) -> Column:
    """Return the null-safe deduplication key ``_row``: the primary key plus the content hash."""
    return F.struct(*table.key, "content_hash").alias("_row")


def content_hash(table: Table) -> Column:
    """Return a hash of all the supplied columns of a row."""
    value_cols = _non_key_columns(table)
    return F.xxhash64(*table.key, *value_cols, *map(F.isnull, value_cols))


def compare_with_ledger(
    submitted: DataFrame, table: Table, ledger: DataFrame
) -> DataFrame:
    """Count each distinct ``_row`` in the input (``copies``) and in the ledger (``_seen``)."""
    submitted_counts = _deduplicate_by_key(submitted, table).select(
        dedup_key(table), "copies"
    )
    ledger_counts = ledger.groupBy(dedup_key(table)).agg(F.expr("sum(copies) AS _seen"))
    return materialize(
        submitted_counts.join(ledger_counts, "_row", "left").fillna(0, ["_seen"])
    )


def deduplicate_and_validate(
    db: Database,
    table: Table,
    submitted: DataFrame,
    n_rows: float,
    ledger_comparison: DataFrame | None = None,
) -> DataFrame:
    """Return one independently validated row per key, with ``copies`` and ``content_hash``.

    ``n_rows`` is the estimated input row count. Rows that share a key are treated as duplicates.
    If their contents differ, there is no way to choose between them, so the key is rejected. Pass
    the result of ``compare_with_ledger`` as ``ledger_comparison`` to skip already processed rows.
    """
    key_cols = list(table.key)
    findings = []
    foreign_keys = validation.unchecked_foreign_keys(table)
    if ledger_comparison is not None:
        unprocessed = materialize(
            ledger_comparison.where("copies > _seen").select("_row.*", "_seen")
        )
        submitted = _null_safe_join(
            submitted, unprocessed.select(key_cols), table, "semi"
        )
        findings.append(unprocessed.where("_seen > 0").drop("content_hash"))
        db = validation.prune_parent_tables(db, submitted, table).near(
            table.name, unprocessed
        )
    if table.name in db:
        existing = db[table.name].join(
            submitted.select(key_cols).distinct(), key_cols, "semi"
        )
        findings.append(existing.selectExpr(*key_cols, "true AS _stored"))
    if foreign_keys and should_prefilter(db.spark, n_rows):
        orphans = _find_orphans(db, submitted, foreign_keys).selectExpr(
            *key_cols, "true AS _orphan"
        )
        df = _deduplicate_flagged_rows(
            submitted,
            table,
            [*findings, orphans, find_duplicate_keys(submitted, key_cols)],
        )
    else:
        df = _deduplicate_by_key(submitted, table)
        if findings:
            df = _null_safe_join(
                df, _aggregate_findings(findings, table), table, "left"
            )
        df = validation.with_orphan_flag(db, df, foreign_keys)
    default_exprs = (
        f"{default} AS {name}"
        for name, default in _FINDING_DEFAULTS.items()
        if name not in df.columns
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_cols)
    rejection_rules = {
        "repeated_row": "_seen > 0",
        "missing_value": has_null_key,
        "repeated_key": "differ",
    }
    if table.name == "bonus_grades":
        rejection_rules["unknown_parent"] = "_orphan"
    typed = validation.cast_to_schema(
        reject(df.selectExpr("*", *default_exprs), rejection_rules.items()), table
    )
    return (
        reject(_apply_rules(db, typed, table), _FINAL_REJECTION_RULES)
        .withColumn("copies", F.expr("copies - coalesce(_seen, 0)"))
        .drop("differ", *_FINDING_DEFAULTS)
    )


def find_retryable_rows(
    db: Database, table: Table, quarantine: DataFrame
) -> DataFrame | None:
    """Return quarantined orphans whose parents now all exist, or ``None`` if there are none."""
    if not table.foreign_keys:
        return None
    pending = quarantine.where(IS_PENDING).select("*", dedup_key(table))
    references = pending.select("_row", *(field.name for field in table.foreign_keys))
    db = validation.prune_parent_tables(db, references, table)
    resolved = validation.with_orphan_flag(db, references, table.foreign_keys).where(
        "NOT _orphan"
    )
    if (resolved := materialize(resolved.select("_row"))).isEmpty():
        return None
    return materialize(
        pending.join(resolved, "_row", "semi").select(quarantine.columns)
    )


def resolve_conflicts(
    db: Database, table: Table, incoming: DataFrame | None, retryable: DataFrame | None
) -> DataFrame:
    """Resolve uniqueness and booking conflicts across validated incoming rows and retries.

    ``retryable`` comes from ``find_retryable_rows``. Each row gets its final ``reason``, and any
    extra copies are reported in one additional ``repeated_row`` record.
    """
    candidates = (
        [] if incoming is None else [incoming.withColumn("is_retried", F.lit(False))]
    )
    if retryable is not None:
        candidates.append(
            _revalidate_pending(db, table, retryable, incoming).withColumn(
                "is_retried", F.lit(True)
            )
        )
    stored = db[table.name]
    unique_cols = validation.unique_columns(table)
    validated = validation.reject_duplicates(
        union_all(candidates), stored, unique_cols, table.key[0]
    )
    if table.name == "lab_reservations":
        validated = validation.admit_bookings(
            validated, stored if table.name in db else None, "id"
        )
    return validated.selectExpr(
        *table.columns,
        *(
            "content_hash",
            "unreadable_values",
            "is_retried",
            f"'{table.name}' AS table_name",
        ),
        "stack(2, reason, 1L, 'repeated_row', copies - 1) AS (reason, copies)",
    ).where("copies > 0")


def _revalidate_pending(
    db: Database, table: Table, retryable: DataFrame, incoming: DataFrame | None
) -> DataFrame:
    """Revalidate retryable rows.

    A row is rejected if it shares its key with a stored, accepted incoming or other retryable row.
    """
    df = retryable.drop("reason", "table_name")
    if table.name == "bonus_grades":
        df = df.withColumn("bonus_grade", F.col("claimed_bonus"))
    keys = df.select(*table.key)
    stored = db.near(table.name, keys)[table.name].join(keys, keys.columns, "semi")
    key_sources = (
        [keys, stored] if incoming is None else [keys, stored, incoming.where(ACCEPTED)]
    )
    duplicate_keys = find_duplicate_keys(
        union_all(source.select(*table.key) for source in key_sources), table.key
    )
    return reject_matching(_apply_rules(db, df, table), duplicate_keys, "repeated_key")


def _apply_rules(db: Database, df: DataFrame, table: Table) -> DataFrame:
    """Apply the business rule and value checks. For bonuses, the parent rows must exist first."""
    if table.name != "bonus_grades":
        return validation.check_values(
            validation.apply_business_rule(db, df, table), table
        )
    exercise_budgets = skew_join(
        db["exercises"], scenario_budgets(db), "attack_scenario_id"
    )
    early_flags = exercise_budgets.selectExpr(
        "id AS exercise_id", f"{IS_EARLY} AS _early"
    )
    orphan_rule = ("unknown_parent", "exercise_id IS NOT NULL AND _early IS NULL")
    bonuses = reject(skew_join(df, early_flags, "exercise_id", "left"), [orphan_rule])
    return validation.check_values(
        add_early_bonus(bonuses, "_early").drop("_early"), table
    )


def _aggregate_findings(findings: list[DataFrame], table: Table) -> DataFrame:
    combined = union_all(findings)
    agg_exprs = (
        F.max(name).alias(name)
        for name in _FINDING_DEFAULTS
        if name in combined.columns
    )
    return combined.groupBy(*table.key).agg(*agg_exprs)


def _find_orphans(db: Database, df: DataFrame, foreign_keys: list[Field]) -> DataFrame:
    """Return each row once per missing parent, using the missing ids to prefilter the join."""
    missing_ids = materialize_all(
        *(find_missing_parents(db, df, field) for field in foreign_keys)
    )
    return union_all(
        skew_join(df.where(might_contain(ids)), ids, ids.columns, "semi")
        for ids in missing_ids
    )


def _deduplicate_flagged_rows(
    df: DataFrame, table: Table, findings: list[DataFrame]
) -> DataFrame:
    """Deduplicate rows whose keys have ``findings`` and attach them; pass other rows through.

    The materialized size of the findings determines how rows are split: small key sets are
    broadcast directly, and larger ones as an approximate membership filter. If there are too many
    keys even for that, every row is treated as potentially flagged.
    """
    spark = df.sparkSession
    key_cols = list(table.key)
    path = new_scratch_path(df.sparkSession)
    findings_by_key = materialize(_aggregate_findings(findings, table), path=path)
    flagged_keys = findings_by_key.select(key_cols)
    if Folder(spark, path).size() <= filter_limit(spark) // 4:
        broadcast_keys = F.broadcast(flagged_keys)
        flagged, unflagged = (
            _null_safe_join(df, broadcast_keys, table, how) for how in ("semi", "anti")
        )
    else:
        maybe_flagged = might_contain(flagged_keys)
        flagged = df.where(maybe_flagged)
        unflagged = df.where(~maybe_flagged)
    deduplicated = _null_safe_join(
        _deduplicate_by_key(flagged, table), findings_by_key, table, "left"
    )
    return union_all([deduplicated, _with_singleton_stats(unflagged, table)])


def _deduplicate_by_key(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.withColumn("_content", content_hash(table))
        .groupBy(*table.key)
        .agg(
            *(F.expr(f"first({name}) AS {name}") for name in _non_key_columns(table)),
            F.expr("count(*) AS copies"),
            F.expr("min(_content) <> max(_content) AS differ"),
            F.expr("xxhash64(min(_content), max(_content)) AS content_hash"),
        )
    )


def _with_singleton_stats(df: DataFrame, table: Table) -> DataFrame:
    """Produce the output of ``_deduplicate_by_key`` for already unique rows, without a shuffle."""
    hashed = df.withColumn("_content", content_hash(table))
    stat_exprs = (
        "1L AS copies",
        "false AS differ",
        "xxhash64(_content, _content) AS content_hash",
    )
    return hashed.selectExpr(*table.key, *_non_key_columns(table), *stat_exprs)


def _non_key_columns(table: Table) -> list[str]:
    return [field.name for field in table.supplied if field.name not in table.key]


def _null_safe_join(
    left: DataFrame, right: DataFrame, table: Table, how: str
) -> DataFrame:
    """Join on the table's primary key, treating nulls as equal."""
    join_key = F.struct(*table.key).alias("_key")
    keyed_right = right.select("*", join_key).drop(*table.key)
    return skew_join(left.select("*", join_key), keyed_right, "_key", how).drop("_key")
