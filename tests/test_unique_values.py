"""Validating two unique columns in bulk matches checking the rows in arrival order."""

import random

from rangebook.operators import validation
from tests.support.tables import make_df, collect_with_floats

UNIQUE_KEYS = [["reference"], ["name"]]


def reference_rejection_reasons(
    rows: list[tuple], existing_rows: list[tuple]
) -> dict[int, str | None]:
    seen_references, seen_names = (
        {row[index] for row in existing_rows} - {None} for index in (0, 1)
    )
    reasons = {}
    for row_id, reference, name, reason in rows:
        reason = reason or (reference in seen_references and "repeated_reference")
        reasons[row_id] = reason or ("repeated_name" if name in seen_names else None)
        if not reasons[row_id]:
            seen_references |= {reference} - {None}
            seen_names |= {name} - {None}
    return reasons


def test_iterative_validation_processes_only_conflicting_rows(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = validation.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(validation, "materialize", spy_materialize)
    rng = random.Random(1)
    values = [None, *map(str, range(60))]
    existing_rows = [("0", "1"), ("2", "3"), (None, "4")]
    rows = [
        (n, *rng.choices(values, k=2), "too_long" if n % 17 == 0 else None)
        for n in range(120)
    ]
    rows += [(n, f"reference {n}", f"name {n}", None) for n in range(120, 2000)]
    validated_df = validation.reject_duplicates(
        make_df(spark, "id bigint, reference string, name string, reason string", rows),
        make_df(spark, "reference string, name string", existing_rows),
        UNIQUE_KEYS,
        "id",
    )
    assert dict(
        collect_with_floats(validated_df, "id", "reason")
    ) == reference_rejection_reasons(rows, existing_rows)
    assert len(materialized_dfs) > 1 and all(
        df.where("arrival >= 120").isEmpty() for df in materialized_dfs
    )
