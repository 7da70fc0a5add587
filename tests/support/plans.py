"""Inspect Spark physical plans and metrics to test properties that query results do not show."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame

from rangebook.sources.layout import Layout

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_plan_text(rows: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_stats(
    rows: DataFrame, of_input: str = ""
) -> list[tuple[set[str], int]]:
    """Return the columns and row count of each shuffle. Run an action on the DataFrame first.

    If ``of_input`` is set, include only shuffles whose sole source is that export input.
    """
    return [
        (set(node.schema().fieldNames()), _get_metric(node, "shuffleRecordsWritten"))
        for node in _iter_nodes(_get_executed_plan(rows))
        if node.nodeName() == "Exchange"
        and (
            not of_input
            or {f"/{of_input}." in paths for _, paths in _iter_scans(node)} == {True}
        )
    ]


def most_rows(rows: DataFrame) -> int:
    """Return the maximum output row count of any plan node. Run an action first."""
    metric_name = "numOutputRows"
    nodes = _iter_nodes(_get_executed_plan(rows))
    return max(
        _get_metric(node, metric_name)
        for node in nodes
        if node.metrics().contains(metric_name)
    )


@contextmanager
def watching_writes() -> Iterator[dict[str, list[DataFrame]]]:
    """Capture the DataFrames that any store writes within the context, keyed by table.

    Each DataFrame is collected first to populate its plan metrics.
    """
    original_write = Layout.write
    dfs_by_table = defaultdict(list)

    def capture_write(
        layout: Layout, rows: DataFrame, path: str, *partition_cols: str, **options: str
    ) -> None:
        rows.collect()
        dfs_by_table[path.split("/")[-2]].append(rows)
        original_write(layout, rows, path, *partition_cols, **options)

    with patch.object(Layout, "write", capture_write):
        yield dfs_by_table


def count_files_read(rows: DataFrame, table: str) -> int:
    """Count the files scanned from a stored table. Run an action on the DataFrame first."""
    scans = _iter_scans(_get_executed_plan(rows))
    return sum(
        _get_metric(scan, "numFiles")
        for scan, paths in scans
        if f"/tables/{table}/" in paths
    )


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def _get_executed_plan(rows: DataFrame):
    return rows._jdf.queryExecution().executedPlan()


def _iter_scans(plan) -> Iterator[tuple]:
    for node in _iter_nodes(plan, with_subqueries=False):
        if node.nodeName().startswith("Scan parquet"):
            yield node, node.relation().location().rootPaths().toString()


def _iter_nodes(plan, with_subqueries: bool = True) -> Iterator:
    stack, visited_ids = [plan], set()
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.id() not in visited_ids:
            visited_ids.add(node.id())
            yield node
            for subplans in (node.children(), node.subqueries())[: 1 + with_subqueries]:
                stack += [subplans.apply(i) for i in range(subplans.size())]
