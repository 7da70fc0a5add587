"""Shared context for jobs that modify tables: an export's request log and the output store."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rangebook.database import EXPORT_MARKER, VALIDATED_MARKER, Database
from rangebook.model import TABLES
from rangebook.operators.relational import union_all
from rangebook.session import concurrently
from rangebook.sources.requests import read_log, select_distinct_requests
from rangebook.sources.store import Written, open_store

T = TypeVar("T")


class Workspace:
    """Provides access to a store's tables and pending requests.

    If the store has been loaded, jobs use its validated tables. Otherwise they read the raw
    export, and each table is copied to the store on first write. In both cases, jobs that
    share a store see each other's changes.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.store = open_store(spark, output_dir)
        if not {VALIDATED_MARKER, EXPORT_MARKER} & self.store.marks.keys():
            self.store.commit(marks={EXPORT_MARKER: self.data_dir})

    @property
    def db(self) -> Database:
        """The current version of the tables."""
        return Database.of_store(self.store)

    def pending(
        self, operation: str, tables: Sequence[str], journals: Sequence[str]
    ) -> DataFrame:
        """Return the requests not yet recorded in any of ``journals``, including late arrivals."""
        requests = select_distinct_requests(
            read_log(self.spark, self.data_dir), operation, *tables
        )
        processed = [
            self.store[name].select("request_id")
            for name in journals
            if name in self.store
        ]
        return (
            requests.join(union_all(processed), "request_id", "left_anti")
            if processed
            else requests
        )

    def is_done(self, pending: DataFrame, journal: str) -> bool:
        """Return whether a previous run wrote ``journal`` and no requests are pending."""
        return journal in self.store and pending.isEmpty()

    def stored_copy(self, name: str) -> Written:
        """Return a table's files in the store, copying them from the export on first use."""
        return self.store.tables.get(name) or self.store.write(name, self.db.scan(name))


def run_in_dependency_order(
    spark: SparkSession, tables: Collection[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run ``action`` on the tables concurrently, starting each once its parent tables finish."""

    def run_after_parents(parent_futures: list[Future], name: str) -> T:
        for future in parent_futures:
            future.result()
        return action(name)

    futures: dict[str, Future] = {}
    with concurrently(spark) as submit:
        for name, table in TABLES.items():
            if name in tables:
                parent_futures = [
                    futures[fk.parent]
                    for fk in table.foreign_keys
                    if fk.parent in futures
                ]
                futures[name] = submit(run_after_parents, parent_futures, name)
        return {name: future.result() for name, future in futures.items()}
