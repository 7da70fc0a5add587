"""Id sequences, which ensure that a store never reuses an id, even after its row is deleted.

A commit marker records the highest id that a table has used or reserved, and the folders scanned
to find it. Only newer folders can contain a higher id, so assigning ids to a small batch scans
only what the last write added, not the whole table.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.sources.store import Store

_SEQUENCE_MARKER = "id sequence of {}"


@dataclass(frozen=True)
class IdSequence:
    """A table's id high-water mark (``reached``) and the ``unread`` rows that may exceed it.

    Together they cover all of the table's ``folders``.
    """

    name: str
    unread: Callable[[], DataFrame]
    reached: int | None = None
    folders: tuple[str, ...] = ()

    @classmethod
    def of_store(cls, store: Store, name: str) -> "IdSequence":
        table, (max_id, scanned_folders) = store.tables[name], store.marks.get(
            _SEQUENCE_MARKER.format(name), (None, ())
        )
        unscanned = replace(
            table, folders=tuple(sorted(set(table.folders).difference(scanned_folders)))
        )
        return cls(name, partial(store.read, unscanned), max_id, table.folders)

    @cached_property
    def last(self) -> int | None:
        """The highest id so far, or None if no id has been issued."""
        recorded_max_id = F.lit(self.reached).cast("bigint")
        return self.unread().agg(F.greatest(F.max("id"), recorded_max_id)).first()[0]

    def mark(self, reserved: int = 0) -> tuple[str, list]:
        """Return the marker key and value that persist this sequence, advanced by ``reserved`` ids.

        Any commit that deletes rows from the table must include this marker.
        """
        last_id = (self.last or 0) + reserved if reserved else self.last
        return _SEQUENCE_MARKER.format(self.name), [last_id, list(self.folders)]
