"""Python kernels that run on Arrow batches already partitioned, sorted and bounded by Spark.

Each needs random access to state built from earlier rows, which Spark expressions do not support.
"""

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000

# A booking is active until the ``turn`` at which its lab or instructor is deleted.
Booking = namedtuple("Booking", "lab_id start_time end_time lab_dies instructor_dies")


def refuse_latecomers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit ``(claim, blocked_by)`` for conflicts in bookings sorted by ``queue`` and ``claim``."""

    def iter_rejections():
        for _, queue_rows in groupby(_rows(batches), attrgetter("queue")):
            calendars = defaultdict(_Calendar)
            for claim, claim_rows in groupby(queue_rows, attrgetter("claim")):
                requested = list(claim_rows)
                conflicts = [
                    owner_id
                    for row in requested
                    for owner_id in calendars[row.lab_id].holders(row)
                ]
                if conflicts:
                    yield claim, min(conflicts)
                    continue
                for row in requested:
                    calendars[row.lab_id].add(row, claim)

    return _to_record_batches(
        iter_rejections(), pa.schema({"claim": pa.int64(), "blocked_by": pa.int64()})
    )


def refuse_calendar_changes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit ``(request_id, reason)`` for each rejected booking request.

    Input must be sorted by ``queue`` and ``turn``. Each row has ``id``, ``is_new``,
    ``lacks_parent``, and the ``Booking`` fields with their ``sets_<field>`` flags. Existing
    bookings come first in their queue and have a null ``request_id``.
    """

    def iter_rejections():
        for _, queue_rows in groupby(_rows(batches), attrgetter("queue")):
            bookings = _BookingIndex()
            for _, statement_rows in groupby(queue_rows, attrgetter("turn")):
                yield from bookings.apply(statement_rows)

    return _to_record_batches(
        iter_rejections(), pa.schema({"request_id": pa.int64(), "reason": pa.string()})
    )


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in edges ``(a, b)`` with the minimum node of its connected component."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edges, axis=1).ravel(), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as named tuples of integers, with timestamps cast to microseconds."""
    for batch in batches:
        columns = (column.cast(pa.int64()).to_pylist() for column in batch.columns)
        yield from map(namedtuple("Row", batch.column_names), *columns)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


class _Calendar:
    """A sorted index of one lab's non-overlapping periods and their owner ids."""

    def __init__(self):
        self._starts = []
        self._ends = []
        self._holders = []

    def holders(self, period) -> list[int]:
        """Return the owner ids of all periods that overlap ``period``."""
        start_idx = bisect_right(self._ends, period.start_time)
        return self._holders[start_idx : bisect_left(self._starts, period.end_time)]

    def add(self, period, owner_id: int) -> None:
        idx = bisect_left(self._starts, period.start_time)
        self._starts.insert(idx, period.start_time)
        self._ends.insert(idx, period.end_time)
        self._holders.insert(idx, owner_id)

    def remove(self, period) -> None:
        idx = bisect_left(self._starts, period.start_time)
        del self._starts[idx], self._ends[idx], self._holders[idx]


class _BookingIndex:
    """One queue's bookings, indexed by id and by lab calendar."""

    def __init__(self):
        self._by_id: dict[int, Booking | None] = {}
        self._labs = defaultdict(_Calendar)

    def apply(self, statement_rows: Iterable[tuple]) -> Iterator[tuple[int, str]]:
        """Apply a statement and yield rejections. A constraint violation aborts and rolls back."""
        undo_log = []
        for row in statement_rows:
            existing = self._alive(row.id, row.turn)
            is_request = row.request_id is not None
            if is_request and not row.is_new and existing is None:
                yield row.request_id, "not_found"
                continue
            updated = _apply_update(existing, row)
            if is_request and (violation := self._fault(updated, row)):
                for booking_id, booking in reversed(undo_log):
                    self._put(booking_id, booking)
                yield row.request_id, violation
                return
            undo_log.append((row.id, existing))
            self._put(row.id, updated)

    def _alive(self, booking_id: int, turn: int) -> Booking | None:
        booking = self._by_id.get(booking_id)
        if booking and min(booking.lab_dies, booking.instructor_dies) < turn:
            self._put(booking_id, None)
            return None
        return booking

    def _put(self, booking_id: int, booking: Booking | None) -> None:
        existing = self._by_id.get(booking_id)
        if existing and existing.lab_id is not None:
            self._labs[existing.lab_id].remove(existing)
        if booking and booking.lab_id is not None:
            self._labs[booking.lab_id].add(booking, booking_id)
        self._by_id[booking_id] = booking

    def _fault(self, booking: Booking, request) -> str | None:
        if booking.start_time is None or booking.end_time is None:
            return "missing_value"
        if booking.end_time <= booking.start_time:
            return "bad_period"
        if request.lacks_parent:
            return "unknown_parent"
        overlapping_ids = self._labs[booking.lab_id].holders(booking)
        return (
            "overlap"
            if any(self._alive(other_id, request.turn) for other_id in overlapping_ids)
            else None
        )


def _apply_update(existing: Booking | None, row) -> Booking:
    """Upsert a booking: replace the fields ``row`` sets, or use all of them for a new booking."""
    fields_to_set = (
        name
        for name in Booking._fields
        if existing is None or getattr(row, f"sets_{name}")
    )
    values = {name: getattr(row, name) for name in fields_to_set}
    return existing._replace(**values) if existing else Booking(**values)
