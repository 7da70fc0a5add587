"""Tests for the interval operators against brute-force pairwise comparison in pure Python."""

import random
from datetime import datetime, timedelta
from itertools import combinations
from typing import NamedTuple

import pytest

from rangebook.operators import admission, intervals, overlaps
from rangebook.operators.admission import find_rejected_bookings, find_rejected_claims
from rangebook.session import GROUP_LIMIT_SETTING
from tests.support.settings import overridden
from tests.support.tables import timestamp_at, collect_multiset, make_df, collect_tuples

SCHEMA = """
    id bigint, lab_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, party bigint"""
LAB_KEY = ["lab_id"]

both_paths = pytest.mark.usefixtures("either_path")


class Booking(NamedTuple):
    id: int
    lab: int | None
    start: datetime | None
    end: datetime | None
    party: int = 0

    @property
    def is_valid(self) -> bool:
        return None not in self and self.start < self.end

    def meets(self, other: "Booking") -> bool:
        comparable = self.is_valid and other.is_valid and self.lab == other.lab
        return comparable and self.start < other.end and other.start < self.end


def make_overlapping_bookings(seed: int, size: int = 150) -> list[Booking]:
    """Generate bookings that are often adjacent, equal or a microsecond off, half in one lab."""
    rng = random.Random(seed)
    bookings = [
        Booking(-1, None, timestamp_at(1), timestamp_at(2)),
        Booking(-2, None, timestamp_at(1), timestamp_at(2)),
        Booking(-3, 0, timestamp_at(5), timestamp_at(5)),
        Booking(-4, 0, timestamp_at(9), timestamp_at(1)),
        Booking(-5, 0, None, timestamp_at(3)),
    ]
    for booking_id in rng.sample(range(2**42), size):
        start = timestamp_at(
            rng.choice([3, rng.randrange(80) / 2, rng.randrange(80) / 2])
        )
        duration = timedelta(hours=rng.choice([0.5] * 6 + [1, 1, 2, 9]))
        end = start + duration + timedelta(microseconds=rng.choice([0, 0, -1, 1]))
        lab = rng.choice([0, rng.randrange(1, 9)])
        bookings.append(Booking(booking_id, lab, start, end, rng.randrange(size // 2)))
    return bookings


@both_paths
def test_overlap_flags_and_counts(spark):
    new = make_overlapping_bookings(1)
    stored = make_overlapping_bookings(2, size=60)
    new_df = make_df(spark, SCHEMA, new)
    stored_df = make_df(spark, SCHEMA, stored)
    expected_counts = {booking.id: sum(map(booking.meets, stored)) for booking in new}
    counts_df = intervals.with_overlap_count(new_df, stored_df, LAB_KEY, "hits")
    flags_df = intervals.with_overlap_flag(new_df, stored_df, LAB_KEY, "hits")
    assert collect_multiset(counts_df.select("id", "hits")) == collect_multiset(
        list(expected_counts.items())
    )
    assert collect_multiset(flags_df.select("id", "hits")) == collect_multiset(
        [(key, n > 0) for key, n in expected_counts.items()]
    )


@both_paths
def test_min_overlapping_id(spark):
    bookings = [booking for booking in make_overlapping_bookings(3) if booking.is_valid]
    min_ids_df = overlaps.min_overlapping_value(
        make_df(spark, SCHEMA, bookings), LAB_KEY, "id", "id"
    )
    assert collect_multiset(min_ids_df) == collect_multiset(
        [(b.id, min(filter(b.meets, bookings)).id) for b in bookings]
    )


@both_paths
def test_overlaps_with_other_parties(spark):
    bookings = [
        b._replace(party=b.party % 3)
        for b in make_overlapping_bookings(4)
        if b.is_valid
    ]
    conflicts = {
        b: [o.id for o in bookings if o.meets(b) and o.party != b.party]
        for b in bookings
    }
    actual_df = overlaps.find_cross_location_overlaps(
        make_df(spark, SCHEMA, bookings), LAB_KEY, "party"
    )
    expected = [
        (b.id, b.lab, len(ids), min(ids)) for b, ids in conflicts.items() if ids
    ]
    assert collect_multiset(actual_df) == collect_multiset(expected)


def reference_rejections(bookings: list[Booking]) -> list[tuple[int, int]]:
    accepted, rejected = [], []
    for booking in sorted(bookings):
        if blocking_ids := [other.id for other in accepted if other.meets(booking)]:
            rejected.append((booking.id, min(blocking_ids)))
        else:
            accepted.append(booking)
    return rejected


@both_paths
def test_bookings_are_accepted_first_come_first_served(spark):
    bookings = make_overlapping_bookings(5)
    rejected_df = find_rejected_bookings(make_df(spark, SCHEMA, bookings), "id")
    assert collect_multiset(rejected_df) == collect_multiset(
        reference_rejections(bookings)
    )


@both_paths
def test_rejected_booking_in_overlap_chain_does_not_block_others(spark):
    chain = [Booking(n, 0, timestamp_at(n), timestamp_at(n + 1.5)) for n in range(60)]
    rejected_df = find_rejected_bookings(make_df(spark, SCHEMA, chain), "id")
    assert sorted(collect_tuples(rejected_df)) == [(n, n - 1) for n in range(1, 60, 2)]


@both_paths
def test_party_bookings_are_accepted_atomically(spark):
    bookings, accepted, rejected_parties = make_overlapping_bookings(6), [], []
    for party in sorted({booking.party for booking in bookings}):
        requested = [booking for booking in bookings if booking.party == party]
        if any(a.meets(b) for a, b in combinations(accepted + requested, 2)):
            rejected_parties.append((party,))
        else:
            accepted += requested
    assert collect_multiset(
        find_rejected_claims(make_df(spark, SCHEMA, bookings), "party")
    ) == collect_multiset(rejected_parties)


@both_paths
def test_claim_exceeding_task_row_limit_can_be_accepted(spark):
    large_claim = [
        Booking(n, 0, timestamp_at(n), timestamp_at(n + 1), party=2) for n in range(40)
    ]
    small_claims = [
        Booking(50, 1, timestamp_at(0), timestamp_at(1), party=1),
        Booking(51, 0, timestamp_at(7), timestamp_at(9), party=3),
    ]
    assert collect_tuples(
        find_rejected_claims(
            make_df(spark, SCHEMA, large_claim + small_claims), "party"
        )
    ) == [(3,)]


def test_only_conflicting_bookings_are_sent_to_python_workers(spark):
    bookings = [booking for booking in make_overlapping_bookings(7) if booking.is_valid]
    queued_df = make_df(spark, SCHEMA, bookings).selectExpr(
        "*", "lab_id AS queue", "id AS claim"
    )
    conflicting = [(b.id,) for b in bookings if sum(map(b.meets, bookings)) > 1]
    assert collect_multiset(
        admission._find_conflicting_bookings(queued_df).select("claim")
    ) == collect_multiset(conflicting)
    assert len(conflicting) < len(bookings)


def test_long_overlap_chain_is_split_into_queues_only_once(spark, monkeypatch):
    calls = []
    original_with_queues = admission._with_queues
    monkeypatch.setattr(
        admission,
        "_with_queues",
        lambda df: calls.append(1) or original_with_queues(df),
    )
    monkeypatch.setattr(admission, "_MOST_LEFT_BY_A_PASS", 0.5)
    chain = [Booking(n, 0, timestamp_at(n), timestamp_at(n + 1.5)) for n in range(40)]
    chain.append(Booking(99, 0, timestamp_at(13), timestamp_at(45)))
    with overridden(spark, {GROUP_LIMIT_SETTING: "9"}):
        rejected_df = find_rejected_bookings(make_df(spark, SCHEMA, chain), "id")
    assert collect_multiset(rejected_df) == collect_multiset(
        reference_rejections(chain)
    )
    assert len(calls) == 1


def test_skewed_lab_is_resolved_in_few_rounds_without_python_workers(
    spark, monkeypatch
):
    def settle_stub(queued_df):
        assert queued_df.isEmpty()
        return queued_df.selectExpr("claim", "claim AS blocked_by")

    rounds = []
    original_with_overlap_flag = admission.with_overlap_flag
    monkeypatch.setattr(admission, "_settle", settle_stub)
    monkeypatch.setattr(
        admission,
        "with_overlap_flag",
        lambda *args: rounds.append(1) or original_with_overlap_flag(*args),
    )
    bookings = [
        booking._replace(lab=0) for booking in make_overlapping_bookings(8, size=3000)
    ]
    with overridden(spark, {GROUP_LIMIT_SETTING: "25"}):
        rejected_df = find_rejected_bookings(make_df(spark, SCHEMA, bookings), "id")
    assert collect_multiset(rejected_df) == collect_multiset(
        reference_rejections(bookings)
    )
    assert 1 < len(rounds) < 6


def test_reports_min_blocking_id_even_if_accepted_in_later_round(spark):
    # Booking 4 blocks 5 in the first round, while 3 stays pending until 1 has blocked 2.
    chain = [
        Booking(n, 0, timestamp_at(hour), timestamp_at(hour + 1.5))
        for hour, n in enumerate([1, 2, 3, 5, 4])
    ]
    with overridden(spark, {GROUP_LIMIT_SETTING: "2"}):
        rejected_df = find_rejected_bookings(make_df(spark, SCHEMA, chain), "id")
    assert sorted(collect_tuples(rejected_df)) == [(2, 1), (5, 3)]
