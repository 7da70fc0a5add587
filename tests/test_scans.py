"""Running totals, row numbering and connected components match plain Python references."""

import random

import pytest
from pyspark.sql import functions as F

from rangebook.operators import skew
from rangebook.operators.components import connected_components
from rangebook.operators.scans import (
    order_by_integer,
    order_by_timestamp_with_ties,
    with_new_ids,
    with_row_number,
    with_preceding_aggregates,
)
from tests.support.settings import LOW_LIMITS_CONF, overridden
from tests.support.tables import timestamp_at, collect_multiset, make_df, collect_tuples

# Values on both sides of every block boundary, and at both ends of the 64-bit range.
BOUNDARY_VALUES = [
    boundary + offset
    for boundary in (-(2**40), 0, 2**16, 2**40, 2**62)
    for offset in range(-8, 8)
]
BOUNDARY_VALUES += [-(2**63), 2**63 - 1]


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    """Return skewed rows with one hot key and four low-frequency keys."""
    rng = random.Random(1)
    key_number_pairs = [(0, n) for n in BOUNDARY_VALUES] + [
        (k, n) for k in range(1, 5) for n in BOUNDARY_VALUES[k::9]
    ]
    return [
        (key, number, rng.choice([None, *range(-5, 50)]))
        for key, number in key_number_pairs
    ]


def test_running_sum_and_max_cover_exactly_the_preceding_rows(
    spark, entries, either_path
):
    df = make_df(spark, "key bigint, number bigint, value bigint", entries)
    order = order_by_integer("number").cut_for_hot_keys(df, ["key"])
    result_df = with_preceding_aggregates(
        df, ["key"], order, {"total": "value"}, {"peak": "value"}
    )

    def make_expected_row(key: int, number: int, value: int) -> tuple:
        preceding = [
            v for k, n, v in entries if k == key and n < number and v is not None
        ]
        return key, number, value, sum(preceding), max(preceding, default=None)

    assert collect_multiset(result_df) == collect_multiset(
        [make_expected_row(*entry) for entry in entries]
    )


def test_only_hot_keys_are_split_into_blocks(spark, entries, monkeypatch):
    df = make_df(spark, "key bigint, number bigint, value bigint", entries)

    def get_split_keys() -> set:
        order = order_by_integer("number").cut_for_hot_keys(df, ["key"])
        return {key for (key,) in collect_tuples(df.where(order.cut).select("key"))}

    assert not order_by_integer("number").cut_for_hot_keys(df, ["key"]).blocks
    with overridden(spark, LOW_LIMITS_CONF):
        assert get_split_keys() == {0}
        monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
        assert get_split_keys() == {0, 1, 2, 3, 4}


@pytest.mark.parametrize(
    ("step_hours", "levels"), [(1, 1), (1e-3, 2), (1e-9, 3), (0, 3)]
)
def test_block_granularity_adapts_to_timestamp_density(spark, step_hours, levels):
    burst = [
        (0, timestamp_at(step_hours * index), row_id)
        for index, row_id in enumerate(BOUNDARY_VALUES)
    ]
    events = burst + [
        (0, timestamp_at(-5), 1000),
        (0, timestamp_at(500), 1001),
        (1, timestamp_at(0), 7),
        (1, timestamp_at(0), 6),
    ]
    df = make_df(spark, "key bigint, moment timestamp_ntz, id bigint", events)
    with overridden(spark, LOW_LIMITS_CONF):
        order = order_by_timestamp_with_ties("moment", F.shiftright("id", 2), "id")
        order = order.cut_for_hot_keys(df, ["key"])
    assert len(order.blocks) == levels
    expected = [
        (*row, sum(other[0] == row[0] and other <= row for other in events))
        for row in events
    ]
    assert collect_multiset(
        with_row_number(df, ["key"], order, "place")
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    ("stored", "first"), [([], 1), ([(-9,)], -8), ([(2**40,), (3,)], 2**40 + 1)]
)
def test_new_ids_continue_from_max_existing_id_without_gaps(spark, stored, first):
    df = make_df(spark, "number bigint", [(n,) for n in BOUNDARY_VALUES]).repartition(5)
    numbered_df = with_new_ids(
        df, make_df(spark, "id bigint", stored), order_by_integer("number")
    )
    assert dict(collect_tuples(numbered_df)) == {
        n: new_id for new_id, n in enumerate(sorted(BOUNDARY_VALUES), first)
    }


def test_connected_components_handles_chains_stars_and_cycles(spark, either_path):
    chain = random.Random(2).sample(BOUNDARY_VALUES, len(BOUNDARY_VALUES))
    star = [(100, leaf) for leaf in range(101, 140)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (200, 201),
        (201, 202),
        (202, 200),
        (200, 201),
    ]
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    actual = sorted(sorted(nodes) for nodes in nodes_by_component.values())
    assert actual == [sorted(chain), list(range(100, 140)), [200, 201, 202]]
