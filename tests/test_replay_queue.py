"""Assigning execution order and IDs to a log adds no shuffles of request payloads."""

from rangebook import Store
from rangebook.replay.job import QUEUE_TABLE, _enqueue
from rangebook.sources.export import SCHEMAS
from tests.support.plans import NO_BROADCAST_CONF, get_shuffle_stats, watching_writes
from tests.support.settings import ALWAYS_PREFILTER_CONF, overridden
from tests.support.tables import collect_multiset, make_df, make_request


def test_enqueue_shuffles_request_payloads_once(spark, classroom_store):
    log = [
        make_request(n, "insert", "reports", 1 + n // 2, content=f"text {n}")
        for n in range(10)
    ]
    store = Store(spark, classroom_store)
    with overridden(
        spark, NO_BROADCAST_CONF | ALWAYS_PREFILTER_CONF
    ), watching_writes() as writes:
        _enqueue(store, make_df(spark, SCHEMAS["write_requests"], log + log[:3]), 4)
    queue_df = store[QUEUE_TABLE].select(
        "request_id", "content", "new_id", "turn", "step"
    )
    assert collect_multiset(queue_df) == collect_multiset(
        [(n, f"text {n}", 16 + n, n - n % 2, n // 4) for n in range(10)]
    )
    (queue_write,) = writes[QUEUE_TABLE]
    assert [
        n_rows
        for columns, n_rows in get_shuffle_stats(queue_write)
        if "content" in columns
    ] == [10]
