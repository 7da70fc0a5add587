"""Chat formatting: link tool calls to their results, validate them, and write canonical JSON.

Calls and results are hash-joined on conversation and call id, however far apart they were logged.
The calls in each message are topologically sorted, their arguments are validated against the
tool's schema, and their results are placed directly after the message.

A conversation that fits in one part is shuffled once and joined locally in the task that writes
it. Longer conversations use distributed joins and produce the same output. No step holds more than
one message with its results, or one part, in memory, so conversation length is unbounded.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rangebook.llm import arrays
from rangebook.llm.chat_messages import link_calls, render_message
from rangebook.llm.frames import BROADCAST_BYTES, broadcast_if_small, stage_to_disk
from rangebook.operators.relational import skew_join
from rangebook.operators.scans import Order, with_row_number

TOOL_CALLS_SCHEMA = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)

_MESSAGE_KEY = ["chat", "position"]
_CALL_KEY = ["chat", "id"]
_RENDERED_TYPE = pa.struct(
    {"json": pa.list_(pa.string()), "problems": pa.list_(pa.string())}
)
_PART_SCHEMA = """
    part long, n_parts long, json string, n_messages long, n_calls long, problems array<string>"""
_OPENING, _CLOSING = '{"messages":[', "]}"
_CHATS_PER_BATCH = 128


def format_chats(
    messages: DataFrame, tools: DataFrame, part_size: int = 512
) -> DataFrame:
    """Return one row of canonical ``json`` per conversation, or per ``part`` of a long one.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls``, of type ``TOOL_CALLS_SCHEMA``, and ``tool_call_id``, which marks a ``tool``
    message as the result of a call. ``tools`` requires ``name`` and ``parameters`` (a JSON Schema).
    Other columns are ignored.

    Returns ``conv_id``, ``part`` (zero-based, one per ``part_size`` input messages), ``n_parts``,
    ``json``, ``n_messages`` and ``n_calls``. The parts of a split conversation are not valid JSON
    until concatenated in order. Every part also has the sorted ``problems`` of the whole
    conversation and a ``valid`` flag, true if there are none. Problems never cause dropped data:

    - ``unknown_role``, ``empty_message``, ``misplaced_call``: the message is written unchanged.
    - ``orphan_result``: the result has no call, or its call already has one; it stays in place.
    - ``missing_result``, ``early_result``, ``duplicate_call_id``: only the first call with a given
      id is linked.
    - ``unknown_tool``, ``invalid_arguments``, ``unreadable_arguments``: unparseable arguments are
      kept as a string.
    - ``unsupported_schema``: validation reached a constraint that ``matches_schema`` cannot check.
    - ``unmet_dependency``: a call depends on one that is made later or never.
    - ``dependency_cycle``: the blocked calls are written last, in input order.

    Null calls are removed, then identical rows are deduplicated. Null turns sort last, and ties on
    turn are broken by hash. Rows with a null ``conv_id`` form one conversation. A null call id
    never matches. If a tool has several schemas, the first in code point order is used. Empty input
    produces empty output.
    """
    rows = _normalize_messages(messages)
    tools_by_name = tools.where("name IS NOT NULL").groupBy("name")
    schemas = stage_to_disk(tools_by_name.agg(F.min("parameters").alias("parameters")))
    if _size_in_bytes(schemas) > BROADCAST_BYTES:
        parts = _format_long_chats(rows, schemas.hint("merge"), part_size)
    else:
        short_df, long_df = _split_by_length(rows, part_size)
        parts = _format_short_chats(short_df, dict(schemas.collect()))
        if long_df is not None:
            parts = parts.unionByName(
                _format_long_chats(long_df, F.broadcast(schemas), part_size)
            )
    return parts.withColumn("valid", F.size("problems") == 0)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    def col_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    return messages.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("chat"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        "role",
        F.make_valid_utf8("text").alias("text"),
        F.array_compact(col_or_null("tool_calls", TOOL_CALLS_SCHEMA)).alias(
            "tool_calls"
        ),
        col_or_null("tool_call_id", "string").alias("tool_call_id"),
    )


def _tiebreaker() -> Column:
    """Return a hash that orders rows within a turn. xxhash64 skips nulls, so JSON encodes them."""
    metadata = F.struct(
        "role", "tool_calls", "tool_call_id", F.isnull("text").alias("no_text")
    )
    return F.xxhash64("text", F.to_json(metadata))


def _size_in_bytes(rows: DataFrame) -> int:
    row_bytes = F.octet_length(F.to_json(F.struct(*rows.columns))) + 64
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _split_by_length(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Split into conversations of at most ``limit`` rows and longer ones (``None`` if absent)."""
    long_ids = stage_to_disk(
        rows.groupBy("chat").count().where(F.col("count") > limit).select("chat")
    )
    if not (size_bytes := _size_in_bytes(long_ids)):
        return rows, None
    long_ids = broadcast_if_small(long_ids, size_bytes)
    return skew_join(rows, long_ids, "chat", "left_anti"), skew_join(
        rows, long_ids, "chat", "left_semi"
    )


def _format_short_chats(rows: DataFrame, schemas: dict[str, str]) -> DataFrame:
    """Format single-part conversations, processing one at a time in each task."""
    flat_df = rows.select(
        "chat.conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    schema = StructType([flat_df.schema["conv_id"], *StructType.fromDDL(_PART_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def format_chat(conv_id: object, messages: Iterable[dict]) -> dict:
        linked = list(
            link_calls([message for message, _ in groupby(messages)], schemas)
        )
        rendered = [render_message(*message) for message in linked]
        json_messages = [text for texts, _ in rendered for text in texts]
        return {
            "conv_id": conv_id,
            "part": 0,
            "n_parts": 1,
            "json": _OPENING + ",".join(json_messages) + _CLOSING,
            "n_messages": len(json_messages),
            "n_calls": sum(len(calls) for *_, calls in linked),
            "problems": sorted(
                {problem for _, problems in rendered for problem in problems}
            ),
        }

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row for batch in arrays.slice_batches(batches) for row in batch.to_pylist()
        )
        chats = (
            format_chat(*chat) for chat in groupby(sorted_rows, itemgetter("conv_id"))
        )
        while chat_batch := list(islice(chats, _CHATS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chat_batch, arrow_schema)

    sorted_df = flat_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", _tiebreaker()
    )
    return sorted_df.mapInArrow(format_partition, schema)


def _format_long_chats(
    rows: DataFrame, schemas: DataFrame, part_size: int
) -> DataFrame:
    """Format conversations of any length without gathering a whole one in a single task."""
    numbered = stage_to_disk(_with_position(rows))
    calls = numbered.select(
        *_MESSAGE_KEY, F.posexplode("tool_calls").alias("index", "call")
    ).select(*_MESSAGE_KEY, "index", "call.*")
    links = stage_to_disk(_build_call_links(calls, numbered))
    linked_results = links.selectExpr("chat", "result.position").dropna()
    remaining = numbered.join(linked_results, _MESSAGE_KEY, "left_anti")
    enriched = remaining.join(
        _resolve_calls(calls, links, schemas), _MESSAGE_KEY, "left"
    )

    @F.arrow_udf("json array<string>, problems array<string>")
    def render(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(render_message, *(col.to_pylist() for col in columns)), _RENDERED_TYPE
        )

    rendered = enriched.select(
        "chat",
        F.expr(f"(position - 1) div {part_size} AS part"),
        "position",
        F.coalesce(F.array_size("calls"), F.lit(0)).alias("n_calls"),
        render("role", "text", "tool_call_id", "calls").alias("out"),
    )
    sorted_json = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "out.json")))["json"]
    )
    parts = rendered.groupBy("chat", "part").agg(
        F.array_join(sorted_json, ",").alias("json"),
        F.size(sorted_json).cast("long").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        _collect_problems("out.problems"),
    )
    return _finalize_parts(stage_to_disk(parts))


def _finalize_parts(parts: DataFrame) -> DataFrame:
    """Add JSON delimiters, the part count and conversation-level problems to each part."""
    chat_stats = parts.groupBy("chat").agg(
        F.expr("count(*) AS n_parts"),
        F.expr("min(part) AS first_part"),
        F.expr("max(part) AS last_part"),
        _collect_problems("problems"),
    )
    opening = F.when(F.expr("part = first_part"), _OPENING).otherwise(",")
    closing = F.when(F.expr("part = last_part"), _CLOSING).otherwise("")
    return skew_join(parts.drop("problems"), stage_to_disk(chat_stats), "chat").select(
        *("chat.conv_id", "part", "n_parts"),
        F.concat(opening, "json", closing).alias("json"),
        *("n_messages", "n_calls", "problems"),
    )


def _collect_problems(column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
        "problems"
    )


def _with_position(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add their one-based ``position`` within each ``chat``."""
    rows = messages.withColumn("tie", _tiebreaker())
    buckets = [F.shiftright("turn", 32), F.shiftright("turn", 12)]
    order = Order(
        ["turn", "tie"], [*buckets, F.struct("turn", F.shiftright("tie", 48))]
    )
    return with_row_number(
        rows.distinct(), ["chat"], order.cut_for_hot_keys(rows, ["chat"]), "position"
    )


def _build_call_links(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence of each call id and its earliest ``result``, if any."""
    first_calls = calls.groupBy(_CALL_KEY).agg(
        F.min(F.struct("position", "index")).alias("first")
    )
    results = (
        messages.where("role = 'tool' AND coalesce(array_size(tool_calls), 0) = 0")
        .groupBy("chat", F.col("tool_call_id").alias("id"))
        .agg(F.min(F.struct("position", "text")).alias("result"))
    )
    return first_calls.hint("shuffle_hash").join(results, _CALL_KEY, "left")


def _resolve_calls(calls: DataFrame, links: DataFrame, schemas: DataFrame) -> DataFrame:
    """Collect each message's ``calls`` in input order, with results, schemas and problem flags."""
    dependencies = calls.select(*_MESSAGE_KEY, F.explode("depends_on").alias("id"))
    unmet = (
        skew_join(dependencies, links.drop("result"), _CALL_KEY, "left")
        .where("first IS NULL OR first.position > position")
        .selectExpr(*_MESSAGE_KEY, "true AS is_unmet")
        .distinct()
    )
    is_first = F.col("first") == F.struct("position", "index")
    call = F.struct(
        *("index", "id", "name", "arguments", "depends_on", "parameters", "is_unmet"),
        (~is_first).alias("is_duplicate"),
        F.when(is_first, F.col("result")).alias("result"),
        (is_first & (F.col("result.position") < F.col("position"))).alias("is_early"),
    )
    enriched = skew_join(
        skew_join(calls, links, _CALL_KEY, "left"), schemas, "name", "left"
    )
    return (
        enriched.join(unmet, _MESSAGE_KEY, "left")
        .groupBy(_MESSAGE_KEY)
        .agg(F.sort_array(F.collect_list(call)).alias("calls"))
    )
