"""Task-local helpers for chat formatting: link, sort, validate and serialize messages."""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

from rangebook.llm.tool_json import canonical, matches_schema, parse_json_object

ROLES = ("system", "user", "assistant", "tool")


def link_calls(messages: list[dict], schemas: Mapping[str, str]) -> Iterator[tuple]:
    """Hash-join the calls and results of one conversation. ``messages`` must be sorted.

    Yields the ``render_message`` arguments for each message, skipping results linked to a call.
    """
    first_calls, result_positions = {}, {}
    for position, message in enumerate(messages):
        for index, call in enumerate(message["tool_calls"] or []):
            first_calls.setdefault(call["id"], (position, index))
        if message["role"] == "tool" and not message["tool_calls"]:
            result_positions.setdefault(message["tool_call_id"], position)
    first_calls.pop(None, None)

    def resolve_call(call: dict, position: int, index: int) -> dict:
        first_call = first_calls.get(call["id"])
        deps = call["depends_on"] or []
        result_pos = (
            result_positions.get(call["id"])
            if first_call == (position, index)
            else None
        )
        return call | {
            "parameters": schemas.get(call["name"]),
            "is_unmet": any(
                dep not in first_calls or first_calls[dep][0] > position for dep in deps
            ),
            "is_duplicate": first_call not in (None, (position, index)),
            "result": None if result_pos is None else messages[result_pos],
            "is_early": result_pos is not None and result_pos < position,
        }

    linked = {
        position
        for call_id, position in result_positions.items()
        if call_id in first_calls
    }
    for position, message in enumerate(messages):
        if position not in linked:
            indexed_calls = enumerate(message["tool_calls"] or [])
            calls = [
                resolve_call(call, position, index) for index, call in indexed_calls
            ]
            yield message["role"], message["text"], message["tool_call_id"], calls


def render_message(
    role: str, text: str, call_id: str, calls: list | None
) -> tuple[list, list]:
    """Return canonical JSON for a message and its tool results, plus any validation problems."""
    ordered, cyclic = _topological_sort(calls or [])
    checks = {
        "unknown_role": role not in ROLES,
        "empty_message": not text and not calls,
        "misplaced_call": calls and role != "assistant",
        "orphan_result": role == "tool",
        "dependency_cycle": cyclic,
    }
    problems = [problem for problem, failed in checks.items() if failed]
    message = {"role": role, "content": text}
    results = []
    if role == "tool":
        message["tool_call_id"] = call_id
    for call in ordered + cyclic:
        arguments = parse_json_object(call["arguments"])
        problems += _validate_call(call, arguments)
        output_arguments = call["arguments"] if arguments is None else arguments
        entry = {"id": call["id"], "name": call["name"], "arguments": output_arguments}
        message.setdefault("tool_calls", []).append(entry)
        if result := call["result"]:
            results.append(
                {"role": "tool", "content": result["text"], "tool_call_id": call["id"]}
            )
    return [canonical(record) for record in (message, *results)], problems


def _validate_call(call: dict, arguments: dict | None) -> Iterator[str]:
    schema = parse_json_object(call["parameters"])
    is_valid = None in (arguments, schema) or matches_schema(arguments, schema)
    checks = {
        "duplicate_call_id": call["is_duplicate"],
        "missing_result": not call["result"] and not call["is_duplicate"],
        "early_result": call["is_early"],
        "unmet_dependency": call["is_unmet"],
        "unknown_tool": schema is None,
        "unreadable_arguments": arguments is None,
        "invalid_arguments": is_valid is False,
        "unsupported_schema": is_valid is None,
    }
    return (problem for problem, failed in checks.items() if failed)


def _topological_sort(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return calls in dependency order (ties keep input order), and calls blocked by a cycle."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {
            index_by_id[dep]
            for dep in call["depends_on"] or []
            if dep and dep in index_by_id
        }
        for call in calls
    ]
    dependents = [[] for _ in calls]
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        current = heappop(ready)
        ordered.append(calls[current])
        for dependent in dependents[current]:
            pending_deps[dependent].remove(current)
            if not pending_deps[dependent]:
                heappush(ready, dependent)
    return ordered, [call for call, deps in zip(calls, pending_deps) if deps]
