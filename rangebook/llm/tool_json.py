"""JSON utilities for tool calls: strict parsing, canonical serialization and schema validation."""

import json
import operator
import re
from functools import reduce
from typing import Any
from urllib.parse import unquote

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}

# Maps each bound keyword to the JSON type it applies to and the comparison a value must satisfy.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}

# Validation keywords, followed by keywords that impose no constraints.
_SUPPORTED_KEYWORDS = {
    *_BOUNDS,
    *("type", "enum", "const", "pattern", "items", "uniqueItems"),
    *(
        "required",
        "properties",
        "additionalProperties",
        "$ref",
        "allOf",
        "anyOf",
        "oneOf",
        "not",
    ),
    *(
        "$schema",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
        "examples",
    ),
    *("format", "deprecated", "readOnly", "writeOnly"),
}


def canonical(value: Any) -> str:
    """Serialize a value as compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_json_object(text: str | None) -> dict | None:
    """Parse a JSON object, reading whole numbers as integers. Return None for any other input.

    Duplicate keys, infinities and unpaired surrogates have no canonical form and also yield None.
    """
    try:
        value = json.loads(
            text or "",
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
        )
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def matches_schema(value: Any, schema: dict | bool) -> bool | None:
    """Return whether a value matches a JSON Schema, or None on reaching an unsupported keyword.

    A ``$ref`` must point within the same schema. A malformed schema fails validation.
    """
    try:
        return _matches_schema(value, schema, schema)
    except NotImplementedError:
        return None
    except (TypeError, AttributeError, LookupError, RecursionError, re.error):
        return False


def _matches_schema(value: Any, schema: dict | bool, root: dict | bool) -> bool:
    if isinstance(schema, bool):
        return schema
    if schema.keys() - _SUPPORTED_KEYWORDS:
        raise NotImplementedError

    def check_subschemas(keyword: str, default: list) -> list[bool]:
        return [
            _matches_schema(value, subschema, root)
            for subschema in schema.get(keyword, default)
        ]

    return (
        _satisfies_leaf_constraints(value, schema)
        and all(
            _matches_schema(member, subschema, root)
            for member, subschema in _members(value, schema)
        )
        and (
            "$ref" not in schema
            or _matches_schema(value, _resolve_ref(schema["$ref"], root), root)
        )
        and all(check_subschemas("allOf", []))
        and any(check_subschemas("anyOf", [True]))
        and sum(check_subschemas("oneOf", [True])) == 1
        and not _matches_schema(value, schema.get("not", False), root)
    )


def _satisfies_leaf_constraints(value: Any, schema: dict) -> bool:
    """Check the constraints that do not involve subschemas."""
    value_types = _TYPE_NAMES[type(value)]
    expected_type = schema.get("type")
    if expected_type and value_types.isdisjoint(
        [expected_type] if isinstance(expected_type, str) else expected_type
    ):
        return False
    for allowed_values in (
        schema.get("enum"),
        [schema["const"]] if "const" in schema else None,
    ):
        if allowed_values is not None and canonical(value) not in map(
            canonical, allowed_values
        ):
            return False
    for keyword, (json_type, compare) in _BOUNDS.items():
        if keyword in schema and json_type in value_types:
            if not compare(
                value if json_type == "number" else len(value), schema[keyword]
            ):
                return False
    if isinstance(value, str):
        return bool(re.search(schema.get("pattern", ""), value))
    if isinstance(value, list):
        return not schema.get("uniqueItems") or len(set(map(canonical, value))) == len(
            value
        )
    return not isinstance(value, dict) or value.keys() >= set(
        schema.get("required", [])
    )


def _members(value: Any, schema: dict) -> list[tuple]:
    """Pair each array item or object property value with its subschema."""
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        return [
            (item, properties.get(name, additional)) for name, item in value.items()
        ]
    return (
        [(item, schema.get("items", True)) for item in value]
        if isinstance(value, list)
        else []
    )


def _resolve_ref(reference: str, root: dict) -> dict | bool:
    document, *segments = unquote(reference).split("/")
    if document != "#":
        raise NotImplementedError
    keys = (segment.replace("~1", "/").replace("~0", "~") for segment in segments)
    return reduce(lambda node, key: _as_dict(node)[key], keys, root)


def _as_dict(members: dict | list) -> dict:
    return (
        members
        if isinstance(members, dict)
        else {str(i): item for i, item in enumerate(members)}
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
