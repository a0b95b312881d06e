"""JSON canonicalization and JSON Schema validation as column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    concat,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    size,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from tillhouse.llm.corpus import let

# Patterns that identify each JSON type from the start of its canonical serialization.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": r"-?\d",
    "integer": r"-?\d+$|-?\d\.\d+E\d",
}
# Maps each range or length keyword to the JSON type it applies to and its comparison operator.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_BOUNDS,
}
_ANNOTATIONS = {"$schema", "default", "description", "examples", "format", "title"}
_END_SENTINEL = '"end of text"'


def parse_variant(text: Column) -> Column:
    """Parse JSON text into a variant, returning null if it is malformed or has duplicate keys.

    ``to_json`` serializes the result canonically: sorted keys, no whitespace, minimal escapes, and numbers
    without redundant zeros.
    """
    # Spark's parser ignores trailing content, so wrap the text in an array with a sentinel and require two items.
    items = _array_items(
        try_parse_json(concat(lit("["), text, lit(f",{_END_SENTINEL}]")))
    )
    value = let(
        items,
        lambda arr: when(
            (size(arr) == 2) & (to_json(get(arr, 1)) == _END_SENTINEL), arr[0]
        ),
    )
    # Numbers with an exponent are first parsed as doubles. Reparsing normalizes 2e3 and 2000 to the same value.
    return try_parse_json(to_json(value))


def schema_violations(
    value: Column, schema: Mapping, path: Column | None = None
) -> Column:
    """Return the variant's schema violations as an array of ``path: keyword`` strings. A missing value has none.

    Raises ValueError for unsupported keywords rather than silently ignoring them.
    """
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    path = lit("$") if path is None else path

    def validate(value: Column) -> Column:
        direct_violations = [
            when(~is_valid, concat(path, lit(f": {rule}")))
            for rule, is_valid in _keyword_checks(value, schema)
        ]
        violations = concat(
            array(*direct_violations).cast("array<string>"),
            *_nested_violations(value, schema, path),
        )
        return array_compact(violations)

    return let(value, validate)


def _is_json_type(value: Column, *types: str) -> Column:
    return to_json(value).rlike(
        f"^(?:{'|'.join(_TYPE_PATTERNS[name] for name in types)})"
    )


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    return when(_is_json_type(value, json_type), value.try_cast(spark_type))


def _fields(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _array_items(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_valid)`` pairs. ``is_valid`` is null where the keyword does not apply."""
    if "type" in schema:
        yield "type", _is_json_type(
            value,
            *([schema["type"]] if isinstance(schema["type"], str) else schema["type"]),
        )
    for keyword in ("enum", "const"):
        if keyword in schema:
            allowed = schema["enum"] if keyword == "enum" else [schema["const"]]
            yield keyword, to_json(value).isin(
                *(to_json(parse_variant(lit(json.dumps(option)))) for option in allowed)
            )
    if "pattern" in schema:
        yield "pattern", _cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    for keyword, (json_type, compare) in _BOUNDS.items():
        if keyword in schema:
            yield keyword, compare(_value_length(value, json_type), schema[keyword])
    for name in schema.get("required", ()):
        yield f"required {name}", map_contains_key(_fields(value), name)


def _value_length(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return _cast_if_type(value, "number", "double")
    return (
        length(_cast_if_type(value, "string", "string"))
        if json_type == "string"
        else array_size(_array_items(value))
    )


def _nested_violations(
    value: Column, schema: Mapping, path: Column
) -> Iterator[Column]:
    def child_path(name: Column) -> Column:
        return concat(path, lit("."), name)

    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        yield schema_violations(
            try_element_at(_fields(value), lit(name)), subschema, child_path(lit(name))
        )

    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is not True:

        def validate_additional_property(name: Column) -> Column:
            if additional_schema is False:
                return array(concat(child_path(name), lit(": additionalProperties")))
            return schema_violations(
                try_element_at(_fields(value), name),
                additional_schema,
                child_path(name),
            )

        additional_keys = array_except(
            map_keys(_fields(value)), lit(list(properties)).cast("array<string>")
        )
        yield coalesce(
            flatten(transform(additional_keys, validate_additional_property)), array()
        )

    if "items" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            return schema_violations(
                item, schema["items"], format_string("%s[%d]", path, index)
            )

        yield coalesce(flatten(transform(_array_items(value), validate_item)), array())
