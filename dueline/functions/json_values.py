"""Strict JSON parsing, and flattening of objects whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "array<struct<path: string, kind: string, value: variant>>"

# Objects are flattened by nested expressions down to this depth, and by a slower loop below it.
_NESTED_LEVELS = 4

# Maps Spark's inferred type to a primitive kind. Any other primitive is a "fraction".
_PRIMITIVE_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "VOID": "null",
}
NUMBER_KINDS = ("integer", "fraction")

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DOUBLE_PATTERN = r"-?\b\d++\.(?:0\b|\d++E-?\d++)"
# Enough decimal places for the smallest positive double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_wrapped_json(text: Column) -> Column:
    """Parse text into a variant with its value at ``$[0]``; null unless it is one JSON value.

    Spark's parser stops after the first value and ignores the rest, so it would read only the first
    record of a JSON Lines file. To detect trailing content, the text is wrapped in an array with
    its hash as a sentinel. The sentinel is the second element only if nothing follows the value.
    """
    wrapped, sentinel = _parse_with_sentinel(text)
    return F.get(
        F.filter(F.array(wrapped), lambda parsed: _has_sentinel(parsed, sentinel)), 0
    )


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, as in :func:`parse_wrapped_json`."""
    return _has_sentinel(*_parse_with_sentinel(text))


def _parse_with_sentinel(text: Column) -> tuple[Column, Column]:
    sentinel = F.xxhash64(text).cast("string")
    return (
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))),
        sentinel,
    )


def _has_sentinel(wrapped: Column, sentinel: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(sentinel)


def parse_value(text: Column) -> Column:
    """Parse text into a variant; null unless it is exactly one JSON value."""
    return F.try_variant_get(parse_wrapped_json(text), "$[0]", "variant")


def parse_large_array(text: Column, key: str | None = None) -> Column:
    """Parse a JSON array, or the array under ``key`` of a JSON object, into an array of variants.

    Each element becomes a separate variant, so the text may exceed the variant size limit.
    The result is null unless the text is exactly one such value, and empty if the key is missing.
    """
    sentinel = F.xxhash64(text).cast("string")
    template, list_type = "[%s]", "array<variant>"
    if key:
        template = f'{{"{key}": {template}}}'
        list_type = f"struct<`{key}`: {list_type}>"
    wrapped = F.concat(
        F.lit('{"box": ['), text, F.format_string(f", {template}]}}", sentinel)
    )
    parsed = F.from_json(
        wrapped, f"box array<{list_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        arrays = result["box"][key] if key else result["box"]
        has_sentinel = (
            F.try_variant_get(F.get(F.get(arrays, 1), 0), "$", "string") == sentinel
        )
        return F.when(
            result["corrupt"].isNull() & has_sentinel, F.coalesce(arrays[0], F.array())
        )

    return F.transform(F.array(parsed), unwrap)[0]


def variant_to_text_sql(value: str) -> str:
    """Build SQL that converts a variant to text: strings unchanged, other values as compact JSON.

    Numbers are normalized to have no exponent or trailing zeros, so ``1e2`` and ``100.0`` are both
    ``100``. A number that overflows a double has already lost its value in parsing. It becomes
    ``1e999``, or the string ``"Infinity"`` inside an array or an object.
    """
    text = f"try_variant_get({value}, '$', 'string')"
    json = f"to_json({value})"
    tokens = rf"""regexp_extract_all({json}, r'{_STRING_PATTERN}|[-\w.]++|[^"]', 0)"""
    decimal = f"format_number(double(token), '{_PLAIN_DECIMAL_FORMAT}')"
    normalize = f"token -> if(regexp_instr(token, r'^{_DOUBLE_PATTERN}$') > 0, {decimal}, token)"
    return f"""CASE
        WHEN coalesce(regexp_instr({text}, r'{_DOUBLE_PATTERN}|Infinity$'), 0) = 0 THEN {text}
        WHEN NOT startswith({json}, '"') THEN array_join(transform({tokens}, {normalize}), '')
        WHEN schema_of_variant({value}) = 'DOUBLE' THEN replace({text}, 'Infinity', '1e999')
        ELSE {text}
    END"""


def may_contain_double_sql(text: str) -> str:
    """Build a cheap SQL check on a variant's text. If false, ``variant_to_text_sql`` matches it."""
    return f"({text} RLIKE '[0-9][.][0-9]' OR contains({text}, 'Infinity'))"


def flatten_fields(record: str) -> Column:
    """Flatten a variant column's nested objects into an array of (path, kind, value).

    Keys are joined with dots and arrays are left intact. Empty objects and non-object records
    produce no fields. Flattening is row-local, so any depth takes one pass and no shuffle.
    """
    leaves = f"if(array_contains(top.kind, 'object'), {_flatten_objects_sql('top', _NESTED_LEVELS)}, top)"
    return F.expr(
        f"transform(array({_object_members_sql(None, record)}), top -> {leaves})[0]"
    )


def _flatten_objects_sql(fields: str, levels: int) -> str:
    """Build SQL that replaces each object in ``fields`` with its leaf values."""
    alias = f"field{levels}"
    return _replace_objects_sql(
        fields, alias, _leaf_values_sql(f"{alias}.path", f"{alias}.value", levels - 1)
    )


def _leaf_values_sql(path: str, value: str, levels: int) -> str:
    """Build SQL for the non-object values at any depth under the object ``value``."""
    if levels > 0:
        return _flatten_objects_sql(_object_members_sql(path, value), levels)
    steps = f"sequence(1, {_nesting_depth_sql(value)})"
    expanded = _replace_objects_sql(
        "found", "deep", _object_members_sql("deep.path", "deep.value")
    )
    return f"aggregate({steps}, {_object_members_sql(path, value)}, (found, step) -> {expanded})"


def _nesting_depth_sql(value: str) -> str:
    """Build SQL for the object nesting depth of ``value``, counting braces outside strings."""
    braces = (
        rf"""regexp_replace(to_json({value}), r'{_STRING_PATTERN}|[^{{}}"]+', '')"""
    )
    return f"""aggregate(
        split({braces}, ''),
        named_struct('now', 0, 'most', 0),
        (seen, brace) -> named_struct(
            'now', seen.now + if(brace = '{{', 1, -1),
            'most', greatest(seen.most, seen.now))).most"""


def _replace_objects_sql(fields: str, alias: str, replacement: str) -> str:
    """Build SQL that swaps each object in ``fields``, bound to ``alias``, for ``replacement``."""
    replaced = f"if({alias}.kind = 'object', {replacement}, array({alias}))"
    return f"flatten(transform({fields}, {alias} -> {replaced}))"


def _object_members_sql(path: str | None, value: str) -> str:
    """Build SQL for the direct members of the object ``value``. ``path`` is None for the root."""
    member_path = f"concat({path}, '.', entry.key)" if path else "entry.key"
    return f"""coalesce(transform(
        map_entries(try_variant_get({value}, '$', 'map<string, variant>')),
        entry -> named_struct(
            'path', {member_path},
            'kind', {_value_kind_sql("entry.value")},
            'value', entry.value)), array())"""


def _value_kind_sql(value: str) -> str:
    """Build SQL for a value's kind. Inferring a deeply nested schema would overflow the stack."""
    map_args = ", ".join(
        f"'{item}'" for entry in _PRIMITIVE_KINDS.items() for item in entry
    )
    return f"""CASE
        WHEN try_variant_get({value}, '$', 'struct<>') IS NOT NULL THEN 'object'
        WHEN try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL THEN 'list'
        ELSE coalesce(try_element_at(map({map_args}), schema_of_variant({value})), 'fraction')
    END"""
