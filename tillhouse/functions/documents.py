"""Strict JSON parsing with `from_json`, using a fast path and a fallback path.

A document's schema is declared with dicts (objects), one-element lists (arrays) and SQL types (leaves).

When parsing directly into those types, a string field would accept any value and a decimal field would accept "1,000".
A regex pre-check therefore verifies that every declared field has a simple value of the expected type. Nearly all
documents pass and take the fast path, a single direct parse.

Documents that fail the pre-check or the direct parse take the fallback path, which reads leaves as variants to preserve
their original JSON types. Numbers the parser would round, field names over its length limit and nested leaf values it
would recurse into are rewritten first. These rewrites never change whether the text is valid JSON.
"""

from collections.abc import Callable, Iterator

from tillhouse.functions.sql import comma_separated

TEXT = "string"
JsonSchema = str | list | dict

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Matches only numbers that fit in an int regardless of rounding.
_PLAIN_NUMBER = r"-?+(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]{1,20}+)?+(?![-+.0-9eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SEAL_FIELD = "envelope_seal"
_PARSER_NAME_LIMIT = 50_000
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(["maxStringLen", "maxNestingDepth"], str(2**31 - 1)),
}


def _to_ddl(shape: JsonSchema, leaf_type: Callable[[str], str] = str) -> str:
    if isinstance(shape, dict):
        return f"struct<{comma_separated(f'{name}: {_to_ddl(child, leaf_type)}' for name, child in shape.items())}>"
    return (
        f"array<{_to_ddl(shape[0], leaf_type)}>"
        if isinstance(shape, list)
        else leaf_type(shape)
    )


def _rounding_type(kind: str) -> str:
    """Return the intermediate type for a cast to `kind`. Only decimal casts round half away from zero."""
    return "decimal(10,0)" if kind == "int" else kind


def _leaf_fields(shape: JsonSchema) -> Iterator[tuple[str, JsonSchema]]:
    """Recursively yield the name and schema of each field that holds a leaf or an array of leaves."""
    if isinstance(shape, list):
        yield from _leaf_fields(shape[0])
    for name, child in shape.items() if isinstance(shape, dict) else ():
        is_leaf_field = isinstance(child[0] if isinstance(child, list) else child, str)
        yield from [(name, child)] if is_leaf_field else _leaf_fields(child)


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_single_object(
    text: str, sentinel: str, shape: dict, leaf_type: Callable[[str], str]
) -> str:
    """Parse the text, returning null unless it is exactly one JSON object that the parser can read with the schema.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in an array between
    two objects holding a `sentinel` that does not occur in the text. They are parsed as the first and third elements
    only if the text is a single value.
    """
    sentinel_object = f"""'{{"{_SEAL_FIELD}":"', {sentinel}, '"}}'"""
    envelope = f"""concat('{{"items":[', {sentinel_object}, ',', {text}, ',', {sentinel_object}, ']}}')"""
    schema = (
        f"items array<{_to_ddl(shape | {_SEAL_FIELD: TEXT}, leaf_type)}>, error string"
    )
    options = comma_separated(
        f"'{name}', '{value}'" for name, value in _OPTIONS.items()
    )
    sentinel_checks = (
        f"string(get(parsed.items, {index}).{_SEAL_FIELD}) = {sentinel}"
        for index in (0, 2)
    )
    is_valid = " AND ".join(
        ["parsed.error IS NULL", "size(parsed.items) = 3", *sentinel_checks]
    )
    parsed = f"from_json({envelope}, '{schema}', map({options}))"
    return _let("parsed", parsed, f"IF({is_valid}, get(parsed.items, 1), NULL)")


def _is_doubtful(text: str, shape: dict) -> str:
    """Check whether the text needs the fallback path.

    It does if a declared field has anything but a simple value of its type, if Unicode escapes could hide a field name,
    or if the sentinel field name appears.
    """

    def build_value_pattern(field_schema: JsonSchema) -> str:
        if isinstance(field_schema, list):
            return rf"n|\[(?:{_STRING if field_schema == [TEXT] else _PLAIN_NUMBER}|null|[\s,])*+\]"
        return (
            '["n]' if field_schema == TEXT else rf'{_PLAIN_NUMBER}|"{_PLAIN_NUMBER}"|n'
        )

    names_by_pattern = {}
    for name, field_schema in _leaf_fields(shape):
        names_by_pattern.setdefault(build_value_pattern(field_schema), {})[name] = None
    mismatches = [
        rf'(?:{"|".join(names)})"\s*+:\s*+(?!{pattern})'
        for pattern, names in names_by_pattern.items()
    ]
    has_escaped_letter = rf"contains({text}, r'\u00') AND {text} RLIKE r'\\u00[4-7]'"
    return f"""({text} RLIKE r'"(?:{"|".join([*mismatches, _SEAL_FIELD])})' OR {has_escaped_letter})"""


def _quote_high_precision_numbers(text: str) -> str:
    """Quote numbers that have an exponent or many digits, prefixing the sentinel to tell them from real strings."""
    number_pattern = rf"(?=[-.0-9]*+[eE]|[-.0-9]{{30}}){_NUMBER}(?=\s*+[,\]}}])"
    skip_pattern = rf'(?:{_STRING}|[^-0-9"]++|(?!{number_pattern})[-+.0-9eE]++)*+'
    return rf"""regexp_replace({text}, r'\G({skip_pattern})({number_pattern})', concat('$1"', seal, '$2"'))"""


def _blank_long_field_names(text: str) -> str:
    """Replace well-formed field names over the parser's length limit with "". No declared name is that long."""
    long_name = rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}}){{{_PARSER_NAME_LIMIT},}}+"(?=\s*+:)'
    return rf"""regexp_replace({text}, r'\G((?:[^"]++|(?!{long_name}){_STRING})*+){long_name}', '$1""')"""


def _relocate_nested_leaves(text: str, shape: dict) -> str:
    """Move an array or object found in place of a leaf to an undeclared field, which the parser skips at any depth.

    A small nested placeholder is left in the leaf. Field names match with or without Unicode escapes.
    """

    def build_nested_pattern(name: str, field_schema: JsonSchema) -> str:
        name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        array_prefix = (
            rf'\[(?:{_STRING}|[^"\[\]{{])*+' if isinstance(field_schema, list) else ""
        )
        return rf'{name_pattern}"\s*+:(?=\s*+{array_prefix}[\[{{])'

    fields_pattern = "|".join(
        build_nested_pattern(*field)
        for field in _leaf_fields(shape | {_SEAL_FIELD: TEXT})
    )
    return f"""regexp_replace({text}, r'"(?:{fields_pattern})', '$0[[]],"":')"""


def _truncate_number(number: str) -> str:
    """Truncate a numeric string to 30 significant digits and clamp its exponent to [-50, 50].

    Rounding to fewer digits gives the same result as for the original. Without this, casting 1e-999999999 or a
    million-digit number would hang.
    """
    mantissa = f"substring_index({number}, 'e', 1)"
    digits = f"trim(LEADING '0' FROM translate({mantissa}, '-.', ''))"
    exponent = f"coalesce(try_cast(split_part({number}, 'e', 2) AS double), 0)"
    magnitude = f"IF(digits = '', 0, length(digits) - length(split_part({mantissa}, '.', 2)) + {exponent})"
    sign = f"IF(startswith({number}, '-'), '-', '')"
    return _let(
        "digits",
        digits,
        f"concat({sign}, '0.', left(digits, 30), 'e', int(least(greatest({magnitude}, -50), 50)))",
    )


def _extract_numeric_text(leaf: str) -> str:
    """Return a JSON number or numeric string as castable text, or an empty string for any other value."""
    extracted = rf"""replace(regexp_extract(replace(to_json({leaf}), seal), r'^"?({_NUMBER})"?\z', 1), 'E', 'e')"""
    return _let(
        "n",
        extracted,
        f"IF(length(n) > 30 OR contains(n, 'e'), {_truncate_number('n')}, n)",
    )


def _cast_to_schema(value: str, shape: JsonSchema, depth: int = 0) -> str:
    """Cast a value's variant leaves to their declared types. Invalid or out-of-range numbers become null."""
    numeric_leaves = []

    def build_cast(expr: str, schema: JsonSchema) -> str:
        if isinstance(schema, dict):
            fields = (
                f"'{name}', {build_cast(f'{expr}.{name}', field)}"
                for name, field in schema.items()
            )
            return f"IF({expr} IS NULL, NULL, named_struct({comma_separated(fields)}))"
        if isinstance(schema, list):
            return f"transform({expr}, item{depth} -> {_cast_to_schema(f'item{depth}', schema[0], depth + 1)})"
        if schema == TEXT:
            return f"string({expr})"
        numeric_leaves.append(expr)
        return f"try_cast(try_cast(numbers[{len(numeric_leaves) - 1}] AS {_rounding_type(schema)}) AS {schema})"

    cast_expr = build_cast(value, shape)
    numeric_texts = f"transform(array({comma_separated(numeric_leaves)}), leaf -> {_extract_numeric_text('leaf')})"
    return _let("numbers", numeric_texts, cast_expr) if numeric_leaves else cast_expr


def _any_leaf_matches(
    raw: str,
    typed: str,
    shape: JsonSchema,
    predicate: Callable[[str, str, str], str],
    depth: int = 0,
) -> str:
    """Check whether `predicate(variant, typed value, type)` is true for any leaf."""
    if isinstance(shape, dict):
        return " OR ".join(
            _any_leaf_matches(f"{raw}.{n}", f"{typed}.{n}", child, predicate, depth)
            for n, child in shape.items()
        )
    if isinstance(shape, list):
        element_matches = _any_leaf_matches(
            f"raw{depth}", f"typed{depth}", shape[0], predicate, depth + 1
        )
        return f"array_contains(zip_with({raw}, {typed}, (raw{depth}, typed{depth}) -> {element_matches}), true)"
    return predicate(raw, typed, shape)


def _is_invalid_text(raw: str, typed: str, kind: str) -> str:
    is_non_string = f"schema_of_variant({raw}) NOT IN ('STRING', 'VOID') OR startswith({typed}, seal)"
    return is_non_string if kind == TEXT else "false"


def _is_invalid_number(raw: str, typed: str, kind: str) -> str:
    return (
        "false"
        if kind == TEXT
        else f"{typed} IS NULL AND {raw} IS NOT NULL AND NOT is_variant_null({raw})"
    )


def _parse_carefully(source: str, shape: dict) -> str:
    """Build the fallback path of `parse_document`, which handles any input.

    The sentinel, bound to `seal` in SQL, is the text's own SHA-256, which the text cannot feasibly contain.
    """
    may_lose_precision = (
        rf"{source} RLIKE r'[0-9](?:[eE][+-]?[0-9]++\s*+[,\]}}]|[0-9]{{13}})'"
    )
    quoted = (
        f"IF({may_lose_precision}, {_quote_high_precision_numbers(source)}, {source})"
    )
    error_code = f"""CASE
        WHEN raw IS NULL THEN IF({_parse_single_object("respelled", "seal", {}, str)} IS NULL, 'bad_json', 'wrong_shape')
        WHEN {_any_leaf_matches("raw", "typed", shape, _is_invalid_text)} THEN 'wrong_shape'
        WHEN {_any_leaf_matches("raw", "typed", shape, _is_invalid_number)} THEN 'bad_value' END"""
    result = _let(
        "typed",
        _cast_to_schema("raw", shape),
        f"named_struct('fault', {error_code}, 'document', typed)",
    )
    result = _let(
        "raw",
        _parse_single_object("respelled", "seal", shape, lambda _: "variant"),
        result,
    )
    result = _let(
        "respelled",
        _relocate_nested_leaves(_blank_long_field_names(quoted), shape),
        result,
    )
    return _let("seal", f"sha2({source}, 256)", result)


def parse_document(text: str, shape: dict) -> str:
    """Parse JSON into a struct of `fault`, the first error, and the typed `document`, valid only if `fault` is null.

    `fault` is 'bad_json' if the text is not exactly one JSON object, 'wrong_shape' if a declared array, object or
    string has a different JSON type, and 'bad_value' if a number is invalid or out of range. Numeric strings are read
    as numbers, and numbers are rounded half away from zero. Missing fields are null and unknown fields are ignored.
    """
    fast_parse = _parse_single_object("source", "''", shape, _rounding_type)
    declared_fields = f"struct({comma_separated(f'plain.{name}' for name in shape)})"
    fast_result = f"named_struct('fault', string(NULL), 'document', CAST({declared_fields} AS {_to_ddl(shape)}))"
    result = f"IF(plain IS NULL, {_parse_carefully('source', shape)}, {fast_result})"
    return _let(
        "source",
        text,
        _let(
            "plain", f"IF({_is_doubtful('source', shape)}, NULL, {fast_parse})", result
        ),
    )


def first_array_value(array: str, field: str) -> str:
    """Return a field of the array's first element, without falling back to later elements if it is null."""
    return f"get({array}, 0).{field}"
