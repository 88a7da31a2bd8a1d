"""Strict parsing of JSON payloads.

`from_json` alone is too permissive for sensor data: it ignores trailing content, returns partial
results for truncated objects, accepts a quoted "NaN" as a number and falls back to a duplicate
key's earlier value if the later one has the wrong type. Its result is used only when these cases
can be ruled out, which is nearly always. Other payloads are reparsed with a marker prefixed to
every string, so each value's JSON type is still known after it is read as a string.
"""

from rackwatch.functions.sql import comma_join, literal, struct_of
from rackwatch.schema import METRICS, PAYLOAD_SCHEMA, PAYLOAD_TEXT_KEYS

_STRING_MARKER = "#"
_MAX_PARSER_LIMITS = comma_join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)
_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken', {_MAX_PARSER_LIMITS})"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# The parser's key length limit is not configurable, so long keys are rewritten as values:
# `"#key": 1` becomes `"long": "#key", "rest": 1`. These two keys have no marker, so cannot collide with payload keys.
_LONG_KEY = literal(
    rf'(?<!\\)("{_STRING_MARKER}(?:[^"\\]|\\.){{5000}}+{_STRING_BODY}")(?=\s*+:)'
)
_MOVED_KEY = literal(rf'"long":("{_STRING_BODY}"),"rest":')
# The parser can skip values of any depth, but only returns them as strings if nested fewer than 1,000 levels deep.
_MAX_NESTING_DEPTH = 1000
_PLAIN_TEXT = r'"[ !#-\[\]-~]*+"'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?+"


def has_standard_layout(payload: str) -> str:
    """Check that the payload has exactly the thirteen schema keys, in order, with plain string and numeric values."""
    field_patterns = [
        f'"{key}": ?{_PLAIN_NUMBER if key in METRICS else _PLAIN_TEXT}'
        for key in PAYLOAD_SCHEMA.names
    ]
    pattern = r"\A\{" + ", ?".join(field_patterns) + r"\}\z"
    return f"coalesce({payload} RLIKE {literal(pattern)}, false)"


def parse_fast(payload: str) -> str:
    """Parse the thirteen payload fields with the declared schema. Validate the result with `is_fast_parse_valid`."""
    fields_ddl = comma_join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in PAYLOAD_SCHEMA
    )
    return f"from_json({payload}, '{fields_ddl}, broken string', {_JSON_OPTIONS})"


def is_fast_parse_valid(payload: str, parsed: str) -> str:
    """Check that all values match their field types, all numbers are finite and there is no trailing content."""
    metric_sum = " + ".join(f"coalesce({parsed}.{metric}, 0)" for metric in METRICS)
    checks = [
        f"{parsed}.broken IS NULL",
        f"abs({metric_sum}) < double('infinity')",
        *(
            f"""NOT contains(coalesce({parsed}.{name}, ''), '"')"""
            for name in PAYLOAD_TEXT_KEYS
        ),
        f"octet_length(substring_index({payload}, '}}', 1)) = octet_length({payload}) - 1",
        f"NOT contains({payload}, 'INF') AND NOT contains({payload}, '+Inf')",
        f"is_valid_utf8({payload})",
    ]
    return " AND ".join(checks)


def parse_strict(payload: str) -> str:
    """Parse any payload into the `parse_fast` schema. Mistyped metrics and malformed payloads become null."""
    tokens = {key: f"object.`{_STRING_MARKER}{key}`" for key in PAYLOAD_SCHEMA.names}
    fields = {
        key: _as_number(token) if key in METRICS else _as_text(token)
        for key, token in tokens.items()
    }
    token_types = comma_join(
        f"`{_STRING_MARKER}{key}`: string" for key in PAYLOAD_SCHEMA.names
    )
    return _parse_with_string_markers(
        payload,
        f"struct<{token_types}, last: string>",
        struct_of(fields | {"broken": "string(NULL)"}),
    )


def extract_field_types(payload: str) -> str:
    """Return the top-level keys in order with the JSON type of each value, or null for a malformed payload."""
    key = "if(entry.key = 'rest', get(map_values(object), place - 1), entry.key)"
    member = struct_of(
        {"key": f"substr({key}, 2)", "kind": _infer_json_type("entry.value")}
    )
    entries = f"transform(map_entries(object), (entry, place) -> if(entry.key = 'long', NULL, {member}))"
    return _parse_with_string_markers(
        payload,
        "map<string, string>",
        f"filter({entries}, member -> member IS NOT NULL)",
    )


def _parse_with_string_markers(payload: str, object_type: str, result_expr: str) -> str:
    """Prefix strings with the marker, parse the payload as `object`, and evaluate `result_expr` if it is well-formed.

    The payload is wrapped in an array followed by a sentinel item; finding the sentinel rules out trailing content.
    """
    string_pattern = literal(f'"({_STRING_BODY}"?)')
    without_strings = f"regexp_replace({payload}, {string_pattern}, '')"
    is_parseable = (
        f"is_valid_utf8({payload}) AND {without_strings} NOT RLIKE 'INF|[+]Inf'"
    )
    marked = f"""regexp_replace({payload}, {string_pattern}, '"{_STRING_MARKER}$1')"""
    marked = f"""regexp_replace({marked}, {_LONG_KEY}, '"long":$1,"rest"')"""
    wrapped = f"""if({is_parseable}, concat('{{"items":[', {marked}, ',{{"last":"item"}}]}}'), NULL)"""
    may_exceed_depth = f"regexp_count(items, '[{{\\\\[]') > {_MAX_NESTING_DEPTH}"
    truncated = f"if(size({_parse_complete_objects('items', 'struct<last: string>')}) = 1, {_truncate_nesting('items')}, NULL)"
    wrapped = f"transform(array({wrapped}), items -> if({may_exceed_depth}, {truncated}, items))[0]"
    return f"get(transform({_parse_complete_objects(wrapped, object_type)}, object -> {result_expr}), 0)"


def _parse_complete_objects(wrapped: str, object_type: str) -> str:
    """Return an array containing the parsed payload if it is well-formed, or an empty array otherwise."""
    parsed = f"from_json({wrapped}, 'items array<{object_type}>, broken string', {_JSON_OPTIONS})"
    is_well_formed = "doc.broken IS NULL AND get(doc.items, 0) IS NOT NULL AND get(doc.items, 1)['last'] IS NOT NULL"
    return f"transform(filter(array({parsed}), doc -> {is_well_formed}), doc -> doc.items[0])"


def _truncate_nesting(json: str) -> str:
    """Truncate valid JSON by emptying arrays and objects at the maximum nesting depth."""
    token_pattern = literal(rf'"{_STRING_BODY}"|[^"\[\]{{}}]++|.')
    is_opening = "int(token IN ('[', '{'))"
    is_closing = "int(token IN (']', '}'))"
    output = f"if(so_far.depth - {is_closing} < {_MAX_NESTING_DEPTH}, concat(so_far.kept, token), so_far.kept)"
    next_state = struct_of(
        {"depth": f"so_far.depth + {is_opening} - {is_closing}", "kept": output}
    )
    initial_state = struct_of({"depth": "0", "kept": "''"})
    return f"aggregate(regexp_extract_all({json}, {token_pattern}, 0), {initial_state}, (so_far, token) -> {next_state}).kept"


def _as_text(token: str) -> str:
    marked_string_pattern = literal(f'"{_STRING_MARKER}({_STRING_BODY}")')
    return f"""CASE
        WHEN startswith({token}, '{_STRING_MARKER}') THEN substr({token}, 2)
        WHEN startswith({token}, '"') THEN btrim({token}, '"')
        ELSE regexp_replace(regexp_replace({token}, {_MOVED_KEY}, '$1:'), {marked_string_pattern}, '"$1')
    END"""


def _as_number(token: str) -> str:
    """Cast a token to double. The parser quotes bare NaN and infinities; real strings have the marker and yield null."""
    return f"""try_cast(btrim({token}, '"') AS double)"""


def _infer_json_type(token: str) -> str:
    return f"""CASE
        WHEN {token} IS NULL THEN 'null'
        WHEN startswith({token}, '{_STRING_MARKER}') THEN 'string'
        WHEN {_as_number(token)} IS NOT NULL THEN 'number'
        ELSE 'other'
    END"""
