"""Strict parsing of untrusted JSON using Spark's variant type, and compact JSON serialization."""

import secrets

from feedtide.functions import quoted

# Generated randomly per process so that input data cannot spoof it.
_END_SENTINEL = secrets.token_hex(16)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Spark's parser limits number length, name length and nesting depth. Shorter input cannot exceed any of these limits.
_MIN_PARSER_LIMIT = 1_000
MAX_DEPTH = 20_000

# Patterns for JSON tokens, and for an array or object with strings replaced by \1 and other values by \2.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = (
    r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
_JSON_WHITESPACE = " \t\n\r"
_FLAT_CONTAINER_PATTERN = r"\[(?:[\x01\x02](?:,[\x01\x02])*+)?\]|\{(?:\x01:[\x01\x02](?:,\x01:[\x01\x02])*+)?\}"


def document(text: str) -> str:
    """Parse a JSON string into a variant for `extract_array_elements`.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an
    array with an end sentinel, and is accepted only if the sentinel is parsed as the second element.
    """
    return f"""try_parse_json('[' || {text} || ',"{_END_SENTINEL}"]')"""


def extract_array_elements(text: str, parsed: str, fields: str) -> str:
    """Extract ``fields`` from each element of ``text``, or return null if it is not a JSON array.

    ``parsed`` is the result of `document` for ``text``. Non-object elements become null without affecting
    the others, as do valid elements that exceed the parser's limits, up to a nesting depth of `MAX_DEPTH`.
    """
    has_sentinel = f"try_variant_get({parsed}, '$[1]', 'STRING') = '{_END_SENTINEL}'"
    return f"""CASE
        WHEN {has_sentinel} THEN try_variant_get({parsed}, '$[0]', 'ARRAY<STRUCT<{fields}>>')
        WHEN {parsed} IS NULL AND length({text}) > {_MIN_PARSER_LIMIT} AND {_is_valid_json_array(text)}
        THEN transform({split_json_array(text)}, piece -> {extract_object_fields("piece", fields)}) END"""


def extract_object_fields(text: str, fields: str) -> str:
    """Extract ``fields`` from an element returned by `split_json_array`, or return null if it is not an object."""
    return f"try_variant_get(try_parse_json({text}), '$', 'STRUCT<{fields}>')"


def split_json_array(text: str) -> str:
    """Split a valid, non-empty JSON array into the raw text of its elements."""
    token_pattern = quoted(rf'[\[\]{{}},]|(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++')
    # Token positions of the array's opening bracket, top-level commas and closing bracket.
    boundaries = """aggregate(tokens, struct(0 AS depth, 1 AS number, array(1) AS cuts), (so_far, token) -> struct(
        so_far.depth + CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END AS depth,
        so_far.number + 1 AS number,
        if(so_far.depth = 1 AND token IN (',', ']'), so_far.cuts || array(so_far.number), so_far.cuts) AS cuts),
        done -> arrays_zip(done.cuts, slice(done.cuts, 2, size(done.cuts))))"""
    element = f"btrim(array_join(slice(tokens, cut.opens + 1, cut.closes - cut.opens - 1), ''), {quoted(_JSON_WHITESPACE)})"
    elements = f"array_compact(transform(CAST({boundaries} AS ARRAY<STRUCT<opens INT, closes INT>>), cut -> {element}))"
    return f"transform(array(regexp_extract_all(btrim({text}, {quoted(_JSON_WHITESPACE)}), {token_pattern}, 0)), tokens -> {elements})[0]"


def as_string(variant: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS STRING), NULL)"


def as_integer(variant: str) -> str:
    """Cast a JSON integer or an optionally signed digit string to BIGINT. Return null otherwise or on overflow."""
    digits = (
        f"regexp_extract(try_cast({variant} AS STRING), {quoted(_INTEGER_PATTERN)}, 0)"
    )
    return f"if(schema_of_variant({variant}) IN ('STRING', 'BIGINT'), try_cast({digits} AS BIGINT), NULL)"


def to_compact_json(value: str) -> str:
    """Serialize ``value`` as compact JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def _is_valid_json_array(text: str) -> str:
    """Check whether ``text`` is a valid JSON array by collapsing the innermost containers until one value remains."""
    trimmed = tokenized = f"btrim({text}, {quoted(_JSON_WHITESPACE)})"
    for pattern, replacement in [
        (r"[\x01\x02]", "'?'"),
        (_STRING_PATTERN, "chr(1)"),
        (_SCALAR_PATTERN, "chr(2)"),
        (f"[{_JSON_WHITESPACE}]++", "''"),
    ]:
        tokenized = f"regexp_replace({tokenized}, {quoted(pattern)}, {replacement})"
    reduce_step = f"CASE WHEN rest = chr(2) THEN rest WHEN rest RLIKE {quoted(_FLAT_CONTAINER_PATTERN)}"
    reduce_step += (
        f" THEN regexp_replace(rest, {quoted(_FLAT_CONTAINER_PATTERN)}, chr(2)) END"
    )
    reduced = f"aggregate(sequence(1, least(length({text}), {MAX_DEPTH})), {tokenized}, (rest, unused) -> {reduce_step})"
    return f"(startswith({trimmed}, '[') AND endswith({trimmed}, ']') AND {reduced} = chr(2))"
