"""Strict parsing of JSON payloads with `from_json`.

On its own, `from_json` is too permissive for a quality-gated feed: it ignores trailing text after
the object, parses the string "NaN" as a number, and cannot distinguish `7` from `"7"`.
`parse_flat_object` is the typed fast path for the vast majority of payloads, which are unaffected.

For the rest, a space is inserted after every quote before parsing. After a closing quote it is
ordinary whitespace; after an opening quote it marks the value as a string. Fields are then read as
*tokens*: space-prefixed text for JSON strings, and the JSON text for any other value.
Floats are quoted without the marker so that Spark does not reformat them as doubles. The `as_*`
functions convert a token to a typed value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    map_entries,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

_STRING_MARKER = " "

# Replacements applied to the payload, in order. All but the last only change string escaping.
_REWRITES = (
    # Normalize quotes inside strings to literal quote characters so they also get the marker.
    ("\\\\", "\\u005c"),
    ("\\u0022", '\\"'),
    # Spark parses unquoted +INF, -INF and +Infinity as numbers; escaping makes them syntax errors.
    ("INF", "\\u0049NF"),
    ("+I", "+\\u0049"),
    ('"', '"' + _STRING_MARKER),
)
CORRUPT_RECORD_COLUMN = "_corrupt"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,}\]])"
)
_NEXT_FLOAT_PATTERN = rf"""(?sx)
    \G ( (?: " (?: [^"\\]++ | \\. )*+ "         # whole strings
           | (?!{_FLOAT_PATTERN}) (?: \d++ | [^"] )  # and all else, up to
    )*+ ) ({_FLOAT_PATTERN})                         # a value with a fraction or an exponent
"""

# `outline` keeps only the capture groups of `_STRUCTURE_PATTERN`.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_STRUCTURE_PATTERN = rf"""(?sx)
    ("{_STRING_BODY_PATTERN}" \s*+ : \s*+)           # a name,
    (?: (") {_STRING_BODY_PATTERN} (")               # with the quotes of its string
      | ([1-9]) \d*+ (?: (\.\d) \d*+ )?     # or the leading digits of its number,
    )?
    | (" (?: [^"\\]++ | \\. )*+ "?)         # or any other string, whole
"""


def parse_flat_object(text: Column, schema: str) -> Column:
    """Parse `text` with `schema`. The fields are reliable only if `_corrupt` is null.

    Returns null unless the first closing brace is the last character, to rule out trailing text.
    """
    options = {**_OPTIONS, "allowNonNumericNumbers": "false"}
    parsed = from_json(text, f"{schema}, {CORRUPT_RECORD_COLUMN} string", options)
    return when(instr(text, "}") == length(text), parsed)


def may_be_respelled(value: Column) -> Column:
    """Check whether a `parse_flat_object` string field may contain a float reformatted by Spark."""
    return value.rlike(r'^(?:-?\d++\.\d|"-?Infinity|\[)')


def outline(text: Column) -> Column:
    """Truncate a payload's values while preserving its validity, field names and types.

    A feed has few distinct structures, so they can be counted first and then parsed once each.
    """
    return regexp_replace(text, _STRUCTURE_PATTERN, "$1$2$3$4$5$6")


def _parse(text: Column, sql_type: str) -> Column:
    """Parse `text` as `sql_type`, returning null unless it is exactly one JSON object."""
    for old, new in _REWRITES:
        text = replace(text, lit(old), lit(new))
    text = regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
    # The "closing" sentinel is the second element only if the payload is exactly one value. A
    # payload cannot spoof the sentinel, because all of its keys start with the string marker.
    wrapped = concat(lit('{"body":['), text, lit(',{"closing":""}]}'))
    parsed = from_json(
        wrapped, f"body array<{sql_type}>, {CORRUPT_RECORD_COLUMN} string", _OPTIONS
    )

    def is_valid(result: Column) -> Column:
        return (
            get(result["body"], 1)["closing"].isNotNull()
            & result[CORRUPT_RECORD_COLUMN].isNull()
        )

    return get(get(F.filter(array(parsed), is_valid), 0)["body"], 0)


def extract_field_tokens(text: Column, names: Iterable[str]) -> Column:
    """Extract the named fields' tokens for use with `get_token`; null if not a JSON object.

    Names must match exactly, duplicate keys use their last value, and missing fields are null.
    """
    fields_ddl = "".join(f"`{_STRING_MARKER}{name}`: string, " for name in names)
    return _parse(text, f"struct<{fields_ddl}closing: string>")


def get_token(tokens: Column, name: str) -> Column:
    return tokens[_STRING_MARKER + name]


def extract_all_fields(text: Column) -> Column:
    """Extract each top-level `name` and `token`, including duplicates; null if not an object."""
    return transform(
        map_entries(_parse(text, "map<string, string>")),
        lambda entry: struct(
            as_text(entry["key"]).alias("name"), entry["value"].alias("token")
        ),
    )


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate the output of `extract_all_fields` by name, keeping the last occurrence."""
    names = fields["name"]

    def is_last(field: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size(names)), field["name"])

    has_duplicates = size(array_distinct(names)) < size(names)
    return when(has_duplicates, F.filter(fields, is_last)).otherwise(fields)


def is_blank(text: Column) -> Column:
    """Check whether a payload is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def is_string(token: Column) -> Column:
    return token.startswith(_STRING_MARKER)


def _is_integer(token: Column) -> Column:
    return token.rlike(r"^-?\d+\z")


def _unquote_token(token: Column) -> Column:
    """Strip the quotes that Spark adds around NaN and infinity from a non-string token."""
    return btrim(token, lit('"'))


def as_text(token: Column) -> Column:
    """Return the decoded content of a string token, or the JSON text of any other value.

    The JSON text is minified. Floats keep their original formatting, so `1.10` stays `1.10`.
    """
    unquoted_numbers = regexp_replace(token, r'"([-\w][^"]*+)"', "$1")
    text = when(is_string(token), substr(token, lit(2))).otherwise(unquoted_numbers)
    return replace(text, lit('"' + _STRING_MARKER), lit('"'))


def as_number(token: Column) -> Column:
    """Cast an unquoted number, including NaN and infinity, to double; null for other tokens."""
    return when(~is_string(token), _unquote_token(token).try_cast("double"))


def as_integer(token: Column) -> Column:
    """Cast a number with no fraction or exponent to bigint; null on overflow or other tokens."""
    return when(_is_integer(token), token.try_cast("bigint"))


def as_truncated(token: Column) -> Column:
    """Truncate an unquoted number to bigint; null on overflow or other tokens."""
    number = as_number(token)
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return when(_is_integer(token), token.try_cast("bigint")).when(
        in_range, number.cast("bigint")
    )


def json_type(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(_is_integer(token), "integer")
        .otherwise("float")
    )
