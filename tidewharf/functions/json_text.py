"""Strict JSON parsing and compact serialization. The parsing functions take column names.

Values are kept as text, which preserves member order and has no size limit. Spark's parsers would
still round float literals to doubles and lose whether a value was a string. To prevent this, floats
are wrapped in strings during parsing, and strings are prefixed where the JSON type matters.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER_PATTERN = r"^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,3})?\s*\z"

# Spark's parsers ignore anything after the first value. To detect trailing content, the input is
# parsed in an array ending with this sentinel, which is at index 1 only for a single-value input.
_END_SENTINEL = "tidewharf_end_of_text"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_PREFIX = "~"
# Randomized so that strings in the data cannot be mistaken for wrapped floats.
_FLOAT_MARKER = f"#{uuid4().hex[:16]}#"
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}|-?[0-9]++(?![.eE]))*+)({_FLOAT_PATTERN})'


def is_json(text: str) -> Column:
    """Return whether `text` is exactly one JSON value of any type; false for null."""
    with_sentinel = f"""concat('[', {text}, ',"{_END_SENTINEL}"]')"""
    return F.expr(
        f"get(from_json({with_sentinel}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) <=> '{_END_SENTINEL}'"
    )


def is_object(text: str) -> Column:
    """Return whether `text` is exactly one JSON object; false for null."""
    starts_with_brace = rf"startswith(trim(LEADING ' \t\r\n' FROM {text}), '{{')"
    return F.expr(
        f"get({_parse_with_sentinel_sql(text)}, 1).{_END_SENTINEL} <=> true AND {starts_with_brace}"
    )


def parse_object(text: str, schema: str) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one JSON object."""
    return F.when(is_object(text), F.from_json(text, schema))


def object_member(text: str, name: str, data_type: str) -> Column:
    """Extract a member of a single JSON object; null if it is missing or has another type."""
    return F.expr(_extract_member_sql(text, name, data_type))


def array_length(document: str, member: str, possible_members: Iterable[str]) -> Column:
    """Return the length of the array named by column `member` in a valid JSON object, else null."""
    return F.expr(
        f"array_size({_array_entries_sql(document, member, possible_members)})"
    )


def array_entries(
    document: str, member: str, possible_members: Iterable[str]
) -> Column:
    """Return the JSON text of each element of the array named by column `member`.

    The result is null unless the document is one JSON object and that member is an array. Parsing
    elements as text unquotes strings, so a second parse with prefixed strings identifies them. It
    is skipped in the common case: all elements look like objects and no string starts with a brace.
    """
    possible_members = set(possible_members)
    may_contain_strings = rf"""
        exists(texts, text -> NOT startswith(text, '{{'))
        OR contains({document}, '"{{') OR contains({document}, r'"\u007')"""
    prefixed = _array_entries_sql("source", member, possible_members, _STRING_PREFIX)
    prefixed = _let_sql("source", prefix_strings_sql(document), prefixed)
    element = (
        f"if(startswith(marked, '{_STRING_PREFIX}'), {_json_quote_sql('text')}, text)"
    )
    requoted = f"zip_with(texts, {prefixed}, (text, marked) -> {element})"
    as_json = f"""
        transform(if({may_contain_strings}, {requoted}, texts),
                  text -> coalesce({unwrap_floats_sql("text")}, 'null'))"""
    texts = _array_entries_sql("wrapped", member, possible_members)
    return F.expr(
        _let_sql(
            "texts", _let_sql("wrapped", wrap_floats_sql(document), texts), as_json
        )
    )


def wrap_floats_sql(text: str) -> str:
    """Build SQL that quotes JSON numbers with a decimal point or exponent to prevent rounding."""
    wrapped = (
        f"""regexp_replace({text}, r'{_NEXT_FLOAT_PATTERN}', '$1"{_FLOAT_MARKER}$2"')"""
    )
    return rf"if({text} RLIKE r'[:,\[]\s*+-?[0-9]++[.eE]', {wrapped}, {text})"


def unwrap_floats_sql(value: str) -> str:
    """Build SQL that restores numbers wrapped by `wrap_floats_sql` in a value parsed as text."""
    restored = f"""regexp_replace({value}, '"?{_FLOAT_MARKER}([^"]++)"?', '$1')"""
    return f"if(contains({value}, '{_FLOAT_MARKER}'), {restored}, {value})"


def prefix_strings_sql(text: str) -> str:
    """Build SQL that adds a one-character prefix to every JSON string, including member names."""
    return f"""regexp_replace({text}, r'"({_STRING_BODY_PATTERN})', '"{_STRING_PREFIX}$1')"""


def strip_string_prefix(column: str) -> Column:
    return F.substr(column, F.lit(len(_STRING_PREFIX) + 1))


def string_members(document: str, members: Iterable[str]) -> Column:
    """Return the string-valued `members` of a compact JSON object, parsing it at most once."""
    names = list(members)
    fields = ", ".join(f"`{_STRING_PREFIX}{name}` string" for name in names)
    name_exprs = ", ".join(
        f"if(startswith(marked.`{_STRING_PREFIX}{name}`, '{_STRING_PREFIX}'), '{name}', NULL)"
        for name in names
    )
    parsed = f"from_json({prefix_strings_sql(document)}, '{fields}')"
    strings = _let_sql("marked", parsed, f"array_compact(array({name_exprs}))")
    return F.expr(
        f"""if({document} RLIKE '"({"|".join(names)})":"', {strings}, array())"""
    )


def member_json(strings: str, member: str) -> Column:
    """Convert text column `member` back to JSON. `strings` holds the `string_members` result."""
    return F.expr(
        f"if(array_contains({strings}, '{member}'), {_json_quote_sql(member)}, {member})"
    )


def member_flag(strings: str, member: str) -> Column:
    """Parse column `member` as a boolean from true/false (any case) or a JSON number, else null."""
    return F.expr(f"""
        CASE WHEN lower({member}) IN ('true', 'false') THEN lower({member}) = 'true'
             WHEN {member} RLIKE r'{_NUMBER_PATTERN}' AND NOT array_contains({strings}, '{member}')
             THEN {member} RLIKE '^[-0.]*+[1-9]' END""")


def whole_number(text: str) -> Column:
    """Round a numeric string to the nearest integer, ties away from zero; null if invalid."""
    return F.expr(
        f"if({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS decimal(38, 0)), NULL)"
    )


def json_type(prefixed: str) -> Column:
    """Return the JSON type of a value parsed as text from `prefix_strings_sql` output."""
    return F.expr(f"""
        CASE coalesce(left({prefixed}, 1), '')
            WHEN '{_STRING_PREFIX}' THEN 'string' WHEN '' THEN 'null' WHEN '[' THEN 'array'
            WHEN '{{' THEN 'object' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            ELSE 'number' END""")


def compact_json(value: Column) -> Column:
    """Serialize a value to JSON without whitespace or null members."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def upper_case_struct(columns: Iterable[str]) -> Column:
    """Build a struct from the columns in the given order, with uppercase field names."""
    members = ", ".join(f"{name} AS {name.upper()}" for name in columns)
    return F.expr(f"struct({members})")


def _parse_with_sentinel_sql(text: str, *members: str) -> str:
    with_sentinel = f"""concat('[', {text}, ',{{"{_END_SENTINEL}":true}}]')"""
    fields = ", ".join([*members, f"{_END_SENTINEL}: boolean"])
    return (
        f"from_json({with_sentinel}, 'array<struct<{fields}>>', {_STRICT_JSON_OPTIONS})"
    )


def _extract_member_sql(text: str, name: str, data_type: str) -> str:
    """Validate and extract in one parse: an error nulls either the member or the sentinel."""
    parsed = _parse_with_sentinel_sql(text, f"`{name}`: {data_type}")
    return _let_sql(
        "parsed",
        parsed,
        f"if(get(parsed, 1).{_END_SENTINEL}, parsed[0].`{name}`, NULL)",
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _array_entries_sql(
    document: str, member: str, possible_members: Iterable[str], prefix: str = ""
) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {_extract_member_sql(document, prefix + name, 'array<string>')}"
        for name in sorted(set(possible_members))
    )
    return f"CASE {member} {cases} END"


def _json_quote_sql(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
