"""Strict parsing and simple editing of JSON strings with Spark's built-in functions."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# from_json stops after the first value and ignores trailing content. To detect that, the input is
# wrapped in an envelope, as the first element of an array whose second element is a sentinel. The
# sentinel is parsed in second position only if the input was exactly one value. Its name is
# random so that the input cannot spoof it.
_SENTINEL = f"s{uuid.uuid4().hex[:12]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Enumerating the characters lets the regex engine use a lookup table, which is faster than a range.
_CONTROLS = "".join(rf"\x{code:02x}" for code in range(32))

# Regexes for the JSON grammar (RFC 8259): an unescaped string character, string contents,
# a number, and whitespace.
PLAIN_CHARACTER = rf'[^"\\{_CONTROLS}]'
_CHARACTERS = (
    rf'{PLAIN_CHARACTER}*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){PLAIN_CHARACTER}*+)*+'
)
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SPACE = r"[ \t\r\n]*+"

# Placeholder for values in an outline: parses as a number when unquoted and a string when quoted.
_FILLER = " 0"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z")


def parse_envelope(text: Column, fields: str) -> Column:
    """Parse ``text`` as an object with ``fields``; see ``content`` and ``has_parse_error``."""
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, flaw string"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def content(envelope: Column) -> Column:
    """Extract the successfully parsed fields from an envelope."""
    return F.get(envelope[_SENTINEL], 0)


def is_fully_parsed(envelope: Column) -> Column:
    """Return whether the input was a single object with no trailing content."""
    return (
        content(envelope).isNotNull()
        & F.get(envelope[_SENTINEL], 1)[_SENTINEL].isNotNull()
    )


def has_parse_error(envelope: Column) -> Column:
    """Return whether parsing hit a syntax error or a type mismatch."""
    return envelope["flaw"].isNotNull()


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object, regardless of schema."""
    # A string field accepts any value, so only syntax errors are possible.
    envelope = parse_envelope(text, "anything string")
    return ~has_parse_error(envelope) & is_fully_parsed(envelope)


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def _name_pattern(names: Iterable[str]) -> str:
    """Build a regex matching any of the plain ASCII ``names`` in quotes, even if escaped."""
    patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in names
    )
    return f'"(?:{"|".join(patterns)})"'


def quote_inexact_numbers(text: Column, names: Iterable[str]) -> Column:
    """Quote numbers in the named fields that the parser would otherwise reformat.

    This covers all numbers except integers of up to 38 digits. JSON validity is unaffected.
    """
    inexact_prefix = r"(?:-0|-?+[0-9]{1,38}+[.eE0-9])"
    field_pattern = (
        rf"({_name_pattern(names)}{_SPACE}:{_SPACE})(?={inexact_prefix})({_NUMBER})"
    )
    quoted = F.regexp_replace(text, field_pattern, '$1"$2"')
    return F.when(text.rlike(f":{_SPACE}{inexact_prefix}"), quoted).otherwise(text)


def _drop_members(members: Column, names: Iterable[str]) -> Column:
    """Drop the named top-level members from a string of comma-prefixed JSON object members."""
    string_pattern = f'"{_CHARACTERS}"'
    token_pattern = rf'(?:,{_SPACE})?{string_pattern}|[{{}}\[\],]|[^"{{}}\[\],]++'

    def consume_token(state: Column, token: Column) -> Column:
        is_member_start = (state["depth"] == 0) & token.startswith(",")
        is_dropped_key = token.rlike(rf"\A,{_SPACE}{_name_pattern(names)}\z")
        should_skip = F.when(is_member_start, is_dropped_key).otherwise(state["skips"])
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        output = F.when(should_skip, state["kept"]).otherwise(
            F.concat(state["kept"], token)
        )
        depth = state["depth"] + depth_delta
        return F.struct(
            depth.alias("depth"), should_skip.alias("skips"), output.alias("kept")
        )

    tokens = F.regexp_extract_all(members, F.lit(token_pattern), 0)
    initial_state = F.expr("named_struct('depth', 0, 'skips', false, 'kept', '')")
    return F.aggregate(
        tokens, initial_state, consume_token, lambda state: state["kept"]
    )


def set_fields(text: Column, **fields: Column) -> Column:
    """Set top-level ``fields`` on a non-empty JSON object and return it as a single line.

    All other members keep their original text.
    """
    new_members = F.substr(
        F.to_json(F.struct(*(v.alias(k) for k, v in fields.items()))), F.lit(2)
    )
    line = F.trim(replace_line_breaks(text), F.lit(" \t"))
    members = F.concat(F.lit(","), F.substr(line, F.lit(2), F.length(line) - 2))
    other_members = F.when(
        text.rlike(_name_pattern(fields)), _drop_members(members, fields)
    )
    merged = F.concat(other_members.otherwise(members), F.lit(","), new_members)
    return F.concat(F.lit("{"), F.substr(merged, F.lit(2)))


def outline(text: Column) -> Column:
    """Mask JSON string and number values so that records with the same structure compare equal.

    ``{"a":"x","b":17}`` becomes ``{"a":" 0","b": 0}``. The resulting outline is well-formed if and
    only if the input was. Use ``outline_fields`` to parse it.
    """
    # Each match is anchored to the end of the previous one, so none starts inside a string.
    punctuation = r'[^"\-0123456789]*+'
    prefix_pattern = rf'\G({punctuation}(?:"{_CHARACTERS}"\s*+:{punctuation})*+)'
    value_pattern = f'(?:("){_CHARACTERS}"|{_NUMBER})'
    return F.regexp_replace(text, prefix_pattern + value_pattern, f"$1$2{_FILLER}$2")


def outline_fields(object_outline: Column) -> Column:
    """Return (name, json_type, outline) for each top-level field of an object's outline."""

    def describe_field(field: Column) -> Column:
        value = field["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == _FILLER, "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            field["key"].alias("name"),
            json_type.alias("json_type"),
            value.alias("outline"),
        )

    return F.transform(
        F.map_entries(F.from_json(object_outline, "map<string, string>")),
        describe_field,
    )
