"""Strict parsing and validation of JSON objects in string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_PLAIN_STRING = r'(")[^"\\\x00-\x1f]*+(")'
_PLAIN_NUMBER = r"(-?[1-9])[0-9]*+(?:\.[0-9]++(?!\.))?"
_STRING_MARKER = "s"

# The first character of a JSON value determines its type; any character not listed here starts a number.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the given fields into a struct, with null for missing fields and type mismatches.

    Validate the result with :func:`is_fully_parsed`.
    """
    fields_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in fields.items()
    )
    return F.from_json(text, f"{fields_ddl}, flawed string", _STRICT_JSON_OPTIONS)


def is_fully_parsed(text: Column, parsed: Column) -> Column:
    """Check :func:`is_object` for text already parsed by :func:`parse_fields`, usually without a second parse.

    A cleanly parsed object cannot have trailing content if its first closing brace is the text's last character.
    """
    is_flat = text.startswith("{") & (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    return (parsed["flawed"].isNull() & is_flat & F.is_valid_utf8(text)) | is_object(
        text
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed UTF-8 JSON object.

    ``from_json`` stops at the end of the first value, so it would accept ``{...} junk``. The text is therefore wrapped
    in an envelope array, followed by its own checksum. The checksum is the second element only if the text is a
    single value.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped, "items array<struct<seal string>>, flawed string", _STRICT_JSON_OPTIONS
    )

    def is_valid_envelope(envelope: Column) -> Column:
        payload = F.get(envelope["items"], 0)
        trailer = F.get(envelope["items"], 1)
        return (
            envelope["flawed"].isNull()
            & payload.isNotNull()
            & trailer["seal"].eqNullSafe(checksum)
        )

    return F.exists(F.array(parsed), is_valid_envelope) & F.is_valid_utf8(text)


def is_string_field(text: Column, name: str, parsed_value: Column) -> Column:
    """Check whether field ``name``, already read as the text ``parsed_value``, is a string in the source JSON."""
    as_variant = F.from_json(text, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]
    ambiguous = parsed_value.rlike(r'^(?:[-0-9\[{"]|true\z|false\z)')
    return F.when(
        ambiguous, F.schema_of_variant(as_variant).eqNullSafe("STRING")
    ).otherwise(parsed_value.isNotNull())


def outline(text: Column) -> Column:
    """Normalise JSON text by emptying plain string values and truncating plain numbers to one digit.

    Field names, types and syntax errors are preserved, and most inputs reduce to a few distinct results.
    """
    key_value_pattern = (
        rf'("{_STRING_CONTENT}"?)(?:(\s*+:\s*+)(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}))?'
    )
    return F.regexp_replace(text, key_value_pattern, "$1$2$3$4$5")


def field_types(text: Column) -> Column:
    """Return a JSON object's top-level fields as ``(field_name, json_type)``; duplicate keys use the last value.

    Strings are prefixed with a marker before parsing, because reading values as text cannot distinguish 1 from "1".
    """
    marked = F.regexp_replace(text, f'"({_STRING_CONTENT}")', f'"{_STRING_MARKER}$1')
    reversed_entries = F.reverse(
        F.map_entries(F.from_json(marked, "map<string,string>", _STRICT_JSON_OPTIONS))
    )
    return F.flatten(F.transform(F.array(reversed_entries), _to_typed_entries))


def _to_typed_entries(entries: Column) -> Column:
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(entries["key"], entry["key"])
        == index + 1,
    )
    return F.transform(
        deduplicated,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1)).alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        ),
    )


def _infer_json_type(marked_text: Column) -> Column:
    json_type = F.when(marked_text.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_text.startswith(first_char), type_name)
    return json_type.otherwise("number")
