"""Tests for strict JSON parsing, using Python's parser as the reference. The malformed inputs are synthetic."""

import json
import random

import pytest

from tests.support.tables import make_df
from tillbook.functions import json_text

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}
VALID_JSON_TEXTS = [
    '{"year": 2024, "sales": 10.25e1, "category": "toys"}',
    '{"a":[":", "b"],"b":{"c":-10.5},"a":"x\\": \\"y","":null}',
    ' {"n": "12", "t": true, "s": "}"}\n',
    "{}",
]


def expected_field_types(text: str) -> dict[str, str] | None:
    """Return the JSON type of each field, or None if the text is not a valid JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        name: JSON_TYPES.get(type(value), "number") for name, value in parsed.items()
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    samples = {"", " ", "null", "[{}]", '{"a": NaN}', "{'a': 1}", *VALID_JSON_TEXTS}
    samples |= {
        first + separator + second
        for first in VALID_JSON_TEXTS
        for separator in ("", ",", "]")
        for second in VALID_JSON_TEXTS
    }
    while len(samples) < 3000:
        text = rng.choice(VALID_JSON_TEXTS)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:.\\ \t01e-x'])
                + text[pos + rng.randint(0, 1) :]
            )
        samples.add(text)
    return make_df("text string", [(text,) for text in sorted(samples)])


def test_detects_only_valid_json_objects(texts):
    is_fully_parsed = json_text.is_fully_parsed(
        texts.text, json_text.parse_fields(texts.text, {"year": "int"})
    )
    for text, *results in texts.select(
        "text", json_text.is_object(texts.text), is_fully_parsed
    ).collect():
        assert results == [expected_field_types(text) is not None] * 2, text


def test_outline_preserves_field_names_types_and_syntax_errors(texts):
    for text, outline in texts.select("text", json_text.outline(texts.text)).collect():
        assert expected_field_types(outline) == expected_field_types(text), text


def test_field_types_uses_last_value_for_duplicate_keys(texts):
    objects_df = texts.filter(json_text.is_object(texts.text))
    for text, types in objects_df.select(
        "text", json_text.field_types(texts.text)
    ).collect():
        assert sorted(map(tuple, types)) == sorted(
            expected_field_types(text).items()
        ), text


def test_is_string_field_distinguishes_quoted_from_unquoted_values():
    expected = {
        '{"a": "12"}': True,
        '{"a": 12}': False,
        '{"a": "true"}': True,
        '{"a": ["x"]}': False,
        "{}": False,
    }
    df = make_df("text string", [(text,) for text in expected])
    is_string = json_text.is_string_field(
        df.text, "a", json_text.parse_fields(df.text, {"a": "string"})["a"]
    )
    assert dict(df.select("text", is_string).collect()) == expected


def test_parses_very_long_string_with_escapes():
    df = make_df("text string", [(json.dumps({"note": 'a"' * 100_000, "year": 1}),)])
    types = df.select(json_text.field_types(json_text.outline(df.text))).first()[0]
    assert dict(types) == {"note": "string", "year": "number"}
