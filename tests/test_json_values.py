"""Tests for JSON accessors against Python's parser. The malformed inputs are synthetic."""

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from tests.support import INVALID_JSON, evaluate, parse_exact_json
from tidelog.functions import json_values

TRICKY_TEXTS = [
    *[
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},0',
        '{"a":1},0]',
        "1,2",
        '{"a":1}]',
        "",
        " ",
        None,
    ],
    *[
        '{"a":NaN}',
        "{'a':1}",
        '{"a":01}',
        '{"a":1,}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":1.}',
        "{1:2}",
    ],
    *['{"a":"\t"}', "﻿{}", '{"a":1/*c*/}', '{"a":1\f}', '{"a":-}', '{"a":1e}', '"open'],
    *[
        '{"a":1,"a":{"x":1,"x":[2]},"b":3}',
        ' {"":-0, "\\"1,":"2,\\\\"}\n',
        "null",
        "5",
        '"5"',
    ],
    '{"a":9.0,"b":1E+2,"c":' + "1234567890" * 6 + ',"d":1e400,"e":0.' + "3" * 50 + "}",
    *[
        '{"a":"\\u007f#\\u007f12","\x7f#\x7f3":["\x7f#\x7f4", "#5", "##6"]}',
        '"\x7f#\x7f12"',
    ],
    json.dumps({"long": 'x\\"1, ' * 30_000, "many": list(range(30_000))}),
]

json_trees = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


@st.composite
def nearly_json(draw):
    text = json.dumps(draw(json_trees), ensure_ascii=False)
    position = draw(st.integers(0, len(text)))
    mutation = draw(st.text(' ,:"[]{}0.e-', max_size=2))
    return text[:position] + mutation + text[position + draw(st.booleans()) :]


def assert_round_trip(spark, texts):
    round_tripped = json_values.to_json_text(json_values.parse("text"))
    for text, actual in zip(
        texts, evaluate(spark, round_tripped, text=texts), strict=True
    ):
        assert (
            INVALID_JSON if actual is None else parse_exact_json(actual)
        ) == parse_exact_json(text), text


def test_parses_only_standard_json_and_preserves_number_literals(spark):
    assert_round_trip(spark, TRICKY_TEXTS)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(nearly_json(), min_size=20, max_size=40))
def test_parsing_fuzzed_json_matches_python_parser(spark, texts):
    assert_round_trip(spark, texts)


def test_accessors_do_not_coerce_types(spark):
    parsed = json_values.parse("text")
    accessors = struct(
        json_values.json_type(parsed),
        json_values.as_string(parsed),
        json_values.as_number_literal(parsed),
        json_values.as_boolean(parsed),
        json_values.as_array(parsed, json_values.as_string),
    )
    expected = {
        '"1"': ("string", "1", None, None, None),
        '"true"': ("string", "true", None, None, None),
        '"[]"': ("string", "[]", None, None, None),
        "1.50": ("number", None, "1.50", None, None),
        "true": ("boolean", None, None, True, None),
        "null": ("null", None, None, None, None),
        '["a"]': ("array", None, None, None, ["a"]),
        '["a",null]': ("array", None, None, None, None),
        '["a",1]': ("array", None, None, None, None),
        "{}": ("object", None, None, None, None),
        "{": (None, None, None, None, None),
    }
    actual = evaluate(spark, accessors, text=list(expected))
    assert [tuple(row.values()) for row in actual] == list(expected.values())


def test_json_equals_compares_nested_values_exactly(spark):
    numbers = [
        "0",
        "-0.0",
        "0e9",
        "1",
        "1.0",
        "10e-1",
        "-1",
        "100",
        "1E+2",
        "0.01",
        "1e-2",
        "0.1",
    ]
    numbers += ["0.1" + "0" * 40 + "1", "9" * 45, "9" * 44 + "8", "1e400", "10e399"]
    cases = [
        (f"[{a}]", f"[{b}]", Decimal(a) == Decimal(b)) for a in numbers for b in numbers
    ]
    cases += [
        ('{"a":"\\u00e9","b":[1.0]}', '{ "b":[1], "a":"é" }', True),
        ("[1,2]", "[2,1]", False),
        ("1", '"1"', False),
        ("1", "true", False),
        ('{"a":null}', "{}", False),
    ]
    left, right, expected = map(list, zip(*cases))
    is_equal = json_values.json_equals(
        json_values.parse("left"), json_values.parse("right")
    )
    assert evaluate(spark, is_equal, left=left, right=right) == expected


def test_strings_are_never_parsed_as_numbers(spark):
    strings = ["\x7f#\x7f12", "#12", "##12", "12"]
    texts = [
        json.dumps(s, ensure_ascii=escaped)
        for escaped in (False, True)
        for s in strings
    ]
    parsed = json_values.parse("text")
    assert evaluate(spark, json_values.as_string(parsed), text=texts) == strings * 2
    assert set(evaluate(spark, json_values.json_type(parsed), text=texts)) == {"string"}
