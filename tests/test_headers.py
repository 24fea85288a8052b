"""Tests for header lookups. Malformed headers are synthetic and show how each kind of corruption is parsed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bucketlens.functions.headers import (
    header_field,
    header_object,
    member_names,
    nested_field,
)
from tests.logs import evaluate

FIELD_CASES = {
    '{"Key":"a.com","X":"1"}': "a.com",
    '{"X":"1","Key":"a.com"}': "a.com",
    '{"Key":12}': "12",
    '{"Key":-1.5e3,"X":1}': "-1.5e3",
    '{"Key":null}': "null",
    '{"Key" :\t true \n}': "true",
    '{"Key":" padded "}': " padded ",
    '{"key":"other case"}': "",
    '{"Key":"","Key":"second"}': "",
    r'{"Key":"a\/b"}': r"a\/b",
    r'{"Key":"say \"hi\""}': r"say \"hi\"",
    r'{"Key":"ends\\","X":"1"}': r"ends\\",
    '{"Key":"a,","X":"1"}': "a,",
    '{"Key":"a}b"}': "a}b",
    '{"M":{"Key":5},"z":1}': "5",
    '{"M":{"Key":"in","z":1},"Key":"out"}': "in",
    '{"Vary":"Key","Key":"a.com"}': "a.com",
    r'{"Note":"{\"Key\":1}","Key":2}': "2",
    r'{"odd\"Key":1,"Key":2}': "2",
    '{"Key":["a","b"]}': "",
    '{"Key":{"a":1},"Key":"later"}': "later",
    '{"Key":"whole","Next":"cu': "whole",
    '{"Key":"cu': "",
    '{"Key":"cu\\"': "",
    '{"Key":123': "",
    '{"Key":junk}': "",
    "": "",
    None: "",
}
OBJECT_CASES = {
    '{"Token" : {"uid" : 7}, "F":1}': '{"uid" : 7}',
    '{"Token":{"note":"}{\\"","uid":7},"F":1}': '{"note":"}{\\"","uid":7}',
    '{"Token":{"a":{"b":{"c":1}}},"uid":9}': '{"a":{"b":{"c":1}}}',
    '{"Token":"text","M":{"Token":{}}}': "{}",
    '{"Token":{"uid":7,"t': '{"uid":7,"t',
    '{"Token":{"a":{"b":"}\\': '{"a":{"b":"}\\',
    '{"Token":null}': "",
    None: "",
}
NESTED_CASES = {
    '{"Token":{"uid":7}}': "7",
    '{"Token":{"t":4},"uid":9}': "",
    '{"Token":"abc","Owner":{"uid":9}}': "",
    '{"Token":{"a":{"b":{"c":1}},"uid":7}}': "7",
    '{"Token":{"a":{"b":{"uid":7}}}}': "7",
    '{"Token":{"a":{"b":{"c":1}}},"uid":9}': "",
    '{"Token":{"uid":7,"t': "7",
    '{"Token":{"uid":7': "",
    '{"Token":{' + '"é}":{' * 50 + '"a":"{\\"{"' + "}" * 50 + ',"uid":7}}': "7",
    '{"Token":{' + '"a":{' * 20_000 + "}" * 20_000 + '},"uid":9}': "",
    '{"Token":{' + '"a":{' * 50 + '"uid":7,"cut":"}}': "7",
}
NAME_CASES = {
    ' {"a":null,"A":{"inner":1},"a":[1]} ': ["a", "A"],
    '{"caf\\u00e9":"it\'s"}': ["café"],
    "{}": [],
    '{"a":1} trailing': None,
    '{"a":1}{"a":1}': None,
    '{"a":1},{"a":1}': None,
    '{"a":1}]': None,
    '{"a":1},{"b":2}] junk': None,
    '{"a":1},{"seal":"0"}]': None,
    '{"a":1,}': None,
    "{'a':1}": None,
    '{"a":NaN}': None,
    '{"a":"raw\ttab"}': None,
    '{"a":1': None,
    "[]": None,
    "null": None,
    "7": None,
    "": None,
    None: None,
}

texts = st.text(
    st.sampled_from('Key"\\{}[],: é\n') | st.characters(codec="utf-8"), max_size=12
)
names = st.sampled_from(["Key", "key", "Key ", 'a"Key']) | texts
scalars = st.none() | st.booleans() | st.integers() | names
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(names, inner),
    max_leaves=8,
)


def first_scalar(node, name):
    """Return the first scalar keyed by ``name`` in document order, as JSON text without surrounding quotes."""
    members = (
        node.items() if isinstance(node, dict) else [(None, item) for item in node]
    )
    for key, item in members:
        if isinstance(item, dict | list):
            if (nested_value := first_scalar(item, name)) is not None:
                return nested_value
        elif key == name:
            return json.dumps(item)[1:-1] if isinstance(item, str) else json.dumps(item)
    return None


def test_field_lookup(spark):
    assert (
        evaluate(spark, lambda header: header_field(header, "Key"), FIELD_CASES)
        == FIELD_CASES
    )


def test_object_lookup(spark):
    assert (
        evaluate(spark, lambda header: header_object(header, "Token"), OBJECT_CASES)
        == OBJECT_CASES
    )


def test_nested_lookup_is_scoped_to_parent_object(spark):
    assert (
        evaluate(
            spark, lambda header: nested_field(header, "Token", "uid"), NESTED_CASES
        )
        == NESTED_CASES
    )


def test_member_names_requires_single_valid_json_object(spark):
    assert evaluate(spark, member_names, NAME_CASES) == NAME_CASES


def test_field_lookup_escapes_regex_metacharacters(spark):
    cases = {'{"aXb (1)+":1,"a.b (1)+":2}': "2"}
    assert (
        evaluate(spark, lambda header: header_field(header, "a.b (1)+"), cases) == cases
    )


def test_long_values_are_not_truncated(spark):
    header = (
        '{"Token":{' + '"a":{"b":"c"},' * 30_000 + '"uid":"' + 'x\\"' * 200_000 + '"}}'
    )
    lengths = evaluate(
        spark, lambda col: F.length(nested_field(col, "Token", "uid")), [header]
    )
    assert lengths[header] == 600_000


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(st.dictionaries(names, values, max_size=4), min_size=5, max_size=20),
    st.sampled_from([None, 1]),
)
def test_field_lookup_matches_json_parser(spark, headers, indent):
    expected = {
        json.dumps(header, indent=indent): first_scalar(header, "Key") or ""
        for header in headers
    }
    assert (
        evaluate(spark, lambda header: header_field(header, "Key"), expected)
        == expected
    )
