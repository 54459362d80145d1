"""Test parsing and flattening of synthetic feed responses, many deliberately malformed."""

import json
from collections import Counter

import pytest
from pyspark.errors import PythonException

from pricemart.operators.drift import profile_schema_drift
from tests.support import make_df, payload, collect_rows, collect_values

# JSON injection suffixes that try to close the wrapper the parser adds around its input.
MALFORMED_JSON_SUFFIXES = [
    '],"x":[1',
    '],"closed":true}junk',
    '],"items":[{},{}',
    ',{"_seal":""}]}',
]
# Fields unrelated to the values under test, most with an invalid structure.
UNRELATED_JSON_FIELDS = [
    "",
    '"x": 1, "x": [2],',
    '"data": 1.5, "x": 1, "x": [2],',
    '"data": [[], "{}"],',
]


def create_payloads_df(spark, *bodies):
    return make_df(
        spark, "price_payloads", [payload(n, body) for n, body in enumerate(bodies)]
    )


def test_schema_drift_error_identifies_too_deeply_nested_payload(spark):
    nested_body = '{"a":' + "[" * 500_000 + "]" * 500_000 + "}"
    with pytest.raises(PythonException, match="payload 1 is nested too deeply"):
        profile_schema_drift(create_payloads_df(spark, "{}", nested_body)).collect()


def test_schema_drift_finds_fields_at_any_depth(spark):
    bodies = ['{"a": [[1, "1"], {"B": null}], "c": {}}', '{"a": [true, [2.5]]}']
    result = profile_schema_drift(
        create_payloads_df(spark, *bodies, "[1]", '{"a": NaN}')
    )
    assert collect_rows(
        result, "json_path", "json_type", "value_count", "payload_count"
    ) == Counter(
        [
            ("a", "array", 2, 2),
            ("a[]", "array", 2, 2),
            ("a[]", "object", 1, 1),
            ("a[]", "boolean", 1, 1),
            ("a[].B", "null", 1, 1),
            ("a[][]", "number", 2, 2),
            ("a[][]", "string", 1, 1),
            ("c", "object", 1, 1),
        ]
    )
