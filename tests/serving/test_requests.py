"""Test request validation. All payloads, including the malformed ones, are synthetic."""

import json
import random
import re

import numpy as np
import pytest

from riskloom.serving.requests import with_validation_outcome, with_feature_values
from riskloom.sources.tables import create_small_df

FEATURE_NAMES = ["A", "é"]

PAYLOADS_BY_OUTCOME = {
    "valid": [
        '{"features": {"A": 1, "é": 2}}',
        ' {"note": [{}], "features":\n{"\\u00e9": " -1.5e2 ", "A": "NaN"}}\n',
        '{"features": {"A": "x", "é": 1e999, "A": 3}}',
        '{"features": {"A": "+.5", "é": -1e999}}',
        '{"features": 3, "features": {"A": 1, "é": 123456789012345678901234567890}}',
        '{"seal": [1], "flaw": 1, "features": {"A": 1, "é": 2}}',
    ],
    "malformed_request": [
        None,
        "",
        "null",
        "[]",
        '[{"features": {"A": 1, "é": 2}}]',
        '{"Features": {"A": 1, "é": 2}}',
        '{"features": [1, 2]}',
        '{"features": "{\\"A\\": 1, \\"é\\": 2}"}',
        '{"features": {"A": 1, "é": 2}, "features": 3}',
        '{"features":{"A":1,"é":1},"features":"{x"}',
        '{"features": {"A": 1, "é": 2}, "features": "\\u007b}"}',
        '{"features": {"A": 1, "é": 2}} and more',
        '{"features": {"A": 1, "é": 2}}, {}',
        '{}],"parts":[{},{"features": {"A": 1, "é": 2}}',
        '{"features": {"A": 1, "é": 2}',
        '{"features": {"A": 1, "é": 2,}}',
        '{"features": {"A": NaN, "é": 2}}',
        '{"features": {"A": 01, "é": 2}}',
        "{'features': {'A': 1, 'é': 2}}",
    ],
    "non_numeric_value": [
        f'{{"features": {{"A": {value}, "other": 2}}}}'
        for value in (
            "null",
            "true",
            '""',
            '"1d"',
            '"0x1F"',
            '"1,5"',
            '"Infinity"',
            '"nan"',
            '"1\\n"',
            "[1]",
            '{"x": 1}',
            '" NaN"',
            '"\\"Infinity\\""',
            '"\\u0022-Infinity\\u0022"',
        )
    ],
    "empty_features": ['{"features": {}}'],
    "unknown_features": [
        '{"features": {"a": 1}}',
        '{"features": {"A": 1, "é": 2, "A ": 3}}',
    ],
    "missing_features": ['{"features": {"A": 1, "A": 2}}'],
}


def reference_validation(payload):
    """Return the expected outcome, feature count and values, using strict standard library JSON parsing."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_numeric(value):
        pattern = r"NaN| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
        return (
            re.fullmatch(pattern, value, re.ASCII)
            if isinstance(value, str)
            else type(value) in (int, float)
        )

    try:
        features = dict(
            json.loads(payload, parse_constant=reject_constant)["features"].items()
        )
    except (TypeError, ValueError, KeyError, AttributeError):
        return "malformed_request", None, None
    failures = {
        "non_numeric_value": not all(map(is_numeric, features.values())),
        "empty_features": not features,
        "unknown_features": set(features) - set(FEATURE_NAMES),
        "missing_features": set(FEATURE_NAMES) - set(features),
    }
    outcome = next((name for name, failed in failures.items() if failed), "valid")
    return (
        outcome,
        len(features),
        (
            [float(features[name]) for name in FEATURE_NAMES]
            if outcome == "valid"
            else None
        ),
    )


def assert_validation_matches_reference(spark, payloads):
    requests_df = create_small_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    rows = with_feature_values(
        with_validation_outcome(requests_df, FEATURE_NAMES), FEATURE_NAMES
    ).collect()
    assert len(rows) == len(payloads)
    for row in rows:
        outcome, count, values = reference_validation(row.payload)
        assert (row.outcome, row.feature_count) == (outcome, count), row.payload
        np.testing.assert_equal(row.feature_values, values, err_msg=str(row.payload))


@pytest.mark.parametrize("outcome", PAYLOADS_BY_OUTCOME)
def test_validation_outcome_matches_reference(spark, outcome):
    assert {
        reference_validation(payload)[0] for payload in PAYLOADS_BY_OUTCOME[outcome]
    } == {outcome}
    assert_validation_matches_reference(spark, PAYLOADS_BY_OUTCOME[outcome])


def test_validation_of_fuzzed_payloads_matches_strict_parser(spark):
    rng = random.Random(9)
    seed_payloads = [
        payload
        for payloads in PAYLOADS_BY_OUTCOME.values()
        for payload in payloads
        if payload
    ] + PAYLOADS_BY_OUTCOME["valid"] * 5

    def mutate(payload):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", "", *'{}[]",:\\ \t0-1.eA/'])
                + payload[pos + rng.randint(0, 1) :]
            )
        return payload

    assert_validation_matches_reference(
        spark, [mutate(rng.choice(seed_payloads)) for _ in range(10_000)]
    )
