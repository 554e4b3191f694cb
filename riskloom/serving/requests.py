"""Validate and parse request payloads of the form ``{"features": {"EXT_SOURCE_2": 0.41, ...}}``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numeric import DECIMAL_NUMBER_PATTERN
from riskloom.functions.sql_text import array_sql, let_sql, literal, struct_sql
from riskloom.operators.reshaping import expand_struct_once

VALID = "valid"
IS_VALID = f"outcome = '{VALID}'"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"

# When parsed as text, a JSON string loses its quotes and is indistinguishable from other tokens. Every string value
# (but not object keys) is therefore prefixed with a space first, since no other token starts with one.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'(?s)("{_STRING_BODY_PATTERN}"\s*+:)|(")({_STRING_BODY_PATTERN}"?)'
)
_MARKED_PAYLOAD_EXPR = (
    f"regexp_replace(payload, {literal(_KEY_OR_STRING_PATTERN)}, {literal('$1$2 $3')})"
)

# When parsed as text, a JSON number that overflows a double becomes "Infinity", including the quotes.
_NUMERIC_TEXT_PATTERN = rf'\A(?: *{DECIMAL_NUMBER_PATTERN} *| NaN|"-?Infinity")\z'


def with_validation_outcome(
    requests_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add ``outcome``, ``feature_count`` and ``members``, a map of feature name to numeric value.

    The outcome is the first that applies:

    - ``malformed_request``: the payload is not strict JSON, or is not an object with a ``features`` object;
    - ``non_numeric_value``: a value is not a number, a quoted decimal number or ``"NaN"``;
    - ``empty_features``;
    - ``unknown_features``: a key has no exact match in ``feature_names``;
    - ``missing_features``: one of ``feature_names`` is absent;
    - ``valid``.

    For duplicate keys, the last value is used. Invalid payloads never fail the job.
    """
    expected_keys_expr = array_sql(map(literal, feature_names))
    distinct_keys_expr = "array_distinct(map_keys(given))"
    last_values_expr = f"transform({distinct_keys_expr}, name -> {_last_value_for_key('given', 'name')})"
    deduplicated_expr = f"""IF(
        map_keys(given) = {expected_keys_expr} OR size({distinct_keys_expr}) = size(given),
        given,
        map_from_arrays({distinct_keys_expr}, {last_values_expr}))"""
    outcome_expr = f"""CASE
        WHEN members IS NULL THEN 'malformed_request'
        WHEN exists(map_values(members), number -> number IS NULL) THEN 'non_numeric_value'
        WHEN size(members) = 0 THEN 'empty_features'
        WHEN map_keys(members) = {expected_keys_expr} THEN '{VALID}'
        WHEN size(array_except(map_keys(members), {expected_keys_expr})) > 0 THEN 'unknown_features'
        WHEN size(members) < {len(feature_names)} THEN 'missing_features'
        ELSE '{VALID}' END"""
    members_expr = let_sql(
        "given",
        f"coalesce({_parse_numeric_features()}, {_parse_text_features()})",
        deduplicated_expr,
    )
    parsed_df = expand_struct_once(requests_df, struct_sql(members=members_expr))
    return expand_struct_once(
        parsed_df,
        struct_sql(outcome=outcome_expr, feature_count="array_size(map_keys(members))"),
    )


def with_feature_values(
    validated_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add ``feature_values``: a valid request's values in ``feature_names`` order, with NaN for missing values."""
    expected_keys_expr = array_sql(map(literal, feature_names))
    values_expr = f"IF(map_keys(members) = {expected_keys_expr}, map_values(members), transform({expected_keys_expr}, name -> members[name]))"
    return expand_struct_once(
        validated_df, struct_sql(feature_values=f"IF({IS_VALID}, {values_expr}, NULL)")
    )


def _parse_numeric_features() -> str:
    """Return SQL for the fast path: the features map if all values are unquoted numbers, otherwise null."""
    return _parse_features_as("payload", "double", accept="parsed.flaw IS NULL")


def _parse_text_features() -> str:
    """Return SQL that parses the features of any well-formed payload, with null for non-numeric values.

    This is several times slower than the fast path. A parse error in a well-formed payload indicates a duplicate
    ``features`` key of another type, in which case the last occurrence takes precedence.
    """
    last_features_expr = _last_value_for_key("get(again.parts, 1)", "'features'")
    reparsed_expr = _parse_wrapped_json("marked", "map<string, string>")
    last_is_object_expr = let_sql(
        "again",
        reparsed_expr,
        f"again.flaw IS NULL AND {last_features_expr} LIKE '{{%'",
    )
    text_features_expr = _parse_features_as(
        "marked", "string", accept=f"parsed.flaw IS NULL OR {last_is_object_expr}"
    )
    number_expr = f"""IF(text RLIKE {literal(_NUMERIC_TEXT_PATTERN)}, try_cast(btrim(text, '"') AS DOUBLE), NULL)"""
    return let_sql(
        "marked",
        _MARKED_PAYLOAD_EXPR,
        f"transform_values({text_features_expr}, (name, text) -> {number_expr})",
    )


def _parse_features_as(json_expr: str, value_type: str, accept: str) -> str:
    features_expr = "get(parsed.parts, 1).features"
    envelope_intact_expr = """size(parsed.parts) = 3
        AND get(parsed.parts, 0).seal = string(xxhash64(payload))
        AND get(parsed.parts, 2).seal = get(parsed.parts, 0).seal"""
    parsed_expr = _parse_wrapped_json(
        json_expr, f"struct<features: map<string, {value_type}>, seal: string>"
    )
    return let_sql(
        "parsed",
        parsed_expr,
        f"IF({features_expr} IS NOT NULL AND {envelope_intact_expr} AND ({accept}), {features_expr}, NULL)",
    )


def _parse_wrapped_json(json_expr: str, element_type: str) -> str:
    """Return SQL that parses the payload as the middle element of a three-element ``parts`` array.

    ``flaw`` is the corrupt record column, which is null unless parsing failed. Spark ignores anything after the first
    JSON value, so the payload is wrapped between two sentinels (``seal``) that contain its hash. Both sentinels are
    parsed at their expected positions only if the payload is exactly one JSON value.
    """
    sentinel_expr = """concat('{"seal":"', xxhash64(payload), '"}')"""
    envelope_expr = f"""concat('{{"parts":[', {sentinel_expr}, ',', {json_expr}, ',', {sentinel_expr}, ']}}')"""
    return f"from_json({envelope_expr}, 'parts array<{element_type}>, flaw string', {_STRICT_JSON_OPTIONS})"


def _last_value_for_key(map_expr: str, key_expr: str) -> str:
    """Return SQL for a key's last value. Spark keeps duplicate JSON keys, and its map lookup returns the first."""
    return f"try_element_at(filter(map_entries({map_expr}), entry -> entry.key = {key_expr}), -1).value"
