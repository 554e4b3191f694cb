import math

import pytest

from riskloom.functions.metrics import MisclassificationCosts, metric
from riskloom.functions.names import (
    deduplicate_names,
    model_key,
    safe_name,
    safe_name_sql,
)
from riskloom.functions.numeric import finite, parse_number, positive_part, ratio
from riskloom.functions.sql_text import literal, quoted
from riskloom.session import session_settings
from riskloom.sources.tables import create_small_df

INF, NAN = math.inf, math.nan


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_never_raises_and_preserves_sign_of_infinity(spark, ansi):
    rows = [
        (5, 0),
        (-5, 0),
        (5, -0.0),
        (0, 0),
        (None, 0),
        (NAN, 2),
        (1, NAN),
        (1, None),
        (1, 4),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, ratio("a", "b"), rows, "a double, b double")
    assert actual == [INF, -INF, INF, None, None, None, None, None, 0.25]


def test_positive_part_and_finite_handle_missing_values(spark):
    rows = [(3,), (-2,), (None,), (NAN,), (-INF,)]
    assert evaluate(spark, positive_part("x"), rows, "x double") == [3, 0, 0, 0, 0]
    assert evaluate(spark, finite("x"), rows, "x double") == [3, -2, None, None, None]


def test_parse_number_accepts_only_decimal_strings_and_infinity(spark):
    valid = {
        " 1": 1,
        "2.0 ": 2,
        "-.5e1": -5,
        "+3.": 3,
        "INF": INF,
        "-Infinity": -INF,
        "1e999": INF,
    }
    invalid = ["", "C", "NaN", "1,5", "1d", "0x1p3", "1\n", "\t1", "١", ".", "1e", None]
    actual = evaluate(
        spark, parse_number("x"), [(text,) for text in [*valid, *invalid]], "x string"
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "a\\b",
        "${spark.app.name}",
        "line\nbreak",
        "\\%_",
        "物😀",
        -(2**63),
        0.1 + 0.2,
        -1e-300,
        -INF,
        True,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).columns == [
        "a.b `c`"
    ]


def test_safe_name_matches_in_python_and_sql(spark):
    names = ["a b,c", "Café", "Café", "物流_1", "x😀y", "½-²", ""]
    expected = ["a_b_c", "Cafe_", "Café", "物流_1", "x_y", "½_²", ""]
    assert list(map(safe_name, names)) == list(map(safe_name, expected)) == expected
    assert (
        evaluate(spark, safe_name_sql("x"), [(name,) for name in names], "x string")
        == expected
    )


def test_deduplicate_names_ignores_case_and_avoids_existing_names():
    assert deduplicate_names(["a", "A", "a_2", "b"], taken=["B"]) == [
        "a",
        "A_2",
        "a_2_2",
        "b_2",
    ]


def test_model_key_preserves_parent_and_normalizes_model_name(spark):
    actual = evaluate(
        spark,
        model_key("parent", "model"),
        [("Run A", "Forêt  Élaguée")],
        "parent string, model string",
    )
    assert actual == ["Run A_forêt__élaguée"]


@pytest.mark.parametrize(
    "counts, expected",
    [
        (
            (6, 2, 1, 1),
            {
                "custom_cost": 1.2,
                "accuracy": 0.7,
                "roc_auc": 0.625,
                "aucpr": 7 / 15,
                "fbeta": 5 / 11,
            },
        ),
        (
            (8, 0, 2, 0),
            {"precision": 0, "f1": 0, "roc_auc": 0.5, "aucpr": 0.6, "specificity": 1},
        ),
        (
            (5, 0, 0, 0),
            {"recall": 0, "fbeta": 0, "roc_auc": None, "aucpr": None, "custom_cost": 0},
        ),
        (
            (6 * 10**11, 2 * 10**11, 10**11, 10**11),
            {"roc_auc": 0.625, "custom_cost": 1.2},
        ),
    ],
)
def test_metrics_from_confusion_counts(spark, counts, expected):
    df = create_small_df(spark, [counts], "tn bigint, fp bigint, fn bigint, tp bigint")
    assert dict(
        zip(expected, df.selectExpr(*map(metric, expected)).first())
    ) == pytest.approx(expected)


def test_misclassification_costs_affect_custom_cost_and_fbeta(spark):
    df = create_small_df(spark, [(6, 2, 1, 1)], "tn int, fp int, fn int, tp int")
    costs = MisclassificationCosts(2, 3, 1)
    assert df.selectExpr(
        metric("custom_cost", costs), metric("fbeta", costs)
    ).first() == (0.7, 0.4)
    with pytest.raises(ValueError, match="Unknown metric"):
        metric("luck")
