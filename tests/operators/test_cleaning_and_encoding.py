import math

import pytest

from riskloom.operators import cleaning, encoding
from riskloom.operators.encoding import CategoryEncoding
from riskloom.operators.preprocessing import (
    NO_FOLD,
    FeatureScaling,
    fit_fill_values,
    fit_fold_preprocessing,
    fit_preprocessing,
    scaled_columns_sql,
    standardise,
)
from riskloom.sources.tables import create_small_df

INF, NAN = math.inf, math.nan


def test_keeps_constant_column_with_missing_values(spark):
    rows = [(1, NAN, 5, 5, "", "a"), (2, None, 5, NAN, "", "A")]
    df = create_small_df(
        spark,
        rows,
        "id int, empty double, constant int, gappy double, blank string, cased string",
    )
    pruned_df, outcomes = cleaning.drop_degenerate_columns(df, protect=["constant"])
    assert list(outcomes.values()) == [
        "kept",
        "empty",
        "constant",
        "kept",
        "constant",
        "kept",
    ]
    assert pruned_df.columns == ["id", "constant", "gappy", "cased"]


def test_sentinels_and_infinities_become_null(spark):
    df = create_small_df(
        spark, [(99, INF), (None, -INF), (3, 1.5)], "days int, share double"
    )
    cleaned_df = cleaning.infinity_to_null(
        cleaning.sentinel_to_null(df, ["days"], 99, flag=True)
    )
    assert cleaned_df.collect() == [(None, None, 1), (None, None, 0), (3, 1.5, 0)]


def test_column_names_are_sanitised_and_unique(spark):
    assert cleaning.sanitise_column_names(
        spark.sql("SELECT 1 `a b`, 2 `A.b`, 3 c")
    ).columns == ["a_b", "A_b_2", "c"]


@pytest.fixture(scope="module")
def answers(spark):
    rows = [
        (1, "Y", "Y", "Y", "Not stated"),
        (2, "N", "N", None, "not-stated"),
        (3, "Y", None, None, "it's ${x}"),
    ]
    return create_small_df(
        spark, rows, "id int, two string, three string, gappy string, odd string"
    )


def test_null_counts_as_a_category_when_choosing_encoding(spark, answers):
    encoder = CategoryEncoding.fit(answers)
    assert encoder.apply(answers).toArrow().to_pydict() == {
        "id": [1, 2, 3],
        "two": [1, 0, 1],
        "gappy": [0, 1, 1],
        "three_n": [0, 1, 0],
        "three_y": [1, 0, 0],
        "odd_not_stated": [1, 0, 0],
        "odd_it_s___x_": [0, 0, 1],
        "odd_not_stated_2": [0, 1, 0],
    }
    assert (
        "odd",
        "one_hot",
        "odd_not-stated",
        "odd_not_stated_2",
    ) in encoder.name_table(spark).collect()


def test_unseen_categories_encode_as_zero(spark, answers):
    unseen_df = create_small_df(
        spark, [(4, "?", "?", "?", "?")], answers.schema.toDDL()
    )
    assert CategoryEncoding.fit(answers).apply(unseen_df).collect() == [
        (4, 0, 0, 0, 0, 0, 0, 0)
    ]


def test_encoding_is_a_noop_without_string_columns(spark):
    assert CategoryEncoding.fit(spark.range(2)).apply(spark.range(2)).collect() == [
        (0,),
        (1,),
    ]


def test_high_cardinality_column_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="categories to encode"):
        CategoryEncoding.fit(
            spark.range(encoding.MAX_CATEGORIES + 1).selectExpr("string(id) AS remark")
        )


@pytest.mark.parametrize(
    "strategy, fills",
    [
        ("mean", (4, None)),
        ("median", (2.5, None)),
        ("most_frequent", (1, None)),
        ("constant", (0, 0)),
    ],
)
def test_fill_values_for_each_imputation_strategy(spark, strategy, fills):
    df = create_small_df(
        spark,
        [(x, None) for x in (10, 3, 2, 1, None, NAN, INF)],
        "x double, empty double",
    )
    assert fit_fill_values(df, ["x", "empty"], strategy) == dict(
        zip(["x", "empty"], fills)
    )


def test_standardise_uses_population_stddev_and_only_centres_constant_columns(spark):
    schema = "x double, constant double, empty double"
    train_df = create_small_df(
        spark, [(1, 0.11, None), (3, 0.11, None), (None, 0.11, None)] * 7, schema
    ).repartition(4)
    df = create_small_df(spark, [(1, 0.11, None), (NAN, 1.11, 5)], schema)
    assert standardise(df, df.columns, train_df).collect() == [
        pytest.approx((-1, 0, None)),
        (None, 1, None),
    ]


def test_fold_preprocessing_is_fitted_without_held_out_rows(spark, many_tasks):
    rows = [(1, 1, None), (1, None, None), (2, 3, None), (2, None, None), (3, 1000, 4)]
    df = create_small_df(spark, rows, "fold int, x double, rare double")
    scalings_by_fold = fit_fold_preprocessing(df, ["x", "rare"], [NO_FOLD, 3])
    assert scalings_by_fold[3] == (
        FeatureScaling("x", 2, 2, 0.70710678119),
        FeatureScaling("rare"),
    )
    assert scalings_by_fold[NO_FOLD][1] == FeatureScaling("rare", 4, 4, 1)
    assert (
        scalings_by_fold[NO_FOLD][0].fill == fit_preprocessing(df, ["x"])[0].fill == 3
    )
    scaled = [
        row[0]
        for row in df.selectExpr(scaled_columns_sql(scalings_by_fold[3])).collect()
    ]
    assert scaled[1] == [0, 0] and scaled[4] == [998 / 0.70710678119, 0]


def test_fitted_scaling_is_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        *[f"sin(id) * {10**power} + sqrt(id) AS x{power}" for power in range(6)]
    )
    assert fit_preprocessing(df.coalesce(1), df.columns) == fit_preprocessing(
        df.repartition(7), df.columns
    )
