"""Tests for the ORC materialization of the wide table used in feature selection."""

import numpy as np
from riskloom.sources.tables import create_small_df
from riskloom.workspace import materialize_orc

VALUES = [0.1, 5e-324, -1.7976931348623157e308, 0.0, np.inf, -np.inf, np.nan, None]


def test_materialize_orc_preserves_special_values_and_duplicates_and_handles_empty_input(
    spark,
):
    df = create_small_df(spark, zip(VALUES * 2), "value double")
    assert sorted(repr(row.value) for row in materialize_orc(df).collect()) == sorted(
        map(repr, VALUES * 2)
    )
    empty_df = materialize_orc(df.limit(0))
    assert empty_df.dtypes == df.dtypes and empty_df.isEmpty()
