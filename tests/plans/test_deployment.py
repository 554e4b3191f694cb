"""Test the pipeline from training on selected features through serving, using small models."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from riskloom.features.matrix import feature_matrix, learn_own_categories
from riskloom.plans import run_history, scoring
from riskloom.sources.schemas import LOAN_TABLE_SCHEMAS
from riskloom.sources.tables import read_tables
from tests.support import TABLES, as_pandas, read_output_table, write_loan_table

PREDICTIVE_FEATURE = "occupation_type_gambler"


def copy_tables(source_dir, target_dir, names=TABLES):
    target_dir.mkdir(exist_ok=True)
    for name in names:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def rewrite_table(folder, name, transform):
    pq.write_table(
        transform(pq.read_table(f"{folder}/{name}.parquet")), f"{folder}/{name}.parquet"
    )


def set_value_where(table, column, mask, value):
    return table.set_column(
        table.column_names.index(column), column, pc.if_else(mask, value, table[column])
    )


def to_pandas_by_id(df):
    return as_pandas(df).set_index("sk_id_curr").sort_index()


@pytest.fixture
def data_dir(small_dir, tmp_path):
    """Copy the small dataset and inject an occupation that leaks the target, so its indicator is always selected."""
    folder = copy_tables(small_dir, tmp_path / "data")

    def inject_occupation(table):
        mask = np.arange(len(table)) % 3 > 0
        mask &= (
            table["target"].to_numpy() == 1 if "target" in table.column_names else True
        )
        return set_value_where(table, "occupation_type", mask, "Gambler")

    for name in ("application_train", "application_test"):
        rewrite_table(folder, name, inject_occupation)
    return folder


def test_learns_categories_only_from_history_rows_matching_applicants(spark, tmp_path):
    table_data = {
        "application_train": (["sk_id_curr", "code_gender"], [(1, "F")]),
        "bureau": (
            ["sk_id_bureau", "sk_id_curr", "credit_type"],
            [(10, 1, "own"), (11, 2, "other"), (12, None, "no")],
        ),
        "bureau_balance": (
            ["sk_id_bureau", "status"],
            [(10, "own"), (11, "other"), (13, "unknown")],
        ),
    }
    names = [name for name in LOAN_TABLE_SCHEMAS if name != "application_test"]
    for name in names:
        write_loan_table(tmp_path, name, *table_data.get(name, ([], [])))
    categories = learn_own_categories(read_tables(spark, str(tmp_path), names))
    assert (
        categories["bureau"]["credit_type"]
        == categories["bureau_balance"]["status"]
        == ["own"]
    )


def test_versions_without_definition_are_skipped_and_cannot_be_promoted(
    spark, tiny_dir, tmp_path, caplog
):
    folder = copy_tables(tiny_dir, tmp_path)
    scores_before = sorted(scoring.score_latest_versions(spark, folder).collect())
    versions = as_pandas(run_history.register_model_versions(spark, tiny_dir, folder))
    assert (
        sorted(scoring.score_latest_versions(spark, folder).collect()) == scores_before
    )
    assert "Passed over the latest version" in caplog.text

    new_version = versions[
        ~versions["run_id"].isin(
            read_output_table(tiny_dir, "model_registry")["run_id"]
        )
    ].iloc[0]
    with pytest.raises(ValueError, match="no stored weights or trees"):
        run_history.promote_model(
            spark, folder, new_version["model_name"], int(new_version["model_version"])
        )
