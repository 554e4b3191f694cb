"""Test the tables and files that jobs write to their output folders."""

import json

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from riskloom.plans import cleaning, exploration, feature_building, ingestion, scoring
from riskloom.sources.schemas import LOAN_TABLE_SCHEMAS
from tests.support import as_pandas, read_output_table


def test_csv_ingestion_round_trips_loan_tables(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau_balance"):
        ingestion.ingest_loan_files(spark, str(tmp_path))
    for name in LOAN_TABLE_SCHEMAS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        pyarrow.csv.write_csv(
            table.rename_columns([*map(str.upper, table.column_names)]),
            tmp_path / f"{name.upper()}.csv",
        )
    report = as_pandas(
        ingestion.ingest_loan_files(spark, str(tmp_path), str(tmp_path / "tables"))
    )
    for name in LOAN_TABLE_SCHEMAS:
        expected = read_output_table(tiny_dir, name).replace({"": None, "N/A": None})
        pd.testing.assert_frame_equal(
            read_output_table(tmp_path / "tables", name), expected, check_exact=True
        )
        assert list(report.loc[report["table_name"] == name, "null_count"]) == list(
            expected.isna().sum()
        )


def test_drop_degenerate_columns_preserves_all_rows(spark, tiny_dir, tmp_path):
    report = as_pandas(cleaning.drop_degenerate_columns(spark, tiny_dir, str(tmp_path)))
    for name, kept_columns in report[report["outcome"] == "kept"].groupby("table_name")[
        "column_name"
    ]:
        pd.testing.assert_frame_equal(
            read_output_table(tmp_path, name),
            read_output_table(tiny_dir, name)[list(kept_columns)],
        )


def test_drop_degenerate_columns_refuses_to_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="other than the input"):
        cleaning.drop_degenerate_columns(spark, str(tmp_path), f"file:{tmp_path}/")


def test_feature_matrix_is_written_without_sparse_features(spark, tiny_dir, tmp_path):
    report = as_pandas(cleaning.drop_sparse_columns(spark, tiny_dir, str(tmp_path)))
    missing_counts = (
        read_output_table(tmp_path, "well_filled_features")
        .drop(columns=["sk_id_curr", "target"])
        .isna()
        .sum()
    )
    assert (
        missing_counts.to_dict()
        == report[report["kept"]].set_index("feature")["missing_count"].to_dict()
    )


def test_feature_matrix_is_written_without_infinities(spark, small_dir, tmp_path):
    report = as_pandas(
        cleaning.infinity_cleanup(spark, small_dir, str(tmp_path))
    ).set_index("feature")
    table = read_output_table(tmp_path, "finite_features").drop(
        columns=["sk_id_curr", "target"]
    )
    assert report["infinite_count"].any() and not np.isinf(table).any(axis=None)
    assert table.isna().sum().to_dict() == report["missing_count"].to_dict()


def test_each_encoded_name_maps_to_a_distinct_column(spark, small_dir, tmp_path):
    encoded = as_pandas(cleaning.encode_categoricals(spark, small_dir, str(tmp_path)))
    table = read_output_table(tmp_path, "encoded_applications")
    name_mapping = read_output_table(tmp_path, "encoded_names")
    totals = dict(
        zip(name_mapping["encoded_name"], table[name_mapping["stored_name"]].sum())
    )
    assert totals == encoded.groupby("encoded_name")["encoded_value"].sum().to_dict()


def test_application_features_are_written_encoded_without_degenerate_columns(
    spark, small_dir, tmp_path
):
    result_df = feature_building.application_features(spark, small_dir, str(tmp_path))
    table = read_output_table(tmp_path, "application_features")
    assert set(result_df.columns) - set(table.columns) == {"flag_mobil", "legacy_score"}
    assert (
        len(table) == result_df.count()
        and "code_gender_f" in table
        and table.select_dtypes("object").empty
    )


@pytest.mark.parametrize(
    "job, prefix",
    [
        (feature_building.pos_cash_features, "pos"),
        (feature_building.credit_card_features, "cc"),
    ],
)
def test_written_rollups_have_a_share_column_per_status(
    spark, small_dir, tmp_path, job, prefix
):
    job(spark, small_dir, str(tmp_path))
    balances = read_output_table(small_dir, job.__name__.replace("features", "balance"))
    table = (
        read_output_table(tmp_path, job.__name__).set_index("sk_id_curr").sort_index()
    )
    for status in balances["name_contract_status"].dropna().unique():
        shares = (
            (balances["name_contract_status"] == status)
            .groupby(balances["sk_id_curr"])
            .mean()
        )
        np.testing.assert_allclose(
            table[
                f"{prefix}_name_contract_status_{status.lower().replace(' ', '_')}_mean"
            ],
            shares,
        )


def test_rejected_requests_are_written_to_separate_partition_with_payload(
    spark, small_dir, tmp_path
):
    scoring.validate_requests(spark, small_dir, str(tmp_path))
    scoring.parse_requests(spark, small_dir, str(tmp_path))
    folder = tmp_path / "validated_requests.parquet"
    valid = pd.read_parquet(folder / "verdict=valid")
    rejected = pd.read_parquet(folder / "verdict=rejected")
    assert set(valid["outcome"]) == {"valid"} and "valid" not in set(
        rejected["outcome"]
    )
    payloads = [
        requests.set_index("request_id")["payload"].to_dict()
        for requests in (
            valid,
            rejected,
            read_output_table(small_dir, "scoring_requests"),
        )
    ]
    assert payloads[0] | payloads[1] == payloads[2]
    assert read_output_table(tmp_path, "parsed_requests").shape == (len(valid), 51)


def test_responses_are_nested_json(spark, tiny_dir, tmp_path):
    scored_by_id = {
        row.request_id: row
        for row in scoring.score_requests(spark, tiny_dir, str(tmp_path)).collect()
    }
    responses = [
        json.loads(line)
        for part in tmp_path.glob("responses/*.json")
        for line in part.read_text().splitlines()
    ]
    assert len(responses) + len(
        read_output_table(tmp_path, "rejected_requests")
    ) == len(scored_by_id)
    for response in responses:
        expected = scored_by_id[response["request_id"]]
        assert (response["prediction"], response["predicted_class"]) == (
            expected.prediction,
            expected.predicted_class,
        )
        assert response["probabilities"] == {
            name: expected[name] for name in ("class_0", "class_1")
        }
        assert response["shap_values"] == {
            name: expected[name] for name in ("base_value", "shap_values", "input_data")
        }


def test_exploration_report_lists_metrics_for_each_written_section(
    spark, rough_dir, tmp_path
):
    report = as_pandas(
        exploration.application_exploration_report(spark, rough_dir, str(tmp_path))
    )
    metrics = report.set_index(
        ["section", "subject", "measure"], verify_integrity=True
    )["value"]
    assert report["section"].nunique() == 8
    assert {"report", *report["section"]} == {path.stem for path in tmp_path.iterdir()}
    assert (
        metrics["class_balance", "1", "row_count"]
        == read_output_table(rough_dir, "application_train")["target"].sum()
    )
