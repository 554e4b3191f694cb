"""Streaming tests: each job ingests shuffled rows in three micro-batches and replays the second after a simulated crash."""

import numpy as np
import pyarrow.parquet as pq

from riskloom.plans import scoring, streams
from riskloom.plans.sql import load_query
from riskloom.serving.responses import read_responses
from riskloom.streaming.outcomes import start_outcome_counts
from tests.support import assert_same_rows, run_sql


def run_with_simulated_crash(spark, job, table_path, tmp_path, **job_kwargs):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    table = pq.read_table(table_path)
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(12).permutation(len(table)), 3)
    ):
        pq.write_table(table.take(row_indices), input_dir / f"{batch_id}.parquet")
        result_df = job(spark, str(input_dir), str(output_dir), **job_kwargs)
        if batch_id == 1:
            # Simulate a crash after the batch is written but before it is committed to the checkpoint.
            for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
                commit_file.unlink()
    return result_df.toArrow()


def test_stream_scoring_is_exactly_once_and_matches_batch(spark, rough_dir, tmp_path):
    requests_path = f"{rough_dir}/scoring_requests.parquet"
    result = run_with_simulated_crash(
        spark, streams.stream_scoring, requests_path, tmp_path, registry_dir=rough_dir
    )
    assert_same_rows(result, run_sql(load_query("request_decisions"), rough_dir))
    scoring.score_requests(spark, rough_dir, str(tmp_path / "batch"))
    stream_rows, batch_rows = (
        sorted(read_responses(spark, str(tmp_path / name)).collect())
        for name in ("output", "batch")
    )
    assert stream_rows == batch_rows


def test_hourly_outcomes_count_late_and_duplicate_requests(spark, rough_dir, tmp_path):
    requests_path = f"{rough_dir}/scoring_requests.parquet"
    result = run_with_simulated_crash(
        spark,
        streams.stream_request_outcomes,
        requests_path,
        tmp_path,
        registry_dir=rough_dir,
    )
    assert_same_rows(result, run_sql(load_query("hourly_request_outcomes"), rough_dir))


def test_streaming_installment_features_match_batch(spark, rough_dir, tmp_path):
    payments_path = f"{rough_dir}/installments_payments.parquet"
    result = run_with_simulated_crash(
        spark, streams.stream_installment_features, payments_path, tmp_path
    )
    assert_same_rows(result, run_sql(load_query("installment_features"), rough_dir))


def test_outcome_counts_reuse_exchange_and_restore_session_config(
    spark, rough_dir, tmp_path, capsys
):
    query = start_outcome_counts(
        spark, f"{rough_dir}/scoring_requests.parquet", ["A"], str(tmp_path)
    )
    query.awaitTermination()
    query.explain()
    assert "ReusedExchange" in capsys.readouterr().out
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
