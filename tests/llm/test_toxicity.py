"""Tests for the toxicity classifier. The toxic terms are made up."""

import random

import numpy as np
import pandas as pd
import pytest

from riskloom.llm.ftrl import FtrlOptimizer, sigmoid
from riskloom.llm.jobs import HOLDOUT_CONDITION, fit_toxicity_model, toxicity_scores
from riskloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic_documents,
    sample_labelled_texts,
    train_toxicity_model,
    with_toxicity_score,
)
from riskloom.sources.tables import read_table, create_small_df
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import as_pandas, pairwise_auc


def examples(spark, rows, num_partitions=3):
    return create_small_df(spark, rows, "text string, toxic int").repartition(
        num_partitions
    )


def ordered_example(seed):
    """Generate a labelled example. Both classes use the same words and differ only in the order of one skip-gram."""
    is_toxic = random.Random(seed).random() < 0.3
    first, second = ("you", "blorg") if is_toxic else ("blorg", "you")
    return (
        f"{generate_text(-seed, 10)} {first} gap{seed} {second} {generate_text(seed + 10**6, 10)}",
        int(is_toxic),
    )


def test_ftrl_matches_hand_computed_updates_and_yields_sparse_weights():
    first_step_weight = 0.4 / 1.5
    gradient = sigmoid(first_step_weight) - 1
    norm = (0.25 + gradient**2) ** 0.5
    expected = (0.5 - gradient + (norm - 0.5) * first_step_weight - 0.1) / (1 + norm)
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.1, epochs=2)
    weights = optimizer.fit(
        [np.array([0, 1])], np.array([1]), np.array([1.0, 0.05, 1.0]), offset=0
    )
    assert weights.tolist() == [pytest.approx(expected), 0, 0]


def test_sharded_training_learns_skip_grams_regardless_of_partitioning(
    spark, many_tasks
):
    rows = list(map(ordered_example, range(1, 900)))
    model, retrained_model = (
        train_toxicity_model(examples(spark, rows, n), shard_bytes=40_000)
        for n in (2, 5)
    )
    assert (
        collect_sorted_tuples(model.to_table(spark))
        == collect_sorted_tuples(retrained_model.to_table(spark))
        and len(model.weights) < 200
    )
    reloaded_model = ToxicityModel.from_table(model.to_table(spark))
    scored_df = with_toxicity_score(
        examples(spark, list(map(ordered_example, range(1_000, 1_200)))), reloaded_model
    )
    assert scored_df.where("int(score >= 0.5) != toxic").count() == 0


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark):
    rows = [
        (
            generate_text(n, 20) + (" Blörg, snarf!" if n % 5 == 0 else ""),
            int(n % 5 == 0),
        )
        for n in range(500)
    ]
    model = train_toxicity_model(
        examples(spark, [*rows, *rows[:9], (None, 0), ("blörg", None)])
    )
    df = documents(
        spark,
        [*make_edge_case_rows(), (99, generate_text(1, 40_000) + " “BLÖRG” snarf")],
    )
    filtered_df = drop_toxic_documents(df, model)
    assert filtered_df.columns == df.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_rows(make_edge_case_rows())
    assert (
        with_toxicity_score(df, model).where("score BETWEEN 0 AND 1").count()
        == len(make_edge_case_rows()) + 1
    )


@pytest.mark.parametrize("rows", [[], [("fine", 0)], [(None, 0), ("", 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, rows):
    model = train_toxicity_model(examples(spark, rows))
    assert drop_toxic_documents(
        documents(spark, make_edge_case_rows()), model
    ).count() == len(make_edge_case_rows())
    assert with_toxicity_score(documents(spark, []), model).collect() == []


def test_sampling_cleans_labels_and_respects_max_examples(spark):
    documents_df = documents(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_small_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)],
        "doc_id bigint, toxic int",
    )
    assert collect_sorted_tuples(sample_labelled_texts(documents_df, labels_df)) == [
        ("a", 1),
        ("b", 0),
    ]
    assert sample_labelled_texts(documents_df, labels_df, max_examples=1).count() == 1


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir):
    documents_df = read_table(spark, tiny_dir, "documents")
    labels_df = read_table(spark, tiny_dir, "labels")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"IF({HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    assert (
        fit_toxicity_model(documents_df, labels_df).weights.tolist()
        == fit_toxicity_model(documents_df, flipped_labels_df).weights.tolist()
    )


def test_job_is_accurate_on_holdout_set(spark, large_dir):
    scored_pdf = as_pandas(toxicity_scores(spark, large_dir)).merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    holdout_pdf = scored_pdf[scored_pdf["held_out"]]
    positive_rate_by_label = holdout_pdf.groupby("toxic")["predicted"].mean()
    assert (
        pairwise_auc(holdout_pdf["toxic"], holdout_pdf["score"]) > 0.97
        and positive_rate_by_label[1] > 0.85
        and positive_rate_by_label[0] < 0.01
    )
