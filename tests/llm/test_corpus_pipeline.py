"""End-to-end tests for the corpus pipeline. The toxic terms are made up."""

import corpus_pipeline
from riskloom.sources.tables import read_table, create_small_df, write_table
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def run(spark, folder, rows, labels):
    documents_df = write_table(documents(spark, rows), str(folder), "documents")
    write_table(
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
        str(folder),
        "labels",
    )
    packed_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_dfs = [
        read_table(spark, str(folder / "out"), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    return (
        *[collect_sorted_tuples(stage_df, "doc_id", "text") for stage_df in stage_dfs],
        packed_df,
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(100 + n, generate_text(100 + n, 60)) for n in range(300)]
    toxic = [(500 + n, f"blorg {generate_text(500 + n, 60)} snarf") for n in range(60)]
    exact_duplicate = (700, clean[0][1].replace(" ", ""))
    near_duplicate = (701, clean[1][1] + " and more")
    labels = [(doc_id, 0) for doc_id, _ in clean[:200]] + [
        (doc_id, 1) for doc_id, _ in toxic[:40]
    ]
    non_toxic = [*make_edge_case_rows(), *clean, exact_duplicate, near_duplicate]

    after_toxicity, after_exact_dedup, after_near_dedup, packed_df = run(
        spark, tmp_path, non_toxic + toxic, labels
    )
    assert after_toxicity == sort_rows(non_toxic)
    assert after_exact_dedup == sort_rows(
        set(non_toxic) - {exact_duplicate, (0, None), (1, ""), (2, " "), (None, None)}
    )
    assert after_near_dedup == sort_rows(set(after_exact_dedup) - {near_duplicate})
    assert collect_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == sort_rows(
        row[:1] for row in after_near_dedup
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    *stage_rows, packed_df = run(spark, tmp_path, [], [])
    assert stage_rows == [[], [], []] and packed_df.collect() == []
