import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from riskloom.llm.jobs import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, get_executed_plan, run_sql

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    ranked_ids = [
        [member[3] for member in sorted(group, key=lambda member: member[:3])]
        for group in groups.values()
    ]
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_ids
        for rank, doc_id in enumerate(ids)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (4, "AB"),
        (5, "a\u00a0b"),
        (6, None),
        (7, " "),
        (None, "a\nb"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(result_df, *COLUMNS) == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (None, 2, 4, False),
    ]
    assert (
        result_df.filter("doc_id = 3").first().digest
        == hashlib.sha256(b"ab").hexdigest()
    )


@pytest.mark.parametrize(
    "digest",
    [lambda content: F.sha2(content, 256), lambda content: F.length(content) % 2],
)
def test_groups_by_content_across_salts_despite_hash_collisions(
    spark, many_tasks, digest
):
    rows = make_edge_case_rows() + [
        (100 + n, "hot" + " " * (n % 4) if n % 2 else f"t {n % 50}") for n in range(600)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows, 7), digest=digest, partitions_per_salt=2
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == reference_exact_dedup(rows)


def test_drop_duplicates_preserves_columns_and_keeps_one_row_per_group(spark):
    df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, "b"),
            (None, "c"),
            (None, "c"),
            (3, None),
            (3, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_tuples(deduped_df, "doc_id", "text")
    ] == [(1, "a"), (1, "b"), (3, ""), (None, "c")]


def test_empty_input_returns_no_groups(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql_with_single_scan_and_no_python_udfs(
    spark, small_dir, many_tasks
):
    assert_same_rows(
        exact_duplicate_groups(spark, small_dir).toArrow(),
        run_sql(EXACT_DUPLICATE_GROUPS_SQL, small_dir),
    )

    repartitioned_df = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(
        4
    )
    plan = get_executed_plan(
        find_exact_duplicates(repartitioned_df, partitions_per_salt=1)
    )
    assert (
        plan.count("FileScan") == 1
        and re.search(r"ReusedExchange .*salt", plan)
        and "Python" not in plan
    )
