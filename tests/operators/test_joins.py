from collections import Counter

import pytest

from riskloom.operators.joins import (
    join_lookup,
    join_pruned_lookup,
    join_salted_lookup,
    prefilter_by_key_bitmap,
)
from riskloom.operators.reshaping import aggregate
from riskloom.session import session_settings
from riskloom.sources.tables import create_small_df
from tests.support import get_executed_plan


@pytest.fixture
def lookup(spark):
    return aggregate(spark.range(50_000).toDF("key"), ["key"], "sum(2 * key) AS twice")


def test_aqe_splits_skewed_partition_with_aggregated_lookup(spark, many_tasks, lookup):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 2 = 0, 1, id) AS key", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed_df, lookup, ["key"]).selectExpr(
                "max(payload)", "sum(twice)"
            )
        )


def test_salted_join_spreads_duplicate_rows_across_partitions_without_data_loss(
    spark, many_tasks, lookup
):
    skewed_df = spark.range(0, 60_000, 1, 30).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id > 100 THEN id END AS key"
    )
    joined_rows = (
        join_salted_lookup(skewed_df, lookup, "key")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row[:2] for row in joined_rows) == Counter(
        skewed_df.join(lookup, "key", "left").collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 4


@pytest.mark.parametrize("limit, broadcast", [(2, True), (1, False)])
def test_pruned_lookup_is_broadcast_only_within_row_limit(
    spark, many_tasks, limit, broadcast
):
    df = create_small_df(spark, [(1,), (1,), (2,), (-1,)], "id bigint")
    joined_df = join_pruned_lookup(
        df, spark.range(1000).selectExpr("id", "2 * id AS twice"), ["id"], limit
    )
    assert sorted(joined_df.collect()) == [(-1, None), (1, 2), (1, 2), (2, 4)]
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast


@pytest.mark.parametrize("words, most_rows", [(1_000_000, 101), (16, 1_500)])
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(
    spark, many_tasks, words, most_rows
):
    filtered_df = prefilter_by_key_bitmap(
        spark.range(10_000), spark.range(0, 10_000, 100), "id", words
    )
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(0, 10_000, 100)) and len(retained_ids) <= most_rows
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
