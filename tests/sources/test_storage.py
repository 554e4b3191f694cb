from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from riskloom.parallel import map_concurrently
from riskloom.sources import files, keyed_table
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import (
    collect_at_most,
    read_table,
    create_small_df,
    write_table,
)
from riskloom.workspace import resolve_output_folder, get_shared_folder


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key int, value string").coalesce(1)


def test_write_table_overwrites_existing_table(spark, tmp_path):
    write_table(make_key_value_df(spark, (1, "old")), str(tmp_path), "notes")
    assert write_table(
        make_key_value_df(spark, (2, "new")), str(tmp_path), "notes"
    ).collect() == [(2, "new")]
    assert read_table(spark, str(tmp_path), "notes").collect() == [(2, "new")]


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_upserts_keep_latest_row_per_key_across_replays_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], upserts_per_snapshot=1)
    assert not table.exists()
    table.upsert(make_key_value_df(spark, (1, "a"), (2, "a"), (None, "a")))
    table.upsert(make_key_value_df(spark, (2, "b"), (None, None)))
    table.upsert(make_key_value_df(spark, (3, "c")), number=2)
    table.upsert(make_key_value_df(spark, (3, "c")), number=2)
    table.upsert(make_key_value_df(spark, (1, "d")))
    assert dict(table.read().collect()) == {1: "d", 2: "b", 3: "c", None: None}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0000000002-snapshot",
        "0000000003-changes",
    }


def test_uncommitted_upsert_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, (1, "a")))
    table.upsert(make_key_value_df(spark, (1, "half written"), (9, "half written")))
    (tmp_path / "0000000" / "0000000001-changes" / "_SUCCESS").unlink()
    assert table.read().collect() == [(1, "a")]
    table.upsert(make_key_value_df(spark, (2, "b")))
    assert dict(table.read().collect()) == {1: "a", 2: "b"}


def test_version_directories_before_latest_snapshot_are_not_listed(
    spark, tmp_path, monkeypatch
):
    make_key_value_df(spark, (0, "unshelved"), (1, "unshelved")).write.parquet(
        str(tmp_path / "0000000998-changes")
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], upserts_per_snapshot=1)
    table.upsert(make_key_value_df(spark, (1, "a")))
    table.upsert(make_key_value_df(spark, (2, "b")))
    table.upsert(make_key_value_df(spark, (2, "c")), number=5_000)
    monkeypatch.setattr(
        keyed_table, "names_in", listing_spy := Mock(wraps=files.names_in)
    )
    assert dict(table.read().collect()) == {0: "unshelved", 1: "a", 2: "c"}
    assert [
        call.args[1].removeprefix(str(tmp_path)) for call in listing_spy.mock_calls
    ] == ["", "/0000005", "/0000001"]


def test_default_output_folders_are_unique_and_under_shared_folder(spark):
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first != second and spark.conf.get("spark.checkpoint.dir") in first
    assert first.rsplit("/", 1)[0] == second.rsplit("/", 1)[0]
    assert resolve_output_folder(spark, "chosen", "job") == "chosen"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    context = spark.sparkContext
    context.setLocalProperty("owner", "risk team")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("owner")), range(20)
    )
    assert results == [(n, "risk team") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
