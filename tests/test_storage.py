"""Test that the warehouse exposes only published data and scratch storage uses the session's configured location."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom.session import settings_applied
from ledgerloom.sources.scratch import CHECKPOINT_SETTING, materialize, get_shared_dir
from ledgerloom.sources.warehouse import (
    TableNotFoundError,
    SchemaMismatchError,
    Warehouse,
)
from tests.support import collect_sorted_rows, table


def make_key_value_df(*rows):
    return table("key string, value int", rows)


def test_unpublished_draft_is_not_visible_to_readers(warehouse):
    warehouse.draft("t", make_key_value_df(("a", 1)))
    with pytest.raises(TableNotFoundError):
        warehouse.read("t")
    warehouse.replace("t", make_key_value_df(("b", 2)))
    warehouse.draft("t", make_key_value_df(("c", 3)))
    assert collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.root).read("t")
    ) == [("b", 2)]


def test_overwriting_table_from_itself_retains_previous_version(warehouse):
    first_load = warehouse.replace("t", make_key_value_df(("a", 1)))
    warehouse.replace("t", warehouse.read("t").selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_rows(warehouse.read("t")) == [("a", 2)]
    assert warehouse.retired_paths("t") == [warehouse.path_of(first_load)]
    assert collect_sorted_rows(warehouse.read_load(first_load)) == [("a", 1)]


def test_append_is_idempotent_per_load_id_even_after_compaction(warehouse):
    for load_id in ("monday", "monday", "tuesday"):
        warehouse.append("t", make_key_value_df((load_id, 1)), load_id)
    warehouse.compact("t")
    warehouse.append("t", make_key_value_df(("monday", 1)), "monday")
    assert collect_sorted_rows(warehouse.read("t")) == [("monday", 1), ("tuesday", 1)]
    assert len(warehouse.loads("t")) == 1


def test_append_rejects_schema_mismatch(warehouse):
    warehouse.replace("t", make_key_value_df(("a", 1)))
    with pytest.raises(SchemaMismatchError, match="value:int"):
        warehouse.append("t", make_key_value_df(("b", 2)).drop("value"))


def test_upsert_replaces_all_rows_with_matching_keys(warehouse):
    warehouse.upsert(
        "t", make_key_value_df(("a", 1), ("a", 2), ("b", 3), (None, 4)), ["key"]
    )
    warehouse.upsert("t", make_key_value_df(("a", 5), (None, 6)), ["key"])
    assert collect_sorted_rows(warehouse.read("t")) == [(None, 6), ("a", 5), ("b", 3)]
    assert warehouse.row_count("t") == 3


def test_repeated_upserts_trigger_auto_compaction(warehouse, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.warehouse.CHANGES_BEFORE_COMPACTION", 2)
    for batch in (1, 2, 3, 1):
        warehouse.upsert(
            "t", make_key_value_df(("a", batch)), ["key"], f"batch-{batch}"
        )
    assert [load.rows for load in warehouse.loads("t")] == [1]
    assert collect_sorted_rows(warehouse.read("t")) == [("a", 3)]


def test_partition_overwrite_preserves_other_partitions(warehouse):
    warehouse.replace(
        "t", make_key_value_df(("a", 1), ("a", 2), ("b", 3)), partition_by="key"
    )
    warehouse.replace_partitions("t", make_key_value_df(("a", 4)), "key")
    assert collect_sorted_rows(warehouse.read("t")) == [("a", 4), ("b", 3)]


def test_hashes_are_compressed_efficiently_unless_session_overrides_codec(
    spark, warehouse
):
    def measure_bytes_per_hash():
        load = warehouse.replace(
            "t",
            spark.range(5_000, numPartitions=1).selectExpr(
                "sha2(string(id), 256) AS key"
            ),
        )
        return (
            sum(
                file.stat().st_size
                for file in Path(warehouse.path_of(load)).glob("*.parquet")
            )
            / load.rows
        )

    assert measure_bytes_per_hash() < 40
    with settings_applied(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert measure_bytes_per_hash() > 60


def test_materialize_writes_to_shared_dir(spark):
    materialized = materialize(
        make_key_value_df(("a", 1), ("b", 2)), total="sum(value)"
    )
    assert (materialized.rows, materialized.totals) == (2, {"total": 3})
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert all(
        Path(uri.removeprefix("file:")).is_relative_to(shared_dir)
        for uri in materialized.frame.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(session)
