from pathlib import Path

import pytest

from barolake import scratch
from barolake.operators import components
from barolake.operators.components import replace_with_parents, find_roots
from barolake.scratch import BROADCAST_LIMIT_BYTES, ensure_checkpoint_dir, staged, store


def local_files(df) -> list[Path]:
    return [Path(file.removeprefix("file:")) for file in df.inputFiles()]


def count_broadcast_joins(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_store_uses_checkpoint_dir_and_staged_cleans_up_on_exit(spark):
    assert all(
        ensure_checkpoint_dir(spark) in file
        for file in store(spark.range(3)).rows.inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        file = local_files(staged_df)[0]
        assert file.exists()
    assert not file.parent.exists()


def test_broadcast_limit_applies_to_uncompressed_size(spark):
    table = store(
        spark.range(BROADCAST_LIMIT_BYTES // 1000).selectExpr("repeat('x', 1000) text")
    )
    assert sum(file.stat().st_size for file in local_files(table.rows)) < 2**20
    assert not table.fits_broadcast
    assert store(table.rows.limit(1000)).fits_broadcast


def test_checkpoint_dir_falls_back_to_local_warehouse_only_in_local_mode(
    spark, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": "file:/warehouse"}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: "")
    assert ensure_checkpoint_dir(spark) == "file:/warehouse/scratch"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark)


def test_find_roots_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.rglob("barolake-*"))
    roots = find_roots(
        spark.createDataFrame([(1, 9), (2, 9), (2, 8), (3, 8)], "a int, b int")
    )
    assert sorted(roots.rows.collect()) == [(2, 1), (3, 1), (8, 1), (9, 1)]
    assert set(checkpoint_dir.rglob("barolake-*")) - existing_dirs == {
        local_files(roots.rows)[0].parent
    }


def test_forest_size_estimate_includes_hash_table_overhead(spark, monkeypatch):
    star_edges_df = spark.range(1, 100).selectExpr("id AS node", "0L AS parent")
    monkeypatch.setattr(
        scratch, "BROADCAST_LIMIT_BYTES", 2 * store(star_edges_df).measure()
    )
    forest = find_roots(star_edges_df)
    assert not forest.fits_broadcast
    assert (
        count_broadcast_joins(replace_with_parents(spark.range(3), "id", forest)) == 0
    )


def test_joins_in_one_iteration_share_broadcast_limit(spark, monkeypatch):
    chain_edges_df = spark.range(40).selectExpr("id + 1 AS node", "id AS parent")
    broadcast_join_counts = []

    def count_and_store(df):
        broadcast_join_counts.append(count_broadcast_joins(df))
        return store(df)

    monkeypatch.setattr(
        scratch, "BROADCAST_LIMIT_BYTES", 2 * find_roots(chain_edges_df).measure()
    )
    monkeypatch.setattr(components, "store", count_and_store)
    assert sorted(find_roots(chain_edges_df).rows.collect()) == [
        (node, 0) for node in range(1, 41)
    ]
    assert max(broadcast_join_counts) == 2
