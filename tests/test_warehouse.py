"""Tests for warehouse tables: overwrites, catalog recovery and crash-safe upserts."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import isnull, lit

from tests.support import data_files, make_df, local_path, stopping, sorted_tuples
from wellmart.sources.scratch import materialize, get_shared_folder
from wellmart.sources.storage import StoragePath
from wellmart.sources.upsert import UpsertTable
from wellmart.sources.versions import VersionedTable
from wellmart.sources.warehouse import Warehouse

COLUMNS = ("id", "part", "value")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "id string, part bigint, value bigint", values
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse root with an empty catalog, simulating an application restart."""
    return Warehouse(warehouse.spark, warehouse.root, f"later_{warehouse.prefix}")


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize(
    "content", [[("b", None, 2), ("c", 10**15, 3)], []], ids=["rows", "none"]
)
def test_table_is_fully_overwritten_and_readable_after_restart(
    warehouse, rows, partition_by, content
):
    warehouse.write("marts.t", rows(("a", 1, 1)), partition_by)
    assert (
        sorted_tuples(warehouse.write("marts.t", rows(*content), partition_by))
        == content
    )
    actual = reopen_warehouse(warehouse).read("marts.t").select(*COLUMNS)
    assert (actual.dtypes, sorted_tuples(actual)) == (rows().dtypes, content)


def test_overwriting_attached_table_preserves_external_files(
    spark, warehouse, rows, tmp_path
):
    path = str(tmp_path / "it's theirs")
    rows(("a", 1, 1)).write.parquet(path)
    warehouse.attach("raw.t", path)
    assert warehouse.read("raw.t").count() == 1
    warehouse.write("raw.t", rows())
    assert spark.read.parquet(path).count() == 1


def test_write_rejects_folder_not_created_by_a_warehouse(warehouse, rows):
    external_file = local_path(warehouse.location("raw.t")) / "only_copy.csv"
    external_file.parent.mkdir(parents=True)
    external_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="no warehouse layer"):
        warehouse.write("raw.t", rows())
    assert external_file.read_text() == "keep me"


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, rows):
    warehouse.write("raw.other", rows())
    rows(("a", 1, 1)).write.saveAsTable(warehouse.name("raw.t"))
    with pytest.raises(FileExistsError, match="no warehouse table"):
        warehouse.write("raw.t", rows())
    with pytest.raises(FileExistsError, match="no warehouse table"):
        warehouse.attach("raw.t", warehouse.location("raw.other"))
    assert spark.table(warehouse.name("raw.t")).count() == 1


@pytest.mark.parametrize("relation", ["t", "raw.../t", "raw.t; DROP", "raw."])
def test_write_rejects_malformed_or_unsafe_relation_names(warehouse, rows, relation):
    with pytest.raises(ValueError, match="layer.name"):
        warehouse.write(relation, rows())


def test_publish_view_error_names_missing_source(warehouse):
    with pytest.raises(LookupError, match="raw.absent"):
        warehouse.publish_view("marts.v", "SELECT * FROM {source}", source="raw.absent")


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_upsert_rewrites_only_affected_partitions(warehouse, rows):
    table = UpsertTable(warehouse, "marts.t", ("id", "part"), "part")
    table.create(
        rows(("a", 1, 1), ("b", 1, 1), ("a", 2, 1), ("a", 3, 1), (None, None, 1))
    )
    unaffected_files = data_files(warehouse.location("marts.t") + "/part=3")
    changes = rows(
        ("a", 1, 2), ("a", 2, None), ("c", 4, 2), (None, None, 2), ("z", 9, None)
    )
    table.upsert(changes, delete=isnull("value"))
    assert sorted_tuples(table.read(), *COLUMNS) == [
        (None, None, 2),
        ("a", 1, 2),
        ("a", 3, 1),
        ("b", 1, 1),
        ("c", 4, 2),
    ]
    assert unaffected_files and unaffected_files <= data_files(
        warehouse.location("marts.t")
    )


@pytest.mark.parametrize("partition_by", ["part", None])
def test_interrupted_upsert_is_atomic(warehouse, rows, partition_by):
    table = UpsertTable(warehouse, "marts.t", ("id", "part"), partition_by)
    table.create(rows(("a", 1, 1), ("b", 1, 1), ("c", 2, 1)))
    table.upsert(rows(("c", 2, None)), delete=lit(True))
    with stopping(StoragePath, "write_text"):
        table.upsert(rows(("b", 1, 9)))
    with stopping(Warehouse, "finish_revision", after_calls=1):
        table.upsert(rows(("a", 1, 2)))
    for actual in (reopen_warehouse(warehouse).read("marts.t"), table.read()):
        assert sorted(actual.columns) == list(COLUMNS)
        assert sorted_tuples(actual, *COLUMNS) == [("a", 1, 2), ("b", 1, 1)]
    table.create(rows(("z", 1, 0)))
    assert sorted_tuples(table.read(), *COLUMNS) == [("z", 1, 0)]


def test_single_key_upsert_writes_only_its_bucket_once(spark, warehouse, rows):
    table = UpsertTable(warehouse, "marts.t", ("id",))
    table.create(rows(*((str(i), 0, 0) for i in range(800))))
    files_before = data_files(warehouse.root)
    table.upsert(rows(("7", 0, 1)))
    rows_written = spark.read.parquet(
        *map(str, data_files(warehouse.root) - files_before)
    ).count()
    assert rows_written == table.read_near(rows(("7", 0, 0))).count() < 100
    assert (table.read().count(), table.read().filter("value = 1").count()) == (800, 1)


def test_upsert_above_broadcast_limit_gives_same_result(warehouse, rows, monkeypatch):
    monkeypatch.setattr("wellmart.sources.upsert.MAX_BROADCAST_KEYS", 1)
    table = UpsertTable(warehouse, "marts.t", ("id", "part"), "part")
    table.create(rows(("a", 1, 1), ("b", 1, 1)))
    table.upsert(rows(("a", 1, 2), ("c", 2, 2)))
    assert sorted_tuples(table.read(), *COLUMNS) == [
        ("a", 1, 2),
        ("b", 1, 1),
        ("c", 2, 2),
    ]


def test_versioned_table_returns_latest_rows_after_retries_and_compaction(
    warehouse, rows
):
    table = VersionedTable(warehouse, "marts.t", ["id"], compact_every=3)
    expected = {}
    for batch_id, changed_keys in enumerate(
        [["a", "b", None], ["a"], [None, "a"], ["c"], [], ["b"]]
    ):
        for value in (-1, batch_id):
            table.write(rows(*((key, 0, value) for key in changed_keys)), batch_id)
            expected |= dict.fromkeys(changed_keys, value)
            assert (
                dict(sorted_tuples(warehouse.read("marts.t"), "id", "value"))
                == expected
            )
    assert table.read().count() == len(expected)


def test_versioned_table_ignores_batch_without_success_marker(warehouse, rows):
    table = VersionedTable(warehouse, "marts.t", ["id"])
    table.create(rows(("a", 0, 0)))
    table.write(rows(("a", 0, 1)), 1)
    (
        local_path(warehouse.location("marts.t_versions")) / "batch_id=1" / "_SUCCESS"
    ).unlink()
    restarted = VersionedTable(reopen_warehouse(warehouse), "marts.t", ["id"])
    assert (restarted.last_batch(), sorted_tuples(restarted.read())) == (
        0,
        [("a", 0, 0)],
    )
