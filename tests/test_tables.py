from pathlib import Path

import pytest
from pyspark.sql import functions as F

from segmentry.session import materialize, create_scratch_folder, run_concurrently
from segmentry.sources import tables
from segmentry.sources.folders import Folder, ScratchFolder
from segmentry.sources.tables import IncrementalTable
from segmentry.sources.warehouse import FEATURES, SHARED, Warehouse
from tests.samples import to_multiset


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    original_df = warehouse.replace(FEATURES, "numbers", spark.range(3))
    updated_df = warehouse.replace(
        FEATURES, "numbers", original_df.selectExpr("id + 10 AS id")
    )
    assert to_multiset(original_df) == to_multiset([(0,), (1,), (2,)])
    assert to_multiset(updated_df) == to_multiset([(10,), (11,), (12,)])
    assert to_multiset(
        spark.table(warehouse.catalog_name(FEATURES, "numbers"))
    ) == to_multiset(updated_df)


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace(FEATURES, "numbers", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(FEATURES, "numbers", failing_df)
    assert to_multiset(warehouse.read(FEATURES, "numbers")) == to_multiset([(0,), (1,)])
    assert len(warehouse.superseded()) == 1


def test_conflicting_commit_is_rejected(spark, warehouse):
    slow_writer = warehouse.table(FEATURES, "numbers")
    fast_writer = warehouse.table(FEATURES, "numbers")
    base_version = slow_writer.current()
    df = spark.range(5)
    fast_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        slow_writer.commit(base_version, [slow_writer.write_part(df)], df.schema, None)
    assert slow_writer.read().count() == 1


def test_new_table_handle_resolves_latest_version(warehouse):
    table = warehouse.table(FEATURES, "notes")
    for number in range(1, 20):
        table.note(number=number)
        assert warehouse.table(FEATURES, "notes").current().notes == {"number": number}


def test_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(FEATURES, "nothing")
    with pytest.raises(FileNotFoundError):
        warehouse.publish_view("shared_nothing", FEATURES, "nothing")


def test_view_reflects_table_data_and_schema_changes(spark, warehouse):
    warehouse.replace(FEATURES, "numbers", spark.range(2))
    warehouse.publish_view("shared_numbers", FEATURES, "numbers")
    assert warehouse.read(SHARED, "shared_numbers").count() == 2
    warehouse.replace(FEATURES, "numbers", spark.range(5))
    assert warehouse.read(SHARED, "shared_numbers").count() == 5
    warehouse.replace(
        FEATURES, "numbers", spark.range(1).selectExpr("id", "'x' AS label")
    )
    assert to_multiset(warehouse.read(SHARED, "shared_numbers")) == to_multiset(
        [(0, "x")]
    )


def test_other_session_sees_new_versions_after_reading_view(spark, warehouse):
    reader_session = spark.newSession()
    qualified_names = [
        warehouse.catalog_name(layer, "numbers") for layer in (SHARED, FEATURES)
    ]
    for row_count in (3, 7, 0, 2):
        warehouse.replace(FEATURES, "numbers", spark.range(row_count))
        if row_count == 3:
            warehouse.publish_view("numbers", FEATURES, "numbers")
        assert [reader_session.table(name).count() for name in qualified_names] == [
            row_count,
            row_count,
        ]
    assert len(spark.catalog.listTables(qualified_names[1].split(".")[0])) == 3


def test_view_can_be_published_for_table_not_registered_in_catalog(spark, warehouse):
    warehouse.replace(FEATURES, "numbers", spark.range(2))
    other_warehouse = Warehouse(
        spark, warehouse.root.path, f"{warehouse.namespace}_again"
    )
    other_warehouse.publish_view("shared_numbers", FEATURES, "numbers")
    assert other_warehouse.read(SHARED, "shared_numbers").count() == 2


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    qualified_name = warehouse.catalog_name(FEATURES, "numbers")
    spark.sql(f"CREATE DATABASE {qualified_name.split('.')[0]}")
    spark.range(7).write.saveAsTable(qualified_name)
    with pytest.raises(ValueError, match="another namespace"):
        warehouse.replace(FEATURES, "numbers", spark.range(2))
    assert spark.table(qualified_name).count() == 7


def make_counts_table(warehouse):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return IncrementalTable(warehouse.folder(FEATURES, "counts"), ["id"], sum_counts)


def test_incremental_table_upserts_without_rewriting_unaffected_parts(
    spark, warehouse, capsys
):
    table = make_counts_table(warehouse)
    table.replace(spark.range(50_000, numPartitions=5).selectExpr("id", "1L AS n"))
    initial_parts = set(table.current().parts)
    for _ in range(3):
        table.append(spark.range(4).selectExpr("nullif(id, 3) AS id", "3L AS n"))
    assert len(initial_parts & set(table.current().parts)) == 4
    assert to_multiset(table.read().groupBy("n").count()) == to_multiset(
        [(10, 3), (9, 1), (1, 49_997)]
    )
    (rewritten_part,) = initial_parts - set(table.current().parts)
    assert f"{table.folder.path}/{rewritten_part}" in table.superseded()
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_incremental_table_reaggregates_only_keys_in_batch(spark, warehouse):
    def sum_counts(df):
        checked_count = F.expr(
            "IF(id BETWEEN 2 AND 999, raise_error('folded again'), n)"
        )
        return df.groupBy("id").agg(F.sum(checked_count).alias("n"))

    table = IncrementalTable(warehouse.folder(FEATURES, "counts"), ["id"], sum_counts)
    table.replace(
        spark.range(1_000, numPartitions=2).selectExpr("nullif(id, 0) AS id", "1L AS n")
    )
    table.append(spark.sql("SELECT explode(array(NULL, 1L, 1L, 1000L)) AS id, 5L AS n"))
    unchanged_rows = [(key, 1) for key in range(2, 1_000)]
    assert to_multiset(table.read()) == to_multiset(
        [(None, 6), (1, 11), (1_000, 5), *unchanged_rows]
    )


def test_incremental_table_merges_batches_above_broadcast_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 2)
    table = make_counts_table(warehouse)
    for start, end in ((0, 1_000), (995, 1_005)):
        table.append(spark.range(start, end).selectExpr("id", "1L AS n"))
    assert to_multiset(table.read()) == to_multiset(
        (key, 1 + (995 <= key < 1_000)) for key in range(1_005)
    )


def test_compaction_bounds_part_count_across_many_appends(spark, warehouse):
    table = warehouse.table(FEATURES, "log")
    max_part_count = 0
    for number in range(200):
        table.append(spark.range(number, number + 1, numPartitions=1))
        max_part_count = max(max_part_count, len(table.current().parts))
    assert max_part_count <= 16
    assert to_multiset(table.read()) == to_multiset(zip(range(200)))


def test_incremental_table_compacts_small_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_TIER", 2)
    table = make_counts_table(warehouse)
    for number in range(8):
        table.append(spark.range(number, number + 1).selectExpr("id", "1L AS n"))
    assert len(table.current().parts) == 1
    assert to_multiset(table.read()) == to_multiset((number, 1) for number in range(8))


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    scratch = create_scratch_folder(spark)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch.path).parent == Path(checkpoint_dir)
    assert all(
        Path(checkpoint_dir).name in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_missing_checkpoint_dir_stays_unset_locally_and_raises_on_cluster(
    spark, monkeypatch
):
    sc = spark.sparkContext
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(sc, "setCheckpointDir", pytest.fail)
    assert materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(sc, "master", "yarn")
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "other.txt").write_text("stays")
    with ScratchFolder(Folder(spark, str(tmp_path))) as scratch:
        scratch.write_json("own.json", {})
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    row_counts = []

    def count_rows(divisor):
        row_counts.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, count_rows, [0, 1, 2])
    assert sorted(row_counts) == [5, 10]
