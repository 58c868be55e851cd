"""Tests for stored tables: layout, crash-safe partition replacement, maintenance and clones."""

import json
import shutil
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from ledgerkit.catalog.profile import describe_storage
from ledgerkit.session import local_frame
from ledgerkit.warehouse.clones import clone_table, insert_test_rows
from ledgerkit.warehouse.entry import CatalogEntry
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.maintenance import (
    compact,
    delete_rows,
    replace_rows_by_key,
    replace_rows,
    retain_latest_dates,
)
from ledgerkit.warehouse.tables import Warehouse
from tests.support import get_physical_plan, to_sorted_rows

LAYOUT = Layout(partition_by=("day",), cluster_by=("n",))


def numbers(spark, first, last):
    """Return a DataFrame of integers from `first` to `last` inclusive, with ten rows per day."""
    day_expr = "DATE '2025-01-01' + int(id DIV 10) AS day"
    return spark.range(first, last + 1).selectExpr(day_expr, "id AS n")


def read_stored_numbers(table):
    return sorted(row.n for row in table.read().collect())


def local(path):
    return Path(unquote(urlparse(path).path))


def list_parquet_files(table):
    return set(local(table.home).rglob("*.parquet"))


def reopen_warehouse(warehouse, forget_catalog=True):
    """Reopen the warehouse to simulate a new run, optionally dropping the table's catalog entry."""
    if forget_catalog:
        warehouse.spark.sql(f"DROP TABLE {warehouse.stored('test.numbers').identifier}")
    return Warehouse(warehouse.spark, warehouse.files.root, warehouse.schema_prefix)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.stored("test.numbers")
    table.overwrite(
        numbers(spark, 0, 39), LAYOUT, {"note": "tokens in ${from} 'quotes'"}
    )
    return table


def test_table_is_registered_in_spark_catalog(spark, table):
    table.set_properties({f"key{i}": str(i) for i in range(9)})
    assert table.read().columns == ["day", "n"]
    assert spark.table(table.identifier).count() == 40
    assert spark.sql(f"SHOW PARTITIONS {table.identifier}").count() == 4
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.identifier}").collect())
    assert all(properties[f"key{i}"] == str(i) for i in range(9))


def test_appended_files_are_sorted_and_columns_matched_by_name(spark, table):
    table.append(
        numbers(spark, 40, 79).orderBy("n", ascending=False).select("n", "day")
    )
    assert read_stored_numbers(table) == list(range(80))
    for path in list_parquet_files(table):
        values = pq.ParquetFile(path).read()["n"].to_pylist()
        assert values == sorted(values)
    with pytest.raises(ValueError, match="has columns"):
        table.append(spark.range(1))


def test_writes_respect_row_group_size_limit(spark, warehouse):
    table = warehouse.stored("test.wide")
    table.overwrite(spark.range(0, 9, 1, 1), Layout(row_group_rows=4))
    table.append(spark.range(0, 9, 1, 1))
    assert [
        pq.ParquetFile(path).num_row_groups for path in list_parquet_files(table)
    ] == [3, 3]


def test_partition_filter_prunes_file_listing(table):
    filtered_df = table.read().filter(LAYOUT.within([("2025-01-02",), ("2025-01-04",)]))
    assert "InMemoryFileIndex(2 paths)" in get_physical_plan(filtered_df)


def test_delete_rewrites_only_affected_partitions(table):
    unaffected_files = {
        path
        for path in list_parquet_files(table)
        if path.parent.name < "day=2025-01-03"
    }
    assert delete_rows(table, "n >= 25") == {("2025-01-03",), ("2025-01-04",)}
    assert read_stored_numbers(table) == list(range(25))
    assert len(table.partitions()) == 3
    assert (
        unaffected_files
        < list_parquet_files(table)
        == set(map(local, table.read().inputFiles()))
    )
    assert not delete_rows(table, "n >= 25")


def test_append_writes_to_existing_replaced_and_dropped_partitions(spark, table):
    delete_rows(table, "n >= 25")
    table.append(numbers(spark, 25, 45).union(numbers(spark, 0, 0)))
    assert read_stored_numbers(table) == [0, *range(46)]


def test_failed_rewrite_preserves_existing_data(table):
    failing_df = table.read().selectExpr(
        "day", "if(n = 33, raise_error('stop'), n) AS n"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace_partitions(table.partitions(), failing_df)
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_df)
    assert read_stored_numbers(table) == list(range(40))


@pytest.mark.parametrize("step", ["follow", "publish"])
def test_table_recovers_from_interrupted_catalog_update(
    warehouse, table, monkeypatch, step
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogEntry, step, raise_interrupt)
        delete_rows(table, "n >= 25")
    reopened_warehouse = reopen_warehouse(warehouse, forget_catalog=False)
    assert read_stored_numbers(reopened_warehouse.stored(table.name)) == list(range(25))


@pytest.mark.parametrize("layout", [LAYOUT, Layout()])
def test_task_output_from_uncommitted_job_is_never_published(spark, warehouse, layout):
    table = warehouse.stored("test.numbers").overwrite(
        numbers(spark, 0, 9).coalesce(1), layout
    )
    [data_file], [data_dir] = list_parquet_files(table), local(table.home).glob(
        "data_*"
    )
    # Simulate task output left in the staging directory, awaiting job commit.
    staged_path = (
        data_dir / "_temporary/0/task_1_0001_m_000000" / data_file.relative_to(data_dir)
    )
    staged_path.parent.mkdir(parents=True)
    shutil.copyfile(data_file, staged_path.with_name("part-killed.parquet"))
    table.append(numbers(spark, 10, 19))
    assert read_stored_numbers(table) == list(range(20))


def test_unregistered_partitions_are_recovered_after_interrupted_write(
    spark, warehouse, table
):
    spark.sql(f"ALTER TABLE {table.identifier} DROP PARTITION (day='2025-01-04')")
    reopened_warehouse = reopen_warehouse(warehouse, forget_catalog=False)
    assert read_stored_numbers(reopened_warehouse.stored(table.name)) == list(range(40))


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, warehouse, table):
    delete_rows(table, "n BETWEEN 5 AND 19")
    table.append(numbers(spark, 40, 44))
    reopened_warehouse = reopen_warehouse(warehouse)
    assert reopened_warehouse.names() == [table.name]
    assert read_stored_numbers(reopened_warehouse.stored(table.name)) == [
        *range(5),
        *range(20, 45),
    ]
    assert reopened_warehouse.table(table.name).properties() == {
        "note": "tokens in ${from} 'quotes'"
    }


def test_truncated_definition_falls_back_to_previous_revision(table):
    table.set_properties({"note": "newer"})
    definition_files = local(table.home).glob("_definition.*.json")
    latest_file = max(
        definition_files, key=lambda path: json.loads(path.read_text())["revision"]
    )
    # Truncate the file to simulate a crash mid-write.
    latest_file.write_text(latest_file.read_text()[:40])
    assert table.properties()["note"].startswith("tokens")


def test_unused_files_from_previous_runs_are_listed_but_not_deleted(warehouse, table):
    original_files = list_parquet_files(table)
    reopened_table = reopen_warehouse(warehouse).stored(table.name)
    retain_latest_dates(reopened_table, 1)
    assert read_stored_numbers(reopened_table) == list(range(30, 40))
    assert list_parquet_files(reopened_table) == original_files
    unused_dirs = [local(path).name for path in reopened_table.unused_folders()]
    assert unused_dirs == ["day=2025-01-01", "day=2025-01-02", "day=2025-01-03"]


def test_overwrite_rejects_name_collision_with_another_warehouse(
    spark, warehouse, table, tmp_path
):
    conflicting_table = Warehouse(spark, str(tmp_path), warehouse.schema_prefix).stored(
        table.name
    )
    with pytest.raises(ValueError, match="another table"):
        conflicting_table.overwrite(spark.range(1))
    assert read_stored_numbers(table) == list(range(40))


@pytest.mark.parametrize("name", ["numbers", "../x.y", "a.b.c", "a.b/../c"])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="schema.table"):
        warehouse.stored(name)


def test_partition_replacement_handles_special_characters_and_nulls(spark, warehouse):
    kinds = ("a/b=c", "it's 100%", None)
    rows = [(kind, part, n) for kind in kinds for part in (1, 2) for n in (1, 2)]
    table = warehouse.stored("test.odd")
    df = local_frame(spark, rows, "kind string, part int, n int")
    table.overwrite(df, Layout(partition_by=("kind", "part")))
    delete_rows(table, "part = 1 AND n = 2")
    assert set(to_sorted_rows(table.read())) == {
        row for row in rows if row[1:] != (1, 2)
    }


def test_replaced_rows_may_move_to_another_partition(table):
    moved_df = table.read().filter("n < 3").selectExpr("day + 2 AS day", "n")
    replace_rows(table, "n < 5", moved_df)
    assert read_stored_numbers(table) == [0, 1, 2, *range(5, 40)]
    assert table.read().filter("day = '2025-01-03'").count() == 13


def test_replace_rows_by_key_inserts_updates_and_deletes(spark, warehouse):
    table = warehouse.stored("test.keyed")
    schema = "key string, version int"
    table.overwrite(local_frame(spark, [("a", 5), ("b", 5), ("c", 5)], schema))
    changes_df = local_frame(spark, [("b", 6), ("c", 9), ("d", 1)], schema)
    replace_rows_by_key(
        table, changes_df.select("key"), changes_df.filter("version != 9")
    )
    assert to_sorted_rows(table.read()) == [("a", 5), ("b", 6), ("d", 1)]


def test_rows_outside_target_partitions_are_rejected(spark, table):
    with pytest.raises(ValueError, match="other partitions"):
        table.replace_partitions({("2025-01-01",)}, numbers(spark, 5, 15))
    assert read_stored_numbers(table) == list(range(40))


def test_retention_counts_only_dates_that_have_rows(table):
    delete_rows(table, "n BETWEEN 20 AND 29")
    assert not retain_latest_dates(table, -1)
    assert retain_latest_dates(table, 2) == {("2025-01-01",)}
    assert not retain_latest_dates(table, 2)
    retained_partitions = {path.parent.name for path in list_parquet_files(table)}
    assert retained_partitions == {"day=2025-01-02", "day=2025-01-04"}


def test_compaction_runs_above_file_limit_and_preserves_rows(spark, warehouse):
    table = warehouse.stored("test.scattered")
    fragmented_df = spark.range(60).selectExpr("id % 30 AS n").repartition(12)
    table.overwrite(fragmented_df, Layout(index_columns=1))
    assert not compact(table, 12)
    assert compact(table, 11)
    [path] = list_parquet_files(table)
    assert pq.read_table(path)["n"].to_pylist() == sorted(2 * list(range(30)))
    assert not compact(table, 11)


def test_compaction_rewrites_only_partitions_above_file_limit(spark, table):
    unaffected_files = {
        path
        for path in list_parquet_files(table)
        if path.parent.name != "day=2025-01-01"
    }
    for _ in range(3):
        table.append(numbers(spark, 0, 0))
    assert compact(table, 3)
    assert len(
        list_parquet_files(table) - unaffected_files
    ) == 1 and unaffected_files < list_parquet_files(table)
    assert read_stored_numbers(table) == [0, 0, 0, *range(40)]


def test_clone_is_zero_copy_and_isolates_writes_from_source(spark, warehouse, table):
    clone = clone_table(warehouse, table.name)
    assert clone.name == "test.numbers_dev" and not list_parquet_files(clone)
    insert_test_rows(warehouse, clone.name, numbers(spark, 0, 1))
    delete_rows(clone, "n >= 25")
    assert read_stored_numbers(clone) == sorted([0, 1, *range(25)])
    assert read_stored_numbers(table) == list(range(40))


def test_clone_is_snapshot_until_refreshed(spark, warehouse, table, caplog):
    clone = clone_table(warehouse, table.name)
    nested_clone = clone_table(warehouse, clone.name)
    table.append(numbers(spark, 0, 0))
    delete_rows(table, "n >= 15")
    insert_test_rows(warehouse, clone.name, numbers(spark, 40, 40))
    assert (read_stored_numbers(clone), read_stored_numbers(nested_clone)) == (
        list(range(41)),
        list(range(40)),
    )
    assert not table.unused_folders()
    assert read_stored_numbers(clone_table(warehouse, table.name)) == [0, *range(15)]
    assert "is replaced" in caplog.text and read_stored_numbers(nested_clone) == list(
        range(40)
    )


def test_clone_with_limit_is_independent_and_has_no_block_range(warehouse, table):
    table.set_properties({"fromBlock": "0", "toBlock": "39"})
    clone = clone_table(warehouse, table.name, "test.sample_dev", limit=15)
    delete_rows(table, "true")
    assert len(set(read_stored_numbers(clone))) == 15 and not clone.progress().span


def test_storage_stats_change_only_when_data_changes(spark, warehouse, table):
    def get_storage_stats():
        [row] = describe_storage(reopen_warehouse(warehouse), [table.name]).collect()
        assert row.created_at <= row.modified_at and not row.created_moved
        return (
            row.partition_columns,
            row.partition_count,
            row.rows_added,
            row.modified_moved,
        )

    assert get_storage_stats() == ("day", 4, 40, False)
    table.set_properties({"note": "no row changes"})
    assert get_storage_stats() == ("day", 4, 0, False)
    table.append(numbers(spark, 40, 44))
    assert get_storage_stats() == ("day", 5, 5, True)
    retain_latest_dates(table, 2)
    assert get_storage_stats() == ("day", 2, -30, True)


def test_clone_table_and_insert_test_rows_reject_invalid_tables(
    spark, warehouse, table
):
    with pytest.raises(LookupError, match="no such table"):
        clone_table(warehouse, "test.missing")
    with pytest.raises(ValueError, match="already exists"):
        clone_table(warehouse, table.name, table.name)
    with pytest.raises(ValueError, match="_dev"):
        insert_test_rows(warehouse, table.name, numbers(spark, 0, 1))
