"""Tests for stored tables: upserts, idempotency, failed writes, compaction and cleanup."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.sinks.tables import KeyedTable, Table, WriteVersion, open_table
from tests.support import (
    assert_rows_equal,
    make_df_from_columns,
    get_physical_plan,
    collect_sorted_tuples,
)

SCHEMA = "key string, value bigint"


def rows(spark, **values):
    return make_df_from_columns(spark, key=list(values), value=list(values.values()))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"])


def test_upsert_keeps_latest_write_per_key(spark, table):
    assert table.is_new() and table.read().count() == 0
    table.upsert(rows(spark, a=1, b=2))
    snapshot_df = table.read()
    table.upsert(rows(spark, b=None, c=4))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", None), ("c", 4)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(
        table.read(matching=make_df_from_columns(spark, key=["c", "d"]))
    ) == [("c", 4)]


def test_rewrite_avoids_shuffle_on_read_and_preserves_write_versions(spark, table):
    table.upsert(rows(spark, a=1, b=2, gone=3))
    table.upsert(
        rows(spark, b=4, gone=None), WriteVersion("stream", 0), F.col("value").isNull()
    )
    assert collect_sorted_tuples(table.last_written()) == [("b", 4)]
    table.rewrite()
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 4)]
    assert "Exchange" not in get_physical_plan(table.read())
    assert not table.upsert(rows(spark, b=5), WriteVersion("stream", 0))


def test_older_row_does_not_overwrite_newer_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by=["value"])
    table.upsert(rows(spark, older=5, same=5, newer=5, alone=5))
    table.upsert(rows(spark, older=4, same=5, newer=6, fresh=1))
    assert_rows_equal(
        table.read_with_actions(),
        [
            ("older", 5, "kept"),
            ("same", 5, "updated"),
            ("newer", 6, "updated"),
            ("alone", 5, "kept"),
            ("fresh", 1, "inserted"),
        ],
    )


def test_duplicate_write_is_skipped_after_reopening_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], combine={"value": "sum"})
    assert table.upsert(rows(spark, a=1), WriteVersion("stream", 0))
    assert table.upsert(rows(spark, a=2), WriteVersion("stream", 1))
    reopened = open_table(spark, str(tmp_path))
    assert not reopened.upsert(rows(spark, a=1), WriteVersion("stream", 0))
    assert not reopened.upsert(rows(spark, a=2), WriteVersion("stream", 1))
    assert reopened.upsert(rows(spark, a=4), WriteVersion("another", 0))
    assert collect_sorted_tuples(table.read()) == [("a", 7)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(rows(spark, a=1))
    one_row_per_task_df = spark.range(0, 8, 1, 8)
    failing_df = one_row_per_task_df.selectExpr(
        "string(id) key", "if(id = 7, raise_error('lost'), id) value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, WriteVersion("stream", 0))
    assert collect_sorted_tuples(open_table(spark, table.path).read()) == [("a", 1)]
    assert table.upsert(rows(spark, b=2), WriteVersion("stream", 0))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_compaction_preserves_data_and_limits_folder_count(spark, table):
    table.max_folders, table.retention_seconds = 3, 0
    rng = Random(2)
    expected = {f"k{n}": rng.randrange(10**9) for n in range(5000)}
    table.upsert(rows(spark, **expected).coalesce(1))
    for step in range(9):
        changes = {f"k{n}": rng.choice([-1, step]) for n in rng.sample(range(12), 5)}
        table.upsert(rows(spark, **changes).coalesce(1), delete=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert len(list(Path(table.path).glob("rows-*"))) <= 2 * table.max_folders
    assert len(list(Path(table.path).glob("versions/*.json"))) == 2


def test_compaction_preserves_sums_of_latest_rows(spark, tmp_path):
    schema = f"{SCHEMA}, day int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["day"], {"value": "sum"})
    table.max_folders = 2
    for value, day in [(1, 1), (2, 2), (4, 1), (8, 2), (16, 2)]:
        table.upsert(rows(spark, a=value).withColumn("day", F.lit(day)))
    assert collect_sorted_tuples(table.read()) == [("a", 26, 2)]


def test_compaction_skips_large_appended_folders(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.max_folders, table.settled_bytes = 2, 10_000
    for _ in range(2):
        table.append(
            spark.range(0, 5000, 1, 1).selectExpr("string(id) key", "id value")
        )
    large_files = set(table.read().inputFiles())
    for value in range(4):
        table.append(rows(spark, small=value).coalesce(1))
    all_files = set(table.read().inputFiles())
    assert large_files < all_files
    assert (
        len({Path(file).parent for file in all_files - large_files})
        == table.max_folders
    )
    assert table.read().count() == 10_004


def test_read_since_pushes_down_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by=["value"])
    table.upsert(rows(spark, old=1, revised=7, recent=5))
    table.upsert(rows(spark, old=4, revised=6))
    recent_df = table.read(since=F.lit(5))
    assert "GreaterThanOrEqual(value,5)" in get_physical_plan(recent_df)
    assert collect_sorted_tuples(recent_df) == [("recent", 5), ("revised", 7)]


def test_cleanup_only_deletes_files_written_by_same_instance(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    Table(spark, str(tmp_path), SCHEMA).append(rows(spark, old=1))
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(spark, str(tmp_path), SCHEMA)
    table.retention_seconds = 0
    for value in range(3):
        table.replace(rows(spark, new=value))
    assert collect_sorted_tuples(table.read()) == [("new", 2)]
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(table.unused_folders()) == 2


def test_snapshot_remains_readable_after_later_writes(spark, table):
    table.replace(rows(spark, first=1))
    snapshot_df = table.read()
    for value in range(4):
        table.replace(rows(spark, later=value))
    assert collect_sorted_tuples(snapshot_df) == [("first", 1)]


def test_replace_resets_only_load_versions_and_rewrite_preserves_all_versions(
    spark, table
):
    def apply_writes():
        write_ids = WriteVersion.of_load("monday"), WriteVersion("stream", 0)
        return [table.upsert(rows(spark, a=1), write_id) for write_id in write_ids]

    assert apply_writes() == [True, True]
    table.rewrite()
    assert apply_writes() == [False, False]
    table.replace(rows(spark, b=2))
    assert apply_writes() == [True, False]


def test_replace_partitions_overwrites_only_partitions_in_input(spark, tmp_path):
    def make_daily_df(value, *days):
        dates = [date(2024, 1, day) for day in days]
        return make_df_from_columns(spark, day=dates, value=[value] * len(dates))

    table = Table(spark, str(tmp_path), "day date, value bigint", partition_by="day")
    table.replace_partitions(make_daily_df(10, 1, 2, 2))
    table.replace_partitions(make_daily_df(20, 2, 3))
    table.replace_partitions(make_daily_df(30, 3).limit(0))
    assert [(day.day, value) for day, value in collect_sorted_tuples(table.read())] == [
        (1, 10),
        (2, 20),
        (3, 20),
    ]
    assert len(list(tmp_path.glob("rows-*/day=2024-01-03"))) == 1


def test_invalid_table_operations_raise(spark, table, tmp_path):
    table.upsert(rows(spark, a=1))
    with pytest.raises(ValueError, match="other columns or keys"):
        KeyedTable(spark, table.path, SCHEMA, ["value"]).read()
    with pytest.raises(ValueError, match="not among the keys"):
        table.read(matching=rows(spark, a=1))
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace_partitions(rows(spark, a=1))
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path / "nothing"))
