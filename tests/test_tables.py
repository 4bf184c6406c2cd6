from datetime import date
from pathlib import Path

import pytest

from feedgauge.sources.folders import UnmanagedFolderError
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import DATE, LONG, TEXT, SchemaError, columns
from feedgauge.sources.tables import TableLayout, Table
from feedgauge.sources.workspace import get_shared_folder
from tests.support import list_data_files

LAYOUT = TableLayout(columns(day=DATE, name=TEXT, amount=LONG), ("day", "name"), "day")
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


@pytest.fixture
def table(spark, out):
    table = Table(spark, out, LAYOUT)
    table.replace(
        make_df(spark, (MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", None))
    )
    return table


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), LAYOUT.schema)


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_new_table_has_schema_and_defaults_to_shared_folder(spark):
    table = Table(spark, None, LAYOUT)
    assert table.location.startswith(get_shared_folder(spark))
    assert table.read().schema == LAYOUT.schema and table.read().isEmpty()


def test_replace_preserves_other_partitions(spark, table):
    table.replace(make_df(spark, (TUESDAY, "c", 3)))
    assert content(table.read()) == [(MONDAY, "a", 1), (TUESDAY, "c", 3)]


def test_append_missing_skips_existing_keys_but_append_does_not(spark, table):
    df = make_df(spark, (MONDAY, "a", 9), (MONDAY, "b", 9))
    table.append_missing(df)
    assert content(table.read([MONDAY])) == [(MONDAY, "a", 1), (MONDAY, "b", 9)]
    table.append(df)
    assert table.read([MONDAY]).count() == 4


def test_append_does_not_commit_orphaned_task_output(spark, table, out):
    # Simulate output left by a job that was killed after a task commit but before the job commit.
    orphaned_task_dir = Path(
        out, "_temporary", "0", "task_202503050000_0001_m_000000", f"day={WEDNESDAY}"
    )
    df = make_df(spark, (WEDNESDAY, "a", 3))
    df.drop("day").write.parquet(str(orphaned_task_dir))
    table.append_missing(df)
    assert content(table.read([WEDNESDAY])) == content(df)


def test_sync_rewrites_only_changed_partitions(spark, table, out):
    monday_files = list_data_files(f"{out}/day={MONDAY}")
    df = make_df(spark, (MONDAY, "a", 1), (TUESDAY, "b", 5), (WEDNESDAY, "a", None))
    merge_results = [row[-1] for row in content(table.sync(df))]
    assert merge_results == ["unchanged", "updated", "inserted"]
    assert content(table.read()) == content(df)
    assert list_data_files(f"{out}/day={MONDAY}") == monday_files

    files = list_data_files(out)
    assert {row[-1] for row in content(table.sync(df))} == {"unchanged"}
    assert list_data_files(out) == files


def test_sync_clears_partition_with_no_source_rows(spark, table):
    table.sync(make_df(spark), [TUESDAY])
    assert content(table.read()) == [(MONDAY, "a", 1)]


def test_rejects_table_with_mismatched_schema(spark, table, out):
    with pytest.raises(SchemaError, match="amount should be string but is bigint"):
        Table(spark, out, TableLayout(columns(day=DATE, amount=TEXT), ("day",), "day"))


def test_rejects_folder_with_unmanaged_files(spark, tmp_path):
    Path(tmp_path, "notes.txt").write_text("keep me")
    with pytest.raises(UnmanagedFolderError):
        Table(spark, str(tmp_path), LAYOUT)
    with pytest.raises(UnmanagedFolderError):
        Output(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
