from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from aeromart.days import Days
from aeromart.schema import Field, TableSchema
from aeromart.session import run_concurrently, default_settings
from aeromart.storage import journal
from aeromart.storage.files import create_text_file, read_text
from aeromart.storage.scratch import create_scratch_folder
from aeromart.storage.table import Table
from tests.support import collect_sorted_rows, settings

NOTES = TableSchema(
    "notes",
    (Field("day", "int"), Field("k", "int"), Field("note", "string", nullable=True)),
    ("k",),
    day_column="day",
)
FIRST = 20240101
SECOND = 20240102
THIRD = 20240103


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    table.append(notes(spark, (FIRST, 1, "a"), (SECOND, 2, "b"), (THIRD, 3, "c")))
    return table


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES.ddl)


def test_unwritten_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    assert not table.exists()
    assert table.read().isEmpty() and table.read().dtypes == [
        ("day", "int"),
        ("k", "int"),
        ("note", "string"),
    ]


def test_replace_range_drops_empty_partitions_and_preserves_those_outside_range(
    spark, table
):
    original_files = table.read({date(2024, 1, 1)}).inputFiles()
    assert (
        table.replace(
            notes(spark, (SECOND, 9, "new")), Days(date(2024, 1, 2), date(2024, 1, 3))
        )
        == 1
    )
    assert collect_sorted_rows(table.read()) == [(FIRST, 1, "a"), (SECOND, 9, "new")]
    assert table.stored_days() == {date(2024, 1, 1), date(2024, 1, 2)}
    assert table.read({date(2024, 1, 1)}).inputFiles() == original_files


def test_unused_folders_exclude_active_partitions(spark, table):
    table.replace(notes(spark, (SECOND, 8, "old")), {date(2024, 1, 2)})
    table.replace(notes(spark, (SECOND, 9, "new")), {date(2024, 1, 2)})
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2
    assert not any(
        folder.startswith(tuple(unused_folders)) for folder in table.folders()
    )


def test_insert_absent_skips_existing_keys_across_partitions(spark, table):
    incoming_df = notes(spark, (THIRD, 1, "moved"), (THIRD, 4, "d"))
    assert [table.insert_absent(incoming_df), table.insert_absent(incoming_df)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(table.read(), "note") == [("a",), ("b",), ("c",), ("d",)]


def test_upsert_rewrites_only_changed_partitions(spark, table):
    folders_before = set(table.folders())
    incoming_df = notes(spark, (FIRST, 1, "a"), (SECOND, 2, None), (SECOND, 4, "d"))
    assert collect_sorted_rows(table.upsert(incoming_df).rows, "k", "outcome") == [
        (2, "updated"),
        (4, "inserted"),
    ]
    assert collect_sorted_rows(table.read()) == [
        (FIRST, 1, "a"),
        (SECOND, 2, None),
        (SECOND, 4, "d"),
        (THIRD, 3, "c"),
    ]
    folders_after = set(table.folders())
    assert len(folders_before & folders_after) == 2
    assert (
        table.upsert(incoming_df).row_count == 0
        and set(table.folders()) == folders_after
    )


def test_failed_write_preserves_existing_data(table):
    before = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "note", when(col("k") == 3, raise_error("stopped")).otherwise("x")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == before


def test_read_snapshot_is_isolated_from_later_writes(table):
    snapshot_df = table.read()
    table.clear()
    assert snapshot_df.count() == 3 and table.read().isEmpty() and table.exists()


def test_last_delivery_number_persists_until_table_is_cleared(spark, table):
    table.append(notes(spark, (FIRST, 7, "x")), delivery=4)
    table.append(notes(spark, (FIRST, 8, "y")))
    assert table.last_delivery() == 4
    table.clear()
    assert table.last_delivery() == 0


def test_journal_finds_latest_version_in_logarithmic_lookups(
    spark, tmp_path, monkeypatch
):
    lookups = []

    def spy_exists(name):
        lookups.append(name)
        return (tmp_path / name).exists()

    monkeypatch.setattr(journal, "file_finder", lambda *_: spy_exists)
    for version in range(1, 2001):
        (tmp_path / f"{version:010}.json").write_text(f'{{"number": {version}}}')
        if version in (1, 2, 3, 1023, 1024, 2000):
            lookups.clear()
            assert (
                journal.Journal(spark, str(tmp_path)).read() == {"number": version}
                and len(lookups) <= 22
            )


def test_create_text_file_does_not_overwrite_existing_file(spark, tmp_path):
    create_text_file(spark, f"{tmp_path}/one", "first")
    with pytest.raises(FileExistsError):
        create_text_file(spark, f"{tmp_path}/one", "second")
    assert read_text(spark, f"{tmp_path}/one") == "first"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder != create_scratch_folder(spark)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    unset_key = "spark.sql.files.openCostInBytes"
    with settings(spark, {configured_key: "7MB"}):
        with default_settings(spark, {configured_key: "1KB", unset_key: "1024"}):
            assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
                "7MB",
                "1024",
            )
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
            "7MB",
            None,
        )


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
