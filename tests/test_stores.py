"""Tests for table stores under repeated and interrupted writes."""

import shutil
from datetime import date

import pytest

from lobbylens.sources import files
from lobbylens.sources.scratch import scratch_folder, temporary_folder
from lobbylens.sources.stores import IdempotentAppendTable, Journal, Snapshot
from tests.support import create_df, rows

SCHEMA = "id bigint, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def simulate_uncommitted_write(table_dir) -> None:
    """Simulate a later write that moved its data files into place but never wrote _SUCCESS."""
    latest_dir = max(table_dir.glob("version=*"))
    uncommitted_dir = table_dir / "version=000000099_stopped"
    shutil.copytree(
        latest_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )


def test_idempotent_append_deduplicates_keys_across_batches(spark, tmp_path):
    table = IdempotentAppendTable(
        spark, str(tmp_path / "table"), SCHEMA, "day", key=["id"]
    )
    assert rows(table.read()) == []
    batches = [
        [(1, MONDAY), (None, None)],
        [],
        [(1, MONDAY), (2, TUESDAY), (None, None)],
    ]
    for batch in batches:
        table.add(create_df(spark, batch, SCHEMA))
    assert rows(spark.read.parquet(table.path)) == [
        (None, None),
        (1, MONDAY),
        (2, TUESDAY),
    ]


def test_idempotent_append_ignores_task_output_from_killed_write(spark, tmp_path):
    table = IdempotentAppendTable(spark, str(tmp_path), SCHEMA, "day", key=["id"])
    batch_df = create_df(spark, [(1, MONDAY)], SCHEMA)
    batch_df.write.partitionBy("day").parquet(
        str(tmp_path / "_temporary" / "0" / "task_0")
    )
    table.add(batch_df)
    assert rows(table.read()) == [(1, MONDAY)]


def test_read_by_date_prunes_partitions(spark, tmp_path):
    table = IdempotentAppendTable(spark, str(tmp_path), SCHEMA, "day", key=["id"])
    table.add(create_df(spark, [(1, MONDAY), (2, TUESDAY)], SCHEMA))
    tuesday_df = table.read(dates_of=create_df(spark, [(9, TUESDAY)], SCHEMA))
    assert [file.split("/")[-2] for file in tuesday_df.inputFiles()] == [
        "day=2024-01-02"
    ]


def test_snapshot_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError):
        Snapshot(spark, str(tmp_path / "run [1]"), SCHEMA)


def test_journal_ignores_uncommitted_batch(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), SCHEMA, "day", key=["id"])
    for batch in ([(1, MONDAY)], [(1, MONDAY), (2, MONDAY)]):
        journal.append(journal.unseen(create_df(spark, batch, SCHEMA)))
    simulate_uncommitted_write(tmp_path)
    assert journal.version == 2
    assert rows(journal.read()) == [(1, MONDAY), (2, MONDAY)]
    assert rows(journal.read(after=1)) == [(2, MONDAY)]


def test_journal_compaction_bounds_directory_count(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), SCHEMA, "day", key=["id"], spans=(4, 16))
    dir_counts = []
    for row_id in range(1, 19):
        batch_df = create_df(spark, [(0, MONDAY), (row_id, TUESDAY)], SCHEMA)
        journal.append(journal.unseen(batch_df))
        dir_counts.append(len(list(tmp_path.glob("version=*"))))
    assert dir_counts[-1] <= dir_counts[2] and max(dir_counts) < 8
    assert rows(journal.read(), "id") == [(row_id,) for row_id in range(19)]
    assert rows(journal.read(after=14), "id") == [(15,), (16,), (17,), (18,)]


def test_journal_skips_superseded_directories_from_previous_runs(spark, tmp_path):
    for row_id in range(5):
        journal = Journal(spark, str(tmp_path), SCHEMA, "day", key=["id"], spans=(2, 4))
        journal.append(create_df(spark, [(row_id, MONDAY)], SCHEMA))
    assert len(list(tmp_path.glob("version=*"))) == 5
    assert rows(journal.read()) == [(row_id, MONDAY) for row_id in range(5)]


def test_partitioned_snapshot_overwrites_only_written_partitions(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), SCHEMA, "day")
    snapshot.replace(create_df(spark, [(1, MONDAY), (2, TUESDAY)], SCHEMA))
    snapshot.replace(create_df(spark, [(3, TUESDAY)], SCHEMA))
    assert rows(snapshot.read()) == [(1, MONDAY), (3, TUESDAY)]


@pytest.mark.parametrize("partition", [None, "day"])
def test_snapshot_remains_readable_after_failed_write(spark, tmp_path, partition):
    snapshot = Snapshot(spark, str(tmp_path), SCHEMA, partition)
    snapshot.replace(create_df(spark, [(1, MONDAY)], SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        snapshot.replace(
            snapshot.read().selectExpr("bigint(raise_error('disk full')) id", "day")
        )
    simulate_uncommitted_write(tmp_path)
    assert (snapshot.version, rows(snapshot.read())) == (1, [(1, MONDAY)])


@pytest.mark.parametrize("partition, kept", [(None, [1, 5, 6]), ("day", [1, 2, 5, 6])])
def test_snapshot_writer_deletes_only_its_own_stale_versions(
    spark, tmp_path, partition, kept
):
    Snapshot(spark, str(tmp_path), SCHEMA, partition).replace(
        create_df(spark, [(1, MONDAY)], SCHEMA)
    )
    snapshot = Snapshot(spark, str(tmp_path), SCHEMA, partition)
    for row in [(2, TUESDAY), (3, MONDAY), (4, MONDAY), (5, MONDAY), (6, MONDAY)]:
        previous_df = snapshot.read()
        snapshot.replace(create_df(spark, [row], SCHEMA))
    assert rows(spark.read.parquet(str(tmp_path)), "id") == [
        (row_id,) for row_id in kept
    ]
    assert rows(previous_df)[-1] == (5, MONDAY)


def test_snapshot_applies_each_journal_batch_exactly_once(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"), SCHEMA, "day", key=["id"])
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"), SCHEMA)
    for row_ids in ([1], [], [2, 3]):
        for row_id in row_ids:
            journal.append(create_df(spark, [(row_id, MONDAY)], SCHEMA))
        snapshot.catch_up(journal, lambda new_df: new_df.union(snapshot.read()))
    assert rows(snapshot.read(), "id") == [(1,), (2,), (3,)]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "lobbylens-") in folder


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert files.glob_paths(spark, folder)
    assert not files.glob_paths(spark, folder)
