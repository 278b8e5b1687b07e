from pathlib import Path
from unittest import mock

import pytest

from tallyhouse.sources import folders
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.published import PartitionedTable, ReplaceTable
from tallyhouse.sources.tables import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    append_rows,
)
from tests.support import assert_same_rows, make_df


def test_append_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path))
    table.commit(spark.range(2), batch=0)
    with pytest.raises(Exception, match="half written"):
        table.commit(
            spark.range(100).filter("isnull(assert_true(id < 99, 'half written'))")
        )
    table.commit(spark.range(2), batch=0)
    assert table.commit(spark.range(5, 6)) == 1
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_move_fails_when_target_exists(spark, tmp_path):
    source = Folder(spark, tmp_path / "mine")
    target = Folder(spark, tmp_path / "theirs")
    source.create()
    target.create()
    with pytest.raises(FileExistsError):
        source.move_to(target)


def test_appended_rows_conform_to_table_schema(spark, tmp_path):
    df = make_df(spark, "b int, extra int, a int", [(1, 2, 3)])
    stored_df = append_rows(
        AppendTable(Folder(spark, tmp_path)), df, "a string, b bigint"
    )
    assert stored_df.dtypes == [
        ("a", "string"),
        ("b", "bigint"),
    ] and stored_df.first() == ("3", 1)


def test_upsert_keeps_latest_row_per_key_including_nulls(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), ["key"])
    table.commit(
        make_df(spark, "key string, v long", [("a", 1), ("b", 1), (None, 1)]), batch=9
    )
    table.commit(make_df(spark, "key string, v long", [("a", None), (None, 2)]))
    assert_same_rows(
        UpsertTable(table.folder, ["key"]).read(),
        [("a", None, 10), ("b", 1, 9), (None, 2, 10)],
    )


def test_upsert_read_starts_at_latest_compacted_batch(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), ["key"])
    for batch_id, key in [(0, "a"), (1, "b"), (15, "c"), (16, "b"), (17, "c")]:
        table.commit(make_df(spark, "key string", [(key,)]), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("b", 16), ("c", 17)])
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=16",
        "batch=17",
    }


def test_read_raises_when_table_has_no_batches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        AppendTable(Folder(spark, tmp_path)).read()


def test_filtered_read_prunes_partitions(spark, tmp_path):
    table = PartitionedTable(Folder(spark, tmp_path / "t"), "day", ["v"])
    table.commit(make_df(spark, "v long, day int", [(1, 1), (1, 2), (1, 3)]))
    table.commit(make_df(spark, "v long, day int", [(2, 2)]))
    # Corrupt the partition that should be pruned so that reading it fails the test.
    for path in tmp_path.glob("t/day=1/*.parquet"):
        path.write_bytes(b"not parquet")
    assert_same_rows(table.read().filter("day > 1"), [(2, 2), (1, 3)])


def test_overwrite_writes_plain_parquet_and_keeps_hidden_backup(spark, tmp_path):
    table = ReplaceTable(Folder(spark, tmp_path / "t"))
    table.commit(spark.range(5))
    with pytest.raises(Exception, match="half written"):
        table.commit(
            spark.range(100).filter("isnull(assert_true(id < 99, 'half written'))")
        )
    table.commit(table.read().filter("id > 2"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "t"), recursiveFileLookup=True), [(3,), (4,)]
    )
    (backup_dir,) = tmp_path.glob("_t/*/replaced/t")
    assert spark.read.parquet(str(backup_dir)).count() == 5


@pytest.mark.parametrize("moves_done", range(5))
def test_interrupted_commit_is_discarded_or_rolled_forward(spark, tmp_path, moves_done):
    table = PartitionedTable(Folder(spark, tmp_path / "t"), "day", ["v"])
    table.commit(make_df(spark, "v long, day int", [(1, 1)]))
    original_move_to = Folder.move_to
    remaining_moves = iter(range(moves_done))

    def failing_move_to(source: Folder, target: Folder) -> None:
        if next(remaining_moves, None) is None:
            raise OSError("simulated stop")
        original_move_to(source, target)

    with mock.patch.object(Folder, "move_to", failing_move_to), pytest.raises(
        OSError, match="simulated stop"
    ):
        table.commit(make_df(spark, "v long, day int", [(2, 1), (2, 2)]))
    table.append(make_df(spark, "v long, day int", [(3, 1)]))
    expected = [(2, 1), (2, 2)] if moves_done else [(1, 1)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "t")), [*expected, (3, 1)])


def test_discards_only_versions_written_by_current_run(spark, tmp_path):
    VersionedTable(Folder(spark, tmp_path)).commit(spark.range(1))
    table = VersionedTable(Folder(spark, tmp_path))
    for row_count in (2, 3):
        table.commit(spark.range(row_count))
    table.discard_own_versions(before=2)
    assert table.batches() == [0, 2] and table.read().count() == 3


def test_temporary_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(folders.CHECKPOINT_DIR_KEY)
    with folders.temporary_folder(spark) as temp_folder:
        files = folders.materialized(spark.range(3), temp_folder).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)
    assert Path(checkpoint_dir).exists() and not Path(temp_folder.path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(mock_spark)
