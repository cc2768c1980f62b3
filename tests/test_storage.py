"""Tests for versioned tables and for scratch data in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cabgrid.sources.scratch import checkpoint, get_scratch_folder, temporary_table
from cabgrid.sources.versioned import VersionedTable, find_unreferenced_folders


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), {"day": "int", "text": "string"}, "day"
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day int, text string")


def concat_sorted_text(df) -> str:
    return "".join(sorted(row.text for row in df.collect()))


def test_appends_overwrites_and_clears_partitions(open_table, rows):
    table = open_table()
    assert not table.exists() and table.read().isEmpty()
    table.append(rows((1, "a"), (2, "b"), (None, "c")))
    table.append(rows((1, "d"), (3, "e")))
    assert concat_sorted_text(table.read([1, None, 9])) == "acd"
    table.replace(rows((2, "f")), partitions=[2, None])
    assert concat_sorted_text(open_table().read()) == "adef"
    table.replace(table.read().filter("day = 3"))
    assert open_table().read().collect() == [(3, "e")]


def test_reads_have_snapshot_isolation(open_table, rows):
    open_table().append(rows((1, "a")))
    snapshot_df = open_table().read()
    open_table().replace(rows((1, "b")))
    assert concat_sorted_text(snapshot_df) == "a"


def test_conflicting_commit_fails_and_leaves_table_unchanged(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((1, "b")))
    assert concat_sorted_text(open_table().read()) == "a"


def test_unreferenced_folders_exclude_retained_commits_and_pending_writes(
    spark, tmp_path, open_table, rows
):
    table = open_table()
    table.append(rows((1, "a"), (2, "b")))
    (replaced_dir,) = {
        Path(urlparse(file).path).parent for file in table.read([1]).inputFiles()
    }
    table.replace(rows((1, "c")), [1])
    (tmp_path / "data" / "version=3-unfinished" / "day=1").mkdir(parents=True)
    assert find_unreferenced_folders(spark, str(tmp_path), keep_commits=2) == []
    assert find_unreferenced_folders(spark, str(tmp_path), keep_commits=1) == [
        str(replaced_dir)
    ]


def test_scratch_data_is_written_under_session_checkpoint_dir(spark):
    scratch_dir = Path(urlparse(get_scratch_folder(spark)).path)
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert not configured_dir or scratch_dir.parent == Path(
        urlparse(configured_dir).path
    )

    existing_paths = set(scratch_dir.iterdir())
    checkpointed_df = checkpoint(spark.range(3))
    assert set(scratch_dir.iterdir()) - existing_paths and checkpointed_df.count() == 3

    with temporary_table(spark.range(3)) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.is_relative_to(scratch_dir) and temp_df.count() == 3
    assert not file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
