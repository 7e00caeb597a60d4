from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fornada.storage.files import SharedPath
from fornada.storage.scratch import (
    RollingScratchTable,
    scratch_scope,
    get_checkpoint_folder,
    stage,
)
from fornada.storage.warehouse import Draft, Warehouse
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a folder"))


def test_tables_are_invisible_until_published(spark, warehouse):
    pending_release = warehouse.current().followed_by(
        [warehouse.write("numbers", spark.range(2))]
    )
    with pytest.raises(LookupError):
        warehouse.current().read("numbers")
    pending_release.publish()
    assert collect_sorted_rows(warehouse.current().read("numbers")) == [(0,), (1,)]


def test_reads_are_snapshot_isolated_and_unchanged_tables_carry_over(spark, warehouse):
    previous_release = warehouse.replace_all({"a": spark.range(1), "b": spark.range(0)})
    warehouse.replace("a", spark.range(3))
    assert collect_sorted_rows(previous_release.row_counts("ab")) == [
        ("a", 1),
        ("b", 0),
    ]
    assert collect_sorted_rows(warehouse.current().row_counts("ab")) == [
        ("a", 3),
        ("b", 0),
    ]
    assert warehouse.current().unused_folders() == previous_release.paths("a")


def test_conflicting_publish_is_rejected(warehouse):
    base_release = warehouse.current()
    base_release.followed_by([], writer="first").publish()
    with pytest.raises(FileExistsError):
        base_release.followed_by([], writer="second").publish()
    assert warehouse.current().notes == {"writer": "first"}


def test_patch_overwrites_only_specified_partitions(spark, warehouse):
    def overwrite_partitions(release, rows, partitions):
        written_table = warehouse.write(
            "t", create_df(spark, "value string, part int", rows), ["part"]
        )
        return release.followed_by(
            [release.patched(written_table, partitions)]
        ).publish()

    release = overwrite_partitions(
        warehouse.current(), [("old", 1), ("old", 2), ("old", 11)], []
    )
    release = overwrite_partitions(release, [("new", 1)], [(1,), (2,)])
    assert collect_sorted_rows(release.read("t")) == [("new", 1), ("old", 11)]
    assert (
        collect_sorted_rows(overwrite_partitions(release, [], [(1,), (11,)]).read("t"))
        == []
    )


def test_draft_resumes_only_with_same_settings_and_release(spark, warehouse):
    def run_step(**settings):
        return Draft(warehouse, settings).step(
            "one", lambda: warehouse.write("t", spark.range(1))
        )

    first_result = run_step(size=1)
    assert run_step(size=1) == first_result != run_step(size=2)
    Draft(warehouse, {"size": 1}).abandon("bad input")
    second_result = run_step(size=1)
    assert first_result != second_result == run_step(size=1)
    warehouse.current().followed_by([second_result]).publish()
    assert run_step(size=1) != second_result


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(stage(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(stage(spark.range(1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_checkpoint_folder(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"


def test_rolling_scratch_table_retains_only_latest_version(spark):
    scratch_table = RollingScratchTable(spark)
    first_df = scratch_table.stage(spark.range(3))
    first_files = [SharedPath(spark, path) for path in first_df.inputFiles()]
    with scratch_scope(spark):
        second_df = scratch_table.stage(first_df.filter("id > 0"))
    assert second_df.count() == 2 and not any(path.exists() for path in first_files)
