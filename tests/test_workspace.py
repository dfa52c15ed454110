"""Check that intermediate tables are written to shared storage and deleted only by their owner."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from paysieve import workspace
from paysieve.session import run_concurrently


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_temp_paths_are_unique_and_under_shared_folder():
    session = make_stub_session(
        "yarn", {workspace.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    first, second = (workspace.make_temp_path(session, "job") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/paysieve-job-")


def test_temp_path_requires_shared_folder_on_cluster():
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.make_temp_path(make_stub_session("yarn", {}), "job")


def test_scope_deletes_only_its_own_tables(spark):
    make_table = partial(workspace.materialize, spark.range(3))
    outer_df = make_table()
    with pytest.raises(InterruptedError), workspace.temporary_tables(spark):
        inner_dirs = [
            get_input_folder(df)
            for df in [make_table(), *run_concurrently(spark, [make_table, make_table])]
        ]
        raise InterruptedError
    assert not any(directory.exists() for directory in inner_dirs)
    assert outer_df.count() == 3


def test_reliable_size_estimate_makes_small_result_broadcastable(spark):
    small_df = spark.range(3_000_000).filter("id < 5")
    assert not workspace.is_broadcastable(small_df)
    assert workspace.is_broadcastable(workspace.with_reliable_size_estimate(small_df))


def test_materialize_and_release_deletes_only_workspace_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    state_df = workspace.materialize(spark.range(3))
    state_dir = get_input_folder(state_df)
    next_state_df = workspace.materialize_and_release(
        state_df.union(external_df), state_df, external_df
    )
    assert not state_dir.exists()
    assert (external_df.count(), next_state_df.count()) == (2, 5)


def test_materialize_does_not_change_session_checkpoint_dir(spark):
    original_dir = spark.sparkContext.getCheckpointDir()
    workspace.materialize(spark.range(3))
    assert spark.sparkContext.getCheckpointDir() == original_dir


def test_retained_table_exists_until_enclosing_scope_exits(spark):
    with workspace.temporary_tables(spark):
        with workspace.temporary_tables(spark) as retain:
            retained_dir = get_input_folder(
                retain(workspace.materialize(spark.range(3)))
            )
        assert retained_dir.exists()
    assert not retained_dir.exists()
