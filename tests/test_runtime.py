"""Test scratch space management and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from pitwall.runtime import files
from pitwall.runtime.concurrency import run_concurrently, shared_property
from pitwall.runtime.scratch import (
    scratch_scope,
    checkpoint_folder,
    stage,
    stage_and_clean_up,
)


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    paths = stage(session.range(3)).inputFiles()
    assert paths
    assert all(str(tmp_path) in path for path in paths)


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, lambda: stage(spark.range(3)))
        assert inner_df.count() == 3
    assert not files.exists(spark, inner_df.inputFiles()[0])
    assert outer_df.count() == 3


def test_stage_and_clean_up_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def double_ids():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    result_df = stage_and_clean_up(spark, double_ids)
    assert not files.exists(spark, intermediate_dfs[0].inputFiles()[0])
    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert checkpoint_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_folder(make_stub_session("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished == ["slow"]


def test_shared_property_is_computed_once(spark):
    class CallCounter:
        calls = 0

        @shared_property
        def value(self):
            self.calls += 1
            time.sleep(0.1)
            return self.calls

    counter = CallCounter()
    assert run_concurrently(spark, *[lambda: counter.value] * 4) == [1, 1, 1, 1]
