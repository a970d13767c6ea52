"""Test that the read-only queries have execution plans that scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pitwall import catalog
from pitwall.reports.exports import publish
from pitwall.sources.responses import Feeds
from pitwall.warehouse.store import Warehouse

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def large_session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(large_session, sample_dir, capsys):
    def explain(name):
        QUERIES[name](large_session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "avg_lap_times",
        "grid_vs_finish",
        "temp_lap_correlation",
        "top_movers",
        "fastest_pair",
        "data_readiness",
        "audit_constraints",
        "lap_compounds",
        "resolve_drivers",
        "round_alignment",
        "teammate_head_to_head",
        "representative_pace",
    ],
)
def test_no_forced_broadcast_cross_join_or_python_udf(plan_of, name):
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan_of(name))


def test_lap_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("avg_lap_times")
    assert (
        "ReadSchema: struct<session_id:bigint,driver_id:bigint,lap_time_ms:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(lap_time_ms\)", plan)


def test_valid_laps_pushes_down_endpoint_filter_and_shuffles_once(plan_of):
    plan = plan_of("valid_laps")
    assert re.search(r"PushedFilters: .*EqualTo\(endpoint,laps\)", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)) == 1


def test_semi_join_filters_responses_before_json_parsing(spark, sample_dir, capsys):
    session_keys_df = spark.range(5).toDF("session_key")
    Feeds.open(spark, sample_dir).racing.only(session_keys_df).current().explain()
    post_join_plan, pre_join_plan = capsys.readouterr().out.split("LeftSemi")
    assert "from_json" in post_join_plan
    assert "from_json" not in pre_join_plan


@pytest.mark.parametrize("name", ["lap_compounds", "attach_lap_drivers"])
def test_laps_are_exploded_after_join_without_further_shuffle(plan_of, name):
    post_join_plan = plan_of(name).partition("SortMergeJoin")[0]
    assert post_join_plan.count("Generate") == 2
    assert "Exchange" not in post_join_plan


def test_publish_scans_laps_twice(spark, sample_dir, tmp_path, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    publish(Warehouse(spark, sample_dir), str(tmp_path))
    assert len(re.findall(r"Relation \[lap_id#\w+,session_id", "".join(plans))) == 2
