"""Tests that queries match their reference SQL definitions on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pitwall import catalog, definitions
from tests.support import assert_same_rows

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def outputs(request, spark, sample_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, sample_dir)
        return result_df, result_df.collect()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "definition", "id_column", "is_new"),
    [
        ("encode_labels", "merged_names", "name_id", "is_new"),
        ("build_drivers", "merged_drivers", "driver_id", "is_new"),
        ("build_constructors", "merged_constructors", "constructor_id", "is_new"),
        ("upsert_circuits", "merged_circuits", "circuit_id", "action = 'inserted'"),
        ("build_races", "merged_races", "race_id", "origin != 'stored'"),
        ("build_sessions", "merged_sessions", "session_id", "is_new"),
    ],
)
def test_merge_matches_sql_definition_and_assigns_unique_new_ids(
    outputs, sample_db, name, definition, id_column, is_new
):
    merged_df, _ = outputs[name].result()
    without_new_ids_df = merged_df.withColumn(
        id_column, F.expr(f"if({is_new}, NULL, {id_column})")
    )
    expected = sample_db.sql(definitions.sql(definition)).fetchall()
    assert_same_rows(without_new_ids_df.collect(), expected)

    id_rows = merged_df.selectExpr(id_column, is_new).collect()
    new_ids = [row_id for row_id, is_new_row in id_rows if is_new_row]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(
        row_id for row_id, is_new_row in id_rows if not is_new_row
    )
