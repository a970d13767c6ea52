"""Reconcile already processed results with the feed, keeping an audit log of every change.

Stewards revise results days after a race, and older loads left some races incomplete. The results
load never revisits a round behind its cursor, so it cannot correct either case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.dimensions import candidates
from pitwall.dimensions.members import insert_new_members, insert_new_names
from pitwall.operators.relational import first_per_key
from pitwall.quality.completeness import (
    RESULT_VALUE_COLUMNS,
    diff_results,
    processed_races,
)
from pitwall.runtime.concurrency import map_concurrently
from pitwall.runtime.scratch import stage_with_metrics, stage_and_clean_up
from pitwall.sources import results_feed
from pitwall.sources.responses import Responses
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.lookups import with_driver_key, with_id, with_name, with_name_id
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    CONSTRUCTORS,
    DRIVERS,
    RACE_RESULTS,
    ROUND_KEY,
    Table,
)

_REVISABLE_COLUMNS = {
    c: RACE_RESULTS.columns[c] for c in ("grid", "position", "points", "status_id")
}

# Audit log of repair changes and their source responses. `action` is 'inserted', 'updated' or
# 'removed'. `result_id` is null for inserts, which are logged before an id is assigned.
RESULT_HISTORY = Table(
    "result_history",
    {
        "repair_number": "bigint",
        "action": "string",
        "response_id": "bigint",
        **dict.fromkeys(
            (*ROUND_KEY, "race_id", "driver_id", "result_id", "constructor_id"),
            "bigint",
        ),
        **{f"old_{name}": dtype for name, dtype in _REVISABLE_COLUMNS.items()},
        **{f"new_{name}": dtype for name, dtype in _REVISABLE_COLUMNS.items()},
    },
    natural_key=("repair_number", "race_id", "driver_id"),
    numbered=False,
    partition="string(repair_number)",
)


def revise_results(warehouse: Warehouse, responses: Responses) -> DataFrame:
    """Apply the `diff_results` for the 'results' endpoint's `responses` without advancing cursors.

    Missing results are inserted with their driver, constructor and names. Changed results are
    updated with the feed's non-null values and keep their id and constructor. Withdrawn results are
    deleted, unless the response contains results with null keys that could correspond to them.

    Returns each mismatch's `action` ('kept' if nothing changed), its current stored values, and its
    previous position and points.
    """

    def run_repair() -> DataFrame:
        last_repair = max(map(int, warehouse.partitions(RESULT_HISTORY)), default=0)
        if last_repair:
            _apply_changes(warehouse, last_repair)
        current_responses = responses.only(
            processed_races(warehouse).select(*ROUND_KEY)
        ).current()
        diffs, metrics = stage_with_metrics(
            _with_actions(
                diff_results(warehouse, results_feed.results(current_responses))
            ),
            F.expr("count_if(action != 'kept') AS changes"),
        )
        if metrics["changes"]:
            changes = diffs.filter("action != 'kept'")
            _add_dimensions(warehouse, changes)
            history = _to_history_rows(warehouse, changes).selectExpr(
                "*", f"{last_repair + 1}L repair_number"
            )
            warehouse.append(RESULT_HISTORY, history)
            _apply_changes(warehouse, last_repair + 1)
        return _summarize_revisions(warehouse, diffs)

    return stage_and_clean_up(warehouse.spark, run_repair)


def _with_actions(diffs: DataFrame) -> DataFrame:
    is_unchanged = " AND ".join(
        f"(feed.{c} IS NULL OR feed.{c} <=> stored.{c})" for c in RESULT_VALUE_COLUMNS
    )
    return diffs.withColumn(
        "action",
        F.when(F.expr("finding = 'missing'"), "inserted")
        .when(F.expr("finding = 'withdrawn' AND NOT has_keyless"), "removed")
        .when(~F.expr(is_unchanged), "updated")
        .otherwise("kept"),
    )


def _add_dimensions(warehouse: Warehouse, changes: DataFrame) -> None:
    inserts = changes.filter("action = 'inserted'").select("feed.*")
    members = {
        DRIVERS: candidates.extract_result_drivers(inserts),
        CONSTRUCTORS: candidates.extract_result_constructors(inserts),
    }
    insert_new_names(warehouse, changes.select("feed.status"), *members.values())
    map_concurrently(
        warehouse.spark,
        lambda table: insert_new_members(warehouse, table, members[table]),
        members,
    )


def _to_history_rows(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    feed_columns = (
        f"feed.{name}" for name in ("api_constructor_id", *RESULT_VALUE_COLUMNS)
    )
    df = changes.join(processed_races(warehouse), "race_id").select("*", *feed_columns)
    df = with_name_id(df, warehouse, "status")
    for dimension in (DRIVERS, CONSTRUCTORS):
        df = with_id(df, warehouse, dimension)
    dedup_keys = ["race_id", "api_driver_id", "stored.result_id"]
    order_by = list(RACE_RESULTS.parents)
    return first_per_key(df, dedup_keys, order_by).selectExpr(
        *("action", "response_id", *ROUND_KEY, "race_id", "stored.result_id"),
        *(f"coalesce(stored.{c}, {c}) AS {c}" for c in ("driver_id", "constructor_id")),
        *(f"stored.{c} AS old_{c}" for c in _REVISABLE_COLUMNS),
        *(
            f"if(feed IS NULL, NULL, coalesce({c}, stored.{c})) AS new_{c}"
            for c in _REVISABLE_COLUMNS
        ),
    )


def _apply_changes(warehouse: Warehouse, repair_number: int) -> None:
    """Apply a repair's logged changes where the stored result still matches the old values."""
    history = warehouse.read(RESULT_HISTORY, [str(repair_number)])
    stored = read_facts_for_parents(
        warehouse, RACE_RESULTS, history.select("race_id", *ROUND_KEY).distinct()
    )
    stored = stored.selectExpr(*RACE_RESULTS.natural_key, "struct(*) AS stored")
    matches_old_values = " AND ".join(
        f"stored.{name} <=> old_{name}" for name in _REVISABLE_COLUMNS
    )
    pending_changes, metrics = stage_with_metrics(
        history.join(stored, list(RACE_RESULTS.natural_key), "left")
        .filter(f"stored.result_id <=> result_id AND {matches_old_values}")
        .withColumnsRenamed({f"new_{name}": name for name in _REVISABLE_COLUMNS}),
        F.collect_set("action").alias("actions"),
    )
    writers = {
        "inserted": warehouse.insert,
        "updated": warehouse.upsert,
        "removed": warehouse.delete,
    }
    for action in sorted(metrics["actions"]):
        writers[action](RACE_RESULTS, pending_changes.filter(F.col("action") == action))


def _summarize_revisions(warehouse: Warehouse, diffs: DataFrame) -> DataFrame:
    join_keys = ["race_id", "api_driver_id"]
    results = warehouse.read(RACE_RESULTS).join(diffs, "race_id", "left_semi")
    results = with_driver_key(with_name(results, warehouse, "status"), warehouse)
    constructors = warehouse.read(CONSTRUCTORS).select(
        "constructor_id", "api_constructor_id"
    )
    joined = diffs.join(
        results.join(constructors, "constructor_id", "left"), join_keys, "left"
    )
    return first_per_key(
        joined, join_keys, ["stored.result_id", "result_id"]
    ).selectExpr(
        *(*join_keys, "action", "api_constructor_id", *RESULT_VALUE_COLUMNS),
        *("stored.position AS old_position", "stored.points AS old_points"),
    )
