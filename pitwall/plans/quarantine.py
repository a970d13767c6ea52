"""Keep the rejected records table in sync as responses are reprocessed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import first_per_key
from pitwall.runtime.scratch import stage_with_metrics
from pitwall.warehouse.facts import read_facts_for_parents
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import REJECTED_RECORDS


def store_rejects(
    warehouse: Warehouse, rejected: DataFrame, checked_responses: DataFrame
) -> None:
    """Replace the stored rejects for `checked_responses` with the deduplicated `rejected` records.

    Validation results can change: laps that land before their roster are rejected only until the
    roster arrives.
    """
    key = REJECTED_RECORDS.key
    incoming = first_per_key(rejected, key, ["season", "round", "record"])
    if not warehouse.has(REJECTED_RECORDS):
        warehouse.append(REJECTED_RECORDS, incoming)
        return
    responses = checked_responses.select(
        "response_id", "series_id", "season"
    ).distinct()
    existing = read_facts_for_parents(warehouse, REJECTED_RECORDS, responses)
    row_struct = f"struct({', '.join(REJECTED_RECORDS.columns)})"
    changes, metrics = stage_with_metrics(
        incoming.selectExpr(*key, f"{row_struct} AS found")
        .join(existing.selectExpr(*key, f"{row_struct} AS known"), key, "full")
        .filter("NOT found.reason <=> known.reason"),
        F.expr("count_if(known IS NULL) AS new"),
        F.expr("count_if(found.reason != known.reason) AS revised"),
        F.expr("count_if(found IS NULL) AS cleared"),
    )
    if metrics["new"]:
        warehouse.append(
            REJECTED_RECORDS, changes.filter("known IS NULL").select("found.*")
        )
    if metrics["revised"]:
        updates = changes.filter("found.reason != known.reason")
        warehouse.upsert(REJECTED_RECORDS, updates.select("found.*"))
    if metrics["cleared"]:
        warehouse.delete(
            REJECTED_RECORDS, changes.filter("found IS NULL").select("known.*")
        )
