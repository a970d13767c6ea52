"""Audit log of each load's pending rounds and failed requests.

The journal also stores state between runs. A round's entry holds the `version` of its responses and
its `stored_rows` count. While both are unchanged, so are its other metrics, and the next run reuses
them from the entry without reading the round's responses.
"""

from collections import defaultdict, deque
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import union_all
from pitwall.sources.responses import RACING_REQUEST_KEY, WEATHER_REQUEST_KEY, Responses
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import FAILED_REQUESTS, LOAD_JOURNAL, ROUND_KEY, Table

_COUNT_COLUMNS = (
    "new_rows",
    "rejected_rows",
    "failed_requests",
    "waiting_rows",
    "stored_rows",
)


def next_run_number(warehouse: Warehouse) -> int:
    """Return the highest recorded run number plus one."""
    runs = (
        *_list_runs(warehouse, LOAD_JOURNAL),
        *_list_runs(warehouse, FAILED_REQUESTS),
    )
    return 1 + max((number for _, number in runs), default=0)


def read_run(warehouse: Warehouse, table: Table, run_number: int) -> DataFrame:
    """Read one run's rows from the journal or the failed requests table."""
    partitions = [
        f"{source}_{n}" for source, n in _list_runs(warehouse, table) if n == run_number
    ]
    return warehouse.read(table, partitions)


def read_recent_runs(warehouse: Warehouse, table: Table, num_runs: int) -> DataFrame:
    """Read each source's rows in `table` from its last `num_runs` journaled runs onward."""
    recent_runs = defaultdict(lambda: deque([0], maxlen=num_runs))
    for source, number in sorted(_list_runs(warehouse, LOAD_JOURNAL)):
        recent_runs[source].append(number)
    partitions = [
        f"{source}_{n}"
        for source, n in _list_runs(warehouse, table)
        if n >= recent_runs[source][0]
    ]
    return warehouse.read(table, partitions)


def read_latest_entries(warehouse: Warehouse, source: str) -> DataFrame | None:
    """Read the journal entries of a source's latest run, or return None if it has no runs."""
    run_numbers = [
        number for name, number in _list_runs(warehouse, LOAD_JOURNAL) if name == source
    ]
    return (
        warehouse.read(LOAD_JOURNAL, [f"{source}_{max(run_numbers)}"])
        if run_numbers
        else None
    )


def entries(
    source: str, round_metrics: Iterable[DataFrame], failures: DataFrame
) -> DataFrame:
    """Aggregate metrics into one journal entry per round and derive its `outcome`.

    `round_metrics` may hold any of an entry's counts from before the `new_rows` were added, its
    `version`, `took_place` or a `skip_reason`. A failed request for a season-level list leaves its
    rounds unknown, so it gets its own entry, with round 0 and the endpoint as its source.
    """
    blocked_rounds = failures.filter("blocks").selectExpr(
        *ROUND_KEY, "1L AS failed_requests"
    )
    season_failures = failures.filter("round IS NULL").selectExpr(
        "endpoint AS source",
        "series_id",
        "season",
        "0L AS round",
        "1L AS failed_requests",
    )
    rounds = union_all([*round_metrics, blocked_rounds]).withColumn(
        "source", F.lit(source)
    )
    combined = union_all(
        [
            rounds,
            season_failures.selectExpr("*", "NULL AS skip_reason", "0L rejected_rows"),
        ]
    )
    outcome = (
        F.when(F.col("failed_requests") > 0, "blocked")
        .when(F.col("new_rows") > 0, "loaded")
        .otherwise("nothing_new")
    )
    return (
        combined.groupBy("source", *ROUND_KEY)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            F.expr("min(string(skip_reason)) AS skip_reason"),
            F.expr("any(took_place) IS TRUE AS took_place"),
            F.expr("max(version) AS version"),
        )
        .withColumns(
            {
                "outcome": F.coalesce("skip_reason", outcome),
                "waiting_rows": F.expr("waiting_rows - new_rows"),
                "stored_rows": F.expr("stored_rows + new_rows"),
            }
        )
    )


def failed_requests(
    blocking: DataFrame, non_blocking: DataFrame, feed_responses: Iterable[Responses]
) -> DataFrame:
    """Return one row per unanswered request and affected round, with a `blocks` flag.

    The `request` is formatted as in `unreadable_responses`. The `outcome` is that of its last
    attempt in `feed_responses`, or 'never_tried'.
    """
    flagged = [
        blocking.withColumn("blocks", F.lit(True)),
        non_blocking.withColumn("blocks", F.lit(False)),
    ]
    requests = union_all(flagged)
    requests = requests.select(
        *ROUND_KEY, "endpoint", "blocks", _format_request(requests).alias("request")
    )
    outcomes = union_all(
        responses.best_attempts()
        .filter("failure IS NOT NULL")
        .select(F.to_json(F.struct(*responses.request)).alias("request"), "failure")
        for responses in feed_responses
    )
    return (
        requests.distinct()
        .join(outcomes, "request", "left")
        .withColumn("outcome", F.expr("coalesce(failure, 'never_tried')"))
    )


def _format_request(requests: DataFrame) -> Column:
    """Serialize each request key as JSON. Meeting and session requests omit season and round."""

    def to_json(col_names: Iterable[str]) -> Column:
        return F.to_json(
            F.struct(*(name for name in col_names if name in requests.columns))
        )

    key_without_round = (
        name for name in RACING_REQUEST_KEY if name not in ("season", "round")
    )
    has_season = F.col("endpoint").isin("calendar", "meetings", "race", "results")
    return (
        F.when(has_season, to_json(RACING_REQUEST_KEY))
        .when(F.expr("endpoint = 'weather'"), to_json(WEATHER_REQUEST_KEY))
        .otherwise(to_json(key_without_round))
    )


def _list_runs(warehouse: Warehouse, table: Table) -> list[tuple[str, int]]:
    parts = (name.rpartition("_") for name in warehouse.partitions(table))
    return [(source, int(number)) for source, _, number in parts]
