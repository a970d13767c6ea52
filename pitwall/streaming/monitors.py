"""Live metrics computed by stateful streaming aggregations and upserted as they change.

No watermark is set, because late data must always be included. Each batch upserts complete
aggregates rather than increments, so reprocessing a batch does not double count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.ranking import with_rank
from pitwall.runtime.scratch import stage
from pitwall.sources.responses import Responses
from pitwall.streaming.streams import start
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import Table

FEED_HEALTH = Table(
    "feed_health",
    {
        "endpoint": "string",
        "fetch_day": "date",
        "response_count": "bigint",
        "timeout_count": "bigint",
        "error_count": "bigint",
        "bad_body_count": "bigint",
        "body_bytes": "bigint",
    },
    natural_key=("endpoint", "fetch_day"),
    numbered=False,
)
TIMING_BOARD = Table(
    "timing_board",
    {
        "session_id": "bigint",
        "driver_id": "bigint",
        "lap_count": "bigint",
        "avg_lap_time_ms": "double",
        "best_lap_ms": "bigint",
        "latest_lap_number": "bigint",
        "latest_lap_ms": "bigint",
    },
    natural_key=("session_id", "driver_id"),
    numbered=False,
)


def start_feed_health(
    responses: DataFrame, output: Warehouse, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily volume and failures per endpoint into `FEED_HEALTH`, deduplicating responses.

    Bodies are validated and measured before the shuffle, so the state holds only ids and counters.
    """
    validated_df = Responses.of_racing(responses).checked()
    response_metrics = validated_df.selectExpr(
        "response_id",
        "endpoint",
        "date(fetched_at) AS fetch_day",
        "failure",
        "coalesce(octet_length(body), 0) AS bytes",
    )
    daily_metrics = (
        response_metrics.dropDuplicates(["response_id"])
        .groupBy(*FEED_HEALTH.key)
        .agg(
            F.expr("count(*) AS response_count"),
            F.expr("count_if(failure = 'no_answer') AS timeout_count"),
            F.expr("count_if(failure = 'http_error') AS error_count"),
            F.expr(
                "count_if(failure IN ('malformed', 'wrong_shape')) AS bad_body_count"
            ),
            F.expr("sum(bytes) AS body_bytes"),
        )
    )
    return start(
        daily_metrics,
        lambda batch_df, _: output.upsert(FEED_HEALTH, batch_df),
        state_dir,
        interval,
    )


def start_timing_board(
    laps: DataFrame, output: Warehouse, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert timed lap count, mean, best and latest per session and driver into `TIMING_BOARD`."""
    # The latest lap has the highest lap number; inverting the id breaks ties by the lowest id.
    latest_lap_order = "if(lap_number IS NULL, NULL, struct(lap_number, ~lap_id))"
    lap_stats = (
        laps.filter("lap_time_ms IS NOT NULL")
        .groupBy(*TIMING_BOARD.key)
        .agg(
            F.expr("count(*) AS lap_count"),
            F.expr("avg(lap_time_ms) AS avg_lap_time_ms"),
            F.expr("min(lap_time_ms) AS best_lap_ms"),
            F.expr("max(lap_number) AS latest_lap_number"),
            F.expr(f"max_by(lap_time_ms, {latest_lap_order}) AS latest_lap_ms"),
        )
    )
    return start(
        lap_stats,
        lambda batch_df, _: output.upsert(TIMING_BOARD, batch_df),
        state_dir,
        interval,
    )


def read_timing_board(warehouse: Warehouse) -> DataFrame:
    """Read the timing board, adding each driver's `board_rank` by best lap within the session.

    Ranks are computed at read time, because one fast lap would otherwise rewrite a whole session.
    """
    board_df = stage(warehouse.read(TIMING_BOARD))
    ranked_df = with_rank(board_df, "board_rank", ["session_id"], ["best_lap_ms"])
    return ranked_df.select(*TIMING_BOARD.columns, "board_rank")
