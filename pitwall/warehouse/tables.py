"""Schema and key definitions for every table. Schemas are never inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Identifies a championship round, and is therefore the natural key of a race.
ROUND_KEY = ("series_id", "season", "round")

# Loads read the latest season of most series, and every season of the few that lag behind.
SEASON_SERIES_PARTITION_EXPR = "concat(season, '_', pmod(series_id, 4))"
SOURCE_RUN_PARTITION_EXPR = "concat(source, '_', run_number)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, typed columns, natural key and foreign keys (`parents`).

    The first column is a surrogate id, unless `numbered` is false. `partition` is a SQL expression
    for a row's partition value; for facts it may reference columns of the parent race.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    also_required: tuple[str, ...] = ()
    numbered: bool = True
    partition: str | None = None

    @property
    def id(self) -> str:
        """The name of the first column."""
        return next(iter(self.columns))

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return [self.id] if self.numbered else list(self.natural_key)

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


FEED_RESPONSES = Table(
    "feed_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "series_id": "bigint",
        "endpoint": "string",
        "request": "struct<season:bigint, round:bigint, meeting_key:bigint, session_key:bigint>",
        "http_status": "bigint",
        "body": "string",
    },
)
WEATHER_RESPONSES = Table(
    "weather_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "start_date": "string",
        "end_date": "string",
        "http_status": "bigint",
        "body": "string",
    },
)

PROGRESS_LOG = Table(
    "progress_log",
    {
        "write_id": "bigint",
        "series_id": "bigint",
        "source": "string",
        "last_season": "bigint",
        "last_round": "bigint",
        "last_event": "string",
    },
)
LOOKUP_NAMES = Table(
    "lookup_names",
    {"name_id": "bigint", "kind": "string", "name": "string"},
    natural_key=("kind", "name"),
)
CIRCUITS = Table(
    "circuits",
    {
        "circuit_id": "bigint",
        "circuit_name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    natural_key=("circuit_name",),
)
DRIVERS = Table(
    "drivers",
    {
        "driver_id": "bigint",
        "series_id": "bigint",
        "api_driver_id": "string",
        "code": "string",
        "forename": "string",
        "surname": "string",
        "nationality_id": "bigint",
    },
    natural_key=("series_id", "api_driver_id"),
    parents={"nationality_id": LOOKUP_NAMES},
)
CONSTRUCTORS = Table(
    "constructors",
    {
        "constructor_id": "bigint",
        "series_id": "bigint",
        "api_constructor_id": "string",
        "name": "string",
        "nationality_id": "bigint",
    },
    natural_key=("series_id", "api_constructor_id"),
    parents={"nationality_id": LOOKUP_NAMES},
)
RACES = Table(
    "races",
    {
        "race_id": "bigint",
        "series_id": "bigint",
        "season": "bigint",
        "round": "bigint",
        "race_name_id": "bigint",
        "race_date": "bigint",
        "circuit_id": "bigint",
    },
    natural_key=ROUND_KEY,
    parents={"race_name_id": LOOKUP_NAMES, "circuit_id": CIRCUITS},
)
RACE_RESULTS = Table(
    "race_results",
    {
        "result_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "grid": "bigint",
        "position": "bigint",
        "points": "double",
        "status_id": "bigint",
    },
    natural_key=("race_id", "driver_id"),
    parents={
        "race_id": RACES,
        "driver_id": DRIVERS,
        "constructor_id": CONSTRUCTORS,
        "status_id": LOOKUP_NAMES,
    },
    also_required=("constructor_id",),
    partition=SEASON_SERIES_PARTITION_EXPR,
)
RACE_SESSIONS = Table(
    "race_sessions",
    {
        "session_id": "bigint",
        "race_id": "bigint",
        "session_type_id": "bigint",
        "track_temp": "double",
        "humidity": "double",
        "wind_speed": "double",
    },
    natural_key=("race_id", "session_type_id"),
    parents={"race_id": RACES, "session_type_id": LOOKUP_NAMES},
)
LAP_TIMES = Table(
    "lap_times",
    {
        "lap_id": "bigint",
        "session_id": "bigint",
        "driver_id": "bigint",
        "lap_number": "bigint",
        "lap_time_ms": "bigint",
        "sector1_ms": "bigint",
        "sector2_ms": "bigint",
        "sector3_ms": "bigint",
        "compound_id": "bigint",
        "fresh_tyre": "bigint",
    },
    natural_key=("session_id", "driver_id", "lap_number"),
    parents={
        "session_id": RACE_SESSIONS,
        "driver_id": DRIVERS,
        "compound_id": LOOKUP_NAMES,
    },
    partition=SEASON_SERIES_PARTITION_EXPR,
)
RACE_WEATHER = Table(
    "race_weather",
    {
        "weather_id": "bigint",
        "race_id": "bigint",
        "obs_time": "string",
        "temperature_c": "double",
        "wind_speed": "double",
        "precipitation_mm": "double",
        "source": "string",
    },
    natural_key=("race_id", "obs_time"),
    parents={"race_id": RACES},
    partition=SEASON_SERIES_PARTITION_EXPR,
)

STORED_TABLES = (
    PROGRESS_LOG,
    LOOKUP_NAMES,
    CIRCUITS,
    DRIVERS,
    CONSTRUCTORS,
    RACES,
    RACE_RESULTS,
    RACE_SESSIONS,
    LAP_TIMES,
    RACE_WEATHER,
)

# Maps each kind in `lookup_names` to its normalized lookup table. By convention, a `<kind>` column
# holds the name and a `<kind>_id` column holds its id.
DICTIONARIES = {
    kind: Table(name, {"id": "bigint", "name": "string"}, natural_key=("name",))
    for kind, name in {
        "nationality": "nationalities",
        "status": "statuses",
        "session_type": "session_types",
        "compound": "compounds",
        "race_name": "race_names",
    }.items()
}

UNREADABLE_RESPONSES = Table(
    "unreadable_responses",
    {
        "table_name": "string",
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "request": "string",
        "outcome": "string",
        "body": "string",
    },
    natural_key=("table_name", "response_id"),
    numbered=False,
)
REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "response_id": "bigint",
        "pos": "bigint",
        "series_id": "bigint",
        "season": "bigint",
        "round": "bigint",
        "endpoint": "string",
        "reason": "string",
        "record": "string",
    },
    natural_key=("response_id", "pos"),
    numbered=False,
    partition=SEASON_SERIES_PARTITION_EXPR,
)
SKIPPED_RACES = Table(
    "skipped_races",
    {
        "race_id": "bigint",
        "series_id": "bigint",
        "season": "bigint",
        "round": "bigint",
        "skip_reason": "string",
    },
    natural_key=("race_id", "skip_reason"),
    numbered=False,
)

# Ingestion metadata for landed files (see `sources.manifest`) and load runs.
LANDED_FILES = Table(
    "files",
    {
        "entry_id": "bigint",
        "file_id": "bigint",
        "file": "string",
        "bytes": "bigint",
        "modified_at": "timestamp",
        "responses": "bigint",
        "unreadable": "bigint",
        "stray_lines": "bigint",
    },
    natural_key=("file_id",),
)
FIRST_APPEARANCES = Table(
    "first_appearances",
    {
        "response_id": "bigint",
        "pos": "bigint",
        "series_id": "bigint",
        "driver_code": "string",
        "session_key": "bigint",
        "driver_number": "bigint",
    },
    natural_key=("response_id", "pos"),
    numbered=False,
)
LOAD_JOURNAL = Table(
    "load_journal",
    {
        "run_number": "bigint",
        "series_id": "bigint",
        "source": "string",
        "season": "bigint",
        "round": "bigint",
        "outcome": "string",
        "new_rows": "bigint",
        "rejected_rows": "bigint",
        "failed_requests": "bigint",
        "waiting_rows": "bigint",
        "stored_rows": "bigint",
        "took_place": "boolean",
        "version": "bigint",
    },
    natural_key=("run_number", "source", *ROUND_KEY),
    numbered=False,
    partition=SOURCE_RUN_PARTITION_EXPR,
)
FAILED_REQUESTS = Table(
    "failed_requests",
    {
        "run_number": "bigint",
        "series_id": "bigint",
        "source": "string",
        "season": "bigint",
        "round": "bigint",
        "endpoint": "string",
        "request": "string",
        "outcome": "string",
        "blocks": "boolean",
    },
    natural_key=("run_number", "source", *ROUND_KEY, "request"),
    numbered=False,
    partition=SOURCE_RUN_PARTITION_EXPR,
)

LAP_REPORT = Table(
    "lap_report",
    {
        "series_id": "bigint",
        "driver_id": "bigint",
        "season": "bigint",
        "round": "bigint",
        "race_name": "string",
        "driver_code": "string",
        "forename": "string",
        "surname": "string",
        "avg_lap_time_ms": "double",
        "lap_count": "bigint",
        "fastest_lap_ms": "bigint",
        "slowest_lap_ms": "bigint",
        "avg_lap_time_sec": "double",
        "fastest_lap_sec": "double",
        "slowest_lap_sec": "double",
    },
    natural_key=(*ROUND_KEY, "driver_id"),
    numbered=False,
)
