"""Parsers for the timing feed: flat arrays of meetings, sessions, rosters, laps, stints and weather.

Each parser takes the current responses of the racing feeds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import (
    clean_integer,
    clean_number,
    clean_text,
    seconds_to_milliseconds,
)
from pitwall.functions.json_text import parse_json_records
from pitwall.functions.labels import session_code
from pitwall.operators.relational import skew_join, union_all
from pitwall.sources.responses import explode_elements

# The feed's keys are unique only within a series, and car numbers only within a session.
MEETING_KEY = ("series_id", "meeting_key")
SESSION_KEY = ("series_id", "session_key")
CAR_KEY = (*SESSION_KEY, "driver_number")

# The names of the sessions that are loaded.
INCLUDED_SESSION_TYPES = ("Race", "Qualifying")

# Element schemas for each endpoint. Lap numbers and times arrive as numbers or strings.
# Tyre age is a variant, the only type that distinguishes a missing field from an explicit null.
MEETING_SCHEMA = """struct<
    meeting_key: bigint, date_start: string, meeting_name: string, circuit_short_name: string
>"""
SESSION_SCHEMA = "struct<session_key: bigint, session_name: string>"
ROSTER_SCHEMA = """struct<
    driver_number: bigint, name_acronym: string, first_name: string, last_name: string,
    country_code: string
>"""
LAP_SCHEMA = """struct<
    driver_number: bigint, lap_number: string, lap_duration: string, duration_sector_1: string,
    duration_sector_2: string, duration_sector_3: string, is_pit_out_lap: boolean
>"""
STINT_SCHEMA = """struct<
    driver_number: bigint, lap_start: bigint, lap_end: bigint, compound: string,
    tyre_age_at_start: variant
>"""
SAMPLE_SCHEMA = (
    "struct<track_temperature: double, humidity: double, wind_speed: double>"
)


def listed_meetings(current: DataFrame) -> DataFrame:
    """Return each season's meetings, ranked by start date as `place`. Null dates rank first."""
    date_window = Window.partitionBy("response_id").orderBy(
        F.expr("coalesce(element.date_start, '')"), "pos"
    )
    return explode_elements(
        current, "meetings", parse_json_records("body", MEETING_SCHEMA)
    ).select(
        "response_id",
        "pos",
        "series_id",
        "season",
        F.row_number().over(date_window).cast("bigint").alias("place"),
        "element.meeting_key",
        "element.date_start",
        clean_text("element.meeting_name").alias("meeting_name"),
        clean_text("element.circuit_short_name").alias("circuit_short_name"),
    )


def meetings(current: DataFrame) -> DataFrame:
    """Return `numbered_meetings` without the `response_id` column."""
    return numbered_meetings(current).drop("response_id")


def numbered_meetings(current: DataFrame) -> DataFrame:
    """Derive each meeting's round from its date rank in the season, without using the calendar.

    A meeting with a null key is dropped but still consumes a round number. Duplicate keys are
    merged, keeping the last round number and the first occurrence's attributes.
    """
    attributes = F.struct("date_start", "meeting_name", "circuit_short_name")
    return (
        listed_meetings(current)
        .filter("season IS NOT NULL AND meeting_key IS NOT NULL")
        .groupBy("response_id", "series_id", "season", "meeting_key")
        .agg(
            F.max("place").alias("round"), F.min_by(attributes, "place").alias("first")
        )
        .select("response_id", "series_id", "season", "meeting_key", "round", "first.*")
    )


def sessions(current: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return each meeting's sessions with their type, flagging those to load as `wanted`."""
    key = F.col("element.session_key")
    name = F.col("element.session_name")
    is_included = (
        key.isNotNull() & name.isNotNull() & name.isin(*INCLUDED_SESSION_TYPES)
    )
    return explode_elements(
        current, "sessions", parse_json_records("body", SESSION_SCHEMA), keep_empty
    ).select(
        "response_id",
        "pos",
        *MEETING_KEY,
        key,
        name,
        session_code(name).alias("session_type"),
        is_included.alias("wanted"),
    )


def rosters(current: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one cleaned row per session roster entry."""
    return explode_elements(
        current, "drivers", parse_json_records("body", ROSTER_SCHEMA), keep_empty
    ).select(
        "response_id",
        "pos",
        *SESSION_KEY,
        "element.driver_number",
        clean_text("element.name_acronym").alias("driver_code"),
        clean_text("element.first_name").alias("forename"),
        clean_text("element.last_name").alias("surname"),
        clean_text("element.country_code").alias("country_code"),
    )


def laps(current: DataFrame, cars_df: DataFrame | None = None) -> DataFrame:
    """Return one typed row per reported lap, with times in seconds.

    If `cars_df` is given, each lap is enriched with its car's columns (left join semantics) and a
    `car_known` flag. Cars are joined to each session's response before it is exploded, which avoids
    shuffling lap rows.
    """
    records = parse_json_records("body", LAP_SCHEMA)
    if cars_df is None:
        exploded_df = explode_elements(current, "laps", records)
        car_columns = []
    else:
        exploded_df = _explode_laps_with_cars(current, records, cars_df)
        car_columns = [f"car.{name}" for name in cars_df.columns if name not in CAR_KEY]
        car_columns.append(F.col("car").isNotNull().alias("car_known"))
    return exploded_df.select(
        "response_id",
        "pos",
        *SESSION_KEY,
        "element.driver_number",
        clean_integer("element.lap_number").alias("lap_number"),
        clean_number("element.lap_duration").alias("lap_sec"),
        clean_number("element.duration_sector_1").alias("sector1_sec"),
        clean_number("element.duration_sector_2").alias("sector2_sec"),
        clean_number("element.duration_sector_3").alias("sector3_sec"),
        "element.is_pit_out_lap",
        *car_columns,
    )


def filter_valid_laps(laps_df: DataFrame) -> DataFrame:
    """Drop pit-out laps and laps with no number or duration, and convert times to milliseconds."""
    time_columns = {
        "lap_sec": "lap_time_ms",
        **{f"sector{n}_sec": f"sector{n}_ms" for n in (1, 2, 3)},
    }
    return (
        laps_df.filter("is_pit_out_lap IS NOT TRUE")
        .dropna(subset=["lap_number", "lap_sec"])
        .withColumns(
            {
                ms_col: seconds_to_milliseconds(sec_col)
                for sec_col, ms_col in time_columns.items()
            }
        )
        .drop("is_pit_out_lap", *time_columns)
    )


def parse_valid_laps(current: DataFrame, cars_df: DataFrame | None = None) -> DataFrame:
    """Parse the responses with `laps` and apply `filter_valid_laps`."""
    return filter_valid_laps(laps(current, cars_df))


def stints(current: DataFrame) -> DataFrame:
    """Return one row per tyre stint. A missing tyre age field means a new set and defaults to 0."""
    raw_age = F.col("element.tyre_age_at_start")
    # Strings keep their quotes when serialized to JSON, so only numbers cast successfully.
    numeric_age = F.to_json(raw_age).try_cast("double")
    return explode_elements(
        current, "stints", parse_json_records("body", STINT_SCHEMA)
    ).select(
        "response_id",
        "pos",
        *SESSION_KEY,
        "element.driver_number",
        "element.lap_start",
        "element.lap_end",
        F.upper(clean_text("element.compound")).alias("compound"),
        F.when(raw_age.isNull(), 0.0).otherwise(numeric_age).alias("tyre_age"),
    )


def track_samples(current: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per trackside weather sample."""
    samples_df = explode_elements(
        current, "track_weather", parse_json_records("body", SAMPLE_SCHEMA), keep_empty
    )
    return samples_df.selectExpr(
        "response_id",
        "pos",
        *SESSION_KEY,
        "element.track_temperature AS track_temp",
        "element.humidity",
        "element.wind_speed",
    )


def track_weather(current: DataFrame) -> DataFrame:
    """Average each session's trackside samples, ignoring nulls per column."""
    means = (
        F.avg(name).alias(name) for name in ("track_temp", "humidity", "wind_speed")
    )
    return (
        track_samples(current, keep_empty=True)
        .groupBy("response_id", *SESSION_KEY)
        .agg(F.count("pos").alias("sample_count"), *means)
    )


def car_records(current: DataFrame) -> DataFrame:
    """Collect `laps` and `stints` into arrays per car and session, in feed order.

    Each array comes from a single response, so its size is bounded by the response body.
    """
    lap_expr = "struct(pos, struct(lap_number, lap_sec) AS row) AS lap"
    stint_expr = "struct(pos, struct(lap_start, lap_end, compound) AS row) AS stint"
    dfs = [
        laps(current).selectExpr(*CAR_KEY, lap_expr),
        stints(current).selectExpr(*CAR_KEY, stint_expr),
    ]
    return (
        union_all(dfs)
        .dropna(subset=list(CAR_KEY))
        .groupBy(*CAR_KEY)
        .agg(
            _collect_in_feed_order("lap").alias("laps"),
            _collect_in_feed_order("stint").alias("stints"),
        )
    )


def _explode_laps_with_cars(
    current: DataFrame, records: Column, cars_df: DataFrame
) -> DataFrame:
    """Explode laps into `element` and `car`. A session's car map is bounded by one response body."""
    car_struct = F.struct(
        *(name for name in cars_df.columns if name not in SESSION_KEY)
    )
    car_lookup_df = (
        cars_df.dropna(subset=list(CAR_KEY))
        .repartition(*SESSION_KEY)
        .groupBy(*CAR_KEY)
        .agg(F.collect_list(car_struct).alias("cars"))
        .groupBy(*SESSION_KEY)
        .agg(F.expr("map_from_entries(collect_list((driver_number, cars))) AS cars"))
    )
    responses_df = skew_join(
        current.filter("endpoint = 'laps'"), car_lookup_df, SESSION_KEY, "left"
    )
    # Parsing the body in a separate projection lets the explode use codegen, which looks up each
    # car without copying the map into every lap. An inner explode would parse the body twice.
    return (
        responses_df.select(
            "response_id", *SESSION_KEY, "cars", records.alias("records")
        )
        .selectExpr("*", "posexplode_outer(records) AS (pos, element)")
        .filter("pos IS NOT NULL")
        .withColumn("pos", F.expr("bigint(pos)"))
        .withColumn(
            "car", F.expr("explode_outer(try_element_at(cars, element.driver_number))")
        )
    )


def _collect_in_feed_order(indexed_row_col: str) -> Column:
    return F.sort_array(F.collect_list(indexed_row_col))["row"]
