"""Lap-by-lap race reconstruction from the timing feed, including pit-out laps dropped on load.

All laps of a session come from one response, so every window partition is bounded by the size of a
response body. Laps are shuffled once by session, and the per-car and per-lap windows reuse that
partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import seconds_to_milliseconds
from pitwall.matching.drivers import resolve_cars
from pitwall.matching.tyres import covering_stint, stints_by_car
from pitwall.operators.relational import first_per_key
from pitwall.runtime.scratch import stage
from pitwall.sources import timing_feed
from pitwall.sources.responses import Responses
from pitwall.sources.timing_feed import CAR_KEY, SESSION_KEY

_LAP_KEY = (*CAR_KEY, "lap_number")


def compute_running_order(responses: Responses, drivers: DataFrame) -> DataFrame:
    """Return each car's elapsed time, position and gaps at the end of every lap of every race.

    Cars tied on time share a position. After a car's first missing lap, its elapsed time and all
    derived columns are null. Cars missing from the roster have a null driver but are still ranked.
    """
    return (
        _compute_lap_positions(_filter_race_responses(responses))
        .join(_map_cars_to_drivers(responses, drivers), list(CAR_KEY), "left")
        .select(
            *(*_LAP_KEY, "api_driver_id", "lap_time_ms", "elapsed_ms", "position"),
            *("gap_to_leader_ms", "gap_ahead_ms", "places_gained"),
        )
    )


def compute_pit_stops(responses: Responses, drivers: DataFrame) -> DataFrame:
    """Return pit stops keyed by car and out-lap, with tyre changes and time and positions lost.

    Time lost is the in-lap plus the out-lap, minus twice the car's baseline lap time. The baseline
    is the lower median of its lap times, excluding the opening lap, in-laps and out-laps.
    Positions lost are measured from the lap before the in-lap. Unknown values are null.
    """
    race_responses = _filter_race_responses(responses)
    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap_number")
    lap = F.col("lap_number")
    lap_time = F.col("lap_time_ms")
    is_out_lap = F.expr("lap_number > 1 AND is_pit_out_lap IS TRUE")
    is_in_lap = F.lead(F.when(is_out_lap, lap - 1)).over(car_window).eqNullSafe(lap)
    in_lap_ms = F.when(
        F.lag(lap).over(car_window) == lap - 1, F.lag(lap_time).over(car_window)
    )
    # Position is non-null only if no earlier lap is missing, so this lag needs no gap check.
    places_lost = F.col("position") - F.lag("position", 2).over(car_window)
    stop_struct = F.struct(
        lap, lap_time, in_lap_ms.alias("in_lap_ms"), places_lost.alias("places_lost")
    )
    stops_by_car = (
        _compute_lap_positions(race_responses)
        .withColumn("stop", F.when(is_out_lap, stop_struct))
        .withColumn("normal", F.when((lap > 1) & ~is_out_lap & ~is_in_lap, lap_time))
        .groupBy(*CAR_KEY)
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("stop", "normal")
            )
        )
        .selectExpr(
            *CAR_KEY,
            "stop",
            "get(normal, int((size(normal) - 1) DIV 2)) AS normal_lap_ms",
        )
    )
    stints = stints_by_car(timing_feed.stints(race_responses.at("stints").current()))
    return (
        stops_by_car.join(stints, list(CAR_KEY), "left")
        .join(_map_cars_to_drivers(responses, drivers), list(CAR_KEY), "left")
        .select("*", F.posexplode("stop").alias("earlier_stops", "this"))
        .select("*", "this.*")
        .select(
            *_LAP_KEY,
            "api_driver_id",
            F.expr("earlier_stops + 1L AS stop_number"),
            covering_stint("lap_number - 1")["compound"].alias("compound_before"),
            covering_stint("lap_number")["compound"].alias("compound_after"),
            "normal_lap_ms",
            F.expr(
                "try_add(in_lap_ms - normal_lap_ms, lap_time_ms - normal_lap_ms) time_lost_ms"
            ),
            "places_lost",
        )
    )


def _filter_race_responses(responses: Responses) -> Responses:
    """Filter responses to race sessions to avoid parsing the rest."""
    sessions = timing_feed.sessions(responses.at("sessions").current())
    return responses.only(
        stage(sessions.filter("wanted AND session_type = 'R'").select(*SESSION_KEY))
    )


def _map_cars_to_drivers(responses: Responses, drivers: DataFrame) -> DataFrame:
    rosters = stage(timing_feed.rosters(responses.at("drivers").current()))
    return stage(resolve_cars(rosters, drivers).select(*CAR_KEY, "api_driver_id"))


def _compute_lap_positions(race_responses: Responses) -> DataFrame:
    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap_number")
    position_window = Window.partitionBy(*SESSION_KEY, "lap_number").orderBy(
        F.asc_nulls_last("elapsed_ms")
    )
    laps = (
        timing_feed.laps(race_responses.at("laps").current())
        .withColumn("lap_time_ms", seconds_to_milliseconds("lap_sec"))
        .filter("driver_number IS NOT NULL AND lap_number > 0 AND lap_time_ms > 0")
        .repartition(*SESSION_KEY)
    )
    has_every_lap = F.row_number().over(car_window) == F.col("lap_number")
    elapsed = F.col("elapsed_ms")
    car_ahead_elapsed = F.max(elapsed).over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_per_key(laps, _LAP_KEY, ["pos", "response_id"])
        .withColumn(
            "elapsed_ms",
            F.when(has_every_lap, F.try_sum("lap_time_ms").over(car_window)),
        )
        .withColumns(
            {
                "position": F.when(
                    elapsed.isNotNull(), F.rank().over(position_window).cast("long")
                ),
                "gap_to_leader_ms": elapsed - F.min(elapsed).over(position_window),
                "gap_ahead_ms": elapsed - car_ahead_elapsed,
            }
        )
        .withColumn(
            "places_gained", F.lag("position").over(car_window) - F.col("position")
        )
    )
