"""Feed records that fail validation, each tagged with the first matching reject reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.timing_feed import CAR_KEY

_RECORD_COLUMNS = ("response_id", "pos", "series_id", "season", "round")


def invalid_results(results_df: DataFrame) -> DataFrame:
    """Return rejected results: missing driver or constructor, or duplicate driver in a response."""
    return _to_rejected_records(
        results_df,
        "results",
        _with_duplicate_check(_missing_key_reason(), "api_driver_id"),
    )


def invalid_laps(laps_df: DataFrame) -> DataFrame:
    """Return rejected laps: unknown car (`car_known` is false), pit-out, incomplete or duplicate."""
    return invalid_laps_from_reason(laps_df.withColumn("reason", lap_reject_reason()))


def invalid_laps_from_reason(laps_df: DataFrame) -> DataFrame:
    """Like `invalid_laps`, for laps whose `reason` column already holds `lap_reject_reason`."""
    return _to_rejected_records(laps_df, "laps", F.col("reason"))


def lap_reject_reason() -> Column:
    """Return the reason `invalid_laps` rejects a lap, or null if the lap is valid."""
    return _with_duplicate_check(_lap_validation_error(), *CAR_KEY, "lap_number")


def _lap_validation_error() -> Column:
    return (
        F.when(F.col("driver_number").isNull(), "no_car")
        .when(~F.col("car_known"), "off_roster")
        .when(F.col("is_pit_out_lap"), "pit_out")
        .when(F.col("lap_number").isNull(), "no_lap_number")
        .when(F.col("lap_sec").isNull(), "no_duration")
    )


def _missing_key_reason() -> Column:
    return F.when(F.col("api_driver_id").isNull(), "no_driver").when(
        F.col("api_constructor_id").isNull(), "no_constructor"
    )


def _with_duplicate_check(reason: Column, *key_columns: str) -> Column:
    """Extend `reason` to flag otherwise valid records after the first per key and response."""
    key_window = Window.partitionBy(*key_columns, "response_id", reason).orderBy("pos")
    return F.coalesce(reason, F.when(F.rank().over(key_window) > 1, "repeat"))


def _to_rejected_records(df: DataFrame, endpoint: str, reason: Column) -> DataFrame:
    """Return the rows with a reject reason, serializing their values to a JSON `record` column."""
    value_columns = [
        name for name in df.columns if name not in (*_RECORD_COLUMNS, "reason")
    ]
    missing_columns = {
        name: F.lit(None).cast("bigint")
        for name in _RECORD_COLUMNS
        if name not in df.columns
    }
    return (
        df.withColumns({**missing_columns, "reason": reason})
        .filter("reason IS NOT NULL")
        .select(
            *_RECORD_COLUMNS,
            F.lit(endpoint).alias("endpoint"),
            "reason",
            F.to_json(F.struct(*value_columns)).alias("record"),
        )
    )
