"""Parser for the weather feed: one array per measure, aligned with an array of local hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import clean_number_list, clean_text, finite_or_null
from pitwall.functions.json_text import STRICT_JSON_OPTIONS
from pitwall.sources.responses import WEATHER_REQUEST_KEY

HOURLY_SCHEMA = """hourly struct<
    time: array<string>, temperature_2m: array<double>, windspeed_10m: array<double>,
    precipitation: array<double>
>"""

# Maps each measure's field name in the feed to its warehouse column name.
MEASURES = {
    "temperature_2m": "temperature_c",
    "windspeed_10m": "wind_speed",
    "precipitation": "precipitation_mm",
}


def hours(current_df: DataFrame) -> DataFrame:
    """Return one cleaned row per hour in the current weather responses.

    The `time` array determines the row count: shorter measure arrays are padded with nulls and
    longer ones are truncated. Arrays are zipped before exploding to avoid copying them to every row.
    """
    zipped = F.slice(F.arrays_zip("time", *MEASURES), 1, F.array_size("time"))
    return (
        current_df.withColumn(
            "hourly", F.from_json("body", HOURLY_SCHEMA, STRICT_JSON_OPTIONS)["hourly"]
        )
        .select(
            "response_id",
            *WEATHER_REQUEST_KEY,
            "hourly.time",
            *map(_parse_readings, MEASURES),
        )
        .select(
            "response_id",
            *WEATHER_REQUEST_KEY,
            F.posexplode(zipped).alias("pos", "hour"),
        )
        .select(
            "response_id",
            F.col("pos").cast("bigint"),
            *WEATHER_REQUEST_KEY,
            clean_text("hour.time").alias("obs_time"),
            *(
                finite_or_null(f"hour.{field}").alias(name)
                for field, name in MEASURES.items()
            ),
        )
    )


def _parse_readings(field: str) -> Column:
    """Return a measure's array, reparsing it as strings in the rare case numeric parsing fails."""
    string_array_expr = (
        f"from_json(body, 'hourly struct<{field}: array<string>>').hourly.{field}"
    )
    return F.coalesce(
        f"hourly.{field}", clean_number_list(string_array_expr), F.array()
    ).alias(field)
