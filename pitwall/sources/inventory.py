"""Summary statistics for landed responses and their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.responses import Responses, current_response_value
from pitwall.sources.results_feed import RACES_PATH, RESULTS_PATH


def summarize_responses(responses: Responses) -> DataFrame:
    """Count responses, records and bytes per series and endpoint.

    Body metrics are computed map-side, so the bodies are never shuffled.
    """
    records_json = (
        F.when(F.col("endpoint") == "results", F.get_json_object("body", RESULTS_PATH))
        .when(
            F.col("endpoint").isin("calendar", "race"),
            F.get_json_object("body", RACES_PATH),
        )
        .otherwise(F.col("body"))
    )
    response_stats_df = responses.checked().withColumns(
        {"records": F.json_array_length(records_json), "bytes": F.octet_length("body")}
    )
    request_stats_df = response_stats_df.groupBy(*responses.request).agg(
        F.count("*").alias("responses"),
        F.count("failure").alias("unreadable"),
        current_response_value("records").alias("records"),
        F.sum("bytes").alias("bytes"),
    )
    return (
        request_stats_df.groupBy("series_id", "endpoint")
        .agg(
            F.sum("responses").alias("response_count"),
            F.sum("unreadable").alias("unreadable_count"),
            F.count_if(F.col("responses") > F.col("unreadable")).alias("current_count"),
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("body_bytes"),
        )
        .fillna(0, ["record_count", "body_bytes"])
    )
