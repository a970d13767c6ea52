"""Validation and deduplication of landed responses, selecting one per request.

A request may have many responses, including retries, error pages, truncated bodies and
late-arriving older versions. A response is *readable* if it has status 200 and its body is one
well-formed JSON value of the expected top-level type. The latest readable response is *current*.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.json_text import is_json, first_non_whitespace_char
from pitwall.operators.relational import skew_join, first_per_key, union_all
from pitwall.runtime import files
from pitwall.runtime.scratch import stage, stage_with_metrics
from pitwall.sources import landing
from pitwall.warehouse.store import Warehouse, create_empty_df
from pitwall.warehouse.tables import FEED_RESPONSES, WEATHER_RESPONSES

RACING_REQUEST_KEY = (
    "series_id",
    "endpoint",
    "season",
    "round",
    "meeting_key",
    "session_key",
)
WEATHER_REQUEST_KEY = ("latitude", "longitude", "start_date", "end_date")

# Flattens the current responses of one endpoint.
Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Responses:
    """Request attempts, with their request key columns and the `failure` reason expression."""

    attempts: DataFrame
    request: tuple[str, ...]
    failure: Column

    @classmethod
    def of_racing(cls, landed_df: DataFrame) -> "Responses":
        """Create an instance from rows of the results and timing feeds."""
        expected_first_char = F.when(
            F.col("endpoint").isin(*landing.RESULTS_ENDPOINTS), "{"
        ).otherwise("[")
        attempts_df = landed_df.select("*", "request.*").drop("request")
        return cls(
            attempts_df, RACING_REQUEST_KEY, _failure_reason(expected_first_char)
        )

    @classmethod
    def of_weather(cls, landed_df: DataFrame) -> "Responses":
        """Create an instance from rows of the weather feed."""
        return cls(landed_df, WEATHER_REQUEST_KEY, _failure_reason(F.lit("{")))

    def at(self, *endpoints: str) -> "Responses":
        """Filter the responses to the given endpoints."""
        return replace(
            self, attempts=self.attempts.filter(F.col("endpoint").isin(*endpoints))
        )

    def only(self, requests_df: DataFrame) -> "Responses":
        """Filter to the responses that match a row of `requests_df`. The others are never parsed."""
        matched_df = skew_join(
            self.attempts, requests_df, requests_df.columns, "left_semi"
        )
        return replace(self, attempts=matched_df)

    def checked(self) -> DataFrame:
        """Return all attempts with a `failure` column, which is null for readable responses."""
        return self.attempts.withColumn("failure", self.failure)

    def best_attempts(self) -> DataFrame:
        """Return each request's current response, falling back to its latest attempt."""
        # Ranking the failures last, instead of filtering first, keeps the optimizer from pushing
        # the JSON check below the join in `only`.
        return first_per_key(self.checked(), self.request, attempt_priority_order())

    def latest(self) -> DataFrame:
        """Return the current responses without their bodies."""
        return self.best_attempts().filter("failure IS NULL").drop("body")

    def current(self) -> DataFrame:
        """Return the latest readable response for each request that has one."""
        return self.best_attempts().filter("failure IS NULL")

    def current_by_endpoint(self) -> DataFrame:
        """Stage the current responses, partitioned by endpoint, so several scans can reuse them."""
        return stage(self.current(), partition_by=self._endpoint_column)

    def flattened(self, parsers: Mapping[str, Parser]) -> dict[str, DataFrame]:
        """Parse the current responses into one DataFrame for each endpoint in `parsers`."""
        responses = self.at(*parsers)
        current_df = (
            responses.current_by_endpoint() if len(parsers) > 1 else responses.current()
        )
        return {endpoint: parse(current_df) for endpoint, parse in parsers.items()}

    def unreadable(self) -> DataFrame:
        """Return the failed attempts in the `unreadable_responses` schema."""
        table = (
            WEATHER_RESPONSES if self.request == WEATHER_REQUEST_KEY else FEED_RESPONSES
        )
        # Unlike a filter, a generator is not pushed below the join in `only`.
        return self.attempts.select(
            F.lit(table.name).alias("table_name"),
            "response_id",
            "fetched_at",
            F.to_json(F.struct(*self.request)).alias("request"),
            F.explode(F.array_compact(F.array(self.failure))).alias("outcome"),
            "body",
        )

    def outcomes(self) -> DataFrame:
        """Label each distinct response with an `outcome`: 'current', 'superseded' or its failure.

        Only unreadable responses keep their body, so readable bodies are never shuffled.
        """
        pruned_df = self.checked().select(
            "response_id",
            "fetched_at",
            F.struct(*self.request).alias("request"),
            "failure",
            F.expr("if(failure IS NULL, NULL, body) AS body"),
        )
        deduplicated_df = stage(
            first_per_key(pruned_df, ["response_id"], ["fetched_at"])
        )
        current_ids_df = deduplicated_df.groupBy("request").agg(
            current_response_value("response_id").alias("response_id"),
            F.lit("current").alias("verdict"),
        )
        return deduplicated_df.join(
            current_ids_df.drop("request"), "response_id", "left"
        ).withColumn("outcome", F.expr("coalesce(failure, verdict, 'superseded')"))

    @property
    def _endpoint_column(self) -> list[str]:
        return [name for name in self.request if name == "endpoint"]


@dataclass(frozen=True)
class IndexedResponses(Responses):
    """Attempts with a `file` reference instead of a body. Only current responses' bodies are read.

    The file paths are collected on the Spark driver, as they are for any scan.
    """

    read_files: Callable[[list[str]], DataFrame]

    def current(self) -> DataFrame:
        latest_df, index_metrics = stage_with_metrics(
            self.latest(),
            F.collect_set("file").alias("files"),
            F.min("response_id").alias("first"),
            F.max("response_id").alias("last"),
            F.count("*").alias("responses"),
        )
        if not index_metrics["files"]:
            return latest_df.withColumnRenamed("file", "body")
        current_df, read_metrics = stage_with_metrics(
            self.read_files(index_metrics["files"])
            .filter(
                F.col("response_id").between(
                    index_metrics["first"], index_metrics["last"]
                )
            )
            .select("file", "response_id", "body")
            .join(latest_df, ["file", "response_id"])
            # Each request has one file and ID here. Including them avoids reshuffling the bodies.
            .dropDuplicates(["file", "response_id", *self.request]),
            F.count("*").alias("responses"),
            partition_by=self._endpoint_column,
        )
        if missing_count := index_metrics["responses"] - read_metrics["responses"]:
            raise OSError(
                f"{missing_count} responses are no longer in the files that they landed in."
            )
        return current_df

    def current_by_endpoint(self) -> DataFrame:
        return self.current()


@dataclass(frozen=True)
class Feeds:
    """All landed responses, split into the racing (results and timing) and weather feeds."""

    racing: Responses
    weather: Responses

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Read the responses in `folder`, stored as Parquet tables, JSON Lines or both.

        Raises `FileNotFoundError` if it has neither, so a wrong path is not taken for an empty feed.
        """
        warehouse = Warehouse.open(spark, folder)
        file_names = files.names(spark, folder)
        dfs_by_table = {FEED_RESPONSES: [], WEATHER_RESPONSES: []}
        for table, dfs in dfs_by_table.items():
            if f"{table.name}.parquet" in file_names:
                dfs.append(warehouse.read(table))
            if landing.list_partition_dirs(spark, folder, table):
                dfs.append(landing.read_landing(spark, folder, table))
        if not any(dfs_by_table.values()):
            raise FileNotFoundError(
                f"{folder} holds no response tables and no endpoint folders."
            )
        racing_df, weather_df = (
            union_all(dfs_by_table[t] or [create_empty_df(spark, t)])
            for t in dfs_by_table
        )
        return cls(Responses.of_racing(racing_df), Responses.of_weather(weather_df))

    def at(self, *endpoints: str) -> Responses:
        """Return the responses for the given results or timing endpoints."""
        return self.racing.at(*endpoints)


def attempt_priority_order() -> list[Column]:
    """Return the sort order for a request's attempts: readable first, then most recent first."""
    return [F.col("failure").isNotNull(), F.desc("fetched_at"), F.desc("response_id")]


def current_response_value(value: Column | str) -> Column:
    """Return an aggregate expression that selects `value` from a request's current response."""
    sort_key = F.when(F.col("failure").isNull(), F.struct("fetched_at", "response_id"))
    return F.max_by(value, sort_key)


def explode_elements(
    current_df: DataFrame, endpoint: str, records: Column, keep_empty: bool = False
) -> DataFrame:
    """Explode an endpoint's `records` array into one row per `element`, with its index as `pos`.

    With `keep_empty`, a response without elements produces one row with a null `pos`.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        current_df.filter(F.col("endpoint") == endpoint)
        .select(
            "response_id", *RACING_REQUEST_KEY, explode(records).alias("pos", "element")
        )
        .withColumn("pos", F.expr("CAST(pos AS bigint)"))
    )


def _failure_reason(expected_first_char: Column) -> Column:
    return (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(~is_json("body"), "malformed")
        .when(first_non_whitespace_char("body") != expected_first_char, "wrong_shape")
    )
