"""Read and write the JSON Lines landing directory that the fetchers populate.

Each line is one response with its body as a string. The directory is partitioned by endpoint:
`endpoint=weather` holds the weather feed, and each endpoint of the other two feeds has its own
partition. Files may be uncompressed or gzipped.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import first_per_key, union_all
from pitwall.runtime import files
from pitwall.warehouse.store import create_empty_df
from pitwall.warehouse.tables import FEED_RESPONSES, WEATHER_RESPONSES, Table

# Endpoints of the results feed, which return JSON objects. The timing feed returns JSON arrays.
RESULTS_ENDPOINTS = ("calendar", "race", "results")

_WEATHER_PARTITION = "endpoint=weather"
# The default format truncates to milliseconds, which would create ties between distinct fetch times.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# Gzip files are not splittable, so cap the number of responses per file.
_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 5000,
}


@dataclass(frozen=True)
class LandedFiles:
    """The source files of one feed, from its endpoint partitions and its Parquet table.

    Files are identified by their path relative to `folder`, so it can be mounted anywhere.
    """

    spark: SparkSession
    folder: str
    feed: str
    roots: Sequence[str]

    @classmethod
    def by_feed(cls, spark: SparkSession, folder: str) -> list["LandedFiles"]:
        """Discover the three feeds in `folder`. Raise `FileNotFoundError` if none has data files."""
        roots = {"results": [], "timing": [], "weather": []}
        for name in files.names(spark, folder):
            if name in (_WEATHER_PARTITION, f"{WEATHER_RESPONSES.name}.parquet"):
                roots["weather"].append(name)
            elif name == f"{FEED_RESPONSES.name}.parquet":
                roots["results"].append(name)
                roots["timing"].append(name)
            elif name.startswith("endpoint="):
                is_results = name.removeprefix("endpoint=") in RESULTS_ENDPOINTS
                roots["results" if is_results else "timing"].append(name)
        if not any(
            files.has_data_files(spark, f"{folder}/{root}")
            for feed_roots in roots.values()
            for root in feed_roots
        ):
            raise FileNotFoundError(
                f"{folder} holds no response tables and no endpoint folders."
            )
        return [
            cls(spark, folder, feed, feed_roots) for feed, feed_roots in roots.items()
        ]

    def listing(self) -> DataFrame:
        """List files without reading them. `file_id` hashes path, size and modification time."""
        files_df = self._load(
            self.spark.read.format("binaryFile"), self.roots
        ).selectExpr("file", "length AS bytes", "modificationTime AS modified_at")
        return files_df.withColumn("file_id", F.xxhash64(*files_df.columns))

    def read(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read this feed's responses from the given paths, adding a source `file` column."""
        table = WEATHER_RESPONSES if self.feed == "weather" else FEED_RESPONSES
        dfs = []
        if json_paths := [
            path for path in relative_paths if path.startswith("endpoint=")
        ]:
            reader = (
                self.spark.read.format("json")
                .schema(table.schema)
                .options(**_JSON_OPTIONS)
            )
            endpoint = F.regexp_extract("file", "=([^/]*)", 1)
            dfs.append(self._load(reader, json_paths).withColumn("endpoint", endpoint))
        if parquet_paths := [
            path for path in relative_paths if not path.startswith("endpoint=")
        ]:
            parquet_df = self._load(
                self.spark.read.format("parquet").schema(table.schema), parquet_paths
            )
            is_results = F.col("endpoint").isin(*RESULTS_ENDPOINTS)
            feed_filters = {
                "results": is_results,
                "timing": ~is_results,
                "weather": F.lit(True),
            }
            dfs.append(parquet_df.filter(feed_filters[self.feed]))
        dfs = dfs or [create_empty_df(self.spark, table).withColumn("file", F.lit(""))]
        return union_all(dfs).selectExpr(*table.columns, "file")

    def _load(
        self, reader: DataFrameReader, relative_paths: Sequence[str]
    ) -> DataFrame:
        # Escape glob metacharacters so that Spark treats the paths literally.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.folder}/{path}")
            for path in relative_paths
        ]
        return (
            reader.option("recursiveFileLookup", True)
            .load(paths)
            .withColumn("file", self._name)
        )

    @cached_property
    def _name(self) -> Column:
        uri = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        path = F.regexp_replace(uri, "^[^/]*:(//[^/]*)?", "")
        return F.substr(
            path,
            F.lit(len(files.absolute_path(self.spark, self.folder).rstrip("/")) + 2),
        )


def write_landing(responses_df: DataFrame, folder: str) -> None:
    """Deduplicate feed or weather responses and append them to `folder` as gzipped JSON Lines."""
    # Repartition first: duplicates are rare, and map-side deduplication would sort and spill every
    # body a second time.
    deduped_df = first_per_key(
        responses_df.repartition("response_id"), ["response_id"], ["fetched_at"]
    )
    writer = deduped_df.write.mode("append").options(**_JSON_OPTIONS, **_WRITE_OPTIONS)
    if "endpoint" in responses_df.columns:
        writer.partitionBy("endpoint").json(folder)
    else:
        writer.json(f"{folder}/{_WEATHER_PARTITION}")


def list_partition_dirs(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """List the endpoint partition directories of the given response table."""
    partitions = (
        name for name in files.names(spark, folder) if name.startswith("endpoint=")
    )
    is_weather = table is WEATHER_RESPONSES
    return [
        f"{folder}/{name}"
        for name in partitions
        if (name == _WEATHER_PARTITION) == is_weather
    ]


def read_landing(
    spark: SparkSession, folder: str, table: Table = FEED_RESPONSES
) -> DataFrame:
    """Read one response table. Filters on `endpoint` benefit from partition pruning."""
    if paths := list_partition_dirs(spark, folder, table):
        reader = spark.read.schema(table.schema).options(
            **_JSON_OPTIONS, basePath=folder
        )
        return reader.json(paths).select(*table.columns)
    return create_empty_df(spark, table)
