"""K-means clustering of race weekends into weather regimes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.statistics import clamped_mean
from pitwall.runtime.concurrency import map_concurrently
from pitwall.runtime.scratch import stage_with_metrics

NUM_REGIMES = 4

_MEASURES = ("temperature_c", "wind_speed", "precipitation_mm")
# k-means can converge to a poor local optimum, so it is run once per seed.
_SEEDS = (1, 2, 3)


def cluster_regimes(weather: DataFrame, num_clusters: int = NUM_REGIMES) -> DataFrame:
    """Cluster races by standardized mean weather, numbering the regimes from coldest to warmest.

    Races with no values for one of the three measures are excluded.
    """
    mean_cols = [f"avg_{name}" for name in _MEASURES]
    races, scaling_stats = stage_with_metrics(
        weather.groupBy("race_id")
        .agg(*(clamped_mean(name).alias(f"avg_{name}") for name in _MEASURES))
        .dropna(),
        *(F.expr(f"avg({name}) AS centre_{name}") for name in mean_cols),
        *(
            F.expr(f"if(min({c}) < max({c}), stddev_pop({c}), 0) AS scale_{c}")
            for c in mean_cols
        ),
    )
    scaled_features = [
        (F.col(name) - scaling_stats[f"centre_{name}"]) / scaling_stats[f"scale_{name}"]
        for name in mean_cols
        if scaling_stats[f"scale_{name}"]
    ]
    if not scaled_features:
        return races.withColumn("regime", F.lit(0).cast("bigint"))
    features_df = races.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_kmeans(features_df, num_clusters)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    regime_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    regime = regime_ids[F.col("prediction")].cast("bigint").alias("regime")
    return model.transform(features_df).select("race_id", *mean_cols, regime)


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    models = map_concurrently(
        features_df.sparkSession,
        lambda seed: KMeans(k=num_clusters, seed=seed, maxIter=200, tol=0.003).fit(
            features_df
        ),
        _SEEDS,
    )
    return min(models, key=lambda model: model.summary.trainingCost)
