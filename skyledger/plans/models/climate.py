"""Cluster stations by climate to form peer groups for comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.readings import filter_valid_humidities, filter_valid_temperatures
from skyledger.storage.workspace import materialize

FEATURES = ("avg_temperature", "stddev_temperature", "avg_humidity")

# A standard deviation below this is floating-point error, not a difference between stations.
MIN_FEATURE_SPREAD = 1e-9


def cluster_stations_by_climate(
    readings: DataFrame, num_clusters: int = 6, min_readings: int = 24, seed: int = 0
) -> DataFrame:
    """Return each station's climate features and its k-means cluster, `climate_group`.

    Features are standardized for clustering but returned unscaled.
    """
    station_stats = (
        filter_valid_humidities(filter_valid_temperatures(readings))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("count"),
            F.avg("temperature").alias("avg_temperature"),
            F.stddev_pop("temperature").alias("stddev_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
        .filter(F.col("count") >= min_readings)
    )
    station_stats = materialize(station_stats.drop("count"), "climates")
    if station_stats.isEmpty():
        return station_stats.withColumn("climate_group", F.lit(0))
    moments = [
        F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES
    ]
    feature_stats = station_stats.agg(*moments).first()

    def standardize(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (
            (F.col(name) - mean) / stddev if stddev > MIN_FEATURE_SPREAD else F.lit(0.0)
        )

    points = station_stats.withColumn(
        "features", array_to_vector(F.array(*map(standardize, FEATURES)))
    )
    # The default solver fails when there are fewer distinct feature vectors than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        points
    )
    return model.setPredictionCol("climate_group").transform(points).drop("features")
