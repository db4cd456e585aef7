"""Exposure profiles: cluster devices by the distribution of their readings across AQI severity bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, isnotnull, lit

from airledger.functions.severity import AQI_SEVERITIES, aqi_severity
from airledger.sources.scratch import checkpoint_df

# Must match the order of AQI_SEVERITIES.
SHARE_COLUMNS = (
    "share_good",
    "share_moderate",
    "share_sensitive",
    "share_unhealthy",
    "share_hazardous",
)


def cluster_devices_by_exposure(
    readings: DataFrame, num_clusters: int = 4, min_readings: int = 20
) -> DataFrame:
    """Return severity band shares and a k-means cluster for each device with at least `min_readings` AQI values."""
    severity = aqi_severity(col("aqi"))
    shares = (
        avg((severity == label).cast("int")).alias(share_col)
        for share_col, label in zip(SHARE_COLUMNS, AQI_SEVERITIES)
    )
    profiles = checkpoint_df(
        readings.filter(isnotnull("aqi"))
        .groupBy("device_id")
        .agg(count("*").alias("readings"), *shares)
        .filter(col("readings") >= min_readings)
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        predictionCol="cluster_no",
        maxIter=200,
        tol=1e-3,
        seed=1,
        solver="row",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
