"""Cluster similar hospitals into peer groups for benchmarking."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, log1p

from carelens.functions.measures import nan_to_null
from carelens.runtime import materialize
from carelens.schemas import ADULT_BEDS, COVID_BEDS, ICU_BEDS, WEEKLY_INFO
from carelens.sources.datasets import scan

NUM_PEER_GROUPS = 8
PROFILE_FEATURES = {
    "adult_beds": ADULT_BEDS,
    "icu_beds": ICU_BEDS,
    "covid_beds": COVID_BEDS,
}


def assign_peer_groups(
    weekly: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Assign a k-means `peer_group` to each hospital that has all three mean bed metrics.

    Features are log-scaled so that distances reflect relative rather than absolute differences.
    """
    means = weekly.groupBy("hospital_pk").agg(
        *(
            avg(nan_to_null(metric)).alias(name)
            for name, metric in PROFILE_FEATURES.items()
        )
    )
    profiles = materialize(means.dropna(), "peer-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*map(log1p, PROFILE_FEATURES)))
    )
    model = KMeans(
        k=num_groups, predictionCol="peer_group", seed=0, maxIter=50, tol=0.01
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_hospital_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into eight peer groups by size, ICU beds and COVID load."""
    return assign_peer_groups(scan(spark, data_dir, WEEKLY_INFO))
