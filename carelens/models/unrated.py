"""Estimate quality ratings for unrated hospitals."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    isnull,
    log1p,
    lower,
    max_by,
    substring,
    trim,
    try_divide,
    when,
)

from carelens.functions.cells import MAX_RATING
from carelens.functions.measures import nan_to_null
from carelens.models.fitting import clamp, fit_predict_linear, with_features
from carelens.runtime import materialize
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    HOSPITAL,
    ICU_BEDS,
    ICU_USED,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    QUALITY,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan

# Size features map to a bed count; load (occupancy) features map to (beds used, beds available).
SIZE_FEATURES = {
    "adult_size": ADULT_BEDS,
    "pediatric_size": PEDIATRIC_BEDS,
    "icu_size": ICU_BEDS,
}
LOAD_FEATURES = {
    "icu_load": (ICU_USED, ICU_BEDS),
    "covid_load": (COVID_BEDS, ADULT_BEDS),
    "pediatric_load": (PEDIATRIC_USED, PEDIATRIC_BEDS),
}

# Cap each row's load ratio to limit the effect of data entry errors on the hospital's mean.
MAX_LOAD_RATIO = 1.2

# Rated hospitals whose ID ends in one of these suffixes are held out as the test set.
TEST_ID_SUFFIXES = ("0", "5")


def rating_estimates(
    weekly: DataFrame, hospital: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return each reporting hospital's latest rating, `data_role` and `estimated_rating`."""

    def load_ratio(used_col: str, beds_col: str) -> Column:
        return clamp(
            try_divide(nan_to_null(used_col), nan_to_null(beds_col)), 0, MAX_LOAD_RATIO
        )

    profiles = weekly.groupBy("hospital_pk").agg(
        *(
            avg(log1p(nan_to_null(metric))).alias(name)
            for name, metric in SIZE_FEATURES.items()
        ),
        *(
            avg(load_ratio(*metrics)).alias(name)
            for name, metrics in LOAD_FEATURES.items()
        ),
    )
    latest_ratings = (
        quality.filter("rating IS NOT NULL")
        .groupBy("hospital_pk")
        .agg(max_by("rating", "snapshot_date").alias("rating"))
    )
    data_role = (
        when(isnull("rating"), "unrated")
        .when(substring("hospital_pk", -1, 1).isin(*TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    # Missing load ratios are filled with 0; indicator columns let the model learn from missingness.
    indicators = {f"has_{name}": isnotnull(name) for name in LOAD_FEATURES}
    hospital_features = materialize(
        hospital.withColumn("kind", lower(trim("hospital_type")))
        .select("hospital_pk", "kind", "emergency_services")
        .join(profiles, "hospital_pk")
        .join(latest_ratings, "hospital_pk", "left")
        .withColumns(
            {
                **indicators,
                "data_role": data_role,
                "label": col("rating").cast("double"),
            }
        )
        .fillna(0.0, [*SIZE_FEATURES, *LOAD_FEATURES]),
        "hospital-profiles",
    )
    hasher = FeatureHasher(inputCols=["kind"], outputCol="kinds", numFeatures=256)
    hashed_df = hasher.transform(hospital_features)
    features_df = with_features(
        hashed_df,
        [*SIZE_FEATURES, *LOAD_FEATURES, *indicators, "emergency_services", "kinds"],
    )
    train_df = features_df.filter("data_role = 'train'")
    predictions = fit_predict_linear(
        train_df, features_df, ridge=1e-3, fallback=MAX_RATING / 2
    )
    estimated_rating = clamp(col("prediction"), 0, MAX_RATING).alias("estimated_rating")
    return predictions.select("hospital_pk", "data_role", "rating", estimated_rating)


def estimate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ratings for rated and unrated hospitals from size, type and bed occupancy."""
    specs = (WEEKLY_INFO, HOSPITAL, QUALITY)
    return rating_estimates(*(scan(spark, data_dir, spec) for spec in specs))
