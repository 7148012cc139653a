"""Hospital positions derived from geocodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from carelens.functions import sphere
from carelens.functions.measures import nan_to_null
from carelens.schemas import ICU_BEDS


def get_hospital_positions(geo: DataFrame) -> DataFrame:
    """Return the `x`, `y`, `z` position of each hospital with a valid geocode."""
    geocode = col("hospital_geocode")
    lon = col("lon")
    lat = col("lat")
    return (
        geo.withColumns(
            {"lon": sphere.longitude(geocode), "lat": sphere.latitude(geocode)}
        )
        .filter(sphere.is_valid_coordinate(lon, lat))
        .select("hospital_pk", *sphere.position(lon, lat))
    )


def get_positions_with_icu_beds(weekly: DataFrame, geo: DataFrame) -> DataFrame:
    """Extend `get_hospital_positions` with mean `icu_beds` over `weekly`, or 0 if unreported."""
    avg_beds = weekly.groupBy("hospital_pk").agg(
        avg(nan_to_null(ICU_BEDS)).alias("icu_beds")
    )
    return (
        get_hospital_positions(geo)
        .join(avg_beds, "hospital_pk", "left")
        .fillna({"icu_beds": 0.0})
    )
