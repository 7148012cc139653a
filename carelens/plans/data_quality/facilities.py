"""Entity resolution for facilities listed under multiple ids."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, posexplode, regexp_replace, translate, trim

from carelens.operators.components import group_by_component
from carelens.operators.skew import SkewAwareWindow
from carelens.schemas import HOSPITAL
from carelens.sources.datasets import scan


def normalize_text(col_name: str) -> Column:
    """Lowercase ASCII letters, then collapse and trim whitespace. Other letters are unchanged."""
    lowercased = translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def resolve_facilities(hospital: DataFrame) -> DataFrame:
    """Map each hospital id to its facility's smallest id and id count.

    Ids that share a name or an address within a ZIP code are each linked to the smallest of them.
    This gives the same connected components as linking all pairs, with one edge per id and match.
    """
    match_fields = array(normalize_text("hospital_name"), normalize_text("address"))
    exploded = hospital.select(
        "hospital_pk", "zip_code", posexplode(match_fields).alias("kind", "text")
    )
    match_keys = exploded.filter("zip_code IS NOT NULL AND text != ''")
    edges = (
        SkewAwareWindow.of(match_keys, ["zip_code", "kind", "text"])
        .with_aggregate("b", F.min("hospital_pk"))
        .rows()
        .selectExpr("hospital_pk AS a", "b")
    )
    members = hospital.selectExpr("hospital_pk", "hospital_pk AS node")
    return group_by_component(
        members, edges, "hospital_pk", smallest="facility_pk", size="id_count"
    )


def link_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospital ids into facilities by matching names or addresses."""
    return resolve_facilities(scan(spark, data_dir, HOSPITAL))
