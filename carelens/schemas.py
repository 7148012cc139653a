"""Column names and schemas for the stored tables and archived feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The eight weekly metrics, named as in the header of the capacity files.
ADULT_BEDS = "all_adult_hospital_beds_7_day_avg"
PEDIATRIC_BEDS = "all_pediatric_inpatient_beds_7_day_avg"
ADULT_COVERAGE = "all_adult_hospital_inpatient_bed_occupied_7_day_coverage"
PEDIATRIC_USED = "all_pediatric_inpatient_bed_occupied_7_day_avg"
ICU_BEDS = "total_icu_beds_7_day_avg"
ICU_USED = "icu_beds_used_7_day_avg"
COVID_BEDS = "inpatient_beds_used_covid_7_day_avg"
COVID_ICU = "staffed_icu_adult_patients_confirmed_covid_7_day_avg"

METRICS = (
    ADULT_BEDS,
    PEDIATRIC_BEDS,
    ADULT_COVERAGE,
    PEDIATRIC_USED,
    ICU_BEDS,
    ICU_USED,
    COVID_BEDS,
    COVID_ICU,
)

# Feed lines are loaded in order of delivery date, then position in the file.
LOAD_ORDER = ("file_date", "line_id")


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, logical key and optional date partition column."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def extended(self, extra_fields: StructType) -> TableSpec:
        """Return a copy with extra columns, which are read as null from files that lack them."""
        return replace(self, schema=StructType([*self.schema, *extra_fields]))


# Lineage columns: a loaded row's source file, plus its line number if the row was repaired.
ORIGIN = build_schema(
    file_date=DateType(), checksum=StringType(), repaired_line=LongType()
)

WEEKLY_INFO = TableSpec(
    "weekly_info",
    build_schema(
        hospital_pk=StringType(),
        collection_week=DateType(),
        **dict.fromkeys(METRICS, DoubleType()),
    ),
    key=("hospital_pk", "collection_week"),
    partition_by="collection_week",
)

HOSPITAL = TableSpec(
    "hospital",
    build_schema(
        hospital_pk=StringType(),
        hospital_name=StringType(),
        address=StringType(),
        city=StringType(),
        state=StringType(),
        zip_code=IntegerType(),
        county=StringType(),
        hospital_type=StringType(),
        emergency_services=BooleanType(),
    ),
    key=("hospital_pk",),
)

QUALITY = TableSpec(
    "quality",
    build_schema(
        hospital_pk=StringType(), snapshot_date=DateType(), rating=IntegerType()
    ),
    key=("hospital_pk", "snapshot_date"),
    partition_by="snapshot_date",
)

GEO = TableSpec(
    "geo",
    build_schema(
        hospital_pk=StringType(), fips_code=DoubleType(), hospital_geocode=StringType()
    ),
    key=("hospital_pk",),
)

STORE_TABLES = (WEEKLY_INFO, HOSPITAL, QUALITY, GEO)

WEEKLY_FEED = TableSpec(
    "weekly_feed",
    build_schema(
        line_id=LongType(),
        file_date=DateType(),
        hospital_pk=StringType(),
        collection_week=StringType(),
        fips_code=StringType(),
        geocoded_hospital_address=StringType(),
        **dict.fromkeys(METRICS, StringType()),
        note=StringType(),
    ),
    key=LOAD_ORDER,
)

QUALITY_FEED = TableSpec(
    "quality_feed",
    build_schema(
        line_id=LongType(),
        file_date=DateType(),
        snapshot_date=DateType(),
        facility_id=StringType(),
        facility_name=StringType(),
        address=StringType(),
        city=StringType(),
        state=StringType(),
        zip_code=StringType(),
        county_name=StringType(),
        hospital_type=StringType(),
        hospital_ownership=StringType(),
        emergency_services=StringType(),
        hospital_overall_rating=StringType(),
        footnote=StringType(),
    ),
    key=LOAD_ORDER,
)

REPORT_RUNS = TableSpec(
    "report_runs",
    build_schema(run_id=LongType(), report_name=StringType(), end_date=DateType()),
    key=("run_id",),
)
