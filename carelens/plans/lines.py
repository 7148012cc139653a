"""Parse and validate raw feed lines. This is the first step of every job that reads a feed.

Each `*_candidates` function returns one row per line: `file_date`, `line_id`, the target table's
columns, and `bad_column`, the first feed column that failed validation (null for valid lines).
The `raw` struct of original values is populated only for invalid lines, so valid lines do not
carry raw text through a shuffle. The file `checksum` column is preserved if present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, isnull, posexplode, when

from carelens.functions import cells
from carelens.functions.measures import finite_or_null
from carelens.operators.keys import first_per_key, last_per_key
from carelens.schemas import GEO, HOSPITAL, LOAD_ORDER, METRICS, QUALITY, WEEKLY_INFO

# Maps each string column of `hospital` to its source feed column.
HOSPITAL_TEXT_FIELDS = {
    "hospital_pk": "facility_id",
    "hospital_name": "facility_name",
    "address": "address",
    "city": "city",
    "state": "state",
    "county": "county_name",
    "hospital_type": "hospital_type",
}

# Source feed columns for each table, with the id first. Rejected rows retain their raw values.
FEED_FIELDS = {
    WEEKLY_INFO.name: WEEKLY_INFO.columns,
    GEO.name: ["hospital_pk", "fips_code", "geocoded_hospital_address"],
    HOSPITAL.name: [*HOSPITAL_TEXT_FIELDS.values(), "zip_code", "emergency_services"],
    QUALITY.name: ["facility_id", "snapshot_date", "hospital_overall_rating"],
}


def weekly_candidates(lines: DataFrame) -> DataFrame:
    """Parse capacity lines into `weekly_info` candidates, setting suppressed metrics to null."""
    cleaned_metrics = {
        metric: expr(f"if({metric} < 0, NULL, {metric})") for metric in METRICS
    }
    return delivered_weeks(lines).withColumns(cleaned_metrics)


def delivered_weeks(lines: DataFrame) -> DataFrame:
    """Parse like `weekly_candidates`, but keep the negative sentinels for suppressed metrics."""
    return _parse_candidates(
        lines,
        fields=FEED_FIELDS[WEEKLY_INFO.name],
        columns={
            "hospital_pk": cells.text("raw_hospital_pk"),
            "collection_week": cells.date("raw_collection_week"),
            **{
                metric: cells.parse_number_or_sentinel(f"raw_{metric}")
                for metric in METRICS
            },
        },
        faults={
            "hospital_pk": isnull("hospital_pk"),
            "collection_week": isnull("collection_week"),
            **{metric: cells.is_marked(metric) for metric in METRICS},
        },
    )


def geo_candidates(lines: DataFrame) -> DataFrame:
    """Parse capacity lines into `geo` candidates without validating the week or metrics."""
    return _parse_candidates(
        lines,
        fields=FEED_FIELDS[GEO.name],
        columns={
            "hospital_pk": cells.text("raw_hospital_pk"),
            "fips_code": cells.number("raw_fips_code"),
            "hospital_geocode": cells.text("raw_geocoded_hospital_address"),
        },
        faults={
            "hospital_pk": isnull("hospital_pk"),
            "fips_code": cells.is_unreadable("raw_fips_code", "fips_code"),
        },
    )


def hospital_candidates(lines: DataFrame) -> DataFrame:
    """Parse quality lines into `hospital` candidates with `snapshot_date`, ignoring the rating."""
    return _parse_candidates(
        lines,
        fields=FEED_FIELDS[HOSPITAL.name],
        columns={"snapshot_date": col("snapshot_date"), **_hospital_columns("raw_")},
        faults={
            "facility_id": isnull("hospital_pk"),
            "zip_code": cells.is_unreadable("raw_zip_code", "zip_code"),
        },
    )


def rating_candidates(lines: DataFrame) -> DataFrame:
    """Parse quality lines into `quality` candidates with the source file's snapshot date."""
    candidates = _parse_candidates(
        lines,
        fields=FEED_FIELDS[QUALITY.name],
        columns={
            "hospital_pk": cells.text("raw_facility_id"),
            "snapshot_date": col("raw_snapshot_date"),
            "rating": cells.parse_rating_code("raw_hospital_overall_rating"),
        },
        faults={
            "facility_id": isnull("hospital_pk"),
            "hospital_overall_rating": ~cells.is_valid_rating_code(col("rating")),
        },
    )
    return candidates.withColumn("rating", cells.rating(col("rating")))


def valid(candidates: DataFrame) -> DataFrame:
    """Return the candidates that passed validation."""
    # Predicate pushdown would inline every parser into the filter and parse each line twice.
    # Catalyst does not push a filter through a generator, even one that yields a single row.
    parsed_cols = [
        name for name in candidates.columns if name not in (*LOAD_ORDER, "raw")
    ]
    parsed = candidates.selectExpr(
        *LOAD_ORDER, f"inline(array(struct({', '.join(parsed_cols)})))"
    )
    return parsed.filter("bad_column IS NULL").drop("bad_column")


def extract_weekly_keys(lines: DataFrame) -> DataFrame:
    """Return the file date, id and week of capacity lines with a valid key, ignoring metrics."""
    return lines.select(
        "file_date",
        cells.text("hospital_pk").alias("hospital_pk"),
        cells.date("collection_week").alias("collection_week"),
    ).dropna()


def unpivot_metric_values(lines: DataFrame) -> DataFrame:
    """Unpivot metrics to `file_date`, `place` (metric index) and `value` (number or sentinel)."""
    exploded_metrics = posexplode(array(*METRICS)).alias("place", "cell")
    metric_cells = lines.select("file_date", exploded_metrics)
    return metric_cells.withColumn(
        "value", cells.parse_number_or_sentinel("cell")
    ).drop("cell")


def parse_valid_weekly_lines(lines: DataFrame) -> DataFrame:
    """Parse capacity lines, keeping those with an id, a valid week and no malformed metrics."""
    return valid(weekly_candidates(lines))


def keep_first_per_week(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by hospital and week, keeping the first in load order."""
    return first_per_key(valid_lines, WEEKLY_INFO.key, LOAD_ORDER)


def keep_latest_per_week(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by hospital and week, keeping the latest so corrections apply."""
    return last_per_key(valid_lines, WEEKLY_INFO.key, LOAD_ORDER)


def cast_weekly_lines(lines: DataFrame) -> DataFrame:
    """Cast all capacity lines to typed columns for inspection, without validation or cleaning."""
    numeric_cols = ("fips_code", *METRICS)
    parsed = lines.withColumns(
        {
            "week": cells.date("collection_week"),
            **{c: cells.parse_number_or_sentinel(c) for c in numeric_cols},
        }
    )
    faults = [
        cells.is_unreadable("collection_week", "week"),
        *map(cells.is_marked, numeric_cols),
    ]
    return parsed.select(
        "file_date",
        col("line_id").alias("line_no"),
        cells.text("hospital_pk").alias("hospital_pk"),
        col("week").alias("collection_week"),
        finite_or_null(col("fips_code")).alias("fips_code"),
        cells.text("geocoded_hospital_address").alias("geocoded_hospital_address"),
        *(finite_or_null(col(metric)).alias(metric) for metric in METRICS),
        sum(fault.eqNullSafe(True).cast("int") for fault in faults).alias(
            "unreadable_cells"
        ),
    )


def cast_quality_lines(lines: DataFrame) -> DataFrame:
    """Cast all quality lines to typed columns for inspection, without validation or cleaning."""
    return lines.select(
        "file_date",
        col("line_id").alias("line_no"),
        *(column.alias(name) for name, column in _hospital_columns().items()),
        cells.parse_rating_code("hospital_overall_rating").alias("rating"),
    )


def _hospital_columns(prefix: str = "") -> dict[str, Column]:
    columns = {
        name: cells.text(prefix + source)
        for name, source in HOSPITAL_TEXT_FIELDS.items()
    }
    columns["zip_code"] = cells.parse_integer(prefix + "zip_code")
    columns["emergency_services"] = cells.parse_yes_flag(prefix + "emergency_services")
    return {name: columns[name] for name in HOSPITAL.columns}


def _parse_candidates(
    lines: DataFrame,
    fields: list[str],
    columns: dict[str, Column],
    faults: dict[str, Column],
) -> DataFrame:
    """Parse and validate `columns`, whose expressions reference `fields` as `raw_<field>`."""
    raw_lines = lines.withColumnsRenamed({name: f"raw_{name}" for name in fields})
    first_invalid_col = coalesce(*(when(fault, name) for name, fault in faults.items()))
    validated = raw_lines.withColumns(columns).withColumn(
        "bad_column", first_invalid_col
    )
    raw_fields = ", ".join(f"raw_{name} AS {name}" for name in fields)
    lineage_cols = [name for name in (*LOAD_ORDER, "checksum") if name in lines.columns]
    return validated.selectExpr(
        *lineage_cols,
        *columns,
        "bad_column",
        f"if(bad_column IS NULL, NULL, struct({raw_fields})) AS raw",
    )
