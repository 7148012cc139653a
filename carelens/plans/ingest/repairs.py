"""Repair and reload quarantined capacity lines whose invalid values have an unambiguous fix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, regexp_replace, trim, when

from carelens.functions.dates import format_iso_date
from carelens.operators.dated import prune_to_batch
from carelens.operators.skew import salted_join
from carelens.plans.ingest.loader import load_lines
from carelens.plans.ingest.records import Quarantine, count_outcomes
from carelens.plans.ingest.verdicts import DUPLICATE, INSERTED, WEEKLY_RULE, inserted
from carelens.plans.ingest.withdrawals import list_withdrawn_checksums
from carelens.plans.lines import parse_valid_weekly_lines
from carelens.runtime import materialize
from carelens.schemas import METRICS, ORIGIN, WEEKLY_FEED, WEEKLY_INFO
from carelens.sources.datasets import scan
from carelens.sources.store import Store, create_scratch_store
from carelens.sources.table import WRITE_ID_COLUMN

# Spreadsheet serial dates count the days since this epoch.
SPREADSHEET_EPOCH = "1899-12-30"


def repair_number(col_name: str) -> Column:
    """Normalize `14 beds` to `14` and `12,5` to `12.5`. `1,234` is ambiguous and left unchanged."""
    without_unit = regexp_replace(col_name, r"(\d) beds?\z", "$1")
    return regexp_replace(without_unit, r"^(-?\d+),(\d\d?)\z", "$1.$2")


def repair_week(col_name: str) -> Column:
    """Normalize `21.10.2022`, spreadsheet serial `44855` or a space-padded date to `2022-10-21`."""
    trimmed = trim(col_name)
    from_serial = date_add(lit(SPREADSHEET_EPOCH), trimmed.try_cast("int"))
    from_dotted = regexp_replace(trimmed, r"^(\d\d)\.(\d\d)\.(\d{4})\z", "$3-$2-$1")
    return when(trimmed.rlike(r"^\d{5}\z"), format_iso_date(from_serial)).otherwise(
        from_dotted
    )


def repair_rejects(store: Store) -> DataFrame:
    """Load the `weekly_info` rejects that are valid after repair, and return the audit.

    A repaired line is inserted alongside its file's other lines for the hospital week, as if it had
    been valid on delivery. It is a duplicate if the week's rows come from another source, or if it
    was already repaired. The quarantine retains all original lines unchanged.
    """
    metric_repairs = {metric: repair_number(metric) for metric in METRICS}
    repaired = (
        Quarantine(store, WEEKLY_INFO.name)
        .lines()
        .filter(~col("checksum").isin(list_withdrawn_checksums(store)))
        .withColumns(
            {"collection_week": repair_week("collection_week"), **metric_repairs}
        )
    )
    valid_lines = parse_valid_weekly_lines(repaired).withColumnRenamed(
        "line_id", "repaired_line"
    )
    lines = materialize(valid_lines, "repaired")
    table = store.traced(WEEKLY_INFO)
    key_cols = list(WEEKLY_INFO.key)
    stored = prune_to_batch(table.read(), lines, key_cols, WEEKLY_INFO.partition_by)

    def select_sources(df: DataFrame, precedence: int) -> DataFrame:
        return df.selectExpr(
            *key_cols, f"({precedence} AS precedence, file_date, checksum) AS claim"
        )

    sources = select_sources(stored, 0).union(select_sources(lines, 1))
    source_per_key = sources.groupBy(*key_cols).agg(
        F.min("claim")["checksum"].alias("owner")
    )
    already_repaired = stored.filter("repaired_line IS NOT NULL").selectExpr(
        *ORIGIN.names, "true AS is_done"
    )
    outcome = when(expr("checksum = owner AND is_done IS NULL"), INSERTED).otherwise(
        DUPLICATE
    )
    joined = salted_join(lines, source_per_key, key_cols).join(
        already_repaired, ORIGIN.names, "left"
    )
    classified = materialize(joined.withColumn("outcome", outcome), "repair-verdicts")
    table.append(inserted(classified))
    audit = count_outcomes(classified.withColumn("dropped_repeats", lit(0)))
    return audit.withColumn("table_name", lit(WEEKLY_INFO.name))


def load_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital weeks recovered by repairing the weekly load's rejected lines."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO)
    load_lines(store, scan(spark, data_dir, WEEKLY_FEED), [WEEKLY_RULE])
    repair_rejects(store)
    weekly = store.table(WEEKLY_INFO)
    return (
        weekly.read_with_write()
        .filter(col(WRITE_ID_COLUMN) == weekly.last_write())
        .drop(WRITE_ID_COLUMN)
    )
