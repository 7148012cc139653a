"""Streaming versions of three report datasets, updated incrementally from each micro-batch."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from carelens.functions.dates import LOOKBACK_DAYS, fridays_between
from carelens.functions.measures import percent, total
from carelens.operators.dated import prune_to_batch
from carelens.plans.lines import (
    keep_latest_per_week,
    rating_candidates,
    parse_valid_weekly_lines,
    valid,
)
from carelens.plans.weeks import join_hospital
from carelens.runtime import materialize, run_concurrently, create_scratch_folder
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    HOSPITAL,
    ICU_BEDS,
    ICU_USED,
    LOAD_ORDER,
    METRICS,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
    TableSpec,
    build_schema,
)
from carelens.sources.datasets import scan
from carelens.sources.files import Location
from carelens.sources.table import Table
from carelens.streaming.arrivals import replay
from carelens.streaming.batches import BatchContext, build_foreach_batch_writer

_WEEK_KEY = {"hospital_pk": StringType(), "collection_week": DateType()}
_ALL_METRICS = dict.fromkeys(METRICS, DoubleType())
_ICU_PARTIAL_AGGS = {
    f"{metric}_{suffix}": data_type
    for metric in (ICU_BEDS, ICU_USED)
    for suffix, data_type in (("sum", DoubleType()), ("count", LongType()))
}

# Decimals add and subtract exactly but have a limited range. To avoid overflow, values are bucketed
# by magnitude (a power of this base), and each bucket is summed in units of that power.
MAGNITUDE_BASE = 10**9

# State tables persisted across batches. Hospital-week tables are partitioned by week.
DELIVERED_WEEKS = replace(
    WEEKLY_INFO,
    name="delivered_weeks",
    schema=build_schema(
        **_WEEK_KEY,
        file_date=DateType(),
        line_id=LongType(),
        figures=ArrayType(DoubleType()),
        replaced=ArrayType(DoubleType()),
    ),
)
EXACT_SUMS = TableSpec(
    "exact_sums",
    build_schema(
        collection_week=DateType(),
        place=IntegerType(),
        magnitude=LongType(),
        units=DecimalType(38, 16),
    ),
    key=("collection_week", "place", "magnitude"),
)
COUNTED_BEDS = replace(
    WEEKLY_INFO,
    name="counted_beds",
    schema=build_schema(
        **_WEEK_KEY, **dict.fromkeys((ADULT_BEDS, COVID_BEDS), DoubleType())
    ),
)
COUNTED_ICUS = replace(
    WEEKLY_INFO,
    name="counted_icus",
    schema=build_schema(
        **_WEEK_KEY, **dict.fromkeys((ICU_BEDS, ICU_USED), DoubleType())
    ),
)
COUNTED_RATINGS = replace(QUALITY, name="counted_ratings")
SNAPSHOTS_PER_RATING = TableSpec(
    "snapshots_per_rating",
    build_schema(hospital_pk=StringType(), rating=IntegerType(), snapshots=LongType()),
    key=("hospital_pk", "rating"),
)

# Output tables.
BED_TOTALS = TableSpec(
    "bed_totals",
    build_schema(collection_week=DateType(), hospitals=LongType(), **_ALL_METRICS),
    key=("collection_week",),
)
COVID_SHARES = TableSpec(
    "covid_shares",
    build_schema(
        end_date=DateType(),
        state=StringType(),
        record_count=LongType(),
        total_beds=DoubleType(),
        total_covid_cases=DoubleType(),
        percent_beds_used_for_covid=DoubleType(),
    ),
    key=("end_date", "state"),
)
ICU_BY_RATING = TableSpec(
    "icu_by_rating",
    build_schema(
        collection_week=DateType(),
        rating=IntegerType(),
        pairs=LongType(),
        avg_total_icu_beds=DoubleType(),
        avg_used_icu_beds=DoubleType(),
        **_ICU_PARTIAL_AGGS,
    ),
    key=("collection_week", "rating"),
)


def keep_bed_totals(lines: DataFrame, folder: Location) -> DataStreamWriter:
    """Maintain `BED_TOTALS`: weekly sums over each hospital's latest valid line.

    Lines may arrive in any order. Each batch adds the metrics of its superseding lines and
    subtracts those of the lines they replace.
    """

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        # The trailing 1.0 sums to the hospital count.
        metric_values = array(*METRICS, lit(1.0)).alias("figures")
        latest_df = keep_latest_per_week(batch_df).select(
            *WEEKLY_INFO.key, *LOAD_ORDER, metric_values
        )
        upserts_df = _get_superseding_records(
            materialize(latest_df, "newest"), batch.before(DELIVERED_WEEKS)
        )
        deltas_df = (
            batch.append(DELIVERED_WEEKS, upserts_df)
            .selectExpr(
                "collection_week", "stack(2, 1, figures, -1, replaced) AS (sign, line)"
            )
            .selectExpr("*", "posexplode(line) AS (place, figure)")
            .selectExpr(
                "*", f"greatest(floor(log({MAGNITUDE_BASE}, figure)), 0) AS magnitude"
            )
            .withColumn(
                "units", expr(f"sign * figure / pow({MAGNITUDE_BASE}, magnitude)")
            )
            .to(EXACT_SUMS.schema)
        )
        sums_df = batch.replace(
            EXACT_SUMS,
            _merge_running_totals(batch.before(EXACT_SUMS), deltas_df, EXACT_SUMS.key),
        )
        amount = expr(f"double(units) * pow({MAGNITUDE_BASE}, magnitude)")
        agg_exprs = (
            total(when(col("place") == index, amount)).alias(name)
            for index, name in enumerate([*METRICS, "hospitals"])
        )
        batch.replace(BED_TOTALS, sums_df.groupBy("collection_week").agg(*agg_exprs))

    tables = [DELIVERED_WEEKS, EXACT_SUMS, BED_TOTALS]
    return build_foreach_batch_writer(
        parse_valid_weekly_lines(lines), folder, tables, process_batch
    )


def keep_covid_shares(
    lines: DataFrame, hospital: DataFrame, folder: Location
) -> DataStreamWriter:
    """Maintain `COVID_SHARES` over 30-day windows ending on Fridays, using the first line per key."""

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        new_weeks_df = batch.append_unseen(COUNTED_BEDS, batch_df)
        max_end_date = date_add("collection_week", LOOKBACK_DAYS)
        deltas_df = (
            join_hospital(new_weeks_df.filter(col(ADULT_BEDS) > 0), hospital, "state")
            .groupBy("state", "collection_week")
            .agg(
                count("*").alias("record_count"),
                total(ADULT_BEDS).alias("total_beds"),
                total(COVID_BEDS).alias("total_covid_cases"),
            )
            .withColumn(
                "end_date", explode(fridays_between("collection_week", max_end_date))
            )
        )
        sums_df = _merge_running_totals(
            batch.before(COVID_SHARES), deltas_df, COVID_SHARES.key
        )
        share = percent("total_covid_cases", "total_beds")
        batch.replace(
            COVID_SHARES, sums_df.withColumn("percent_beds_used_for_covid", share)
        )

    return build_foreach_batch_writer(
        parse_valid_weekly_lines(lines),
        folder,
        [COUNTED_BEDS, COVID_SHARES],
        process_batch,
    )


def keep_icu_by_rating(
    weekly_lines: DataFrame, quality_lines: DataFrame, folder: Location
) -> DataStreamWriter:
    """Maintain `ICU_BY_RATING`, counting each hospital-week once per rated snapshot of the hospital.

    Both feeds share one query, so either can update the result without a race condition. Each batch
    adds only new (week, snapshot) pairs, so earlier weeks are read only when new ratings arrive.
    """

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        def append_new_rows(spec: TableSpec) -> DataFrame:
            return batch.append_unseen(
                spec, batch_df.filter(isnotnull(spec.partition_by))
            )

        new_weeks_df, new_ratings_df = run_concurrently(
            folder.spark,
            partial(append_new_rows, COUNTED_ICUS),
            partial(append_new_rows, COUNTED_RATINGS),
        )
        snapshot_counts_df = batch.before(SNAPSHOTS_PER_RATING)
        rating_key = SNAPSHOTS_PER_RATING.key
        if new_ratings_df.isEmpty():
            deltas_df = _aggregate_week_snapshot_pairs(new_weeks_df, snapshot_counts_df)
        else:
            new_counts_df = new_ratings_df.groupBy(*rating_key).agg(
                count("*").alias("snapshots")
            )
            snapshot_counts_df = batch.replace(
                SNAPSHOTS_PER_RATING,
                _merge_running_totals(snapshot_counts_df, new_counts_df, rating_key),
            )
            backfill_df = _aggregate_week_snapshot_pairs(
                batch.before(COUNTED_ICUS), new_counts_df
            )
            deltas_df = _aggregate_week_snapshot_pairs(
                new_weeks_df, snapshot_counts_df
            ).unionByName(backfill_df)
        avg_columns = {
            name: try_divide(f"{metric}_sum", f"{metric}_count")
            for name, metric in (
                ("avg_total_icu_beds", ICU_BEDS),
                ("avg_used_icu_beds", ICU_USED),
            )
        }
        sums_df = _merge_running_totals(
            batch.before(ICU_BY_RATING), deltas_df, ICU_BY_RATING.key
        )
        batch.replace(ICU_BY_RATING, sums_df.withColumns(avg_columns))

    ratings_df = valid(rating_candidates(quality_lines)).filter("rating IS NOT NULL")
    combined_df = parse_valid_weekly_lines(weekly_lines).unionByName(
        ratings_df, allowMissingColumns=True
    )
    tables = [COUNTED_ICUS, COUNTED_RATINGS, SNAPSHOTS_PER_RATING, ICU_BY_RATING]
    return build_foreach_batch_writer(combined_df, folder, tables, process_batch)


def stream_weekly_bed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capacity files and return weekly totals with corrections applied."""
    folder = create_scratch_folder(spark, BED_TOTALS.name)
    replay(spark, data_dir, [WEEKLY_FEED], partial(keep_bed_totals, folder=folder))
    return Table(folder, BED_TOTALS).read()


def stream_state_covid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capacity files and return the COVID bed share per state and reporting Friday."""
    folder = create_scratch_folder(spark, COVID_SHARES.name)
    build_writer = partial(
        keep_covid_shares, hospital=scan(spark, data_dir, HOSPITAL), folder=folder
    )
    replay(spark, data_dir, [WEEKLY_FEED], build_writer)
    return Table(folder, COVID_SHARES).read()


def stream_icu_beds_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return ICU averages per week and rating. Either may arrive first."""
    folder = create_scratch_folder(spark, ICU_BY_RATING.name)
    replay(
        spark,
        data_dir,
        [WEEKLY_FEED, QUALITY_FEED],
        partial(keep_icu_by_rating, folder=folder),
    )
    return Table(folder, ICU_BY_RATING).read().drop(*_ICU_PARTIAL_AGGS)


def _get_superseding_records(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the incoming rows that are latest for their key, with prior metrics in `replaced`."""
    pruned_df = prune_to_batch(
        existing_df.drop("replaced"), incoming_df, WEEKLY_INFO.key, "collection_week"
    )
    key_window = Window.partitionBy(*WEEKLY_INFO.key).orderBy(*LOAD_ORDER, "is_new")
    return (
        incoming_df.withColumn("is_new", lit(True))
        .unionByName(pruned_df.withColumn("is_new", lit(False)))
        .withColumn("replaced", lag("figures").over(key_window))
        .withColumn("is_last", lead("is_new").over(key_window).isNull())
        .filter("is_new AND is_last")
    )


def _aggregate_week_snapshot_pairs(
    weeks_df: DataFrame, snapshot_counts_df: DataFrame
) -> DataFrame:
    """Sum over each hospital's (week, snapshot) pairs, weighting by count to avoid expanding them."""
    agg_exprs = [F.sum("snapshots").alias("pairs")]
    for metric in (ICU_BEDS, ICU_USED):
        agg_exprs.append(expr(f"sum({metric} * snapshots) AS {metric}_sum"))
        agg_exprs.append(
            expr(f"sum(if({metric} IS NULL, 0, snapshots)) AS {metric}_count")
        )
    return (
        weeks_df.join(snapshot_counts_df, "hospital_pk")
        .groupBy(*ICU_BY_RATING.key)
        .agg(*agg_exprs)
    )


def _merge_running_totals(
    totals_df: DataFrame, deltas_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Add a batch's deltas to the running totals, for each non-key column they share."""
    value_columns = [
        name
        for name in totals_df.columns
        if name in deltas_df.columns and name not in key
    ]
    combined_df = totals_df.unionByName(deltas_df, allowMissingColumns=True)
    return combined_df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
