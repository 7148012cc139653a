"""Load files into the store as they arrive.

Micro-batches use the same logic as manual file loads. These loads are idempotent, so Spark can
safely retry a batch after a restart.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from carelens.functions.measures import nan_to_null, total
from carelens.plans.ingest.loader import load_lines
from carelens.plans.ingest.verdicts import QUALITY_FEED_RULES, WEEKLY_FEED_RULES
from carelens.runtime import create_small_df
from carelens.schemas import (
    COVID_BEDS,
    GEO,
    HOSPITAL,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
    TableSpec,
    build_schema,
)
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV
from carelens.sources.store import Store, create_scratch_store
from carelens.sources.table import WRITE_ID_COLUMN, Table
from carelens.streaming.arrivals import iter_arrivals, replay
from carelens.streaming.batches import BatchContext, build_foreach_batch_writer

CURRENT_RATINGS = TableSpec(
    "current_ratings",
    build_schema(
        hospital_pk=StringType(),
        hospital_name=StringType(),
        snapshots=LongType(),
        rating_date=DateType(),
        rating=IntegerType(),
    ),
    key=("hospital_pk",),
)
# The id of the last write to `quality` that is reflected in `CURRENT_RATINGS`.
RATINGS_OFFSET = TableSpec(
    "ratings_seen", build_schema(last_write=IntegerType()), key=()
)


def keep_weekly_loaded(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Load a stream of complete capacity files into `weekly_info` and `geo`."""

    def load_batch(_: BatchContext, batch_df: DataFrame) -> None:
        for arrival_df, file_names in iter_arrivals(batch_df):
            load_lines(store, arrival_df, WEEKLY_FEED_RULES, file_names)

    return build_foreach_batch_writer(
        lines.drop(*WEEKLY_CSV.extra),
        store.stream_folder("weekly-load"),
        [],
        load_batch,
    )


def keep_quality_loaded(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Load a stream of complete information files and keep `CURRENT_RATINGS` in sync.

    Each batch incrementally merges newly stored ratings into the previous result. The result is
    fully recomputed on the first batch and after another job has rewritten any ratings.
    """

    def load_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        for arrival_df, file_names in iter_arrivals(batch_df):
            load_lines(store, arrival_df, QUALITY_FEED_RULES, file_names)
        quality_table = store.table(QUALITY)
        offset_df = create_small_df(
            store.spark, [(quality_table.last_write(),)], RATINGS_OFFSET.schema
        )
        previous_offset, (last_write_id,) = (
            batch.before(RATINGS_OFFSET).first(),
            batch.replace(RATINGS_OFFSET, offset_df).first(),
        )
        ratings_df = quality_table.read_with_write(as_of=last_write_id).selectExpr(
            WRITE_ID_COLUMN,
            "hospital_pk",
            "1L AS snapshots",
            "snapshot_date AS rating_date",
            "rating",
        )
        if previous_offset and _is_append_only(
            quality_table, previous_offset.last_write, last_write_id
        ):
            new_ratings_df = ratings_df.filter(
                col(WRITE_ID_COLUMN) > previous_offset.last_write
            )
            ratings_df = new_ratings_df.unionByName(
                batch.before(CURRENT_RATINGS), allowMissingColumns=True
            )
        latest_df = ratings_df.groupBy("hospital_pk").agg(
            F.sum("snapshots").alias("snapshots"),
            F.max("rating_date").alias("rating_date"),
            max_by("rating", "rating_date").alias("rating"),
        )
        hospital_names_df = store.read(HOSPITAL).select("hospital_pk", "hospital_name")
        batch.replace(
            CURRENT_RATINGS, latest_df.join(hospital_names_df, "hospital_pk", "left")
        )

    folder = store.stream_folder("quality-load")
    tables = [CURRENT_RATINGS, RATINGS_OFFSET]
    return build_foreach_batch_writer(
        lines.drop(*QUALITY_CSV.extra), folder, tables, load_batch
    )


def stream_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the capacity files into a scratch store, with restarts; return weekly aggregates."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO, GEO)
    replay(spark, data_dir, [WEEKLY_FEED], partial(keep_weekly_loaded, store=store))
    weekly_df = store.table(WEEKLY_INFO).read_with_write()
    return weekly_df.groupBy("collection_week").agg(
        count("*").alias("row_count"),
        count_if(col(WRITE_ID_COLUMN) > 0).alias("inserted"),
        count_distinct("hospital_pk").alias("hospitals"),
        total(nan_to_null(COVID_BEDS)).alias("covid_beds"),
    )


def stream_quality_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the information files into a scratch store, with restarts; return current ratings."""
    store = create_scratch_store(spark, data_dir, HOSPITAL, QUALITY)
    replay(spark, data_dir, [QUALITY_FEED], partial(keep_quality_loaded, store=store))
    return Table(store.stream_folder("quality-load"), CURRENT_RATINGS).read()


def _is_append_only(table: Table, start_write_id: int, end_write_id: int) -> bool:
    """Return whether all writes in the range (`start_write_id`, `end_write_id`] were appends."""
    before = table.contents(start_write_id)
    after = table.contents(end_write_id)
    return before.replaced == after.replaced and set(before.writes) <= set(after.writes)
