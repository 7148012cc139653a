"""Per-hospital monitoring: ICU alerts and a status board of the latest metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType

from carelens.functions.dates import window_start
from carelens.functions.measures import is_strained, percent, meets_threshold
from carelens.plans.lines import keep_first_per_week, parse_valid_weekly_lines
from carelens.runtime import materialize, create_scratch_folder
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    ICU_BEDS,
    ICU_USED,
    LOAD_ORDER,
    WEEKLY_FEED,
    TableSpec,
    build_schema,
)
from carelens.sources.files import Location
from carelens.sources.table import Table
from carelens.streaming.arrivals import replay
from carelens.streaming.batches import (
    BatchContext,
    build_foreach_batch_writer,
    read_latest_rows,
)

# Alerts clear well below the occupancy threshold that raises them, to prevent flapping.
CLEAR_BELOW_PERCENT = 80

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BOARD_METRICS = {
    "adult_beds": ADULT_BEDS,
    "icu_beds": ICU_BEDS,
    "icu_beds_used": ICU_USED,
    "covid_beds": COVID_BEDS,
}

ALERTS = TableSpec(
    "icu_alerts",
    build_schema(
        line_id=LongType(),
        hospital_pk=StringType(),
        collection_week=DateType(),
        alert=StringType(),
        icu_occupancy=DoubleType(),
    ),
    key=("hospital_pk", "collection_week"),
)
ALERT_STATE = TableSpec(
    "alert_state",
    build_schema(
        hospital_pk=StringType(), collection_week=DateType(), is_open=BooleanType()
    ),
    key=("hospital_pk",),
)
STATUS_BOARD = TableSpec(
    "status_board",
    build_schema(
        hospital_pk=StringType(),
        collection_week=DateType(),
        line_id=LongType(),
        **dict.fromkeys(BOARD_METRICS, DoubleType()),
    ),
    key=("hospital_pk",),
)


def compute_alert_transitions(state_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return each hospital's prior state and accepted readings, with `was_open` and `is_open`.

    A reading is accepted if its week is later than that of every preceding row. Only a week's first
    line can qualify, so duplicates are dropped before the shuffle, leaving at most one row per
    hospital and week. `is_last` marks the row that becomes the new state.
    """
    hospital_window = Window.partitionBy("hospital_pk").orderBy(*LOAD_ORDER)
    preceding_window = hospital_window.rowsBetween(Window.unboundedPreceding, -1)
    # State rows have null load-order columns, so they sort first.
    accepted_df = (
        keep_first_per_week(readings_df)
        .unionByName(state_df, allowMissingColumns=True)
        .withColumn("latest_week", F.max("collection_week").over(preceding_window))
        .filter("latest_week IS NULL OR collection_week > latest_week")
    )
    open_flag = coalesce(
        "is_open",
        when(is_strained("icu_occupancy"), True),
        when(~meets_threshold("icu_occupancy", CLEAR_BELOW_PERCENT), False),
    )
    return accepted_df.withColumns(
        {
            "is_open": last(open_flag, ignorenulls=True)
            .over(hospital_window)
            .eqNullSafe(True),
            "was_open": last(open_flag, ignorenulls=True)
            .over(preceding_window)
            .eqNullSafe(True),
            "is_last": lead("collection_week").over(hospital_window).isNull(),
        }
    )


def keep_alerts(lines: DataFrame, folder: Location) -> DataStreamWriter:
    """Append to `ALERTS` each line that raises or clears a hospital's ICU alert."""

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        transitions_df = materialize(
            compute_alert_transitions(batch.before(ALERT_STATE), batch_df),
            "alert-steps",
        )
        changes_df = transitions_df.filter(
            "line_id IS NOT NULL AND is_open != was_open"
        )
        alert = when(col("is_open"), "raised").otherwise("cleared")
        batch.append(ALERTS, changes_df.withColumn("alert", alert))
        batch.replace(ALERT_STATE, transitions_df.filter("is_last"))

    occupancy = percent(ICU_USED, ICU_BEDS).alias("icu_occupancy")
    readings_df = _exclude_future_weeks(lines).select(
        *LOAD_ORDER, "hospital_pk", "collection_week", occupancy
    )
    non_null_df = readings_df.filter("icu_occupancy IS NOT NULL")
    return build_foreach_batch_writer(
        non_null_df, folder, [ALERTS, ALERT_STATE], process_batch
    )


def keep_board(lines: DataFrame, folder: Location) -> DataStreamWriter:
    """Maintain `STATUS_BOARD`: each hospital's latest weekly metrics, regardless of arrival order.

    The streaming state is one row per hospital, stored in RocksDB unless the session configures
    another state store provider. Each batch writes rows only for the hospitals it contains.
    """
    conf = lines.sparkSession.conf
    conf.set(
        STATE_STORE_PROVIDER_KEY, conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    )

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        batch.append(STATUS_BOARD, batch_df.select("hospital_pk", "line.*"))

    metric_columns = (col(metric).alias(name) for name, metric in BOARD_METRICS.items())
    line_struct = struct("collection_week", *LOAD_ORDER, *metric_columns)
    latest_df = (
        _exclude_future_weeks(lines)
        .groupBy("hospital_pk")
        .agg(F.max(line_struct).alias("line"))
    )
    return build_foreach_batch_writer(
        latest_df, folder, [STATUS_BOARD], process_batch
    ).outputMode("update")


def read_status_board(folder: Location) -> DataFrame:
    """Read the current board, marking hospitals over 29 days behind the latest week as `silent`."""
    board = Table(folder, STATUS_BOARD)
    cutoff = board.read().select(window_start(F.max("collection_week"))).scalar()
    return read_latest_rows(board).withColumn("silent", col("collection_week") < cutoff)


def stream_icu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capacity files and return ICU alerts: raised at 90% occupancy, cleared below 80%."""
    folder = create_scratch_folder(spark, ALERTS.name)
    replay(spark, data_dir, [WEEKLY_FEED], partial(keep_alerts, folder=folder))
    return Table(folder, ALERTS).read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capacity files and return each hospital's latest metrics, flagging stale ones."""
    folder = create_scratch_folder(spark, STATUS_BOARD.name)
    replay(spark, data_dir, [WEEKLY_FEED], partial(keep_board, folder=folder))
    return read_status_board(folder)


def _exclude_future_weeks(lines: DataFrame) -> DataFrame:
    # A mistyped future week would otherwise mask all of the hospital's valid weeks up to that date.
    return parse_valid_weekly_lines(lines).filter("collection_week <= file_date")
