"""One-week-ahead forecasts of COVID beds and ICU strain risk for each hospital.

Features are computed from earlier weeks only. Models are trained on weeks before a cutoff and
evaluated on weeks from the cutoff onward, so the results form a backtest without data leakage.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    sort_array,
    when,
)

from carelens.functions.dates import DAYS_PER_WEEK
from carelens.functions.measures import is_strained
from carelens.models.fitting import (
    clamp,
    fit_predict_probability,
    fit_predict_linear,
    with_features,
)
from carelens.plans.weeks import (
    hospital_week_window,
    hospital_weeks,
    icu_weeks,
    previous_week_value,
)
from carelens.runtime import materialize
from carelens.schemas import COVID_BEDS, HOSPITAL, ICU_BEDS, WEEKLY_INFO
from carelens.sources.datasets import scan

DEFAULT_CUTOFF = datetime.date(2022, 9, 23)

# Clamp changes in log beds to this magnitude so that data entry errors cannot distort the fit.
MAX_LOG_CHANGE = 0.7

# Pseudo-count of hospitals for smoothing each state's trend toward the national trend.
TREND_PRIOR_HOSPITALS = 5

# Occupancy cap, in percent. Higher values add no predictive signal for the next week.
MAX_OCCUPANCY = 110

# Forecast inputs: log beds lagged by two to four reports, and trends lagged by one and two weeks.
LAG_COLUMNS = ("level_2", "level_3", "level_4")
TREND_COLUMNS = ("state_trend_1", "country_trend_1", "state_trend_2", "country_trend_2")


def covid_forecasts(
    weekly: DataFrame, hospital: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Forecast COVID beds for hospital weeks on or after `cutoff` that have a prior-week value.

    The model predicts the change in log beds. Features include last week's deviation from earlier
    weeks, which is mostly mean-reverting noise, and the state and national trends.
    """
    states = hospital.select("hospital_pk", "state")
    inputs = materialize(
        _covid_forecast_inputs(weekly).join(states, "hospital_pk", "left"),
        "covid-cases",
    )

    # Trends apply in proportion to bed count, so they have no effect at zero COVID beds.
    activity = 1 - exp(-col("start"))
    features = {
        **{name: _clamp_change(col(name) - col("start")) for name in LAG_COLUMNS},
        **{name: col(name) * activity for name in TREND_COLUMNS},
        "activity": activity,
    }
    # Give larger hospitals more weight, since the same relative error amounts to more beds.
    targets = {
        "label": _clamp_change(expr("level - start")),
        "weight": exp(col("start") / 2),
    }
    examples = with_features(
        _with_trends(inputs).withColumns(features | targets), features
    )
    train_df, test_df = _split(examples, cutoff)
    scored = fit_predict_linear(
        train_df, test_df, ridge=1e-4, fallback=0, weight="weight"
    )
    forecast = greatest(
        expm1(col("start") + _clamp_change(col("prediction"))), lit(0.0)
    )
    base_columns = ["hospital_pk", "report_week", "actual_beds", "previous_beds"]
    return scored.select(*base_columns, forecast.alias("forecast_beds"))


def strain_probabilities(weekly: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Predict ICU strain probability for hospital weeks on or after `cutoff` with prior-week data.

    Features include the hospital's prior-week, recent and long-run occupancy, and how often it has
    been strained.
    """
    expanding_window = hospital_week_window().rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = hospital_week_window().rowsBetween(-4, -1)
    features = {
        "last_load": previous_week_value("load"),
        "last_label": F.lag("label").over(hospital_week_window()),
        "recent_load": avg("load").over(rolling_window),
        "recent_strain": avg("label").over(rolling_window),
        "usual_load": avg("load").over(expanding_window),
        "usual_strain": avg("label").over(expanding_window),
        "size": log1p(F.lag(ICU_BEDS).over(hospital_week_window())),
    }
    strained = is_strained("occupancy")
    clamped_occupancy = clamp(col("occupancy"), 0, MAX_OCCUPANCY)
    inputs = (
        icu_weeks(weekly)
        .withColumns(
            {
                "strained": strained,
                "label": strained.cast("double"),
                "load": clamped_occupancy,
            }
        )
        .withColumns(features)
        .filter("last_load IS NOT NULL")
        .selectExpr("hospital_pk", "report_week", "strained", "label", *features)
    )
    examples = with_features(materialize(inputs, "strain-cases"), features)
    train_df, test_df = _split(examples, cutoff)
    scored = fit_predict_probability(
        train_df, test_df, ridge=1e-4, fallback=col("recent_strain")
    )
    return scored.select("hospital_pk", "report_week", "strained", "probability")


def forecast_covid_beds(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Backtest next-week COVID bed forecasts per hospital, with actual and prior-week values."""
    weekly = scan(spark, data_dir, WEEKLY_INFO)
    hospital = scan(spark, data_dir, HOSPITAL)
    return covid_forecasts(weekly, hospital, cutoff)


def predict_icu_strain(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Backtest next-week ICU strain probabilities per hospital, with the actual outcomes."""
    return strain_probabilities(scan(spark, data_dir, WEEKLY_INFO), cutoff)


def _split(examples: DataFrame, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    is_train = col("report_week") < cutoff
    return examples.filter(is_train), examples.filter(~is_train)


def _clamp_change(change: Column) -> Column:
    return clamp(change, -MAX_LOG_CHANGE, MAX_LOG_CHANGE)


def _covid_forecast_inputs(weekly: DataFrame) -> DataFrame:
    """Return the hospital weeks to forecast, with log beds as `level` and its lagged values.

    `start` is the forecast baseline: last week's level, or the median of the three before it if
    the two differ enough to suggest a data entry error.
    """
    last_level = log1p("previous_beds")
    lagged_levels = {
        name: coalesce(F.lag("level", offset).over(hospital_week_window()), last_level)
        for offset, name in enumerate(LAG_COLUMNS, start=2)
    }
    median = sort_array(array(*LAG_COLUMNS))[1]
    baseline = when(F.abs(median - last_level) > 2 * MAX_LOG_CHANGE, median).otherwise(
        last_level
    )
    return (
        hospital_weeks(weekly, COVID_BEDS)
        .selectExpr("hospital_pk", "report_week", f"{COVID_BEDS} AS actual_beds")
        .filter("actual_beds IS NOT NULL")
        .withColumns(
            {
                "level": log1p("actual_beds"),
                "previous_beds": previous_week_value("actual_beds"),
            }
        )
        .withColumns(lagged_levels)
        .filter("previous_beds IS NOT NULL")
        .withColumn("start", baseline)
    )


def _with_trends(df: DataFrame) -> DataFrame:
    """Add the state and national mean change in log beds, lagged by one and two weeks."""
    change = _clamp_change(col("level") - log1p("previous_beds"))
    week_window = Window.partitionBy("report_week")
    prior = TREND_PRIOR_HOSPITALS
    trends = materialize(
        df.groupBy("state", "report_week")
        .agg(F.sum(change).alias("changes"), count("*").alias("hospitals"))
        .withColumn(
            "overall",
            F.sum("changes").over(week_window) / F.sum("hospitals").over(week_window),
        )
        .withColumn(
            "blended", expr(f"(changes + {prior} * overall) / (hospitals + {prior})")
        ),
        "covid-trends",
    )
    for lag in (1, 2):
        state_col = f"state_trend_{lag}"
        country_col = f"country_trend_{lag}"
        lagged = trends.withColumn(
            "report_week", date_add("report_week", lag * DAYS_PER_WEEK)
        )
        state_trends = lagged.selectExpr(
            "state", "report_week", f"blended AS {state_col}"
        )
        # One row per week, so this is safe to broadcast regardless of input size.
        country_trends = lagged.groupBy("report_week").agg(
            F.max("overall").alias(country_col)
        )
        df = (
            df.join(state_trends, ["state", "report_week"], "left")
            .join(broadcast(country_trends), "report_week", "left")
            .fillna({country_col: 0.0})
            .withColumn(state_col, coalesce(state_col, country_col))
        )
    return df
