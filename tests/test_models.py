"""Tests for model accuracy on held-out data and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from carelens.models import absentees, anomalies, outlook, peers, unrated, withheld
from carelens.plans.weeks import report_week
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    HOSPITAL,
    METRICS,
    QUALITY,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan
from carelens.sqltext import expand_subqueries
from tests.comparison import assert_same_rows, connect
from tests.made_up import friday, table, make_weekly_row

CUTOFF = outlook.DEFAULT_CUTOFF


@pytest.fixture(params=["usual_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def run_query(data_dir, sql):
    with connect(data_dir) as conn:
        result = conn.sql(expand_subqueries(sql))
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def query_consecutive_weeks(data_dir, metric_expr):
    """Return each hospital-week's metric and its prior-week value, where both are non-null."""
    weeks_sql = f"SELECT hospital_pk, report_week, {metric_expr} AS figure FROM {{{{hospital_weeks}}}}"
    sql = f"""
        WITH weeks AS (FROM ({weeks_sql}) WHERE figure IS NOT NULL)
        SELECT this.*, prior.figure AS previous
        FROM weeks AS this JOIN weeks AS prior USING (hospital_pk)
        WHERE prior.report_week = this.report_week - 7
    """
    return run_query(data_dir, sql)


def with_perturbed_future(weekly_df, start_week):
    """Scale each metric by a different factor from `start_week` onward."""
    is_future = report_week() >= start_week
    perturbed_cols = {
        metric: when(is_future, col(metric) * factor).otherwise(col(metric))
        for factor, metric in enumerate(METRICS, start=2)
    }
    return weekly_df.withColumns(perturbed_cols)


def test_every_holdout_row_gets_finite_forecast(spark, data_dir):
    samples = query_consecutive_weeks(data_dir, "covid")
    result = to_pandas(outlook.forecast_covid_beds(spark, data_dir))

    assert_same_rows(
        result.iloc[:, :4].values, samples[samples.report_week >= CUTOFF].values
    )
    assert np.isfinite(result.forecast_beds).all() and (result.forecast_beds >= 0).all()


def test_forecasts_beat_previous_week_baseline(spark, usual_data):
    result = to_pandas(outlook.forecast_covid_beds(spark, usual_data))
    mae = (result.forecast_beds - result.actual_beds).abs().mean()
    assert mae <= 0.98 * (result.previous_beds - result.actual_beds).abs().mean()


def test_every_holdout_row_gets_strain_probability(spark, data_dir):
    samples = query_consecutive_weeks(data_dir, "round(occupancy, 6) >= 90")
    result = to_pandas(outlook.predict_icu_strain(spark, data_dir))

    expected = samples[samples.report_week >= CUTOFF]
    assert_same_rows(result.iloc[:, :3].values, expected.iloc[:, :3].values)
    assert result.probability.between(0, 1).all()


def test_strain_probabilities_beat_previous_week_and_base_rate_baselines(
    spark, usual_data
):
    samples = query_consecutive_weeks(usual_data, "(round(occupancy, 6) >= 90)::INT")
    train = samples[samples.report_week < CUTOFF]
    test = samples[samples.report_week >= CUTOFF]
    baselines = (test.previous, train.figure.mean())
    baseline_brier_score = min(
        ((baseline - test.figure) ** 2).mean() for baseline in baselines
    )

    result = to_pandas(outlook.predict_icu_strain(spark, usual_data))
    assert (
        (result.probability - result.strained) ** 2
    ).mean() <= 0.9 * baseline_brier_score


def test_predictions_have_no_leakage_from_target_or_later_weeks(spark, usual_data):
    weekly_df = scan(spark, usual_data, WEEKLY_INFO)
    hospital_df = scan(spark, usual_data, HOSPITAL)

    def predict(input_df):
        forecast_df = outlook.covid_forecasts(input_df, hospital_df, CUTOFF).drop(
            "actual_beds"
        )
        strain_df = outlook.strain_probabilities(input_df, CUTOFF).drop("strained")
        return [
            df.where(col("report_week") <= friday(-2))
            for df in (forecast_df, strain_df)
        ]

    perturbed_predictions = predict(with_perturbed_future(weekly_df, friday(-2)))
    for actual_df, expected_df in zip(
        perturbed_predictions, predict(weekly_df), strict=True
    ):
        assert_same_rows(actual_df, expected_df.collect())


def test_every_reporting_hospital_gets_data_role_and_rating_estimate(spark, data_dir):
    sql = """
        SELECT hospital_pk, arg_max(rating, snapshot_date) AS latest,
            CASE WHEN latest IS NULL THEN 'unrated'
                 WHEN hospital_pk[-1] IN ('0', '5') THEN 'test' ELSE 'train' END
        FROM hospital SEMI JOIN weekly_info USING (hospital_pk)
        LEFT JOIN quality USING (hospital_pk)
        GROUP BY hospital_pk
    """
    result_df = unrated.estimate_ratings(spark, data_dir)
    with connect(data_dir) as conn:
        expected = conn.sql(sql).fetchall()
    assert_same_rows(result_df.select("hospital_pk", "rating", "data_role"), expected)
    assert to_pandas(result_df).estimated_rating.between(0, 5).all()


def test_rating_estimates_beat_mean_baseline_without_label_leakage(spark, usual_data):
    specs = (WEEKLY_INFO, HOSPITAL, QUALITY)
    weekly_df, hospital_df, quality_df = (
        scan(spark, usual_data, spec) for spec in specs
    )
    result = to_pandas(unrated.rating_estimates(weekly_df, hospital_df, quality_df))
    train, test = (result[result.data_role == role] for role in ("train", "test"))
    predictions = (test.estimated_rating, train.rating.mean())
    rmses = [
        np.sqrt(((test.rating - prediction) ** 2).mean()) for prediction in predictions
    ]
    assert len(test) >= 90 and rmses[0] <= 0.97 * rmses[1]

    flipped = expr("if(right(hospital_pk, 1) IN ('0', '5'), 5 - rating, rating)")
    refit_df = unrated.rating_estimates(
        weekly_df, hospital_df, quality_df.withColumn("rating", flipped)
    )
    columns = ["hospital_pk", "estimated_rating"]
    assert_same_rows(refit_df.select(columns), result[columns].values)


def compute_centroid_distances(result):
    """Return squared distances to all centroids and the assigned one, plus the log features."""
    features = np.log1p(result[list(peers.PROFILE_FEATURES)])
    centroids = features.groupby(result.peer_group).mean()
    all_dists = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_dists = (
        (features.values - centroids.loc[result.peer_group].values) ** 2
    ).sum(axis=1)
    return all_dists, assigned_dists, features


def test_hospitals_are_assigned_to_nearest_centroid(spark, data_dir):
    sql = """
        SELECT hospital_pk, avg(adult_beds), avg(icu_beds), avg(covid)
        FROM {{weekly_rows}} GROUP BY 1
    """
    result = to_pandas(peers.cluster_hospital_peers(spark, data_dir))
    all_dists, assigned_dists, _ = compute_centroid_distances(result)

    assert_same_rows(
        result.iloc[:, :4].values, run_query(data_dir, sql).dropna().values
    )
    assert result.peer_group.between(0, 7).all()
    assert (assigned_dists <= all_dists.min(axis=1) + 1e-12).mean() >= 0.95


def test_peer_groups_explain_most_variance(spark, usual_data):
    _, assigned_dists, features = compute_centroid_distances(
        to_pandas(peers.cluster_hospital_peers(spark, usual_data))
    )
    assert (
        assigned_dists.sum() <= 0.2 * ((features - features.mean()) ** 2).values.sum()
    )


def test_adjusted_totals_match_dense_matrix_fit(spark, data_dir):
    weeks = run_query(data_dir, "FROM {{hospital_weeks}} WHERE covid IS NOT NULL")
    beds = weeks.pivot(index="hospital_pk", columns="report_week", values="covid")
    reported_mask = beds.notna().astype(float)
    week_factors = pd.Series(1.0, beds.columns)
    for _ in range(10):
        levels = (beds.sum(axis=1) / (reported_mask @ week_factors)).fillna(0)
        week_factors = (beds.sum() / (levels @ reported_mask)).fillna(0)

    expected = zip(
        beds.columns, beds.count(), beds.sum(), week_factors * levels.sum(), strict=True
    )
    assert_same_rows(absentees.coverage_adjusted_covid_total(spark, data_dir), expected)


def test_every_withheld_value_is_imputed(spark, data_dir):
    sql = """
        SELECT line_id, name FROM {{weekly_cells}} SEMI JOIN {{usable_lines}} USING (line_id)
        WHERE number < 0 AND name != 'fips_code'
    """
    result = to_pandas(withheld.impute_withheld_metrics(spark, data_dir))
    assert_same_rows(
        result[["line_id", "metric"]].values, run_query(data_dir, sql).values
    )
    assert np.isfinite(result.imputed_value).all() and (result.imputed_value >= 0).all()


def test_imputation_recovers_values_withheld_by_small_cell_suppression(spark):
    # Synthetic hospitals with noisy metrics; about half of the values below four are withheld.
    rng = np.random.default_rng(5)
    ground_truth = (
        rng.lognormal(1.5, 1, (400, 1)) * rng.lognormal(0, 0.4, (400, 20))
    ).round(1)
    withheld_mask = (ground_truth < 4) & (rng.random(ground_truth.shape) < 0.5)
    reported = np.where(withheld_mask, -999, ground_truth)
    rows = [
        make_weekly_row(
            f"h{i}", friday(week), value, file_date=friday(week), line_id=line_id
        )
        for line_id, ((i, week), value) in enumerate(np.ndenumerate(reported))
    ]
    feed_df = table(spark, WEEKLY_FEED, rows)

    result = to_pandas(withheld.impute_withheld_cells(feed_df))
    actual = ground_truth.ravel()[result.line_id]
    mae = (result.imputed_value - actual).abs().mean()
    assert mae < 0.7 * (result.nearby_value - actual).abs().mean()
    assert result.imputed_value.sum() == pytest.approx(actual.sum(), rel=0.05)
    totals = to_pandas(
        withheld.totals_with_withheld(feed_df, table(spark, WEEKLY_INFO, []))
    )
    assert totals.disclosed_total.sum() == pytest.approx(
        ground_truth[~withheld_mask].sum()
    )
    assert totals.estimated_total.sum() == pytest.approx(ground_truth.sum(), rel=0.005)


def test_disclosed_totals_match_loaded_rows(spark, data_dir):
    sql = f"SELECT collection_week, sum({ADULT_BEDS}) FROM {{{{load_weekly_info}}}} GROUP BY 1"
    loaded_totals = {
        week: beds for week, beds in run_query(data_dir, sql).values if beds > 0
    }
    totals = to_pandas(withheld.weekly_totals_with_withheld(spark, data_dir))

    beds = totals[(totals.metric == ADULT_BEDS) & (totals.disclosed_total > 0)]
    assert_same_rows(
        beds[["collection_week", "disclosed_total"]].values, loaded_totals.items()
    )
    assert (totals.estimated_total >= totals.disclosed_total - 1e-6).all()


def test_imputation_respects_size_and_capacity_of_each_health_system_site(spark):
    # A synthetic health system reports sites of widely varying size under one ID, ICUs nearly full.
    rng = np.random.default_rng(6)
    icu_beds = rng.lognormal(3.5, 1, 1_500).round()
    icu_used = (icu_beds * rng.uniform(0.9, 1, icu_beds.shape)).round(1)
    reported = np.where(rng.random(icu_used.shape) < 0.2, -999, icu_used)
    rows = [
        make_weekly_row(
            "all", friday(n % 10), 9 * beds, 0, 7, 0, beds, value, line_id=n
        )
        for n, (beds, value) in enumerate(zip(icu_beds, reported, strict=True))
    ]

    result = to_pandas(withheld.impute_withheld_cells(table(spark, WEEKLY_FEED, rows)))
    actual = icu_used[result.line_id]
    assert (result.imputed_value - actual).abs().mean() < 0.1 * abs(
        icu_used.mean() - actual
    ).mean()
    assert (result.imputed_value <= icu_beds[result.line_id]).all()


def test_anomaly_baselines_match_per_hospital_reference(spark, awkward_data):
    sql = "SELECT hospital_pk, report_week, covid FROM {{hospital_weeks}} ORDER BY report_week"
    expected = []
    for hospital_pk, weeks in (
        run_query(awkward_data, sql).dropna().groupby("hospital_pk")
    ):
        values = weeks.covid.to_numpy()
        for i, week in enumerate(weeks.report_week if len(values) >= 5 else []):
            neighbor_indices = sorted(
                range(len(values)), key=lambda j, i=i: abs(j - i)
            )[1:5]
            median = np.median(values[neighbor_indices])
            median_log_change = np.quantile(
                abs(np.diff(np.log1p(values))), 0.5, method="lower"
            )
            expected.append((hospital_pk, week, median, median_log_change))

    result_df = anomalies.patterns(scan(spark, awkward_data, WEEKLY_INFO))
    n = METRICS.index(COVID_BEDS)
    covid_df = result_df.select(
        "hospital_pk", "report_week", f"expected_{n}", f"step_{n}"
    ).dropna()
    assert len(expected) > 100
    assert_same_rows(covid_df, expected)


def test_data_entry_errors_get_top_anomaly_scores(spark, usual_data):
    # Inject errors by multiplying adult beds by 20 in about 1 of every 200 hospital-weeks.
    weekly_df = scan(spark, usual_data, WEEKLY_INFO).withColumn(ADULT_BEDS, lit(80.0))
    is_injected = pmod(xxhash64("hospital_pk", report_week()), lit(200)) == 0
    corrupted_df = weekly_df.withColumn(
        ADULT_BEDS, when(is_injected, 1_600.0).otherwise(80.0)
    )
    injected_keys = to_pandas(
        weekly_df.where(is_injected).select(*WEEKLY_INFO.key).distinct()
    )

    scores = to_pandas(anomalies.score_reports(corrupted_df))
    injected_scores = scores.merge(injected_keys)
    assert len(injected_scores) >= 0.99 * len(injected_keys) > 100
    assert (
        injected_scores.anomaly_score > scores.anomaly_score.quantile(0.98)
    ).mean() >= 0.95
    assert (injected_scores.metric == ADULT_BEDS).mean() >= 0.95


def test_spikes_outrank_gradual_wave_even_in_latest_week(spark):
    wave = [round(200 * np.exp(-(((week - 15) / 6) ** 2)), 1) for week in range(30)]
    spike = [20.0] * 15 + [120.0] + [20.0] * 14
    last_week_spike = [20.0] * 29 + [200.0]
    series = {"wave": wave, "spike": spike, "late": last_week_spike}
    rows = [
        {"hospital_pk": name, "collection_week": friday(week), COVID_BEDS: beds}
        for name, values in series.items()
        for week, beds in enumerate(values)
    ]
    queue_df = anomalies.build_review_queues(
        table(spark, WEEKLY_INFO, rows), table(spark, HOSPITAL, []), 2
    )
    value_cols = ["reported_value", "expected_value"]
    assert_same_rows(
        queue_df.select("check_rank", "hospital_pk", "collection_week", *value_cols),
        [(1, "late", friday(29), 200, 20), (2, "spike", friday(15), 120, 20)],
    )


def test_review_output_retains_all_reports_and_marks_short_series(spark):
    series = {
        f"h{n}": [24.0, 24.0, 1000.0 + 10 * n, 24.0, 24.0, 24.0, 24.0]
        for n in range(40)
    }
    rows = [
        {"hospital_pk": name, "collection_week": friday(week), COVID_BEDS: beds}
        for name, values in (series | {"new": [5.0, 500.0], "blank": [None]}).items()
        for week, beds in enumerate(values)
    ]
    result_df = anomalies.build_review_queues(
        table(spark, WEEKLY_INFO, rows), table(spark, HOSPITAL, [])
    )
    reports = to_pandas(result_df)

    assert len(reports) == len(rows)
    assert sorted(reports[~reports.has_pattern].hospital_pk) == ["blank", "new", "new"]
    queue = reports[reports.needs_check][["hospital_pk", "check_rank", "anomaly_score"]]
    expected = [
        (f"h{n}", 40 - n, np.log((1001 + 10 * n) / 25) / 0.15) for n in range(40)
    ]
    assert_same_rows(queue.values, expected)


def test_flags_tenfold_error_at_single_health_system_site(spark):
    # A synthetic health system reports 200 sites of widely varying size under one ID.
    rng = np.random.default_rng(7)
    metric_ratios = np.array([1, 0.1, 0, 0.05, 0.15, 0.1, 0.08, 0.02])
    site_baselines = (
        rng.lognormal(5, 1, (200, 1)) * metric_ratios * rng.lognormal(0, 0.2, (200, 8))
    )
    values = (site_baselines * rng.lognormal(0, 0.05, (8, 200, 8))).round(1)
    values[5, 17, 0] *= 10
    rows = [
        dict(
            zip(
                WEEKLY_INFO.columns, ["system", friday(week), *site_values], strict=True
            )
        )
        for week, week_values in enumerate(values)
        for site_values in week_values
    ]
    result_df = anomalies.build_review_queues(
        table(spark, WEEKLY_INFO, rows), table(spark, HOSPITAL, [])
    )
    flagged_df = result_df.where("needs_check").select(
        "collection_week", "metric", "reported_value"
    )
    assert_same_rows(flagged_df, [(friday(5), ADULT_BEDS, values[5, 17, 0])])
