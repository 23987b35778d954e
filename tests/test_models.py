"""Test models against exact solutions and holdout baselines, and check for target leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from skyledger.errors import ConvergenceError
from skyledger.functions.expressions import named
from skyledger.models import clusters, delays, forecast, risk
from skyledger.plans.flights import dedup_latest
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.scratch import materialize
from tests.comparison import STATEMENTS, assert_tables_equal, run_sql, run_statement
from tests.samples import airport, airports_frame, flights_frame, report


def select(data_dir, columns, condition):
    flights_sql = STATEMENTS.sql("timed_flights")
    return run_sql(
        f"SELECT {columns} FROM ({flights_sql}) WHERE {condition}", data_dir
    ).to_pandas()


def area_under_curve(scores, labels):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (risk.late_arrival_risk, "flown_arr_delay > 15"),
        (risk.cancellation_risk, "is_cancelled"),
    ],
)
def test_risk_model_beats_airline_rate_baseline_on_holdout(
    spark, medium_dir, query, outcome
):
    labelled = select(
        medium_dir, f"flight_year, airline_code, {outcome} AS hit", "hit IS NOT NULL"
    )
    train = labelled.query("flight_year < 2023")
    scored = query(spark, medium_dir).toDF(*FLIGHT_KEY, "hit", "risk").toPandas()

    assert len(scored) == len(labelled.query("flight_year >= 2023"))
    assert scored["risk"].between(0, 1).all()
    assert scored["risk"].mean() == pytest.approx(train["hit"].mean(), rel=0.2)
    airline_rates = train.groupby("airline_code")["hit"].mean()
    baseline = scored["airline_code"].map(airline_rates).fillna(train["hit"].mean())
    labels = scored["hit"]
    assert (
        area_under_curve(scored["risk"], labels)
        > area_under_curve(baseline, labels) + 0.02
    )


@pytest.fixture(scope="module")
def odd_flights(spark, awkward_dir):
    return materialize(dedup_latest(spark, awkward_dir))


def with_altered_outcomes(flights, start_date):
    delay_expr = (
        f"if(flight_date >= '{start_date}', 40 - arr_delay, arr_delay) AS arr_delay"
    )
    return flights.selectExpr("* EXCEPT (arr_delay)", delay_expr)


def test_risk_model_has_no_target_leakage(odd_flights):
    scored = risk.score_lateness_risk(odd_flights).drop("is_late")
    assert scored.where("(late_probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    rescored = risk.score_lateness_risk(
        with_altered_outcomes(odd_flights, "2023-01-01")
    )
    assert_tables_equal(rescored.drop("is_late"), scored)


def test_risk_model_converges_or_raises(odd_flights):
    features = named(**risk.TIMETABLE_FEATURES, label="double(is_cancelled IS TRUE)")
    grouped_df = materialize(odd_flights.groupBy(*features).count())
    n_flights = odd_flights.count()
    losses = (
        risk.fit_risk_model(grouped_df, n_flights).stages[-1].summary.objectiveHistory
    )
    assert losses[-2] - losses[-1] < 1e-7 * losses[-1]
    with pytest.raises(ConvergenceError):
        risk.fit_risk_model(grouped_df, n_flights, max_iterations=5)


def test_risk_falls_back_to_smoothed_rate_for_single_class(spark):
    flights = flights_frame(
        spark, [*map(report, range(4)), report(flightdate="2023-01-01")]
    )
    assert [
        row.late_probability for row in risk.score_lateness_risk(flights).collect()
    ] == [0.1]


def test_push_back_estimate_matches_least_squares_fit(spark, awkward_dir):
    features = ["one", *delays.PUSH_BACK_FEATURES]
    valid_df = select(
        awkward_dir,
        "flight_year, arr_delay, 1.0::DOUBLE AS one, dep_delay, crs_elapsed_time, distance",
        "NOT is_cancelled AND isfinite(dep_delay + crs_elapsed_time)"
        " AND distance BETWEEN 1 AND 10000",
    )
    train = valid_df[
        (valid_df["flight_year"] < 2023) & np.isfinite(valid_df["arr_delay"])
    ]
    weights = np.linalg.lstsq(train[features], train["arr_delay"])[0]
    expected = valid_df.query("flight_year >= 2023")[features] @ weights
    estimates = delays.arrival_delay_estimate(spark, awkward_dir).toPandas()[
        "estimated_arr_delay"
    ]
    assert sorted(estimates) == pytest.approx(sorted(expected), abs=1e-8)


def test_push_back_estimate_is_null_without_training_data(spark):
    flights = flights_frame(spark, [report(flightdate="2023-01-01")])
    assert (
        delays.predict_delay_at_push_back(flights).first().estimated_arr_delay is None
    )


def test_effects_match_ridge_solution(spark, awkward_dir):
    flights = select(
        awkward_dir,
        "arr_delay, airline_code AS AIRLINE, origin AS ORIGIN, dest AS DEST, year_month AS MONTH",
        "isfinite(flown_arr_delay)",
    ).dropna()
    design = pd.get_dummies(
        flights.drop(columns="arr_delay"), prefix_sep=":", dtype=float
    )
    centred_delays = flights["arr_delay"] - flights["arr_delay"].mean()
    regularized_gram = design.T @ design + 100 * np.eye(design.shape[1])
    solution = np.linalg.solve(regularized_gram, design.T @ centred_delays)

    rows = delays.airline_airport_effects(spark, awkward_dir).collect()
    effects = {f"{row.factor}:{row.factor_value}": row.effect_min for row in rows}
    assert effects == pytest.approx(dict(zip(design.columns, solution)), abs=1e-8)
    assert {
        ":".join(row[:2]): row.total_flights for row in rows
    } == design.sum().to_dict()


def test_effects_are_zero_for_constant_delays(spark):
    flights = flights_frame(
        spark, [report(1, arrdelay=9), report(2, origin="A:B", arrdelay=9)]
    )
    effects = {
        row.factor_value: row.effect_min
        for row in delays.fit_effects(flights).collect()
    }
    assert effects == dict.fromkeys(["AA", "ATL", "A:B", "LAX", "2021-01"], 0)


def test_airports_are_assigned_to_nearest_centroid(spark, medium_dir):
    airports = clusters.airport_clusters(spark, medium_dir).toPandas()
    departures = select(medium_dir, "origin", "true")["origin"].value_counts()
    assert dict(airports.set_index("airport_code")["departures"]) == dict(
        departures[departures >= 30]
    )

    points = airports[["late_share", "cancelled_share"]].assign(
        size=np.log(airports["departures"])
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(airports["cluster_id"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == airports["cluster_id"]).all()
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("sizes", [[30], [30, 30, 31], [30, 31, 32, 33, 3000]])
def test_small_input_yields_one_cluster_per_distinct_point(spark, sizes):
    reports = [
        report(n, origin=f"A{code}")
        for code, size in enumerate(sizes)
        for n in range(size)
    ]
    assignments = clusters.cluster_airports(flights_frame(spark, reports)).collect()
    assert {row.cluster_id for row in assignments} == set(range(len(set(sizes))))


def test_forecast_beats_cumulative_airport_rate_baseline(spark, medium_dir):
    daily = (
        run_statement("airport_days", medium_dir).to_pandas().sort_values("flight_date")
    )
    daily["disrupted"] = daily["cancelled"] + daily["late"]
    counts = daily[["disrupted", "departures"]]
    prior_counts = counts.groupby(daily["airport_code"]).cumsum() - counts
    daily["baseline"] = (
        daily["departures"] * prior_counts["disrupted"] / prior_counts["departures"]
    )
    holdout = daily[daily["flight_date"] >= date(2023, 1, 1)].dropna(subset="baseline")

    forecasts = forecast.daily_disruption_forecast(spark, medium_dir).toPandas()
    joined = holdout.merge(forecasts, on=["airport_code", "flight_date", "departures"])
    assert len(joined) == len(holdout) == len(forecasts)
    assert (joined["disrupted"] == joined["disrupted_flights"]).all()
    assert joined["forecast"].between(0, joined["departures"]).all()
    squared_errors = (
        joined[["forecast", "baseline"]].sub(joined["disrupted"], axis=0).pow(2).sum()
    )
    assert squared_errors["forecast"] < 0.97 * squared_errors["baseline"]


def test_forecast_has_no_same_day_leakage(odd_flights):
    def forecast_through_cutoff(flights):
        forecasts = forecast.forecast_disruption(flights)
        return forecasts.where("flight_date <= '2023-01-04'").drop("disrupted_flights")

    altered_df = with_altered_outcomes(odd_flights, "2023-01-04")
    assert_tables_equal(
        forecast_through_cutoff(altered_df), forecast_through_cutoff(odd_flights)
    )
