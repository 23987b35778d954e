"""A day-ahead forecast of each airport's cancelled and late departures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.airports import group_by_airport_day
from skyledger.functions.expressions import named
from skyledger.functions.punctuality import build_measures
from skyledger.functions.times import MINUTES_PER_DAY
from skyledger.models import DEFAULT_CUTOFF
from skyledger.operators.least_squares import fit_least_squares
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.sources.scratch import materialize

# Lookback windows in days, mapped to their smoothing weights in flights. Smoothing keeps a couple
# of disrupted flights at a small airport from looking like a major disruption.
RECENT_PERIODS = {1: 5, 7: 20}

# Prior for an airport's long-run disruption rate: this many flights at a typical rate.
PRIOR_FLIGHTS = 100
PRIOR_SHARE = 0.2

# Lags in days for the network-wide disruption rate: the previous week, which captures
# seasonality, and the same weekday in recent weeks.
NETWORK_LAGS = {"network_week": range(1, 8), "network_weekday": range(7, 57, 7)}


def _smoothed_share(prior: str, prior_weight: int, lookback_days: int | str) -> str:
    """Build SQL for an airport's smoothed trailing disruption rate, excluding the current day."""
    window = f"""OVER (PARTITION BY airport_code ORDER BY day
        RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
    disrupted = (
        f"coalesce(sum(disrupted_flights) {window}, 0) + {prior_weight} * {prior}"
    )
    return f"({disrupted}) / (coalesce(sum(departures) {window}, 0) + {prior_weight})"


# Disruption features that are available the evening before the flight date.
_FEATURES = {
    "base": "1D",
    "usual": "usual_share",
    "clock": "coalesce(mean_clock, 0.5D)",
    **{name: f"coalesce({name}_share, usual_share)" for name in NETWORK_LAGS},
    **{
        f"last_{days}_days": _smoothed_share("usual_share", weight, days)
        for days, weight in RECENT_PERIODS.items()
    },
}


def _compute_network_shares(airport_days: DataFrame) -> DataFrame:
    """Compute lagged network-wide disruption rates by shifting daily totals forward by each lag."""
    all_lags = ", ".join(map(str, sorted(set().union(*NETWORK_LAGS.values()))))
    share_exprs = {}
    for name, lags in NETWORK_LAGS.items():
        lag_filter = f"FILTER (WHERE lag IN {tuple(lags)})"
        share_exprs[f"{name}_share"] = (
            f"sum(disrupted) {lag_filter} / sum(flights) {lag_filter}"
        )
    return (
        airport_days.groupBy("day")
        .agg(*named(flights="sum(departures)", disrupted="sum(disrupted_flights)"))
        .selectExpr("*", f"explode(array({all_lags})) AS lag")
        .groupBy(*named(day="day + lag"))
        .agg(*named(**share_exprs))
    )


def _with_features(airport_days: DataFrame) -> DataFrame:
    """Add features scaled by departures, dropping each airport's first day as it has no history."""
    return (
        airport_days.join(_compute_network_shares(airport_days), "day", "left")
        .selectExpr(
            "*",
            f"{_smoothed_share(f'{PRIOR_SHARE}D', PRIOR_FLIGHTS, 'UNBOUNDED')} AS usual_share",
            "row_number() OVER (PARTITION BY airport_code ORDER BY day) > 1 AS has_history",
        )
        .selectExpr(
            "*",
            *(f"departures * ({rate}) AS {name}" for name, rate in _FEATURES.items()),
        )
        .filter("has_history")
        .selectExpr(
            "airport_code", "flight_date", "departures", "disrupted_flights", *_FEATURES
        )
    )


def forecast_disruption(flights: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast disrupted flights per airport and day from ``cutoff`` on, using schedule and history.

    The model combines the airport's long-run and recent disruption rates, recent network-wide rates
    and the mean scheduled departure time. It is fitted by least squares on the days before
    ``cutoff``; if there are none, the forecast falls back to the long-run rate.
    """
    dep_minute = f"if(crs_dep_min BETWEEN 0 AND {MINUTES_PER_DAY}, crs_dep_min, NULL)"
    airport_days = group_by_airport_day(flights).agg(
        *named(day="unix_date(flight_date)", departures="count(*)"),
        *build_measures(
            "disrupted_flights", mean_clock=f"avg({dep_minute}) / {MINUTES_PER_DAY}"
        ),
    )
    features_df = materialize(_with_features(materialize(airport_days)))
    before_cutoff = F.col("flight_date") < cutoff
    model = fit_least_squares(
        features_df.filter(before_cutoff), "disrupted_flights", list(_FEATURES)
    )
    prediction = model.estimate() if model else F.col("usual")
    forecast = F.least(
        F.greatest(prediction, F.lit(0.0)), F.col("departures").cast("double")
    )
    return (
        features_df.filter(~before_cutoff)
        .withColumn("forecast", forecast)
        .drop(*_FEATURES)
    )


@query
def daily_disruption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's disrupted flights one day ahead, from 2023 on.

    Returns one row per airport and day, with the forecast and the actual count.
    """
    columns = ["crs_dep_min", "is_cancelled", "arr_delay"]
    return forecast_disruption(load_flights(spark, data_dir, *columns))
