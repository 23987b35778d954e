"""Linear models of arrival delay: prediction at push-back and attribution by factor."""

from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import all_not_null, is_finite, named
from skyledger.functions.punctuality import FLOWN
from skyledger.functions.routes import PLAUSIBLE_DISTANCE
from skyledger.models import DEFAULT_CUTOFF
from skyledger.operators.least_squares import fit_least_squares
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.scratch import materialize

PUSH_BACK_FEATURES = ("dep_delay", "crs_elapsed_time", "distance")

# Categorical factors that a flight's delay is attributed to.
FACTORS = {
    "AIRLINE": "airline_code",
    "ORIGIN": "trim(origin_code)",
    "DEST": "trim(dest_code)",
    "MONTH": "year_month",
}

# Ridge penalty: shrinks each effect toward 0 as if it had this many extra flights of average delay.
EFFECT_PENALTY = 100.0


def predict_delay_at_push_back(
    flights: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit arrival delay by least squares on flights before ``cutoff`` and predict it for the rest."""
    valid_flights = flights.filter(f"{FLOWN} AND {PLAUSIBLE_DISTANCE}").filter(
        f"{is_finite('dep_delay')} AND {is_finite('crs_elapsed_time')}"
    )
    before_cutoff = F.col("flight_date") < cutoff
    train_df = valid_flights.filter(before_cutoff).filter(is_finite("arr_delay"))
    model = fit_least_squares(train_df, "arr_delay", PUSH_BACK_FEATURES)
    prediction = model.estimate() if model else F.lit(None).cast("double")
    return valid_flights.filter(~before_cutoff).select(
        *FLIGHT_KEY, "arr_delay", prediction.alias("estimated_arr_delay")
    )


def fit_effects(flights: DataFrame, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """Estimate the minutes that each airline, origin, destination and month adds to the mean delay.

    Uses ridge regression. Flights that share all four factor levels are aggregated into one weighted
    row, which leaves the solution unchanged. The penalty is added as one pseudo-observation per
    effect, because MLlib rescales its own penalty by the data's standard deviation. Up to 4096
    effects, MLlib builds the normal equations in one pass; with more, it uses an iterative solver.
    """
    levels = ", ".join(
        f"concat('{factor}:', {expr})" for factor, expr in FACTORS.items()
    )
    grouped_delays = materialize(
        flights.filter(
            all_not_null("flight_date", "airline_code", "origin_code", "dest_code")
        )
        .filter(f"{FLOWN} AND {is_finite('arr_delay')}")
        .groupBy(*named(levels=f"array({levels})"))
        .agg(*named(flights="count(*)", delay="avg(arr_delay)"))
    )
    level_counts = (
        grouped_delays.selectExpr("explode(levels) AS level", "flights")
        .groupBy("level")
        .agg(*named(total_flights="sum(flights)"))
        .selectExpr("*", "array(level) AS levels")
    )
    [(mean_delay,)] = grouped_delays.selectExpr(
        "sum(flights * delay) / sum(flights)"
    ).collect()
    if mean_delay is None:
        effects = level_counts.selectExpr("*", "0D AS prediction")
    else:
        observed = grouped_delays.select(
            "levels", "flights", (F.col("delay") - mean_delay).alias("label")
        )
        priors = level_counts.selectExpr(
            "levels", f"{penalty}D AS flights", "0D AS label"
        )
        vectorizer = CountVectorizer(
            inputCol="levels", outputCol="features", vocabSize=2**31 - 1
        )
        vectorizer_model = vectorizer.fit(grouped_delays)
        regression = LinearRegression(
            weightCol="flights", fitIntercept=False, maxIter=10_000, tol=1e-14
        )
        model = regression.fit(vectorizer_model.transform(observed.unionByName(priors)))
        # The model's prediction for one level by itself is that level's effect.
        effects = model.transform(vectorizer_model.transform(level_counts))
    return effects.selectExpr(
        "substring_index(level, ':', 1) AS factor",
        "substring(level, instr(level, ':') + 1) AS factor_value",
        "total_flights",
        "prediction AS effect_min",
    )


@query
def arrival_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each flight from 2023 on, as of gate departure."""
    columns = ["is_cancelled", "arr_delay", *PUSH_BACK_FEATURES]
    return predict_delay_at_push_back(load_flights(spark, data_dir, *columns))


@query
def airline_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of delay attributable to each airline, origin, destination and month.

    Simple averages would confound an airline's effect with that of the airports it serves.
    """
    return fit_effects(load_flights(spark, data_dir, "is_cancelled", "arr_delay"))
