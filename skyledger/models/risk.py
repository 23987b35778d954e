"""Late-arrival and cancellation risk models that use only timetable features."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import ConvergenceError
from skyledger.functions.expressions import named
from skyledger.functions.punctuality import FLOWN, LATE_THRESHOLD_MINUTES
from skyledger.models import DEFAULT_CUTOFF
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.scratch import materialize

# Categorical features that are known as soon as a flight is scheduled.
TIMETABLE_FEATURES = {
    "airline": "airline_code",
    "origin": "trim(origin_code)",
    "dest": "trim(dest_code)",
    "month": "month(flight_date)",
    "weekday": "dayofweek(flight_date)",
    "hour": "crs_dep_min div 60",
}

# Feature hashing keeps the model size fixed regardless of cardinality and handles unseen codes.
NUM_HASHED_FEATURES = 2**13

# The L2 penalty on the summed loss: a prior under which one category shifts the log-odds by about
# 0.2. Small airports shrink toward the mean, and the shrinkage weakens with more flights.
PRIOR_PRECISION = 25.0


def fit_risk_model(
    train_df: DataFrame, n_flights: int, max_iterations: int = 20_000
) -> PipelineModel:
    """Fit a logistic regression on the features and ``label`` in ``train_df``, weighted by ``count``.

    Runs until the loss converges. Raises ``ConvergenceError`` if it reaches ``max_iterations``.
    """
    feature_cols = list(TIMETABLE_FEATURES)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / n_flights,
        standardization=False,
        maxIter=max_iterations,
    )
    model = regression.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"The risk model needs more than {max_iterations} iterations"
        )
    return PipelineModel([hasher, model])


def score_risk(
    flights: DataFrame,
    label_col: str,
    probability_col: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on boolean ``label_col`` before ``cutoff`` and score the rest into ``probability_col``.

    Training flights are pre-aggregated by features and label, so the optimiser iterates over
    weighted rows. If the training set is empty or has only one class, every flight gets the
    smoothed base rate.
    """
    labelled_flights = flights.filter(f"{label_col} IS NOT NULL")
    before_cutoff = F.col("flight_date") < cutoff
    train_df = materialize(
        labelled_flights.filter(before_cutoff)
        .groupBy(*named(**TIMETABLE_FEATURES, label=f"double({label_col})"))
        .count()
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    n_train_flights = sum(label_counts.values())

    test_df = labelled_flights.filter(~before_cutoff).select(
        *FLIGHT_KEY, label_col, *named(**TIMETABLE_FEATURES)
    )
    if len(label_counts) == 2:
        test_df = fit_risk_model(train_df, n_train_flights).transform(test_df)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((label_counts.get(1.0, 0) + 0.5) / (n_train_flights + 1))
    return test_df.select(*FLIGHT_KEY, label_col, risk.alias(probability_col))


def score_lateness_risk(flights: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return ``is_late`` and ``late_probability`` for flights flown from ``cutoff`` on."""
    arrivals = flights.filter(FLOWN).selectExpr(
        "*", f"arr_delay > {LATE_THRESHOLD_MINUTES} AS is_late"
    )
    return score_risk(arrivals, "is_late", "late_probability", cutoff)


@query
def late_arrival_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-arrival probability of each flight from 2023 on, as of scheduling time.

    The actual outcome is included for model evaluation.
    """
    return score_lateness_risk(
        load_flights(spark, data_dir, "crs_dep_min", "is_cancelled", "arr_delay")
    )


@query
def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each flight from 2023 on, as of scheduling time.

    The actual outcome is included for model evaluation.
    """
    flights = load_flights(spark, data_dir, "crs_dep_min", "is_cancelled")
    return score_risk(flights, "is_cancelled", "cancel_probability")
