"""Trip duration prediction from features available at pickup time."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import great_circle_km
from tallyhouse.operators.quantiles import quantile, value_ranks
from tallyhouse.plans.trips.cleaning import (
    DROPOFF_COLUMNS,
    DEFAULT_LIMITS,
    PICKUP_COLUMNS,
    read_clean_trips,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)

# Longer distances indicate invalid drop-off coordinates and are not predictive of duration.
_MAX_DISTANCE_KM = 150
_RIDGE_PENALTY = 1e-3
# Fallback prediction when the training set is empty.
_DEFAULT_DURATION_SECONDS = 600


def with_distance(trips: DataFrame) -> DataFrame:
    """Add the pickup to drop-off distance as ``km``, null if it exceeds `_MAX_DISTANCE_KM`."""
    trips_with_km = trips.withColumn(
        "km", great_circle_km(*map(F.col, (*PICKUP_COLUMNS, *DROPOFF_COLUMNS)))
    )
    return trips_with_km.withColumn(
        "km", F.when(F.col("km") <= _MAX_DISTANCE_KM, F.col("km"))
    )


def _build_features() -> list[Column]:
    km = F.coalesce("km", F.lit(0.0))
    flags = [F.col("km").isNull(), F.col("weekday") >= 5]
    flags += [F.col("hour_of_day") == hour for hour in range(1, 24)]
    return [F.log(km + 0.1), F.log1p(km), *(flag.cast("double") for flag in flags)]


@dataclass(frozen=True)
class DurationModel:
    """Linear model of log duration with distance, hour-of-day and weekend features."""

    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit a ridge regression in one pass; requires positive durations and ``km`` from `with_distance`."""
        train_df = trips.select(
            array_to_vector(F.array(*_build_features())).alias("features"),
            F.log("trip_duration").alias("label"),
        )
        model = GeneralizedLinearRegression(regParam=_RIDGE_PENALTY).fit(train_df)
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def predicted_seconds(self) -> Column:
        """Return the prediction, clamped between one second and the duration limit for clean trips.

        Requires the ``km`` column from `with_distance`.
        """
        terms = (
            weight * feature for weight, feature in zip(self.weights, _build_features())
        )
        seconds = F.exp(sum(terms, F.lit(self.intercept)))
        return F.greatest(
            F.lit(1.0), F.least(seconds, F.lit(float(DEFAULT_LIMITS.duration_below)))
        )


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 6, 1),
) -> DataFrame:
    """Train on trips before `first_day` and predict the durations of trips on or after it.

    Writes ``predicted_durations`` and ``duration_error``. The latter holds the mean absolute log
    error of the model and of a baseline that always predicts the training median.
    """
    outputs = Outputs(spark, output_dir)
    is_earlier = (F.col("pickup_datetime").cast("date") < first_day).alias("is_earlier")
    trips = checkpoint(
        with_distance(read_clean_trips(spark, data_dir))
        .filter(F.col("trip_duration") > 0)
        .select("row_no", "trip_duration", "km", "weekday", "hour_of_day", is_earlier)
    )
    train_df = trips.filter("is_earlier")
    duration_ranks = value_ranks(train_df, [], "trip_duration")
    (median,) = duration_ranks.agg(quantile("trip_duration", 0.5)).first()
    model = (
        DurationModel.fit(train_df)
        if median
        else DurationModel(math.log(_DEFAULT_DURATION_SECONDS))
    )

    predictions = outputs.replace_table(
        "predicted_durations",
        trips.filter(~F.col("is_earlier")).select(
            "row_no",
            "trip_duration",
            model.predicted_seconds().alias("predicted_seconds"),
        ),
    )

    def mean_abs_log_error(predicted: Column) -> Column:
        return F.avg(F.abs(F.log(predicted) - F.log("trip_duration")))

    errors = predictions.agg(
        mean_abs_log_error(F.col("predicted_seconds")).alias("model_error"),
        mean_abs_log_error(F.lit(median)).alias("baseline_error"),
    )
    log.info(
        "Duration model: %s", outputs.replace_table("duration_error", errors).first()
    )
    return predictions
