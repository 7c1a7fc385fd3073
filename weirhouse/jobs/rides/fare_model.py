"""Least-squares linear regression that predicts the fare from trip distance and duration."""

import datetime as dt
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, greatest

from weirhouse.functions.dates import timestamp_ntz_literal

FEATURES = ("trip_distance", "minutes")


@dataclass(frozen=True)
class FareModel:
    """A linear fare model with a base fare (the intercept) and per-mile and per-minute coefficients."""

    base_fare: float = 0.0
    per_mile: float = 0.0
    per_minute: float = 0.0

    @classmethod
    def fit(cls, training_trips: DataFrame) -> "FareModel":
        """Fit the model in one pass: aggregate means and covariances in Spark, then solve for the coefficients.

        A constant feature gets a zero coefficient. With no training data, the model predicts 0 for every fare.
        """
        columns = (*FEATURES, "fare_amount")
        finite_trips = training_trips.filter(greatest(*columns) < math.inf)
        means, covariances = finite_trips.agg(
            array(*(avg(name) for name in columns)),
            array(
                *(
                    array(*(covar_pop(feature, name) for name in columns))
                    for feature in FEATURES
                )
            ),
        ).first()
        if means[0] is None:
            return cls()
        covariances = np.array(covariances)
        coefficients = np.linalg.lstsq(
            covariances[:, :-1], covariances[:, -1], rcond=1e-12
        )[0]
        return cls(float(means[-1] - coefficients @ means[:-1]), *coefficients.tolist())

    def predicted_fare(self) -> Column:
        """Return a column expression that predicts the fare from ``trip_distance`` and ``minutes``."""
        return (
            self.base_fare
            + self.per_mile * col("trip_distance")
            + self.per_minute * col("minutes")
        )


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive distance, fare and duration, and add the duration as ``minutes``."""
    duration_seconds = (
        (col("dropoff_datetime") - col("pickup_datetime"))
        .cast("interval second")
        .cast("decimal(18,6)")
    )
    valid_trips = trips.filter(
        "trip_distance > 0 AND fare_amount > 0 AND dropoff_datetime > pickup_datetime"
    )
    return valid_trips.withColumn("minutes", duration_seconds.cast("double") / 60)


def score_later_trips(trips: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on valid trips picked up before ``cutoff`` and predict fares for those on or after it."""
    valid_trips = filter_valid_trips(trips)
    is_before_cutoff = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    model = FareModel.fit(valid_trips.filter(is_before_cutoff))
    return valid_trips.filter(~is_before_cutoff).select(
        "trip_id",
        *FEATURES,
        "fare_amount",
        model.predicted_fare().alias("predicted_fare")
    )
