"""What a ride should cost, learned from past rides.

Fares follow a base price, the distance and the time. The three prices are fitted
by least squares to the rides that the present prices explain best, again and
again, so absurd, zero and negative fares lose their say after the first fits.
Each pass adds up products over all past rides; only sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import micros_literal
from farebox.operators.trips import normalize_trips

MAX_TRIP_SECONDS = 24 * 3600
# Rides further off than this many times the median error are left out of the next fit.
OUTLIER = 3.0


def _features() -> list[Column]:
    """1, miles and minutes of a ride."""
    minutes = (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / 60_000_000
    return [F.lit(1.0), F.col("trip_distance"), minutes]


def _estimate(prices: np.ndarray) -> Column:
    return sum(F.lit(float(price)) * feature for price, feature in zip(prices, _features()))


def priced_trips(trips: DataFrame) -> DataFrame:
    """Normalised trips with a fare, a distance and a duration of up to 24 hours."""
    rows = normalize_trips(trips.where("fare_amount IS NOT NULL AND trip_distance IS NOT NULL"), "trip_distance")
    micros = F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")
    return rows.where((micros > 0) & (micros <= MAX_TRIP_SECONDS * 1_000_000))


def learn_prices(rides: DataFrame, rounds: int = 25) -> np.ndarray | None:
    """Base price, price per mile and per minute; None without rides."""
    rides = rides.where("trip_distance BETWEEN 0 AND 1e6").withColumn("fare", F.col("fare_amount").cast("double"))
    features = _features()
    products = [F.sum(a * b) for i, a in enumerate(features) for b in features[i:]] + [F.sum(a * F.col("fare")) for a in features]
    low, high = rides.agg(F.percentile_approx("fare", F.array(F.lit(0.1), F.lit(0.9)))).first()[0] or (None, None)
    if low is None:
        return None
    usual, prices = F.col("fare").between(low, high), None
    for _ in range(rounds):
        sums = rides.where(usual).agg(*products).first()
        matrix = np.zeros((3, 3))
        matrix[np.triu_indices(3)] = sums[:6]
        matrix += np.triu(matrix, 1).T
        before, prices = prices, np.linalg.pinv(matrix) @ np.array(sums[6:], float)
        if before is not None and np.allclose(before, prices, atol=1e-4):
            break
        error = F.abs(F.col("fare") - _estimate(prices))
        usual = error <= F.lit(max(OUTLIER * rides.agg(F.percentile_approx(error, 0.5)).first()[0], 0.01))
    return prices


def audit_fares(trips: DataFrame, moment: int) -> DataFrame:
    """Rides landed at or after ``moment`` (epoch microseconds) beside what earlier ones suggest.

    ``fare_gap`` is the fare minus the expected one; both are null when no
    earlier ride can be learned from.
    """
    rides, newer = priced_trips(trips), F.col("ingested_at") >= micros_literal(moment)
    prices = learn_prices(rides.where(~newer))
    expected = F.lit(None).cast("double") if prices is None else _estimate(prices)
    return rides.where(newer).select(
        "pickup_ts", "dropoff_ts", "trip_distance", "fare_amount", expected.alias("expected_fare"),
        (F.col("fare_amount").cast("double") - expected).alias("fare_gap"),
    )
