"""Score trip records for meter, clock and position faults.

A valid record is internally consistent: metered distance agrees with straight-line distance, and
duration and fare agree with distance. Each relation is a signal whose baseline centre and spread
are estimated from quartiles, which are robust to the faults themselves. A trip's score is the
robust z-score of its most anomalous signal.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.analytics.trips import (
    DROPOFF,
    MICROS_PER_HOUR,
    PICKUP,
    duration_micros,
    trip_distance_mm,
    fare_discrepancy,
)
from curbline.functions.clock import ntz_to_micros
from curbline.functions.geo import is_valid_point
from curbline.functions.text import finite

KM_PER_MILE = 1.609344
FAULTS = ("position", "clock", "meter")

# Added to the score of a record that fails a hard validity check.
IMPOSSIBLE_PENALTY = 50.0
ANOMALY_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_SIGMA = 1.349
MIN_SPREAD = 0.1


class SignalBaseline(NamedTuple):
    """A signal's median and robust standard deviation."""

    centre: float
    spread: float


@dataclass(frozen=True)
class TripProfile:
    """Per-signal baselines for normal trip records."""

    signals: dict[str, SignalBaseline]

    @classmethod
    def fit(cls, trips: DataFrame) -> "TripProfile":
        """Estimate every signal's centre and spread in one pass."""
        signals = _signals()
        quartiles = trips.agg(
            *(
                F.percentile_approx(value, [0.25, 0.5, 0.75])
                for value in signals.values()
            )
        ).first()
        return cls(
            {
                name: SignalBaseline(
                    q[1], max((q[2] - q[0]) / IQR_PER_SIGMA, MIN_SPREAD)
                )
                for name, q in zip(signals, quartiles)
                if q
            }
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Return each fault type's score, their maximum and the likely ``fault`` per ``trip_id``.

        A signal compares two readings and cannot tell which is wrong, so each reading is scored
        by the smaller of its deviations from the two readings it can be compared with.
        """
        z_scores = {
            name: self._deviation(name, value) for name, value in _signals().items()
        }
        missing_gps = ~_has_gps_fix(*PICKUP) | ~_has_gps_fix(*DROPOFF)
        invalid_duration = F.coalesce(duration_micros() <= 0, F.lit(True))
        invalid_meter = (
            (F.col("fare") <= 0)
            | (fare_discrepancy() != 0)
            | (F.col("trip_distance") < 0)
        )
        scores = {
            "position": _fault_score(
                missing_gps, F.least(z_scores["detour"], z_scores["straight_pace"])
            ),
            "clock": _fault_score(
                invalid_duration,
                F.least(z_scores["pace"], z_scores["straight_pace"]),
                z_scores["day"],
            ),
            "meter": _fault_score(
                invalid_meter,
                F.least(z_scores["detour"], z_scores["pace"]),
                z_scores["price"],
            ),
        }
        scored = trips.select(
            "trip_id", *(scores[kind].alias(f"{kind}_score") for kind in FAULTS)
        )
        score = F.greatest(*(f"{kind}_score" for kind in FAULTS))
        fault = F.coalesce(
            *(F.when(F.col(f"{kind}_score") == score, kind) for kind in FAULTS)
        )
        return scored.withColumns(
            {"score": score, "fault": F.when(score >= ANOMALY_THRESHOLD, fault)}
        )

    def _deviation(self, name: str, value: Column) -> Column:
        if name not in self.signals:
            return F.lit(None).cast("double")
        return F.abs(value - self.signals[name].centre) / self.signals[name].spread


def _signals() -> dict[str, Column]:
    """Build the signals, mostly log ratios of readings. Offsets model a trip's fixed overhead."""
    log_metered_km = F.log(finite(F.col("trip_distance")) * KM_PER_MILE + 1)
    log_straight_km = F.log(trip_distance_mm() / 1e6 + 1)
    log_minutes = F.log(duration_micros() / (MICROS_PER_HOUR / 60) + 1)
    return {
        "detour": log_metered_km - log_straight_km,
        "pace": log_minutes - log_metered_km,
        "straight_pace": log_minutes - log_straight_km,
        "price": F.log(F.col("fare").cast("double")) - log_metered_km,
        "day": ntz_to_micros("pickup_ts") / (24 * MICROS_PER_HOUR),
    }


def _has_gps_fix(lat: str, lon: str) -> Column:
    return is_valid_point(lat, lon) & ((F.col(lat) != 0) | (F.col(lon) != 0))


def _fault_score(is_invalid: Column, *deviations: Column) -> Column:
    return F.greatest(F.lit(0.0), *deviations) + F.when(
        is_invalid, IMPOSSIBLE_PENALTY
    ).otherwise(0.0)
