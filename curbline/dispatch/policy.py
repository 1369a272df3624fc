"""Dispatch service configuration."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions.clock import ROUND_SECONDS
from curbline.operators.nearest import CANDIDATES


@dataclass(frozen=True)
class DispatchPolicy:
    """Settings for dispatch rounds.

    Attributes:
        round_seconds: Duration of a round in seconds.
        candidates: Number of nearest pool rows considered for each request.
        max_ping_age: Maximum ping age in seconds, measured at the end of a round. Older pings
            expire before the round is matched. By default, pings never expire.
        retries: Number of additional rounds in which an unmatched request is retried with its
            original ``ts``.
    """

    round_seconds: int = ROUND_SECONDS
    candidates: int = CANDIDATES
    max_ping_age: int | None = None
    retries: int = 0

    def __post_init__(self):
        if min(self.retries, self.max_ping_age or 0) < 0:
            raise ValueError("retries and max_ping_age must not be negative")

    @property
    def pings_outlive_their_round(self) -> bool:
        """Whether every ping can be booked in the round in which it arrives."""
        return self.max_ping_age is None or self.max_ping_age >= self.round_seconds

    def fresh_rounds(self, round_ids: Iterable[int], current_round: int) -> list[int]:
        """Return the round IDs whose pings may be available in ``current_round``."""
        max_age = math.inf if self.max_ping_age is None else self.max_ping_age
        return [
            r
            for r in round_ids
            if 0 <= (current_round - r) * self.round_seconds < max_age
        ]

    def is_fresh(self, round_id: float) -> Column:
        """Return a predicate for pings whose ``ts`` has not expired in the given round."""
        if self.max_ping_age is None or round_id == -math.inf:
            return F.lit(True)
        cutoff = (round_id + 1) * self.round_seconds - self.max_ping_age
        return F.expr(f"ts >= timestamp_seconds({cutoff})")
