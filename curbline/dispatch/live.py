"""Serve the booking map from a running dispatcher."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.dispatch.booking import lookup_response_columns
from curbline.dispatch.census import AreaCounts
from curbline.dispatch.dispatcher import Dispatcher
from curbline.dispatch.offers import Offers
from curbline.dispatch.policy import DispatchPolicy
from curbline.dispatch.records import BOOKING, LOOKUP, REQUEST_ROLES
from curbline.dispatch.reservations import (
    RESERVATION_KEY,
    confirm_requests,
    get_rider_reservations,
    with_reserved_cab,
)
from curbline.functions.geo import areas_around
from curbline.operators.nearest import Search, nearest_lists, nearest_to_point
from curbline.session import run_concurrently
from curbline.sources.topics import RIDER_TOPIC, FolderTopics

# A lookup reads the pool within this radius first, before falling back to a full scan.
INITIAL_SEARCH_RADIUS_MM = 20_000_000


class MapDispatcher(Dispatcher):
    """A dispatcher that also accepts map bookings and lookups as events.

    Bookings compete with rider-topic requests in the same rounds. Calls and messages have separate
    id spaces, so the stored ``request_id`` is ``2 * message_id`` or ``2 * call_id + 1``. This
    breaks ties in favour of messages, and raises an error for ids that need more than 62 bits.
    A round's reservations, confirmations and responses are written before its progress marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: DispatchPolicy = DispatchPolicy(),
    ):
        super().__init__(spark, folder, policy)
        self._topics = FolderTopics(spark, f"{folder}/topics")
        self._confirmations = self._by_round(
            "confirmations",
            "call_id long, cust_id string, cab_id string, reserved_cab_id string, status string, "
            "confirmation string",
        )
        self._answers = self._by_round(
            "answers",
            "call_id long, n_hits int, ping_ids string, response_json string, "
            "reserved_cab_id string",
        )

    def receive(self, events: DataFrame, load: int) -> None:
        """Enqueue events, mapping the message or call ids of requests into a shared id space."""
        super().receive(events.withColumn("record_id", _shared_request_id()), load)

    def confirmations(self) -> DataFrame:
        """Return each resolved booking with its assigned cab and its rider's reservation, if any."""
        return self._confirmations.read().filter(self.has_finished())

    def answers(self) -> DataFrame:
        """Return each lookup with its nearest pool rows and reservation as of the previous round."""
        return self._answers.read().filter(self.has_finished())

    def _run_round(
        self, round_id: int, events: DataFrame, offers: Offers, area_counts: AreaCounts
    ) -> None:
        if n_lookups := area_counts.of([round_id], LOOKUP).sum():
            self._answers.append(
                round_id, self._answer(round_id, events, offers, n_lookups)
            )
        super()._run_round(round_id, events, offers, area_counts)
        self._store_reservations(round_id)
        if self.policy.retries or area_counts.of([round_id], BOOKING).any():
            run_concurrently(
                self.spark,
                lambda: self._confirmations.append(round_id, self._confirm(round_id)),
                lambda: self._topics.publish(
                    _booking_messages(events), round_id, identity="round"
                ),
            )

    def _answer(
        self, round_id: int, events: DataFrame, offers: Offers, n_lookups: int
    ) -> DataFrame:
        lookups = events.filter(F.col("role") == LOOKUP).selectExpr(
            "record_id AS call_id",
            "sender_id AS cust_id",
            "round_id - 1 AS round_id",
            "lat",
            "lon",
        )
        enriched = with_reserved_cab(
            lookups, self._reservations.read([round_id - 1]), "call_id"
        )
        # Prune columns: a search task holds both sides in memory and repeats position columns per hit.
        probes = enriched.drop(*RESERVATION_KEY)
        positions = offers.before(round_id).drop("ts")
        search = Search(self.policy.candidates, "call_id")
        neighbors = nearest_lists(probes, positions, search, offers.load(n_lookups))
        return neighbors.select(
            "call_id", *lookup_response_columns(), "reserved_cab_id"
        )

    def _confirm(self, round_id: int) -> DataFrame:
        bookings = self.outcomes(round_id).filter("request_id & 1 = 1")
        return confirm_requests(bookings, self._reservations.read([round_id])).select(
            F.shiftright("request_id", 1).alias("call_id"),
            "cust_id",
            "cab_id",
            "reserved_cab_id",
            "status",
            "confirmation",
        )


class LiveView:
    """Read-only view of a dispatcher's state, usable while the dispatcher is running.

    Each query reflects the last round completed at the time of the call.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: DispatchPolicy = DispatchPolicy(),
    ):
        self._spark = spark
        self._folder = folder
        self._policy = policy

    def nearest_cabs(self, lat: float, lon: float) -> DataFrame:
        """Return the pool rows nearest to a point, with ``rank`` and ``dist_mm``."""
        if not (abs(lat) <= 90 and abs(lon) <= 180):
            raise ValueError(f"({lat}, {lon}) is not a point on the globe")
        state, k = self._state(), self._policy.candidates
        local_hits, global_hits = (
            nearest_to_point(records.pool_positions(state.pool(areas)), lat, lon, k)
            for areas in (areas_around(lat, lon, INITIAL_SEARCH_RADIUS_MM), None)
        )
        has_k_hits = (
            local_hits.filter(F.col("dist_mm") <= INITIAL_SEARCH_RADIUS_MM).count() == k
        )
        return local_hits if has_k_hits else global_hits

    def reservation(self, cust_id: str, round_id: int | None = None) -> DataFrame:
        """Return a rider's reservation in a completed round (default: latest); empty if none."""
        state = self._state()
        round_id = state.last_round if round_id is None else round_id
        outcomes = state.outcomes(
            round_id if round_id <= state.last_round else -math.inf
        )
        return get_rider_reservations(outcomes.dropna(subset=["cab_id"]), cust_id)

    def _state(self) -> Dispatcher:
        return Dispatcher(self._spark, self._folder, self._policy)


def _booking_messages(events: DataFrame) -> DataFrame:
    bookings = events.filter(F.col("role") == BOOKING).distinct()
    return bookings.select(
        F.shiftright("record_id", 1).alias("message_id"),
        "ts",
        F.lit(RIDER_TOPIC).alias("topic"),
        F.col("wire_line").alias("payload"),
    )


def _shared_request_id() -> Column:
    role = F.col("role")
    source_id = F.col("record_id")
    shared_id = source_id * 2 + (role == BOOKING).cast("long")
    return F.when(role.isin(*REQUEST_ROLES), shared_id).otherwise(source_id)
