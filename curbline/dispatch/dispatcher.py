"""Round-based dispatch with all state persisted in one folder.

Each round adds its pings to the pool, finds the nearest pool rows for each request, and matches
requests in arrival order, assigning each cab at most once. Unless the policy says otherwise, only
assigned rows are removed from the pool, and unmatched requests are not retried.

Rounds are idempotent: outputs depend only on persisted input, each is written at most once, and the
progress marker is committed last. An interrupted round can therefore be rerun safely.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.dispatch.census import AreaCounts, estimate_requests_per_area
from curbline.dispatch.inbox import Inbox, Round
from curbline.dispatch.offers import Offers
from curbline.dispatch.policy import DispatchPolicy
from curbline.dispatch.records import LOOKUP, REQUEST_ROLES
from curbline.dispatch.reservations import latest_reservations
from curbline.functions.geo import area_number
from curbline.operators.matching import assign_nearest
from curbline.sources.pool import PoolTable, nest_location, pool_area
from curbline.sources.store import COMPACT_EVERY, PartLog, append_parts, write_once
from curbline.sources.wire import CAB

# Synthetic roles in the area counts: rows currently in the pool, and rows just assigned from it.
_STANDING, _TAKEN = "standing", "taken"


class Dispatcher:
    """Runs dispatch rounds, resuming from the state persisted in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: DispatchPolicy = DispatchPolicy(),
    ):
        self.spark = spark
        self.folder = folder
        self.policy = policy
        self._inbox = Inbox(spark, f"{folder}/inbox")
        self._assignments = self._by_round(
            "assignments",
            f"{records.ASSIGNMENT_SCHEMA}, ping_ts timestamp, attempts int",
        )
        self._unmatched = self._by_round(
            "unmatched", f"{records.UNMATCHED_SCHEMA}, attempts int"
        )
        self._retrying = self._by_round("retrying", self._unmatched.schema)
        self._reservations = self._by_round(
            "reservations", "cust_id string, cab_id string, request_id long"
        )
        self._progress = self._by_round("progress", "")
        self._pool = PoolTable(spark, f"{folder}/pool", retired=self._assignments)
        self.last_round = max(self._progress.numbers(), default=-math.inf)
        # Pool counts per area before subtracting the last batch's assignments, and its round ids.
        self._counted: tuple[np.ndarray, Sequence[int]] | None = None
        self._changed_rows = 0

    def start_from(self, pool: DataFrame) -> None:
        """Persist the initial pool. If this is not called, the pool starts empty."""
        if self.last_round == -math.inf:
            self._pool.start_from(pool)

    def receive(self, events: DataFrame, load: int) -> None:
        """Enqueue events with valid coordinates and a ``round_id``. Duplicates are processed once.

        Reusing a load id is a no-op. Late events for completed rounds are dropped.
        """
        self._inbox.add(events.filter(~self.has_finished()), load)

    def waiting_rounds(self) -> list[Round]:
        """Return the rounds that have pending events, in order."""
        return self._inbox.rounds(after=self.last_round)

    def run(self, through: float = math.inf) -> None:
        """Run pending rounds and their retry rounds, up to and including round ``through``."""
        pending = self.waiting_rounds()
        request_rounds = [
            r.round_id for r in pending if r.roles.intersection(REQUEST_ROLES)
        ]
        request_rounds += (
            [self.last_round] if self._retrying.has_rows(self.last_round) else []
        )
        due_rounds = {r.round_id for r in pending}
        due_rounds |= {
            r + offset + 1
            for r in request_rounds
            for offset in range(self.policy.retries)
        }

        self._store_reservations(self.last_round)
        for batch in batched(
            sorted(r for r in due_rounds if r <= through), COMPACT_EVERY
        ):
            self._run_stretch(batch)

    def finish(self) -> None:
        """At end of input, run all pending rounds and write the remaining pool to ``final_pool``."""
        self.run()
        write_once(self.pool(), f"{self.folder}/final_pool")

    def has_finished(self) -> Column:
        """Return a predicate for rows whose ``round_id`` is at or before the last completed round."""
        return F.col("round_id") <= max(self.last_round, -(2**63))

    def pool(self, areas: Sequence[int] | None = None) -> DataFrame:
        """Return the pool as of the last completed round, optionally filtered to ``areas``."""
        return self._pool.read(self.last_round, areas).filter(
            self.policy.is_fresh(self.last_round)
        )

    def assignments(self) -> DataFrame:
        """Return the assignment log. ``round_id`` is the round in which the assignment was made."""
        return self._assignments.read().filter(self.has_finished())

    def unmatched(self) -> DataFrame:
        """Return the requests that exhausted their retries, with the round of their last attempt."""
        return self._unmatched.read().filter(self.has_finished())

    def reservations(self) -> DataFrame:
        """Return the latest cab assigned to each rider in each round."""
        return self._reservations.read().filter(self.has_finished())

    def outcomes(self, round_id: int | None = None) -> DataFrame:
        """Return resolved requests for one or all rounds, with null cab columns if unmatched."""
        matched, unmatched = (
            (
                log.read().filter(self.has_finished())
                if round_id is None
                else log.read([round_id])
            )
            for log in (self._assignments, self._unmatched)
        )
        request_columns = "request_id", "round_id", "ts", "cust_id", "attempts"
        matched = matched.select(
            *request_columns, "ping_id", "cab_id", "ping_ts", "dist_mm"
        )
        return matched.unionByName(
            unmatched.select(*request_columns), allowMissingColumns=True
        )

    def _run_stretch(self, round_ids: Sequence[int]) -> None:
        """Run a batch of consecutive rounds. Work independent of the matches runs once per batch."""
        events = self._inbox.read(round_ids)
        pings = records.as_pings(
            events.filter(F.col("role") == CAB), "round_id"
        ).distinct()
        self._pool.write_all_added(
            round_ids, nest_location(pings, "round_id"), "round_id"
        )
        area_counts, pool_counts = self._take_census(
            events, self._pool.added(round_ids)
        )
        max_counts = pool_counts + area_counts.of(round_ids, CAB)
        area_mask = self._areas_needed(round_ids, area_counts, pool_counts, max_counts)
        areas = (
            None
            if area_mask[max_counts > 0].all()
            else np.flatnonzero(area_mask).tolist()
        )

        pool_args = (
            self.pool(areas),
            self._pool.added(round_ids, areas),
            int(max_counts[area_mask].sum()),
        )
        fresh_counts = (
            area_counts.of(self.policy.fresh_rounds(round_ids, r), CAB)
            for r in round_ids
        )
        max_rows_per_round = int(
            max((pool_counts + added)[area_mask].sum() for added in fresh_counts)
        )
        offers = Offers(
            *pool_args,
            self._assignments,
            self.last_round,
            round_ids,
            self.policy,
            max_rows_per_round,
        )
        with offers:
            for round_id in round_ids:
                self._run_round(
                    round_id,
                    events.filter(f"round_id = {round_id}"),
                    offers,
                    area_counts,
                )
                self._progress.adopt(round_id)
                self._inbox.forget(round_id)
                self.last_round = round_id

        self._counted = max_counts, round_ids
        self._changed_rows += area_counts.of(round_ids, CAB, *REQUEST_ROLES).sum()
        self._store_reservations(self.last_round)
        self._compact(max_counts.sum())

    def _run_round(
        self, round_id: int, events: DataFrame, offers: Offers, area_counts: AreaCounts
    ) -> None:
        new_requests = records.as_requests(
            events.filter(F.col("role").isin(*REQUEST_ROLES))
        )
        requests = new_requests.withColumn("attempts", F.lit(1))
        if self._retrying.has_rows(round_id - 1):
            requests = requests.union(
                records.as_retries(self._retrying.read_parts(round_id - 1))
            )
        elif not area_counts.of([round_id], *REQUEST_ROLES).any():
            return

        load = offers.load(self._asking(round_id, area_counts).sum())
        matches = assign_nearest(
            requests, offers.during(round_id), self.policy.candidates, load=load
        )
        logs_by_outcome = {"given_up": self._unmatched, "served": self._assignments}
        if self.policy.retries:
            logs_by_outcome["retrying"] = self._retrying
        outcome = (
            F.when(F.col("hit").isNotNull(), "served")
            .when(F.col("attempts") > self.policy.retries, "given_up")
            .otherwise("retrying")
        )
        ping_ts = F.col("hit.ts").alias("ping_ts")
        entries = records.as_assignments(
            matches, ping_ts, "attempts", outcome.alias("fate")
        )
        append_parts(
            entries,
            "fate",
            {name: (log, round_id) for name, log in logs_by_outcome.items()},
        )

    def _take_census(
        self, events: DataFrame, new_pings: DataFrame
    ) -> tuple[AreaCounts, np.ndarray]:
        """Count a batch's events and the current pool by area in a single Spark job.

        Pings are counted from the persisted ``new_pings``, which are already deduplicated.
        The pool is scanned only the first time. After that its counts are updated incrementally.
        """

        def select_count_keys(
            df: DataFrame, role: str, area: Column, round_id: int = 0
        ) -> DataFrame:
            return df.select(F.lit(round_id).cast("long"), F.lit(role), area)

        (prev_counts, prev_round_ids), self._counted = self._counted or (0, None), None
        calls = events.filter(F.col("role") != CAB)
        call_areas = calls.select(
            "round_id", "role", area_number(), "record_id"
        ).distinct()
        dfs = [
            call_areas.drop("record_id"),
            new_pings.select("version", F.lit(CAB), pool_area()),
        ]
        if prev_round_ids is None:
            dfs.append(select_count_keys(self.pool(), _STANDING, pool_area()))
        else:
            dfs.append(
                select_count_keys(
                    self._assignments.read(prev_round_ids), _TAKEN, pool_area()
                )
            )
        if self._retrying.has_rows(self.last_round):
            retries = records.as_retries(self._retrying.read_parts(self.last_round))
            dfs.append(
                select_count_keys(
                    retries, REQUEST_ROLES[0], area_number(), self.last_round
                )
            )
        area_counts = AreaCounts(reduce(DataFrame.union, dfs))
        return area_counts, prev_counts + area_counts.of(
            [0], _STANDING
        ) - area_counts.of([0], _TAKEN)

    def _areas_needed(
        self,
        round_ids: Sequence[int],
        area_counts: AreaCounts,
        pool_counts: np.ndarray,
        max_counts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the areas that may contain a candidate for any search in the batch."""
        min_counts = pool_counts
        k = self.policy.candidates
        search_counts = 0
        for round_id in round_ids:
            if self.policy.max_ping_age is not None:
                min_counts = np.zeros_like(min_counts)
            search_counts += estimate_requests_per_area(
                area_counts.of([round_id], LOOKUP), min_counts, max_counts, k
            )
            if self.policy.pings_outlive_their_round:
                min_counts = min_counts + area_counts.of([round_id], CAB)
            demand = estimate_requests_per_area(
                self._asking(round_id, area_counts), min_counts, max_counts, k
            )
            min_counts = (min_counts - demand).clip(min=0)
            search_counts = search_counts + demand
        return search_counts > 0

    def _asking(self, round_id: int, area_counts: AreaCounts) -> np.ndarray:
        """Return an upper bound on a round's requests per area, including retries."""
        return area_counts.of(
            range(round_id - self.policy.retries, round_id + 1), *REQUEST_ROLES
        )

    def _compact(self, n_pool_rows: int) -> None:
        if self.policy.max_ping_age is not None:
            self._pool.write_snapshot(self.last_round, self.pool())
            self._counted = None
        elif self._pool.compact_if_due(
            self.last_round, self._changed_rows / max(n_pool_rows, 1)
        ):
            self._changed_rows = 0

    def _store_reservations(self, through: float) -> None:
        """Derive and write missing reservations, up to and including round ``through``."""
        last_written = max(self._reservations.numbers(), default=-math.inf)
        if pending_rounds := self._assignments.numbers(last_written, through):
            latest = latest_reservations(self._assignments.read(pending_rounds)).drop(
                "ts"
            )
            partitions = {
                round_id: (self._reservations, round_id) for round_id in pending_rounds
            }
            append_parts(latest, "round_id", partitions)

    def _by_round(self, name: str, schema: str) -> PartLog:
        return PartLog(self.spark, f"{self.folder}/{name}", schema, "round_id")
