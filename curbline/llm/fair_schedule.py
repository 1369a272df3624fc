"""Earliest-deadline-first (EDF) scheduling of weighted lanes, computed in parallel chunks.

Slot assignment is sequential, but the served counts at any slot can be derived without assigning
the earlier ones. Each chunk therefore starts from its exact state, and the result matches a single
sequential run. The cost is O(slots * tiers).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.llm.columns import let, literal_structs
from curbline.session import shuffle_partitions

CHUNK_SLOTS = 256


class Tier(NamedTuple):
    """``members`` lanes with the same ``quota``, numbered from ``first`` and served round-robin."""

    first: int
    members: int
    quota: int


def fair_schedule(
    spark: SparkSession,
    tiers: Sequence[Tier],
    n_slots: int,
    stretch_slots: int = CHUNK_SLOTS,
) -> DataFrame:
    """Return the ``lane`` served in each ``slot``, with its ``turn``, ``release`` and ``deadline``.

    Tiers must be ordered by lane. Deadline ties are broken by the lowest lane number.
    """
    # Computing a chunk's initial state costs as much as assigning one slot per tier.
    chunks = _SlotChunks(tiers, max(stretch_slots, len(tiers)))
    n_chunks = max(1, -(-n_slots // chunks.length))
    n_partitions = min(n_chunks, shuffle_partitions(spark))
    last_blocks = chunks.last_blocks(
        spark.range(n_chunks - 1, numPartitions=n_partitions)
    )
    later_chunks = chunks.served_by_end(last_blocks.repartition(n_partitions, "start"))
    zero_counts = F.array_repeat(F.col("id"), len(tiers)).alias("served")
    first_chunk = spark.range(1, numPartitions=1).select(
        F.col("id").alias("start"), zero_counts
    )
    return chunks.fill(first_chunk.unionByName(later_chunks)).filter(
        F.col("slot") < n_slots
    )


class _SlotChunks:
    """Transformations on rows that each represent a chunk of ``length`` slots from ``start``."""

    def __init__(self, tiers: Sequence[Tier], length: int):
        self.length = length
        self._period = sum(tier.members * tier.quota for tier in tiers)

        # Work relative to a lane's share at the chunk start so later products fit in a long.
        def with_start_share(tier: Column) -> Column:
            credit = F.col("start").cast("decimal(19, 0)") * tier["quota"]
            quotient = _int_div(credit, self._period)
            remainder = (credit % self._period).cast("long")
            return tier.withField("whole", quotient).withField("rest", remainder)

        fields = "first: long, members: long, quota: long"
        self._tiers = F.transform(
            literal_structs([t._asdict() for t in tiers], fields), with_start_share
        )

    def last_blocks(self, chunk_ids: DataFrame) -> DataFrame:
        """Return each tier's last turn released by the end of each chunk, with its ``room``.

        No slot is idle, so the backlog is the released blocks minus the elapsed slots. ``room`` is
        the minimum backlog since a release, which caps the pending blocks of that age or older.
        """

        def count_released(tier: Column, slots: Column) -> Column:
            return (
                tier["whole"]
                + _int_div(tier["rest"] + slots * tier["quota"] - 1, self._period)
                + 1
            )

        def build_last_blocks(tiers: Column) -> Column:
            def compute_backlog(slots: Column) -> Column:
                elapsed = F.col("start") + slots
                return F.aggregate(
                    tiers,
                    -elapsed,
                    lambda acc, t: acc + t["members"] * count_released(t, slots),
                )

            def build_block(tier: Column, backlogs: Column) -> Column:
                turn = count_released(tier, F.lit(self.length)) - 1
                release = self._release(tier, turn)
                release_offset = F.greatest(release - F.col("start"), F.lit(0)).cast(
                    "int"
                )
                return _struct(
                    deadline=self._deadline(tier, turn),
                    first=tier["first"],
                    members=tier["members"],
                    turn=turn,
                    release=release,
                    room=F.array_min(
                        F.slice(backlogs, release_offset + 1, self.length)
                    ),
                )

            backlogs = F.transform(
                F.sequence(F.lit(1), F.lit(self.length)), compute_backlog
            )
            return let(
                backlogs,
                lambda sizes: F.transform(tiers, lambda t: build_block(t, sizes)),
            )

        starts = chunk_ids.select((F.col("id") * self.length).alias("start"))
        blocks = starts.select("start", F.inline(let(self._tiers, build_last_blocks)))
        turn_window = Window.partitionBy("first", "turn").orderBy("start")
        return blocks.withColumn("room", F.min("room").over(turn_window))

    def served_by_end(self, last_blocks: DataFrame) -> DataFrame:
        """Count the blocks ``served`` per tier by the start of the next chunk.

        The blocks with the latest deadlines remain pending, up to the limits set by ``room``.
        """

        def defer_blocks(state: Column, block: Column) -> Column:
            def when_not_older(other: Column, value: Column) -> Column:
                return F.when(other["release"] >= block["release"], value)

            def update_state(pending: Column) -> Column:
                served = (block["turn"] + 1) * block["members"] - pending
                tier = _struct(first=block["first"], n=served)
                used = F.transform(
                    "blocks", lambda other: when_not_older(other, pending).otherwise(0)
                )
                return _struct(
                    rooms=F.zip_with(
                        capacities, used, lambda capacity, n_used: capacity - n_used
                    ),
                    tiers=F.concat(state["tiers"], F.array(tier)),
                )

            capacities = state["rooms"]
            min_capacity = F.array_min(F.zip_with("blocks", capacities, when_not_older))
            return let(F.least(block["members"], min_capacity), update_state)

        block = F.struct("deadline", "first", "members", "turn", "release", "room")
        blocks_by_deadline_desc = F.sort_array(F.collect_list(block), asc=False).alias(
            "blocks"
        )
        empty = F.array().cast("array<struct<first: long, n: long>>")
        final_state = F.aggregate(
            "blocks", _struct(rooms=F.col("blocks.room"), tiers=empty), defer_blocks
        )
        return (
            last_blocks.groupBy("start")
            .agg(blocks_by_deadline_desc)
            .select(
                (F.col("start") + self.length).alias("start"),
                F.sort_array(final_state["tiers"])["n"].alias("served"),
            )
        )

    def fill(self, chunk_states: DataFrame) -> DataFrame:
        """Assign each slot of every chunk to the released block with the earliest deadline."""

        def get_next_block(tier: Column, served: Column, slot: Column) -> Column:
            turn = _int_div(served, tier["members"])
            release = self._release(tier, turn)
            block = _struct(
                deadline=self._deadline(tier, turn),
                lane=tier["first"] + served % tier["members"],
                first=tier["first"],
                turn=turn,
                release=release,
                slot=slot,
            )
            return F.when(release <= slot, block)

        def schedule_chunk(tiers: Column) -> Column:
            def serve_block(state: Column, selected: Column) -> Column:
                def increment_served(tier: Column, served: Column) -> Column:
                    return served + (tier["first"] == selected["first"]).cast("long")

                return _struct(
                    served=F.zip_with(tiers, state["served"], increment_served),
                    order=F.concat(state["order"], F.array(selected)),
                )

            def assign_slot(state: Column, slot: Column) -> Column:
                ready = F.zip_with(
                    tiers, state["served"], lambda t, n: get_next_block(t, n, slot)
                )
                return let(
                    F.array_min(ready), lambda selected: serve_block(state, selected)
                )

            fields = "deadline long, lane long, first long, turn long, release long, slot long"
            empty = F.array().cast(f"array<struct<{fields}>>")
            initial_state = _struct(served=F.col("served"), order=empty)
            slots = F.sequence("start", F.col("start") + self.length - 1)
            return F.aggregate(slots, initial_state, assign_slot)["order"]

        return chunk_states.select(F.inline(let(self._tiers, schedule_chunk))).drop(
            "first"
        )

    def _release(self, tier: Column, turn: Column) -> Column:
        deficit = (turn - tier["whole"]) * self._period - tier["rest"]
        return F.col("start") + _int_div(
            deficit - F.pmod(deficit, tier["quota"]), tier["quota"]
        )

    def _deadline(self, tier: Column, turn: Column) -> Column:
        deficit = (turn + 1 - tier["whole"]) * self._period - tier["rest"]
        return F.col("start") + _int_div(deficit - 1, tier["quota"]) + 1


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
