"""Streaming jobs that track cab positions, online sessions and geofence crossings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.functions.clock import MICROS_PER_SECOND, round_id
from curbline.functions.geo import NEARBY_MM, distance_mm
from curbline.operators.ordered import max_before, with_running_aggregates
from curbline.operators.skew import lookup_join
from curbline.session import cached, materialize, run_concurrently
from curbline.sources.store import KeyedTable, PartLog
from curbline.streaming.jobs import Job, start_foreach_batch, deduplicate_stream


def start_cab_positions(pings: DataFrame, folder: str) -> Job:
    """Maintain each cab's latest position, even when pings arrive out of order.

    A position is timestamped by the cab's clock, capped at its arrival time, so that clock skew
    cannot make a stale position override newer ones.
    """
    positions = KeyedTable(
        pings.sparkSession,
        f"{folder}/positions",
        "cab_id string, ping_id long, fix_at timestamp, lat double, lon double",
        lambda df: _latest_per_cab(df, "fix_at", "ping_id", "lat", "lon"),
    )
    updates = records.filter_bookable_pings(pings).withColumn(
        "fix_at", F.least("sent_at", "ts")
    )
    return Job(start_foreach_batch(updates, folder, positions.upsert), positions.read)


def start_cab_sessions(
    pings: DataFrame, folder: str, gap_seconds: int = 10, lateness: str | None = None
) -> Job:
    """Sessionize each cab's pings, splitting on inactivity gaps longer than ``gap_seconds``.

    Pings are pre-aggregated per cab into slots of ``gap_seconds``, so a slot never spans two
    sessions. Sessions are built from the slots, so a late ping can merge two sessions, and a hot
    key, such as an id shared by a whole fleet, costs no more than a single cab.
    """
    slots = KeyedTable(
        pings.sparkSession,
        f"{folder}/slots",
        "cab_id string, slot long, first_ts timestamp, last_ts timestamp, n_pings long",
        lambda df: _aggregate_spans(df, "cab_id", "slot"),
    )
    updates = deduplicate_stream(
        pings.dropna(subset=["cab_id"]), ["ping_id"], lateness
    ).select(
        "cab_id",
        round_id(seconds=gap_seconds).alias("slot"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("n_pings"),
    )

    def read_sessions() -> DataFrame:
        cab_window = Window.partitionBy("cab_id").orderBy("slot")
        gap_micros = F.unix_micros("first_ts") - F.unix_micros(
            F.lag("last_ts").over(cab_window)
        )
        flagged = slots.read().withColumn(
            "_breaks", gap_micros > gap_seconds * MICROS_PER_SECOND
        )
        sessionized = flagged.withColumn(
            "_session", F.count_if("_breaks").over(cab_window)
        )
        return _aggregate_spans(sessionized, "cab_id", "_session").drop("_session")

    return Job(start_foreach_batch(updates, folder, slots.upsert), read_sessions)


def start_geofence(
    pings: DataFrame, folder: str, lat: float, lon: float, radius_mm: int = NEARBY_MM
) -> Job:
    """Report each ping at which a cab enters or leaves a circular geofence. Cabs start outside.

    Batches must arrive in ``ts`` order; a ping older than the last one committed for its cab is
    ignored. Pings at the latest ``ts`` are buffered, since the next batch may contain more: reads
    include their crossings, but those are persisted only once a later ``ts`` arrives. Only cabs
    that are or were inside are sorted and kept in state.
    """
    spark = pings.sparkSession
    cab_state = KeyedTable(
        spark,
        f"{folder}/sides",
        "cab_id string, ts timestamp, ping_id long, inside boolean",
        lambda df: _latest_per_cab(df, "ts", "ping_id", "inside"),
    )
    crossings = PartLog(
        spark,
        f"{folder}/crossings",
        "ping_id long, cab_id string, ts timestamp, crossing string, dist_mm long",
    )
    ping_distances = (
        records.filter_bookable_pings(pings)
        .select(
            "ping_id",
            "cab_id",
            "ts",
            distance_mm(lat, lon, "lat", "lon").alias("dist_mm"),
        )
        .withColumn("inside", F.col("dist_mm") <= radius_mm)
    )
    ping_buffer = PartLog(
        spark, f"{folder}/held", ping_distances.schema.toNullable().toDDL()
    )

    def read_buffer(batch_id: float) -> DataFrame:
        return ping_buffer.read_parts(*ping_buffer.numbers(through=batch_id)[-1:])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.unionByName(read_buffer(batch_id - 1))) as pending_df:
            max_ts_micros = pending_df.agg(F.unix_micros(F.max("ts"))).first()[0]
            is_latest = F.unix_micros("ts") == F.lit(max_ts_micros)
            prev_state = cab_state.read(through=batch_id - 1)
            tracked_df = materialize(
                _get_tracked_pings(pending_df.filter(~is_latest), prev_state)
            )
            run_concurrently(
                spark,
                lambda: crossings.append(batch_id, _detect_crossings(tracked_df)),
                lambda: cab_state.upsert(tracked_df, batch_id),
            )
            ping_buffer.append(batch_id, pending_df.filter(is_latest).distinct())

    def read_crossings() -> DataFrame:
        last_batch = max(ping_buffer.numbers(), default=-1)
        stored = (
            crossings.read()
            .filter(F.col(crossings.column) <= last_batch)
            .drop(crossings.column)
        )
        return stored.union(
            _detect_crossings(
                _get_tracked_pings(read_buffer(last_batch), cab_state.read(last_batch))
            )
        )

    return Job(
        start_foreach_batch(ping_distances, folder, process_batch), read_crossings
    )


def _get_tracked_pings(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return unprocessed pings of cabs that are or were inside, with their ``_stored`` state."""
    tracked_cabs = (
        state_df.select(
            "cab_id", "inside", F.struct("ts", "ping_id", "inside").alias("_stored")
        )
        .unionByName(
            batch_df.filter("inside").select("cab_id", "inside"),
            allowMissingColumns=True,
        )
        .groupBy("cab_id")
        .agg(F.bool_or("inside").alias("_followed"), F.max("_stored").alias("_stored"))
        .filter("_followed")
    )
    is_newer = F.struct("ts", "ping_id", "inside") > F.col("_stored")
    tracked_df = lookup_join(batch_df, tracked_cabs, ["cab_id"], "ping_id", "inner")
    return tracked_df.filter(F.col("_stored").isNull() | is_newer).distinct()


def _detect_crossings(tracked_df: DataFrame) -> DataFrame:
    previous = max_before(F.struct("ts", "ping_id", "inside"))
    was_inside = F.coalesce("_previous.inside", "_stored.inside", F.lit(False))
    crossing = F.when(F.col("inside"), "enter").otherwise("leave").alias("crossing")
    return (
        with_running_aggregates(
            tracked_df, ["cab_id"], ["ts", "ping_id"], _previous=previous
        )
        .filter(F.col("inside") != was_inside)
        .select("ping_id", "cab_id", "ts", crossing, "dist_mm")
    )


def _latest_per_cab(df: DataFrame, *columns: str) -> DataFrame:
    latest_df = df.groupBy("cab_id").agg(F.max(F.struct(*columns)).alias("_last"))
    return latest_df.select("cab_id", "_last.*")


def _aggregate_spans(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_pings").alias("n_pings"),
    )
