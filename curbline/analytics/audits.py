"""Audits that validate an assignment log against the dispatch rules and its source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.dispatch.reservations import latest_reservations, with_reserved_cab
from curbline.functions.clock import round_id
from curbline.functions.geo import is_valid_point
from curbline.operators.ordered import sum_before, with_running_aggregates
from curbline.operators.skew import lookup_join


def unmatched_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return requests with no log entry, marked ``unusable`` if invalid, otherwise ``no_cab``."""
    is_valid = F.col("cust_id").isNotNull() & is_valid_point()
    reason = F.when(is_valid, "no_cab").otherwise("unusable").alias("reason")
    flagged = records.with_matched(
        requests.select("request_id", round_id(), "cust_id", reason), log
    )
    return flagged.filter(~F.col("matched")).drop("matched")


def overbooked_cabs(log: DataFrame) -> DataFrame:
    """Return cabs assigned to multiple requests in one round, with the earliest request."""
    return (
        log.groupBy(round_id(), "cab_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("request_id").alias("n_requests"),
            F.count_distinct("ping_id").alias("n_pings"),
            F.min(F.struct("ts", "request_id"))["request_id"].alias("first_request_id"),
        )
        .filter(F.col("n_requests") > 1)
    )


def mismatched_reservations(log: DataFrame) -> DataFrame:
    """Return log entries whose cab differs from the one in the rider's latest reservation."""
    entries = records.with_round_id(log)
    return (
        with_reserved_cab(entries, latest_reservations(entries), "entry_id")
        .filter(F.col("cab_id") != F.col("reserved_cab_id"))
        .select(
            "entry_id", "round_id", "request_id", "cust_id", "cab_id", "reserved_cab_id"
        )
    )


def find_integrity_violations(
    log: DataFrame, requests: DataFrame, pings: DataFrame
) -> DataFrame:
    """Check log entries against the source tables and earlier entries.

    Returns one row per entry and violation: ``unknown_request``, ``wrong_rider``,
    ``unknown_ping``, ``wrong_cab``, ``repeated_request`` or ``reused_ping``.
    """
    request_lookup = _lookup_logged_ids(
        log, requests, "request_id", "cust_id", "request"
    )
    ping_lookup = _lookup_logged_ids(log, pings, "ping_id", "cab_id", "ping")
    entries = log.select("entry_id", "request_id", "ping_id", "cust_id", "cab_id")

    def run_checks(lookup: DataFrame, key: str, checks: dict[str, str]) -> DataFrame:
        violations = [
            F.when(F.expr(condition), name) for name, condition in checks.items()
        ]
        problem = F.explode(F.array(*violations)).alias("problem")
        return (
            lookup_join(entries, lookup, [key], "entry_id")
            .select("entry_id", problem, "request_id", "ping_id")
            .dropna(subset=["problem"])
        )

    request_checks = {
        "unknown_request": "NOT request.known",
        "wrong_rider": "request.known AND NOT array_contains(request.owners, cust_id)",
        "repeated_request": "request.first.entry_id != entry_id",
    }
    ping_checks = {
        "unknown_ping": "NOT ping.known",
        "wrong_cab": "ping.known AND NOT array_contains(ping.owners, cab_id)",
        "reused_ping": "ping.first.request_id != request_id",
    }
    return run_checks(request_lookup, "request_id", request_checks).unionByName(
        run_checks(ping_lookup, "ping_id", ping_checks)
    )


def _lookup_logged_ids(
    log: DataFrame, source: DataFrame, key: str, owner_col: str, output_col: str
) -> DataFrame:
    """Return each logged id's first entry, whether it exists in the source, and its owners there."""
    logged = log.select(
        key, F.struct("logged_at", "entry_id", "request_id").alias("entry")
    )
    summary = F.struct(
        F.min("entry").alias("first"),
        F.bool_or(F.col("entry").isNull()).alias("known"),
        F.collect_set(owner_col).alias("owners"),
    )
    return (
        logged.unionByName(source.select(key, owner_col), allowMissingColumns=True)
        .groupBy(key)
        .agg(summary.alias(output_col))
        .filter(F.col(f"{output_col}.first").isNotNull())
    )


def round_ledger(
    pool: DataFrame, pings: DataFrame, requests: DataFrame, log: DataFrame
) -> DataFrame:
    """Summarize each round: pings added and retired, requests made and matched, final pool size.

    A ping is retired once, in the earliest round that logs it, and only if it was ever in the pool.
    """
    ping_lifecycles = (
        pool.select("ping_id", F.lit(True).alias("standing"))
        .unionByName(
            records.filter_bookable_pings(pings).select(
                "ping_id", round_id().alias("added")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            log.select("ping_id", round_id().alias("logged")), allowMissingColumns=True
        )
        .groupBy("ping_id")
        .agg(*(F.min(name).alias(name) for name in ("standing", "added", "logged")))
    )
    in_initial_pool = F.col("standing").isNotNull()
    pool_events = ping_lifecycles.select(
        F.when(~in_initial_pool, F.col("added")).alias("added"),
        F.when(in_initial_pool | F.col("added").isNotNull(), F.col("logged")).alias(
            "retired"
        ),
    ).unpivot([], ["added", "retired"], "event", "round_id")
    request_events = records.with_matched(
        requests.select("request_id", round_id()), log
    ).select(
        F.when(F.col("matched"), "matched").otherwise("unmatched").alias("event"),
        "round_id",
    )
    log_events = log.select(F.lit("logged").alias("event"), round_id())

    event = F.col("event")
    round_counts = (
        pool_events.dropna()
        .unionByName(request_events)
        .unionByName(log_events)
        .groupBy("round_id")
        .agg(
            F.count_if(event == "added").alias("n_added"),
            F.count_if(event.isin("matched", "unmatched")).alias("n_requests"),
            F.count_if(event == "matched").alias("n_matched"),
            F.count_if(event == "retired").alias("n_retired"),
        )
    )
    net_change = F.col("n_added") - F.col("n_retired")
    initial_pool_size = pool.select(F.count("*")).scalar()
    return (
        with_running_aggregates(
            round_counts, [], ["round_id"], _grown=sum_before(net_change)
        )
        .withColumn("pool_size", initial_pool_size + F.col("_grown") + net_change)
        .drop("_grown")
    )
