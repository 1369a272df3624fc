"""Brute-force reference implementations of the operators in pure Python. Rows are dicts."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator


def distance_mm(a: dict, b: dict) -> int:
    lat1 = math.radians(a["lat"])
    lat2 = math.radians(b["lat"])
    half_dlon = math.radians(b["lon"] - a["lon"]) / 2
    cos_product = math.cos(lat1) * math.cos(lat2)
    half_dlat = math.radians(b["lat"] - a["lat"]) / 2
    hav = math.sin(half_dlat) ** 2 + cos_product * math.sin(half_dlon) ** 2
    hav_complement = (
        math.sin((lat1 + lat2) / 2) ** 2 + cos_product * math.cos(half_dlon) ** 2
    )
    return math.floor(
        2 * 6_371_008.8 * math.atan2(math.sqrt(hav), math.sqrt(hav_complement)) * 1000
        + 0.5
    )


def deduplicate(rows: Iterable[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def group_by(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def nearest(request: dict, pings: Iterable[dict], k: int | None = None) -> list[dict]:
    """Return the ``k`` nearest pings (all by default) with their ``dist_mm``, nearest first."""
    candidates = [
        {**ping, "dist_mm": distance_mm(request, ping)}
        for ping in deduplicate(pings, "ping_id")
    ]
    return sorted(candidates, key=lambda ping: (ping["dist_mm"], ping["ping_id"]))[:k]


def first_come(
    requests: list[dict], pings: list[dict], k: int | None = 10
) -> dict[int, dict]:
    """Match requests in arrival order and return the matched pings by request id."""
    ordered = sorted(
        deduplicate(requests, "request_id"),
        key=lambda row: (row["ts"], row["request_id"]),
    )
    return _accept_in_order(
        (request["request_id"], ping)
        for request in ordered
        for ping in nearest(request, pings, k)
    )


def closest_first(
    requests: list[dict], pings: list[dict], k: int = 10
) -> dict[int, dict]:
    """Match pairs greedily by ascending distance and return the matched pings by request id."""
    pairs = [
        (row["request_id"], ping) for row in requests for ping in nearest(row, pings, k)
    ]
    pairs.sort(key=lambda pair: (pair[1]["dist_mm"], pair[0], pair[1]["ping_id"]))
    return _accept_in_order(pairs)


def _accept_in_order(pairs: Iterable[tuple[int, dict]]) -> dict[int, dict]:
    matches, assigned_cabs = {}, set()
    for request_id, ping in pairs:
        if request_id not in matches and ping["cab_id"] not in assigned_cabs:
            matches[request_id] = ping
            assigned_cabs.add(ping["cab_id"])
    return matches


def match_per_round(
    matcher: Callable, requests: list[dict], pings: list[dict], **options
) -> dict:
    """Match every round's requests to that round's pings only."""
    pings_by_round = group_by(pings, "round_id")
    matches = {}
    for round_id, round_requests in group_by(requests, "round_id").items():
        matches |= matcher(round_requests, pings_by_round[round_id], **options)
    return matches


def rounds(
    pool: list[dict],
    pings: list[dict],
    requests: list[dict],
    retries: int = 0,
    is_fresh: Callable[[dict, int], bool] = lambda ping, round_id: True,
) -> Iterator[tuple[int, dict[int, dict], list[dict]]]:
    """Simulate dispatch, yielding each round's id, its matches and the remaining pool."""
    pool, pending = {ping["ping_id"]: ping for ping in pool}, []
    pings_by_round = group_by(pings, "round_id")
    requests_by_round = group_by(requests, "round_id")
    remaining_rounds = {*pings_by_round, *requests_by_round}
    while remaining_rounds:
        remaining_rounds.remove(round_id := min(remaining_rounds))
        pool |= {ping["ping_id"]: ping for ping in pings_by_round[round_id]}
        pool = {
            ping_id: ping for ping_id, ping in pool.items() if is_fresh(ping, round_id)
        }
        pending += requests_by_round[round_id]
        matches = first_come(pending, list(pool.values()))
        for ping in matches.values():
            del pool[ping["ping_id"]]
        unmatched = (row for row in pending if row["request_id"] not in matches)
        if pending := [
            row for row in unmatched if round_id < row["round_id"] + retries
        ]:
            remaining_rounds.add(round_id + 1)
        yield round_id, matches, list(pool.values())


def dispatch(
    pool: list[dict], pings: list[dict], requests: list[dict], **policy
) -> tuple:
    """Return the matches of all :func:`rounds` with their ``made_in`` round, and the final pool."""
    matches, remaining_pool = {}, pool
    for round_id, round_matches, remaining_pool in rounds(
        pool, pings, requests, **policy
    ):
        matches |= {
            key: {**ping, "made_in": round_id} for key, ping in round_matches.items()
        }
    return matches, remaining_pool


def outcomes(requests: list[dict], matches: dict[int, dict]) -> list[tuple]:
    """Return each request id with its matched ``ping_id``, ``cab_id`` and ``dist_mm``, or nulls."""
    fields = ("ping_id", "cab_id", "dist_mm")
    return [
        (request_id, *(matches.get(request_id, {}).get(name) for name in fields))
        for request_id in {request["request_id"] for request in requests}
    ]


def min_matching_cost(
    requests: list[dict], pings: list[dict], unmatched_cost: int, k: int = 10
) -> int:
    """Return the minimum matching cost, using Bellman-Ford to find augmenting paths."""
    arcs = {}
    for request in deduplicate(requests, "request_id"):
        arcs["source", request["request_id"]] = 0
        for ping in reversed(nearest(request, pings, k)):
            cab = ("cab", ping["cab_id"])
            arcs[request["request_id"], cab] = ping["dist_mm"] - unmatched_cost
            arcs[cab, "sink"] = 0
    total_cost = unmatched_cost * len(deduplicate(requests, "request_id"))
    while True:
        distance = defaultdict(lambda: math.inf, source=0)
        predecessor = {}
        improved = True
        while improved:
            improved = False
            for (start, end), cost in arcs.items():
                if distance[start] + cost < distance[end]:
                    distance[end], predecessor[end], improved = (
                        distance[start] + cost,
                        start,
                        True,
                    )
        if distance["sink"] >= 0:
            return total_cost
        total_cost = total_cost + distance["sink"]
        end = "sink"
        while end != "source":
            start = predecessor[end]
            arcs[end, start] = -arcs.pop((start, end))
            end = start


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    component_of = {}
    for src, dst in edges:
        merged = component_of.get(src, frozenset([src])) | component_of.get(
            dst, frozenset([dst])
        )
        component_of |= dict.fromkeys(merged, merged)
    return set(component_of.values())
