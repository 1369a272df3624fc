"""One-to-one matching of requests to the cabs on their candidate lists."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.functions.geo import ANTIPODE_MM, z_order
from curbline.operators.arrow import (
    TASK,
    apply_to_groups,
    to_result_table,
    repartition_by_group,
    numbers,
)
from curbline.operators.blocks import (
    BLOCK,
    Block,
    Claims,
    MatchingRule,
    partition_into_blocks,
    partition_into_approx_blocks,
    picks_schema,
    settle_claims,
    find_shared_cabs,
)
from curbline.operators.nearest import (
    CANDIDATES,
    ScopeLoad,
    Search,
    TileSearch,
    measure_load,
    nearest_lists,
)
from curbline.operators.skew import LargeScopes
from curbline.session import TaskLimits, materialize

# If more than this fraction of requests is unresolved, fall back to iterative claim resolution.
MOST_LEFT_OPEN = 0.75

# State of a request or cab during block-local matching.
_FREE, _IN_DOUBT, _TAKEN = range(3)


@dataclass(frozen=True)
class Greedy:
    """Greedy matching: accept candidates in priority order when both request and cab are free.

    Priority is the request's ``ts``, or the hit's ``dist_mm`` if ``by_distance`` is set. Ties go to
    the lower request id. A cab's best claim across blocks can only improve, so claim resolution is
    deferred acceptance (Gale and Shapley, 1962). It converges to the unique stable matching, which
    equals the result of a single greedy pass.
    """

    by_distance: bool
    block_requests = None
    max_mm = ANTIPODE_MM

    def choose(self, block: Block) -> np.ndarray:
        """Return each request's matched edge, or -1, given the claims of other blocks."""
        priority, tiebreaker = self._priorities(block)
        # The sort is stable, so a request's tied edges keep their candidate list order.
        order = np.lexsort((tiebreaker, priority))
        order = order[block.cab[order] >= 0]
        cabs = block.cab[order]
        priority = priority[order]
        tiebreaker = tiebreaker[order]
        wins_tie = (priority == block.priority[cabs]) & (tiebreaker < block.tie[cabs])
        order = order[
            ~block.theirs[cabs] | (priority < block.priority[cabs]) | wins_tie
        ]

        chosen = [-1] * block.lists.num_rows
        cab_taken = [False] * len(block.cab_ids)
        candidates = zip(
            order.tolist(), block.request[order].tolist(), block.cab[order].tolist()
        )
        for edge, request, cab in candidates:
            if chosen[request] < 0 and not cab_taken[cab]:
                chosen[request], cab_taken[cab] = edge, True
        return np.array(chosen, np.int64)

    def claim(self, block: Block) -> Claims:
        """Claim each matched cab with the priority of its matched edge."""
        chosen = self.choose(block)
        edge_by_cab = np.full(len(block.cab_ids), -1)
        edge_by_cab[block.cab[chosen[chosen >= 0]]] = chosen[chosen >= 0]
        priority, tiebreaker = self._priorities(block)
        return Claims(edge_by_cab >= 0, priority[edge_by_cab], tiebreaker[edge_by_cab])

    def walk_alone(
        self, block: Block, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resolve the matches that do not depend on how other blocks assign shared cabs.

        Returns each request's confirmed edge (or -1) and the unresolved edges. Unresolved edges
        share no endpoint with a confirmed edge, and all other edges are definitely rejected, so a
        greedy pass over the unresolved edges of all blocks completes the matching. A request or
        cab that reaches a free partner is certain to be matched, by that edge or an earlier one,
        so uncertainty propagates but never grows.
        """
        priority, tiebreaker = self._priorities(block)
        order = np.lexsort((tiebreaker, priority))
        order = order[block.cab[order] >= 0]

        request_states = [_FREE] * len(block.lists)
        cab_states = np.where(is_shared, _IN_DOUBT, _FREE).tolist()
        confirmed = [-1] * len(block.lists)
        unresolved = []
        candidates = zip(
            order.tolist(), block.request[order].tolist(), block.cab[order].tolist()
        )
        for edge, request, cab in candidates:
            request_state = request_states[request]
            cab_state = cab_states[cab]
            if request_state == _TAKEN or cab_state == _TAKEN:
                continue
            if request_state == cab_state == _FREE:
                confirmed[request] = edge
            else:
                unresolved.append(edge)
            request_states[request] = _TAKEN if cab_state == _FREE else _IN_DOUBT
            cab_states[cab] = _TAKEN if request_state == _FREE else _IN_DOUBT
        return np.array(confirmed, np.int64), np.array(unresolved, np.int64)

    def _priorities(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        request_id = numbers(block.lists["request_id"])[block.request]
        if self.by_distance:
            return numbers(block.hits.field("dist_mm")), request_id
        return numbers(block.lists["ts"])[block.request], request_id


FIRST_COME = Greedy(by_distance=False)
CLOSEST_FIRST = Greedy(by_distance=True)


def assign_nearest(
    requests: DataFrame,
    pings: DataFrame,
    k: int = CANDIDATES,
    scope: Sequence[str] = (),
    rule: MatchingRule = FIRST_COME,
    load: ScopeLoad | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Find each request's ``k`` nearest pings and match them; see :func:`match_lists`.

    ``carry`` lists the ping columns to include in each hit besides its ids. Defaults to all.
    """
    carry = None if carry is None else ["cab_id", *carry]
    spark = requests.sparkSession
    search = Search(k, scope=scope, max_mm=rule.max_mm, carry=carry)
    load = load or measure_load(requests, pings, scope)
    if load.probes > (block_size := _block_size(spark, rule)):
        # Partition before the search, as request rows are much narrower without candidate lists.
        if isinstance(rule, Greedy):
            blocks = with_blocks(requests, scope, load.probes)
            load = load._replace(unique_probes=True)
            lists = nearest_lists(blocks, pings, search, load, stored=True)
            n_requests = blocks.count() if scope else load.probes
            return _match_greedily(lists, n_requests, scope, rule, z_order())
        unique_requests = requests.dropDuplicates([*scope, "request_id"])
        blocks = partition_into_blocks(unique_requests, block_size, scope, z_order())
        return _match_blocks(
            nearest_lists(blocks, pings, search, load, stored=True), scope, rule
        )

    should_parallelize = not scope and load.useful_tasks() > 1
    if (
        load.tiling
        or load.targets > TaskLimits.of(spark).tile_rows
        or should_parallelize
    ):
        return _match_whole_scopes(
            nearest_lists(requests, pings, search, load), scope, rule
        )

    # Each scope fits one tile and one block: search and match in one task to avoid shuffling lists.
    tile_search = TileSearch(requests, pings, search)
    schema = picks_schema(tile_search.schema)

    def search_and_match(probes: pa.Table, targets: pa.Table) -> pa.Table:
        return _pick_matches(Block(tile_search.lists(probes, targets)), rule, schema)

    return apply_to_groups(requests, pings, scope, [], search_and_match, schema)


def with_blocks(
    requests: DataFrame, scope: Sequence[str], most_requests: int
) -> DataFrame:
    """Assign requests to spatial blocks for greedy matching, unless each scope fits in one block.

    ``most_requests`` is an upper bound on the number of requests per scope.
    """
    block_size = TaskLimits.of(requests.sparkSession).block_requests
    if most_requests <= block_size:
        return requests
    n_blocks = (requests.count() if scope else most_requests) // block_size + 1
    return partition_into_approx_blocks(
        requests.dropDuplicates([*scope, "request_id"]), n_blocks, scope, z_order()
    )


def match_lists(
    lists: DataFrame,
    scope: Sequence[str] = (),
    rule: MatchingRule = FIRST_COME,
    locality: Column | None = None,
    most_requests: int | None = None,
) -> DataFrame:
    """Match each request to at most one of its hits, and each cab to at most one request per scope.

    Lists are never refilled: a request whose candidates are all taken stays unmatched. Large
    scopes are partitioned into blocks, but the result is independent of task limits and cluster.

    Args:
        lists: one row per ``request_id`` with ``hits``, an array of structs with a ``cab_id``,
            best first. ``FIRST_COME`` also needs the request's ``ts``; the other rules need the
            hit's ``dist_mm``. Hits without a cab are skipped. For a greedy rule, lists whose
            requests came from :func:`with_blocks` avoid a shuffle. These are read more than once,
            so they should be derived from a materialized table.
        scope: non-null grouping columns; each group is matched independently.
        rule: decides which request gets a contested cab.
        locality: a sort key that co-locates competing requests; defaults to their Z-order position.
        most_requests: an upper bound on the number of requests per scope, if known; avoids a count.

    Returns:
        The requests with ``hit_index`` (0-based, or -1) and ``hit`` (or null) in place of ``hits``.
    """
    block_size = _block_size(lists.sparkSession, rule)
    if most_requests is not None and most_requests <= block_size:
        return _match_whole_scopes(lists, scope, rule)

    locality = z_order() if locality is None else locality
    if BLOCK in lists.columns and isinstance(rule, Greedy):
        return _match_greedily(lists, lists.count(), scope, rule, locality)

    lists = materialize(lists)
    sizes = lists.groupBy(*scope).agg(F.count("*").alias("n_left"))
    large_scopes = LargeScopes(sizes.filter(F.col("n_left") > block_size), scope)
    small_df, large_df = large_scopes.split(lists)
    matches = _match_whole_scopes(small_df, scope, rule)
    if not large_scopes.n_scopes:
        return matches
    if isinstance(rule, Greedy):
        blocks = partition_into_approx_blocks(
            large_df, math.ceil(large_scopes.n_rows / block_size), scope, locality
        )
        return matches.unionByName(
            _match_greedily(blocks, large_scopes.n_rows, scope, rule, locality)
        )
    blocks = partition_into_blocks(large_df, block_size, scope, locality)
    return matches.unionByName(_match_blocks(blocks, scope, rule))


def _match_whole_scopes(
    lists: DataFrame, scope: Sequence[str], rule: MatchingRule
) -> DataFrame:
    """Match each scope as a single block, with no cross-block claims to resolve."""
    schema = picks_schema(lists.schema)
    grouped = repartition_by_group(lists, scope, []).groupBy(TASK, *scope)
    return grouped.applyInArrow(
        lambda table: _pick_matches(Block(table), rule, schema), schema
    )


def _match_greedily(
    blocks: DataFrame,
    n_requests: int,
    scope: Sequence[str],
    rule: Greedy,
    locality: Column,
) -> DataFrame:
    """Match materialized blocks locally, then repartition unresolved requests into new blocks.

    Unresolved requests lie along block boundaries, so each level has fewer requests, in blocks
    that cover a larger area.
    """
    block_size = _block_size(blocks.sparkSession, rule)
    is_unresolved = F.size("hits") > 0

    def match_levels(blocks: DataFrame, n_requests: int) -> Iterator[DataFrame]:
        results = materialize(
            _match_blocks_locally(blocks, n_requests // block_size + 1, scope, rule)
        )
        yield results.filter(~is_unresolved).drop("hits")
        unresolved = results.filter(is_unresolved).drop("hit_index", "hit")
        n_unresolved, max_scope_size = (
            unresolved.groupBy(*scope)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not n_unresolved:
            return
        if max_scope_size <= block_size:
            yield _match_whole_scopes(unresolved, scope, rule)
            return
        next_blocks = partition_into_approx_blocks(
            unresolved, math.ceil(n_unresolved / block_size), scope, locality
        )
        if n_unresolved > MOST_LEFT_OPEN * n_requests:
            yield _match_blocks(next_blocks, scope, rule)
        else:
            yield from match_levels(next_blocks, n_unresolved)

    return reduce(DataFrame.unionByName, match_levels(blocks, n_requests))


def _match_blocks_locally(
    blocks: DataFrame, n_blocks: int, scope: Sequence[str], rule: Greedy
) -> DataFrame:
    """Return each request with its match, or with the ``hits`` that depend on other blocks."""
    match_schema = picks_schema(blocks.drop(BLOCK).schema)
    schema = StructType([*match_schema, blocks.schema["hits"]]).toNullable()

    def match_block(lists: pa.Table, shared_cabs: pa.Table) -> pa.Table:
        block = Block(lists)
        is_shared = pc.is_in(block.cab_ids, shared_cabs["cab_id"].combine_chunks())
        confirmed, unresolved = rule.walk_alone(block, numbers(is_shared))
        return to_result_table(
            [*block.picks(confirmed, match_schema).columns, block.lists_of(unresolved)],
            schema,
        )

    inputs = (
        repartition_by_group(df, [], [BLOCK], n_blocks)
        for df in (blocks, find_shared_cabs(blocks, scope))
    )
    return apply_to_groups(*inputs, scope, [BLOCK], match_block, schema)


def _match_blocks(
    blocks: DataFrame, scope: Sequence[str], rule: MatchingRule
) -> DataFrame:
    """Resolve claims on cabs shared between materialized blocks, then match each block."""
    schema = picks_schema(blocks.drop(BLOCK).schema)

    def match_block(lists: pa.Table, claims: pa.Table) -> pa.Table:
        return _pick_matches(Block(lists, claims), rule, schema)

    return apply_to_groups(
        blocks, settle_claims(blocks, scope, rule), scope, [BLOCK], match_block, schema
    )


def _pick_matches(block: Block, rule: MatchingRule, schema: StructType) -> pa.Table:
    return block.picks(rule.choose(block), schema)


def _block_size(spark: SparkSession, rule: MatchingRule) -> int:
    return rule.block_requests or TaskLimits.of(spark).block_requests
