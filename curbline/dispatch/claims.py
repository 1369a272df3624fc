"""Claims mark a cab as assigned. They are keyed by round, so they expire without cleanup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.skew import lookup_join
from curbline.session import materialize


def claimed_cabs(assignments: DataFrame) -> DataFrame:
    """Return the distinct ``round_id`` and ``cab_id`` pairs in ``assignments``."""
    return assignments.select("round_id", "cab_id").distinct()


def available_candidates(candidates: DataFrame, claims: DataFrame) -> DataFrame:
    """Keep candidates (one per request and hit) whose cab is non-null and unclaimed in their round."""
    valid_candidates = materialize(candidates.dropna(subset=["cab_id"]))
    return lookup_join(
        valid_candidates, claims, ["round_id", "cab_id"], "request_id", "left_anti"
    )


def first_available_candidate(
    requests: DataFrame, candidates: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each request's top-ranked unclaimed hit; ``hit_index`` is -1 if there is none.

    Selecting a candidate does not claim it, so two requests may select the same cab.
    """
    hit_columns = [name for name in candidates.columns if name not in requests.columns]
    best_hits = (
        available_candidates(candidates, claims)
        .groupBy("request_id")
        .agg(*(F.min_by(name, "hit_index").alias(name) for name in hit_columns))
    )
    return requests.join(best_hits, "request_id", "left").fillna(-1, "hit_index")
