"""Predict the risk that a request goes unmatched from local supply and demand."""

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.functions.clock import round_id
from curbline.functions.geo import map_cell
from curbline.operators.skew import group_sizes, lookup_join
from curbline.session import materialize, estimate_sort_partitions

# Neighbourhoods are square tiles of 1, 2, 4 and 8 cells a side; a cell is about 280 metres high.
CELLS_PER_DEGREE = 400
ZOOM_LEVELS = (3, 2, 1, 0)
MEASURES = ("supply", "demand", "deserted", "shortfall")
FEATURES = [f"{measure}_{zoom}" for zoom in ZOOM_LEVELS for measure in MEASURES]
MAX_ITERATIONS = 100


def with_neighbourhood_features(requests: DataFrame, pings: DataFrame) -> DataFrame:
    """Add :data:`FEATURES`, computed per round, to deduplicated requests with valid coordinates."""
    cell_keys = ["round_id", "cell_y", "cell_x"]
    cell = map_cell(per_degree=CELLS_PER_DEGREE)
    request_cells = requests.select("*", round_id(), *cell)
    cab_cells = (
        records.filter_bookable_pings(pings)
        .select(round_id(), *cell, "cab_id")
        .distinct()
    )

    features, tile_keys = {}, [F.col("round_id")]
    for zoom in ZOOM_LEVELS:
        # Each tile's key extends its parent tile's key, so all windows share one shuffle.
        tile_keys += [F.col(f"_{axis}{zoom}") for axis in "yx"]
        demand, supply = (
            F.sum(n).over(Window.partitionBy(*tile_keys)) for n in ("n_left", "n_right")
        )
        features[f"supply_{zoom}"] = F.log1p(supply)
        features[f"demand_{zoom}"] = F.log1p(demand)
        features[f"deserted_{zoom}"] = (supply == 0).cast("double")
        features[f"shortfall_{zoom}"] = F.greatest(
            1 - F.try_divide(supply, demand), F.lit(0.0)
        )
    tile_cols = {
        f"_{axis}{zoom}": F.shiftright(f"cell_{axis}", zoom)
        for zoom in ZOOM_LEVELS
        for axis in "yx"
    }
    per_cell = (
        group_sizes(request_cells, cab_cells, cell_keys)
        .withColumns(tile_cols)
        .repartition(estimate_sort_partitions(requests, pings), *tile_keys[:3])
        .withColumns(features)
        .filter(F.col("n_left") > 0)
        .select(*cell_keys, *FEATURES)
    )
    return lookup_join(request_cells, per_cell, cell_keys, "request_id").drop(
        "cell_y", "cell_x"
    )


def fit_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of the boolean ``unmatched`` on :data:`FEATURES`."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(
            maxIter=MAX_ITERATIONS, tol=1e-4, regParam=0.005, family="binomial"
        ),
    ]
    labelled = examples.withColumn("label", F.col("unmatched").cast("double"))
    model = Pipeline(stages=stages).fit(labelled)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"the risk model did not converge in {MAX_ITERATIONS} steps", stacklevel=2
        )
    return model


def with_risk(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add the predicted probability as ``risk`` to requests that have :data:`FEATURES`."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(requests).select(*requests.columns, risk)


def backtest_risk(
    requests: DataFrame, pings: DataFrame, log: DataFrame, held_out_rounds: int = 10
) -> DataFrame:
    """Train on all but the latest ``held_out_rounds`` rounds and score the held-out requests."""
    valid_requests = records.filter_valid_points(requests).dropna(subset=["cust_id"])
    flagged = records.with_matched(
        valid_requests.select("request_id", "ts", "lat", "lon"), log
    )
    labelled = materialize(flagged.withColumn("unmatched", ~F.col("matched")))
    examples = materialize(with_neighbourhood_features(labelled, pings))

    latest_rounds = examples.select("round_id").distinct().orderBy(F.desc("round_id"))
    round_ids = [row.round_id for row in latest_rounds.take(held_out_rounds + 1)]
    if len(round_ids) <= held_out_rounds:
        warnings.warn(
            "no rounds are left to learn from, so every risk is 0.5", stacklevel=2
        )
        scored = examples.withColumn("risk", F.lit(0.5))
    else:
        is_train = F.col("round_id") <= round_ids[-1]
        scored = with_risk(
            fit_risk_model(examples.filter(is_train)), examples.filter(~is_train)
        )
    return scored.select("request_id", "round_id", "unmatched", "risk")
