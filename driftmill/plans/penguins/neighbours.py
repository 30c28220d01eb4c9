"""K-nearest-neighbour (k-NN) classification of penguin species."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    sort_array,
)

from driftmill.ml.knn import vote_share, majority_vote
from driftmill.ml.stages import FEATURES
from driftmill.operators.metrics import classification_metrics
from driftmill.operators.neighbours import NeighbourIndex
from driftmill.operators.splits import hash_split
from driftmill.plans.penguins.analysis import with_standardized_features
from driftmill.plans.penguins.cleaning import (
    KEY,
    LABEL,
    filter_labelled,
    filter_complete_measurements,
)
from driftmill.sources.tables import read_table

NUM_NEIGHBOURS = 5
NEIGHBOUR_COUNTS = (3, 5, 7, 10, 11, 15)


def _with_neighbours(
    penguins_df: DataFrame, is_training: Column, k: int, exact: bool = True
) -> DataFrame:
    """Return the rows outside the training set, each with its ``k`` nearest training rows."""
    features_df = with_standardized_features(
        penguins_df.withColumn("is_training", is_training)
    )
    index = NeighbourIndex.build(
        features_df.where("is_training"), KEY, LABEL, FEATURES, k, exact
    )
    queries_df = features_df.where("NOT is_training").select(KEY, LABEL, FEATURES)
    return index.join(queries_df, FEATURES).where("size(neighbours) > 0")


def penguin_knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled penguin by majority vote of its five nearest labelled neighbours."""
    raw_df = read_table(spark, data_dir, "penguin_raw")
    neighbours_df = _with_neighbours(
        filter_complete_measurements(raw_df), isnotnull(LABEL), NUM_NEIGHBOURS
    )
    votes = col("neighbours.label")
    return neighbours_df.withColumn("predicted", majority_vote(votes)).select(
        KEY,
        col("neighbours.id").alias("neighbours"),
        "predicted",
        vote_share(votes, col("predicted")).alias("confidence"),
    )


def penguin_knn_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest labelled neighbours per unlabelled penguin in a single pass."""
    raw_df = read_table(spark, data_dir, "penguin_raw")
    penguins_df = filter_complete_measurements(raw_df)
    neighbours_df = _with_neighbours(
        penguins_df, isnotnull(LABEL), NUM_NEIGHBOURS, exact=False
    )
    sorted_neighbours = sort_array(arrays_zip("neighbours.distance", "neighbours.id"))
    return neighbours_df.select(KEY, posexplode(sorted_neighbours)).selectExpr(
        KEY, "pos + 1 AS neighbour_no", "col.id AS neighbour_id", "col.distance"
    )


def penguin_knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro F1 for six values of k, reusing one neighbour search."""
    raw_df = read_table(spark, data_dir, "penguin_raw")
    is_training = hash_split(col(KEY).cast("string")) == "train"
    test_df = _with_neighbours(
        filter_labelled(raw_df), is_training, max(NEIGHBOUR_COUNTS)
    )
    votes_df = test_df.withColumn("k", explode(lit(list(NEIGHBOUR_COUNTS)))).select(
        "k", LABEL, F.slice("neighbours.label", 1, col("k")).alias("votes")
    )
    predictions_df = votes_df.withColumn("predicted", majority_vote(col("votes")))
    return classification_metrics(predictions_df, LABEL, "predicted", ["k"]).selectExpr(
        "k", "row_count AS test_rows", "correct", "accuracy", "f1_macro"
    )
