"""Export a saved MLlib model to the `model_features` and `model_nodes` tables used for scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.session import create_small_dataframe
from groundstop.sources.schemas import MODEL_FEATURES, MODEL_NODES, build_schema
from groundstop.sources.tables import write_table


def write_model_tables(
    spark: SparkSession, folder: str, input_names: Sequence[str], trees_path: str | None
) -> None:
    """Overwrite both tables. `trees_path` is a saved MLlib model, or None if there are no trees."""
    positions = [(name, position) for position, name in enumerate(input_names)]
    features_df = create_small_dataframe(
        spark, positions, build_schema(MODEL_FEATURES.types)
    )
    nodes_df = create_small_dataframe(spark, [], build_schema(MODEL_NODES.types))
    if trees_path:
        nodes_df = _nodes(spark, trees_path, features_df)
    write_table(features_df.coalesce(1), folder, MODEL_FEATURES.name)
    write_table(nodes_df, folder, MODEL_NODES.name)


def _nodes(spark: SparkSession, trees_path: str, features_df: DataFrame) -> DataFrame:
    mllib_nodes_df = spark.read.parquet(f"{trees_path}/data").select(
        "treeID", "nodeData.*"
    )
    weights_df = spark.read.parquet(f"{trees_path}/treesMetadata").toDF(
        "treeID", "about", "weight"
    )
    left_counts_df = mllib_nodes_df.selectExpr(
        "treeID", "id AS leftChild", "rawCount AS n_left"
    )
    tree_id = F.col("treeID").cast("bigint")
    is_leaf = F.col("leftChild") < 0

    def to_global_id(local_id: Column) -> Column:
        return F.shiftleft(tree_id, 32) + F.when(is_leaf, F.col("id")).otherwise(
            local_id
        )

    def get_child_id(is_left: Column) -> Column:
        return to_global_id(
            F.when(is_left, F.col("leftChild")).otherwise(F.col("rightChild"))
        )

    # MLlib goes left if a numeric value is <= the threshold, or if an indicator equals it.
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    is_indicator = F.col("split.numCategories") > 0
    exclusive_threshold = F.reflect(
        F.lit("java.lang.Math"), F.lit("nextUp"), threshold
    ).cast("double")
    weighted_prediction = F.col("prediction") * F.col("weight")
    below_is_left = ~is_indicator | (threshold == 0)
    return (
        mllib_nodes_df.join(weights_df, "treeID")
        .join(left_counts_df, ["treeID", "leftChild"], "left")
        .join(features_df, F.col("split.featureIndex") == F.col("feature_pos"), "left")
        .select(
            to_global_id(F.col("id")).alias("node_id"),
            tree_id.alias("tree_id"),
            (F.col("id") == 0).alias("is_root"),
            is_leaf.alias("is_leaf"),
            F.coalesce("feature_name", F.lit("")).alias("feature_name"),
            F.when(is_leaf, 0.0)
            .when(is_indicator, 0.5)
            .otherwise(exclusive_threshold)
            .alias("threshold"),
            get_child_id(below_is_left).alias("below_id"),
            get_child_id(~below_is_left).alias("other_id"),
            # The training data has no nulls, so route them to the child with more training rows.
            get_child_id(2 * F.col("n_left") >= F.col("rawCount")).alias("missing_id"),
            F.when(is_leaf, weighted_prediction).otherwise(0.0).alias("leaf_value"),
        )
    )
