"""Inspect saved models by querying their tree tables directly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.records import make_struct
from formbook.schemas import TREE_NODE_SCHEMA


def build_node_table(trees_df: DataFrame) -> DataFrame:
    """Explode trees into one row per node, with its parent and depth."""

    def get_child_edges(split: Column) -> Column:
        children = (split["yes_node"], split["no_node"])
        return F.array(
            *(make_struct(child=child, parent=split["node_no"]) for child in children)
        )

    def step_to_parent(acc: Column, _: Column) -> Column:
        parent = F.col("parents")[acc["node"]]
        return F.when(parent.isNull(), acc).otherwise(
            make_struct(node=parent, depth=acc["depth"] + 1)
        )

    splits = F.filter("nodes", lambda node: node["feature"].isNotNull())
    # Depth is bounded by the tree's split count, so one step per split always reaches the root.
    depth = F.aggregate(
        splits, make_struct(node=F.col("node_no"), depth=0), step_to_parent
    )["depth"]
    return (
        trees_df.withColumn(
            "parents",
            F.map_from_entries(F.flatten(F.transform(splits, get_child_edges))),
        )
        .select("*", F.inline("nodes"))
        .select(
            "tree_id",
            "node_no",
            "model_name",
            "boost_round",
            "class_label",
            F.col("parents")[F.col("node_no")].alias("parent_node"),
            depth.alias("node_depth"),
            F.col("feature").isNull().alias("is_leaf"),
            *TREE_NODE_SCHEMA.names[1:],
        )
    )


def feature_importance(trees_df: DataFrame) -> DataFrame:
    """Rank each model's split features by mean gain."""
    splits_df = trees_df.select("model_name", F.inline("nodes")).filter(
        F.col("feature").isNotNull()
    )
    model_window = Window.partitionBy("model_name")
    return (
        splits_df.groupBy("model_name", "feature")
        .agg(
            F.count("*").alias("split_count"),
            F.avg("gain").alias("mean_gain"),
            F.avg("cover").alias("mean_cover"),
        )
        .withColumn(
            "gain_share",
            F.try_divide("mean_gain", F.sum("mean_gain").over(model_window)),
        )
        .withColumn(
            "place",
            F.row_number().over(model_window.orderBy(F.desc("mean_gain"), "feature")),
        )
    )
