"""Diagnostic reports for fitted models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import explode_records
from loanrisk.functions.status import LATE_LABEL, is_late
from loanrisk.models.logistic import LogisticModel
from loanrisk.models.trees import DecisionTree, Node, RandomForest
from loanrisk.operators.frames import create_small_df


def weight_report(model: LogisticModel, train_df: DataFrame) -> DataFrame:
    """Report a lateness model's feature weights and its mean log loss on the training data."""
    weights = explode_records(
        {
            "feature_set": model.feature_set.name,
            "slot": feature_idx,
            "feature": feature,
            "weight": weight,
        }
        for feature_idx, (feature, weight) in enumerate(
            model.weights_of(LATE_LABEL).items()
        )
    )
    metrics_df = train_df.agg(
        F.count("*").alias("n_train"), F.avg(model.log_loss()).alias("log_loss")
    )
    return metrics_df.select(weights, "n_train", "log_loss")


def importance_report(
    spark: SparkSession, forests: Sequence[RandomForest]
) -> DataFrame:
    """Rank each forest's features by impurity-based feature importance.

    ``n_splits`` and ``n_trees`` show whether the importance comes from a single chance split or from all trees.
    """
    rows = []
    for forest in forests:
        features = forest.feature_set.features
        importances = forest.model.featureImportances.toArray().tolist()
        split_counts = [
            Counter(node.feature for node in tree.nodes()) for tree in forest.trees()
        ]
        for rank, feature_idx in enumerate(
            sorted(range(len(features)), key=lambda idx: -importances[idx]), start=1
        ):
            splits_per_tree = [counts[features[feature_idx]] for counts in split_counts]
            split_stats = (sum(splits_per_tree), sum(map(bool, splits_per_tree)))
            rows.append(
                (
                    forest.feature_set.name,
                    rank,
                    feature_idx,
                    features[feature_idx],
                    importances[feature_idx],
                    *split_stats,
                )
            )
    schema = (
        "feature_set string, importance_rank int, slot int, feature string, importance double,"
        " n_splits int, n_trees int"
    )
    return create_small_df(spark, rows, schema)


def node_report(tree: DecisionTree, train_df: DataFrame) -> DataFrame:
    """Report the split rule and training row counts for every node position up to the tree's maximum depth."""
    max_depth = tree.model.getMaxDepth()
    nodes_by_id = {node.node_id: node for node in tree.nodes()}
    rules_df = create_small_df(
        train_df.sparkSession,
        [
            _build_rule_row(node_id, nodes_by_id.get(node_id))
            for node_id in range(1, 2 ** (max_depth + 1))
        ],
        "node_id int, depth int, kind string, feature string, threshold double, left_codes string",
    )
    ancestors = F.array(
        *(F.shiftright("leaf_id", levels) for levels in range(max_depth + 1))
    )
    counts_df = (
        tree.route(train_df)
        .groupBy("leaf_id", "label")
        .agg(F.count("*").alias("n"))
        .withColumn("node_id", F.explode(ancestors))
        .groupBy("node_id", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("node_id")
        .agg(
            F.sum("n").alias("n_train"),
            F.sum(F.when(is_late(), F.col("n"))).alias("n_late"),
            _value_at_majority_label(F.col("label"), "n").alias("prediction"),
        )
    )
    return rules_df.join(counts_df, "node_id", "left").fillna(0, ["n_train", "n_late"])


def accuracy_by_depth(
    tree: DecisionTree,
    df: DataFrame,
    groups: Mapping[str, Column],
    depths: Sequence[int],
) -> DataFrame:
    """Compute each group's row count and accuracy with the tree truncated at each ``max_depth``.

    The first group must be the tree's training rows. Trees are grown greedily from the root, so truncating one
    gives the same tree as fitting with a smaller depth. One fit and one pass therefore cover all depths.
    """
    count_cols = [f"n_{name}" for name in groups]
    sum_exprs = [F.sum(count_col).alias(count_col) for count_col in count_cols]
    leaf_counts_df = (
        tree.route(df)
        .groupBy("leaf_id", "label")
        .agg(
            *(
                F.count_if(condition).alias(count_col)
                for count_col, condition in zip(count_cols, groups.values())
            )
        )
    )
    truncated_leaf_id = F.expr(
        "shiftright(leaf_id, greatest(length(bin(leaf_id)) - 1 - max_depth, 0))"
    )
    node_counts_df = (
        leaf_counts_df.withColumn("max_depth", F.explode(F.lit(list(depths))))
        .groupBy("max_depth", truncated_leaf_id.alias("node_id"), "label")
        .agg(*sum_exprs)
        .groupBy("max_depth", "node_id")
        .agg(
            *sum_exprs,
            _value_at_majority_label(F.struct(*count_cols), count_cols[0]).alias(
                "hits"
            ),
        )
    )
    return node_counts_df.groupBy("max_depth").agg(
        *sum_exprs,
        *(
            F.try_divide(F.sum(f"hits.n_{name}"), F.sum(f"n_{name}")).alias(
                f"{name}_accuracy"
            )
            for name in groups
        ),
    )


def _value_at_majority_label(value: Column, count_col: str) -> Column:
    return F.max_by(value, F.struct(count_col, -F.col("label")))


def _build_rule_row(node_id: int, node: Node | None) -> tuple:
    depth = node_id.bit_length() - 1
    if node is None or node.feature is None:
        return node_id, depth, "leaf" if node else "absent", None, None, None
    codes = ",".join(map(str, node.left_codes)) if node.left_codes else None
    return node_id, depth, "split", node.feature, node.threshold, codes
