"""A fast Gini tree from Spark ML, which considers only a few quantiles of each feature as split thresholds."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.sql import array_expr
from foldsmith.models.examples import Examples
from foldsmith.models.trees.rules import ROOT
from foldsmith.operators.splitting import SEED
from foldsmith.sources.scratch import new_scratch_path
from foldsmith.sources.tables import create_literal_table

BINS = 128

_NODE_SCHEMA = "node_path string, n bigint, good_rows bigint, majority int, feature string, threshold double"


def fit_binned_tree(
    examples: Examples, max_depth: int, min_leaf_size: int, max_bins: int = BINS
) -> DataFrame:
    """Fit one tree on all training rows and return a node table of at most ``2 ** (max_depth + 1)`` rows."""
    spark = examples.table.sparkSession
    label_index = expr(
        f"double(array_position({array_expr(map(str, examples.classes))}, label) - 1)"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(examples.classes)}}
    training_df = examples.training.select(
        array_to_vector("vector").alias("features"),
        label_index.alias("label", metadata=label_metadata),
    )
    if training_df.isEmpty():
        return create_literal_table(spark, [], _NODE_SCHEMA)
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        maxBins=max_bins,
        seed=SEED,
    )

    # Spark ML exposes tree nodes to Python only through a saved model.
    model_path = new_scratch_path(spark)
    classifier.fit(training_df).save(model_path)
    nodes_by_id = {
        node["id"]: node for node in spark.read.parquet(f"{model_path}/data").collect()
    }
    records, stack = [], [(ROOT, nodes_by_id[0])]
    while stack:
        path, node = stack.pop()
        split = (None, None)
        if node["leftChild"] >= 0:
            split = (
                examples.features[node["split"]["featureIndex"]],
                node["split"]["leftCategoriesOrThreshold"][0],
            )
            stack += [
                (path + "L", nodes_by_id[node["leftChild"]]),
                (path + "R", nodes_by_id[node["rightChild"]]),
            ]
        positive_count = round(
            dict(zip(examples.classes, node["impurityStats"])).get(1, 0)
        )
        records.append(
            (
                path,
                node["rawCount"],
                positive_count,
                examples.classes[int(node["prediction"])],
                *split,
            )
        )
    return create_literal_table(spark, records, _NODE_SCHEMA)
