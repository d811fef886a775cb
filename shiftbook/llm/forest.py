"""A random forest trained with Spark ML and evaluated as a single SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Trees as SQL expressions mapping the feature array ``x`` to a positive-class probability."""

    trees: tuple[str, ...]

    def probabilities(self, features_col: str) -> Column:
        """Return the mean tree prediction for each feature array in ``features_col``."""
        return expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def train_forest(
    train_df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> Forest:
    """Train a forest to predict the boolean ``label`` from the ``features`` array.

    A regressor works here because, for 0/1 labels, variance ranks splits the same way as Gini
    impurity and the leaf values are probabilities.
    """
    train_df = train_df.select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    )
    nodes = iter(_NODE_PATTERN.findall(regressor.fit(train_df).toDebugString))
    return Forest(tuple(_subtree_to_sql(nodes) for _ in range(num_trees)))


def _subtree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    feature, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    return f"if(x[{feature}] <= {threshold}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"
