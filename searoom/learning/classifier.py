"""Shared binary classifier and data split names."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit

from searoom.sources.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
SEED = 7

# Sentinel far below any real feature value, so that a tree can split off missing values.
_MISSING_VALUE = -1e9
_ROWS_PER_TASK = 5000
_MAX_TASKS = 10_000


@dataclass(frozen=True)
class Classifier:
    """A random forest over numeric columns. Falls back to `base_rate` if the training data lacks a class."""

    features: Sequence[str]
    base_rate: float
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls, df: DataFrame, key_col: str, features: Sequence[str], label_col: str
    ) -> Classifier:
        """Fit the boolean `label_col` on the rows whose `data_split` is 'train'. The input is scanned twice.

        Spark's choice of candidate split thresholds depends on partitioning and row order. Rows are
        repartitioned and sorted by the unique `key_col` first to make training deterministic.
        """
        train_df = df.filter(col("data_split") == TRAIN)
        n_rows, n_positive = train_df.agg(count("*"), count_if(label_col)).first()
        base_rate = (n_positive + 1) / (n_rows + 2)
        if n_positive in (0, n_rows):
            return cls(features, base_rate, None)

        n_partitions = min(math.ceil(n_rows / _ROWS_PER_TASK), _MAX_TASKS)
        sorted_df = train_df.repartition(n_partitions, key_col).sortWithinPartitions(
            key_col
        )
        examples = sorted_df.select(
            _assemble_feature_vector(features).alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        forest = RandomForestClassifier(
            numTrees=60,
            maxDepth=6,
            minInstancesPerNode=3,
            bootstrap=False,
            featureSubsetStrategy="sqrt",
            seed=SEED,
        )
        return cls(features, base_rate, forest.fit(materialize(examples)))

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as `output_col`, which is never null."""
        if self.forest is None:
            return df.withColumn(output_col, lit(self.base_rate))
        scored = self.forest.transform(
            df.withColumn("features", _assemble_feature_vector(self.features))
        )
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )


def _assemble_feature_vector(features: Sequence[str]) -> Column:
    values = (
        F.round(coalesce(col(name).cast("double"), lit(_MISSING_VALUE)), 6)
        for name in features
    )
    return array_to_vector(array(*values))
