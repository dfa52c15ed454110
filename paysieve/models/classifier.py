"""A classifier over categorical features whose training cost does not grow with the row count.

Rows are first counted per combination of feature values, and logistic regression is fitted to the
weighted combinations. This gives the same model as fitting every row, in one pass over the data.
Numeric features are bucketed, which also lets the model learn non-linear effects.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exp,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    transform,
    unwrap_udt,
    zip_with,
)

from paysieve.workspace import materialize

# Feature hashing handles unseen and null values without a vocabulary.
_NUM_HASH_FEATURES = 2**14

# Held-out accuracy plateaus at about half this many iterations.
_MAX_ITERATIONS = 40

# Task completion order affects the last digits of a fit, so scores are rounded for reproducibility.
_SCORE_DECIMALS = 6


def log_bucket(value: Column, buckets_per_doubling: float = 1) -> Column:
    """Bucket a number on a logarithmic scale. Negative numbers fall in the same bucket as 0."""
    return floor(log2(1 + greatest(value, lit(0))) * buckets_per_doubling)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with per-class intercepts and coefficients for each hashed feature value."""

    features: Sequence[str]
    intercepts: np.ndarray
    effects: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: Column,
        num_classes: int = 2,
        l2_penalty: float = 10.0,
    ) -> Classifier:
        """Fit a model to predict `label`, a zero-based class index or a boolean.

        `l2_penalty` is the precision of a normal prior on each coefficient. It regularizes rare
        feature values, and its influence decreases as the training set grows.
        """
        weighted_df = train_df.groupBy(
            *features, label.cast("int").alias("label")
        ).count()
        weighted_df = materialize(weighted_df.sortWithinPartitions(*features, "label"))
        class_counts = dict(weighted_df.groupBy("label").agg(F.sum("count")).collect())
        num_rows = sum(class_counts.values())
        intercepts = np.log(
            [
                (class_counts.get(k, 0) + 1) / (num_rows + num_classes)
                for k in range(num_classes)
            ]
        )
        coefficients = np.zeros((num_classes, _NUM_HASH_FEATURES))

        # With fewer than two observed classes, fall back to the smoothed class priors.
        if len(class_counts) >= 2:
            model = LogisticRegression(
                family="multinomial",
                weightCol="count",
                regParam=l2_penalty / num_rows,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
            ).fit(_encode(weighted_df, features))
            intercepts = model.interceptVector.toArray()
            coefficients = model.coefficientMatrix.toArray()
        return cls(features, intercepts, coefficients)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `chances`, an array with the probability of each class."""
        odds = array(
            *(exp(_margin(*params)) for params in zip(self.intercepts, self.effects))
        )
        total = sum(col("odds")[k] for k in range(len(self.intercepts)))
        probabilities = transform("odds", lambda x: F.round(x / total, _SCORE_DECIMALS))
        scored = _encode(df, self.features).withColumn("odds", odds)
        return scored.select(*df.columns, probabilities.alias("chances"))


def _encode(df: DataFrame, features: Sequence[str]) -> DataFrame:
    string_columns = {
        f"_{name}": coalesce(col(name).cast("string"), lit("")) for name in features
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(string_columns),
        outputCol="features",
    )
    return hasher.transform(df.withColumns(string_columns))


def _margin(intercept: float, coefficients: np.ndarray) -> Column:
    """Return the intercept plus the dot product of `coefficients` and sparse vector `features`."""
    vector = unwrap_udt("features")
    weights = from_json(lit(json.dumps(coefficients.tolist())), "array<double>")
    terms = zip_with(
        vector["indices"], vector["values"], lambda i, x: get(weights, i) * x
    )
    return aggregate(terms, lit(float(intercept)), lambda acc, term: acc + term)
