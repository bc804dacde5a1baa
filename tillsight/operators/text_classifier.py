"""Supervised text classification over a small label set, using MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    lit,
    map_from_arrays,
    when,
)

from tillsight.functions.text import extract_unigrams_and_bigrams
from tillsight.sources.scratch import materialise

# Feature hashing keeps the model size fixed regardless of vocabulary size.
FEATURES = 2**14


@dataclass(frozen=True)
class TextClassifier:
    """Softmax regression on unigrams and bigrams. ``model`` is None with fewer than two labels."""

    labels: Sequence[str]
    model: LogisticRegressionModel | None

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``chances``, a map from each label to its predicted probability."""
        labels = lit(list(self.labels)).cast("array<string>")
        if self.model is None:
            ones = array_repeat(lit(1.0), len(self.labels))
            return df.withColumn("chances", map_from_arrays(labels, ones))
        probabilities = map_from_arrays(labels, vector_to_array(col("probability")))
        scored_df = self.model.transform(_with_features(df, text))
        return scored_df.select(*df.columns, probabilities.alias("chances"))


def train_classifier(
    training_df: DataFrame, text: str, **conditions: Column
) -> TextClassifier:
    """Train on ``text``, labelling rows by their first matching condition and dropping the rest."""
    label = coalesce(*[when(condition, name) for name, condition in conditions.items()])
    training_df = training_df.select(text, label.alias("name")).dropna()
    labels = sorted(row.name for row in training_df.select("name").distinct().collect())
    if len(labels) < 2:
        return TextClassifier(labels, None)
    label_index = array_position(lit(labels), col("name")) - 1
    encoded_df = materialise(
        _with_features(training_df, text).select("features", label_index.alias("label"))
    )
    regression = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=30, tol=1e-3
    )
    return TextClassifier(labels, regression.fit(encoded_df))


def _with_features(df: DataFrame, text: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True
    )
    return hashing_tf.transform(
        df.withColumn("tokens", extract_unigrams_and_bigrams(text))
    )
