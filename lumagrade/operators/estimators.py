"""Classification heads fitted with MLlib on DataFrames with ``label`` and ``features`` columns."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lumagrade.operators.heads import FittedHead
from lumagrade.settings import SEED


def fit_binary_head(
    df: DataFrame, max_iterations: int, l2_penalty: float = 1e-4
) -> FittedHead:
    """Fit a logistic regression by minimising mean binary cross-entropy. The head outputs one logit, for label 1."""
    estimator = LogisticRegression(
        featuresCol="vector",
        family="binomial",
        regParam=2 * l2_penalty,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = estimator.fit(_to_labelled_vectors(df))
    weights = {
        "fc.weight": np.float32([model.coefficients.toArray()]),
        "fc.bias": np.float32([model.intercept]),
    }
    return FittedHead(weights, model.summary.objectiveHistory)


def fit_dense_network(
    df: DataFrame, layers: list[int], max_iterations: int, seed: int = SEED
) -> PipelineModel:
    """Fit a multilayer perceptron on standardised features. Row weights are unsupported, so balance classes first."""
    stages = [
        StandardScaler(inputCol="vector", outputCol="scaled", withMean=True),
        MultilayerPerceptronClassifier(
            featuresCol="scaled", layers=layers, maxIter=max_iterations, seed=seed
        ),
    ]
    return Pipeline(stages=stages).fit(_to_labelled_vectors(df))


def predict_dense_probabilities(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace ``features`` with the class ``probabilities`` predicted by a model from ``fit_dense_network``."""
    scored_df = model.transform(
        df.withColumn("vector", array_to_vector(col("features")))
    )
    return scored_df.select(
        *df.drop("features").columns,
        vector_to_array(col("probability")).alias("probabilities")
    )


def _to_labelled_vectors(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        raise ValueError("there are no rows to train on")
    return df.select("label", array_to_vector(col("features")).alias("vector"))
