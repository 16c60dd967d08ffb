"""Weighted, L2-regularised logistic regression on sparse examples, using Spark ML.

An example has a ``label``, a ``weight``, and its non-zero features in the arrays ``slots`` and ``values``. The result
is a DataFrame of ``slot`` and ``coefficient``, with the unpenalised intercept in slot -1.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockwright.session import new_work_folder

INTERCEPT_SLOT = -1
MAX_ITERATIONS = 1_000
# Every iteration broadcasts all coefficients to each executor; this caps the broadcast at 256 MiB.
MAX_COEFFICIENTS = 32 * 1024 * 1024


def fit_logistic(examples: DataFrame, num_features: int) -> DataFrame:
    """Minimise the weighted sum of log losses plus half the sum of squared coefficients."""
    if num_features > MAX_COEFFICIENTS:
        raise ValueError(
            f"{num_features} coefficients are too many to broadcast; bound them with the task's max_train_rows."
        )
    # Spark's one-hot encoder stores a name per slot in the schema. Writing the examples in the sparse vector layout
    # and reading them back as VectorUDT avoids both that metadata and Python workers.
    spark = examples.sparkSession
    observation = Observation()
    folder = new_work_folder(spark, "examples")
    vector_expr = f"struct(0Y AS type, {num_features} AS size, CAST(slots AS array<int>) AS indices, values) AS features"
    vectors = examples.selectExpr("label", "weight", vector_expr)
    vectors.observe(observation, F.sum("weight").alias("weight")).write.parquet(folder)
    schema = examples.select("label", "weight").schema.add("features", VectorUDT())
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        regParam=1 / observation.get["weight"],
        standardization=False,
        weightCol="weight",
    )
    model = estimator.fit(spark.read.schema(schema).parquet(folder))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"The logistic fit had not converged after {MAX_ITERATIONS} iterations.",
            stacklevel=2,
        )
    coefficients = np.append(model.intercept, model.coefficients.toArray())
    return spark.createDataFrame(
        pa.table(
            {
                "slot": np.arange(INTERCEPT_SLOT, num_features),
                "coefficient": coefficients,
            }
        )
    )
