"""Linear models over categorical features, such as a request's agency."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    xxhash64,
)

# Feature hashing gives every value a coefficient while bounding the model size, even for dirty
# text. A hash collision with a rare value has little effect on a common value's coefficient.
HASH_BUCKETS = 2**20
# Up to this many features, least squares is solved in one pass. L-BFGS finds the same solution.
_MAX_SINGLE_PASS_FEATURES = 1_000


def fit_linear_model(
    grouped_df: DataFrame, features: Mapping[str, Column], estimator: Estimator
) -> Callable[[DataFrame], DataFrame]:
    """Fit a linear model, and return a function that adds its ``score`` to any batch or stream.

    ``grouped_df`` has one row per group of equivalent examples, with their ``label`` and their
    count as ``weight``, so the cost of a training pass does not grow with the history. The score
    is the intercept plus one coefficient per feature value. Null is treated as a category, and
    buckets not seen in training contribute zero.
    """
    hashes = (
        xxhash64(lit(name), concat_ws("", value)) for name, value in features.items()
    )
    buckets = [pmod(hashed, lit(HASH_BUCKETS)).cast("string") for hashed in hashes]
    train_df = grouped_df.withColumn("buckets", array(buckets))
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=HASH_BUCKETS
    ).fit(train_df)
    if estimator.hasParam("solver"):
        use_normal_solver = len(vectorizer.vocabulary) <= _MAX_SINGLE_PASS_FEATURES
        estimator.setSolver("normal" if use_normal_solver else "l-bfgs")
    model = estimator.setWeightCol("weight").fit(vectorizer.transform(train_df))
    table = pa.table(
        {"_bucket": vectorizer.vocabulary, "_effect": model.coefficients.toArray()}
    )
    # Safe to broadcast: there is at most one coefficient per bucket.
    coefficients = broadcast(grouped_df.sparkSession.createDataFrame(table))

    def with_score(df: DataFrame) -> DataFrame:
        df = df.withColumn("score", lit(model.intercept))
        for bucket in buckets:
            df = (
                df.join(coefficients, bucket == col("_bucket"), "left")
                .withColumn("score", col("score") + coalesce("_effect", lit(0)))
                .drop(*table.column_names)
            )
        return df

    return with_score
