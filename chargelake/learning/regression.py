"""Regularised linear models with feature hashing.

Hashing keeps the model size fixed regardless of provider or symptom cardinality and handles unseen
values. Identical training rows are first aggregated into one weighted row, so with categorical
features the optimiser iterates over far fewer rows than the input has.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.sources.scratch import new_scratch_path, write_with_metrics

_N_FEATURES = 2**14
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def predict_numeric(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add a ridge regression prediction to ``test_df``, or 0 if there is no training data."""
    weighted_df = train_df.groupBy(*feature_cols).agg(
        F.avg(label_col).alias("label"), F.count("*").alias("weight")
    )
    examples_df, n_rows, constant_label = _store(weighted_df)
    if constant_label is not None:
        return test_df.withColumn(output_col, F.lit(constant_label))
    estimator = LinearRegression(solver="l-bfgs", **_settings(n_rows, prior_rows=3.0))
    scored_df = estimator.fit(_hash_features(examples_df, feature_cols)).transform(
        _hash_features(test_df, feature_cols)
    )
    return scored_df.select(*test_df.columns, F.col("prediction").alias(output_col))


def predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add a logistic regression probability to ``test_df``, or 0 if there is no training data."""
    label = F.col(label_col).cast("double").alias("label")
    examples_df, n_rows, constant_label = _store(
        train_df.groupBy(*feature_cols, label).agg(F.count("*").alias("weight"))
    )
    if constant_label is not None:
        return test_df.withColumn(output_col, F.lit(constant_label))
    estimator = LogisticRegression(
        family="binomial", **_settings(n_rows, prior_rows=1.0)
    )
    scored_df = estimator.fit(_hash_features(examples_df, feature_cols)).transform(
        _hash_features(test_df, feature_cols)
    )
    return scored_df.select(
        *test_df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _store(examples_df: DataFrame) -> tuple[DataFrame, int, float | None]:
    """Materialise the examples and return them with their total weight and constant label, if any.

    They are read back in a new session: a fitted model is sent to the executors together with its
    training session, and Spark 4.1 cannot serialise a session that has used an ``Observation``.
    """
    spark = examples_df.sparkSession
    path = new_scratch_path(spark, "examples")
    metrics = write_with_metrics(
        examples_df,
        path,
        n_rows=F.sum("weight"),
        low=F.min("label"),
        high=F.max("label"),
    )
    constant_label = (
        (metrics["low"] or 0.0) if metrics["low"] == metrics["high"] else None
    )
    stored_df = spark.newSession().read.schema(examples_df.schema).parquet(path)
    return stored_df, metrics["n_rows"], constant_label


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_N_FEATURES
    )
    return hasher.transform(df)


def _settings(n_rows: int, prior_rows: float) -> dict[str, object]:
    """Return estimator parameters with an L2 penalty equivalent to ``prior_rows`` observations.

    This shrinks the coefficients of rare values while barely affecting common ones.
    """
    return {
        "weightCol": "weight",
        "regParam": prior_rows / n_rows,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
        "tol": _TOLERANCE,
    }
