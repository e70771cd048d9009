"""Shared feature engineering and linear model scoring expressions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def log_size(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def feature_array(*features: Column) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array of doubles."""
    return F.array(*(value.cast("double") for value in features)).alias("features")


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    Spark has no built-in function for this, but ``from_json`` can parse a serialised ``VectorUDT``.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector_struct)), schema)["vector"]


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    training_df: DataFrame,
    label: Column,
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression over ``features``.

    The expression is compiled with the rest of the query. ``transform`` would send the model to the
    executors with its training summary, which Spark cannot serialise in a session that observes
    metrics.
    """
    feature_vector = array_to_vector(F.col("features")).alias("features")
    model = estimator.fit(
        training_df.select(feature_vector, label.cast("double").alias("label"))
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
