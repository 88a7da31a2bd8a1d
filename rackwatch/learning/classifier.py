"""Regularized logistic regression shared by the scoring models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.sql import columns, comma_join, literal

# Split by server so that no model is evaluated on a server it was trained on.
IS_HELD_OUT = "pmod(server_no, 4) = 0"


def predict_class_probabilities(
    train_df: DataFrame,
    inference_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    max_classes: int = 1000,
) -> DataFrame:
    """Fit on `train_df` and return `inference_df` with a `chances` map from class to probability.

    The map covers the classes seen in training: it is empty with no training rows, and a single
    class gets probability 1. The loss is strictly convex, so the model doesn't depend on row order.
    Each class adds a row of coefficients, so training uses only labelled rows of the `max_classes` most frequent classes.
    """
    class_counts = (
        train_df.groupBy(label_col).count().orderBy(F.desc("count"), label_col)
    )
    classes = sorted(row[0] for row in class_counts.take(max_classes))
    class_array = f"cast(array({comma_join(map(literal, classes))}) AS array<{train_df.schema[label_col].dataType.simpleString()}>)"
    if len(classes) < 2:
        return inference_df.withColumns(
            columns(
                chances=f"map_from_arrays({class_array}, array_repeat(1D, {len(classes)}))"
            )
        )

    feature_vector = array_to_vector(
        F.expr(f"array({comma_join(feature_cols)})")
    ).alias("features", metadata=_vector_size_metadata(len(feature_cols)))
    examples = train_df.select(
        feature_vector,
        F.expr(f"double(array_position({class_array}, {label_col}) - 1) AS label"),
    )
    examples = examples.filter("label >= 0")
    model = LogisticRegression(regParam=penalty, maxIter=100, tol=1e-6).fit(examples)
    probabilities = F.map_from_arrays(
        F.expr(class_array), vector_to_array("probability")
    )
    return model.transform(inference_df.select("*", feature_vector)).select(
        *inference_df.columns, probabilities.alias("chances")
    )


def _vector_size_metadata(num_features: int) -> dict[str, dict[str, int]]:
    """Return vector size metadata so Spark doesn't run a job to infer the size from the first row."""
    return {"ml_attr": {"num_attrs": num_features}}
