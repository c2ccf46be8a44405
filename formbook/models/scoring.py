"""Batch and streaming model scoring: probabilities, attributions and loss per boosting round.

The model is serialized in the task closure and applied to Arrow batches. Input rows are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.views import SchemaMismatch
from formbook.functions.probabilities import MIN_PROBABILITY, most_probable_result
from formbook.models.ensemble import SOFTMAX, Ensemble, ModelSignature
from formbook.models.trees import (
    compute_attributions,
    base_margin,
    compute_log_losses,
    margin,
    compute_probabilities,
    build_shapley_tables,
    to_list_array,
    to_matrix,
)
from formbook.operators.splits import SPLIT, TEST, TRAIN
from formbook.schemas import PROBABILITY_COLUMNS
from formbook.sources.tables import create_label_df


def feature_vector(
    df: DataFrame, signature: ModelSignature, absent: float | None = None
) -> Column:
    """Assemble the model's feature columns, matched by name, into an array of doubles.

    Missing columns raise ``SchemaMismatch`` unless ``absent`` provides a default value.
    """
    missing_columns = [name for name in signature.features if name not in df.columns]
    if missing_columns and absent is None:
        raise SchemaMismatch(
            f"the model {signature.name!r} needs the columns {missing_columns}"
        )
    inputs = [
        F.lit(absent) if name in missing_columns else F.col(name)
        for name in signature.features
    ]
    # Cast each element: casting the whole array would box every value and slow down every scan.
    return F.array(*(value.cast("double") for value in inputs))


def class_probabilities(model: Ensemble, features: Column) -> Column:
    """Return an array column with the predicted probability of each class."""
    forests = model.forests()
    use_softmax = model.signature.link == SOFTMAX
    feature_count = len(model.signature.features)

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        inputs = to_matrix(vectors, feature_count)
        return to_list_array(
            compute_probabilities(
                np.array([margin(forest, inputs) for forest in forests]), use_softmax
            )
        )

    return predict(features)


def with_score(
    df: DataFrame, model: Ensemble, absent: float | None = None
) -> DataFrame:
    """Add a binary model's probability of the positive class as ``score``."""
    features = feature_vector(df, model.signature, absent)
    return df.withColumn("score", class_probabilities(model, features)[0])


def with_prediction(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add a result model's ``p_home``, ``p_draw`` and ``p_away``, and the most probable result as ``prediction``."""
    scored_df = df.withColumn(
        "_chances", class_probabilities(model, feature_vector(df, model.signature))
    )
    probabilities = {
        name: F.col("_chances")[i] for i, name in enumerate(PROBABILITY_COLUMNS)
    }
    return (
        scored_df.withColumns(probabilities)
        .drop("_chances")
        .withColumn("prediction", most_probable_result())
    )


def class_attributions(model: Ensemble, features: Column, label: Column) -> Column:
    """Return an array column with each feature's exact Shapley value for the margin of class ``label``."""
    explainers = [(forest, build_shapley_tables(forest)) for forest in model.forests()]
    feature_count = len(model.signature.features)

    @F.arrow_udf("array<double>")
    def explain(vectors: pa.Array, classes: pa.Array) -> pa.Array:
        inputs = to_matrix(vectors, feature_count)
        class_indices = classes.to_numpy()
        attributions = np.zeros(inputs.shape)
        for class_no in np.unique(class_indices):
            mask = class_indices == class_no
            attributions[:, mask] = compute_attributions(
                *explainers[class_no], np.ascontiguousarray(inputs[:, mask])
            )
        return to_list_array(attributions)

    return explain(features, get_class_index(model.signature, label))


def class_base_value(model: Ensemble, label: Column) -> Column:
    """Return the SHAP base value of class ``label``: its expected margin when no features are known."""
    return F.lit([base_margin(forest) for forest in model.forests()])[
        get_class_index(model.signature, label)
    ]


def get_class_index(signature: ModelSignature, label: Column) -> Column:
    """Return the label's 0-based class index, or -1 if it is not listed, such as a binary model's negative class."""
    return (F.array_position(F.lit(list(signature.classes)), label) - 1).cast("int")


def loss_by_round(
    df: DataFrame, model: Ensemble, label: Column, last_only: bool = False
) -> DataFrame:
    """Compute train and test log-loss after each ``boost_round``, or only the last, in a single pass."""
    reported_rounds = model.boost_rounds[-1:] if last_only else model.boost_rounds
    forests_by_round = [
        (boost_round, model.forests(boost_round)) for boost_round in model.boost_rounds
    ]
    feature_count = len(model.signature.features)
    class_count = len(model.signature.classes)
    use_softmax = model.signature.link == SOFTMAX

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, actual = (
                to_matrix(batch["features"], feature_count),
                batch["actual"].to_numpy(),
            )
            is_test = batch["is_test"].to_numpy(zero_copy_only=False)
            split_indices = {
                TRAIN: np.flatnonzero(~is_test),
                TEST: np.flatnonzero(is_test),
            }
            margins = np.zeros((class_count, len(actual)))
            sums = []
            for boost_round, forests in forests_by_round:
                margins += [margin(forest, inputs) for forest in forests]
                if boost_round < reported_rounds[0]:
                    continue
                losses = compute_log_losses(
                    margins, use_softmax, actual, MIN_PROBABILITY
                )
                for split, indices in split_indices.items():
                    sums.append(
                        (boost_round, split, losses.take(indices).sum(), indices.size)
                    )
            yield pa.record_batch(
                list(zip(*sums, strict=True)), ["boost_round", SPLIT, "loss", "size"]
            )

    def mean_loss(split: str) -> Column:
        total_loss, row_count = (
            F.sum(F.when(F.col(SPLIT) == split, F.col(name)))
            for name in ("loss", "size")
        )
        return F.try_divide(total_loss, row_count).alias(f"{split}_log_loss")

    partial_sums_df = df.select(
        feature_vector(df, model.signature).alias("features"),
        get_class_index(model.signature, label).alias("actual"),
        (F.col(SPLIT) == TEST).alias("is_test"),
    ).mapInArrow(
        compute_partial_sums,
        f"boost_round long, {SPLIT} string, loss double, size long",
    )
    rounds_df = create_label_df(df.sparkSession, "boost_round", reported_rounds)
    return (
        partial_sums_df.unionByName(rounds_df, allowMissingColumns=True)
        .groupBy(F.col("boost_round").cast("int").alias("boost_round"))
        .agg(mean_loss(TRAIN), mean_loss(TEST))
    )
