"""Train gradient-boosted trees with MLlib, or with the same algorithm on binned blocks for large tables.

MLlib's GBTClassifier supports only binary labels and rejects missing values. Classes are therefore trained
one-vs-rest, and missing values are imputed with a sentinel below all real values.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.numbers import nan_to_null
from formbook.functions.records import make_struct
from formbook.models.binned import HUGE, fit_binned
from formbook.models.ensemble import LOGISTIC, Ensemble, ModelSignature
from formbook.models.scoring import get_class_index, feature_vector
from formbook.session import run_in_parallel
from formbook.sources.folders import get_shared_folder, create_scratch_folder

# Maximum row count for training with MLlib, which runs on a fixed number of partitions.
MLLIB_ROWS = 200_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters saved with the model. Together with the training data, they fully determine it.

    Rows are sampled per tree and columns per split. ``min_leaf_rows`` is the minimum leaf size, which limits
    overfitting to noisy match results. Tables of up to ``MLLIB_ROWS`` rows are split into ``partitions``
    tasks per class. MLlib samples within each partition, so the partition count is a hyperparameter. Larger
    tables use as many additional tasks as needed, and their task count does not affect the model.
    """

    rounds: int
    depth: int
    rate: float
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf_rows: int = 1
    partitions: int = 4
    seed: int = 42

    def estimator(self) -> GBTClassifier:
        """Build the MLlib estimator for one class."""
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            minInstancesPerNode=self.min_leaf_rows,
            checkpointInterval=20,
            seed=self.seed,
        )


def fit(
    train: DataFrame,
    start: ModelSignature | Ensemble,
    label: Column,
    settings: BoostingParams,
) -> Ensemble:
    """Train a model to predict ``label`` from a signature's features, fitting the classes in parallel.

    ``start`` is either the signature or a model trained on the same data and settings for fewer rounds. Large
    tables warm-start from its trees; MLlib does not support warm starts and retrains from scratch.
    """
    initial_model = start if isinstance(start, Ensemble) else Ensemble(start, ())
    spark = train.sparkSession
    signature = initial_model.signature
    row_count = train.count()
    if not row_count:
        raise ValueError(f"there are no rows to train the model {signature.name!r} on")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    if row_count > MLLIB_ROWS:
        hashed_df = _to_hashed_examples(
            train, feature_vector(train, signature), get_class_index(signature, label)
        )
        return fit_binned(hashed_df, row_count, initial_model, settings)
    examples_df = _prepare_examples(train, signature, label, settings.partitions)

    def fit_class(class_no: int) -> GBTClassificationModel:
        binary_label = (F.col("class_no") == class_no).cast("double")
        return settings.estimator().fit(examples_df.withColumn("label", binary_label))

    boosters = run_in_parallel(
        spark,
        *(partial(fit_class, class_no) for class_no in range(len(signature.classes))),
    )
    return from_mllib(spark, boosters, signature)


def dense_features(rows: DataFrame, signature: ModelSignature) -> Column:
    """Build the feature array, replacing the nulls, NaNs and infinities that MLlib rejects with sentinels."""

    def impute_and_clip(value: Column) -> Column:
        return F.least(F.greatest(nan_to_null(value), F.lit(-HUGE)), F.lit(HUGE))

    return F.transform(feature_vector(rows, signature), impute_and_clip)


def from_mllib(
    spark: SparkSession,
    boosters: list[GBTClassificationModel],
    signature: ModelSignature,
) -> Ensemble:
    """Convert MLlib boosters, one per class, to an ensemble that predicts the same probabilities."""
    tree_dfs = run_in_parallel(
        spark,
        *(
            partial(_extract_tree_rows, spark, booster, signature, i)
            for i, booster in enumerate(boosters)
        ),
    )
    model = Ensemble.from_table(
        reduce(DataFrame.union, tree_dfs), replace(signature, link=LOGISTIC)
    )
    # MLlib tests value <= threshold, whereas tree tables test value < threshold.
    for split in (
        node
        for row in model.rows
        for node in row["nodes"]
        if node["feature"] is not None
    ):
        split["threshold"] = math.nextafter(split["threshold"], math.inf)
    return model


def _to_hashed_examples(
    train: DataFrame, inputs: Column, class_no: Column
) -> DataFrame:
    return train.select(
        F.xxhash64(*train.columns).alias("ticket"),
        inputs.alias("inputs"),
        class_no.alias("class_no"),
    )


def _prepare_examples(
    train: DataFrame, signature: ModelSignature, label: Column, partitions: int
) -> DataFrame:
    """Checkpoint feature vectors, partitioned and sorted by row hash so that seeded sampling is reproducible."""
    return (
        _to_hashed_examples(
            train, dense_features(train, signature), get_class_index(signature, label)
        )
        .repartition(partitions, "ticket")
        .sortWithinPartitions("ticket", "inputs", "class_no")
        .select(array_to_vector("inputs").alias("features"), "class_no")
        .checkpoint()
    )


def _extract_tree_rows(
    spark: SparkSession,
    booster: GBTClassificationModel,
    signature: ModelSignature,
    class_no: int,
) -> DataFrame:
    """Convert one class's booster to tree table rows by saving it and reading back MLlib's Parquet files."""
    model_path = f"{create_scratch_folder(spark, 'booster')}/model"
    booster.save(model_path)
    node_data = F.col("nodeData")
    is_split = node_data["leftChild"] >= 0
    # MLlib's margin is half the log-odds, and its gain is per row.
    leaf_value = (
        2 * node_data["prediction"] * F.lit(booster.treeWeights)[F.col("treeID")]
    )
    node = make_struct(
        node_no=node_data["id"],
        feature=F.when(
            is_split,
            F.lit(list(signature.features))[node_data["split"]["featureIndex"]],
        ),
        threshold=F.when(is_split, node_data["split"]["leftCategoriesOrThreshold"][0]),
        yes_node=F.when(is_split, node_data["leftChild"]),
        no_node=F.when(is_split, node_data["rightChild"]),
        missing_node=F.when(is_split, node_data["leftChild"]),
        leaf_value=F.when(~is_split, leaf_value),
        gain=F.when(is_split, node_data["gain"] * node_data["rawCount"]),
        cover=node_data["rawCount"].cast("double"),
    )
    return (
        spark.read.parquet(f"{model_path}/data")
        .groupBy("treeID")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select(
            (F.col("treeID").cast("long") * len(signature.classes) + class_no).alias(
                "tree_id"
            ),
            F.lit(signature.name).alias("model_name"),
            (F.col("treeID") + 1).alias("boost_round"),
            F.lit(signature.classes[class_no]).alias("class_label"),
            "nodes",
        )
    )
