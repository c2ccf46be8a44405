"""Explain predictions with SHAP values. Each row's attributions are kept in an array, so ranking needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.numbers import finite_or_null, is_finite
from formbook.functions.records import evaluate_once, make_struct
from formbook.functions.results import select_by_result
from formbook.models.ensemble import Ensemble, ModelSignature
from formbook.models.scoring import (
    class_attributions,
    class_base_value,
    feature_vector,
    with_prediction,
)
from formbook.operators.joins import lookup_join
from formbook.operators.quantiles import exact_quantiles
from formbook.sources.tables import create_label_df, stage

# The attributions for a home win, a draw and an away win.
ATTRIBUTION_COLUMNS = ("attribution_home", "attribution_draw", "attribution_away")
ATTRIBUTION_QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def explode_by_feature(signature: ModelSignature, **arrays: Column) -> Column:
    """Explode arrays in the model's feature order into one row per ``feature``."""
    named_arrays = {"feature": F.lit(list(signature.features)), **arrays}
    return F.inline(
        F.arrays_zip(*(array.alias(name) for name, array in named_arrays.items()))
    )


def explain_all_classes(df: DataFrame, model: Ensemble, key: str) -> DataFrame:
    """Return the feature value, attribution and base value for each input row, class and feature."""
    label = F.col("class_label")
    return (
        df.select(
            key,
            feature_vector(df, model.signature).alias("inputs"),
            F.explode(F.lit(list(model.signature.classes))).alias("class_label"),
        )
        .withColumn("shares", class_attributions(model, F.col("inputs"), label))
        .select(
            key,
            label,
            explode_by_feature(
                model.signature,
                feature_value=F.col("inputs"),
                attribution=F.col("shares"),
            ),
            class_base_value(model, label).alias("base_value"),
        )
    )


def with_attributions(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add the prediction, the ``features`` array, and one array of attributions per result."""
    scored_df = with_prediction(df, model).withColumn(
        "features", feature_vector(df, model.signature)
    )
    attribution_arrays = {
        name: class_attributions(model.only(label), F.col("features"), F.lit(label))
        for name, label in zip(
            ATTRIBUTION_COLUMNS, model.signature.classes, strict=True
        )
    }
    return scored_df.withColumns(attribution_arrays)


def predicted_attributions() -> Column:
    """Select the attribution array that matches each row's ``prediction``."""
    return select_by_result(
        F.col("prediction"), [F.col(name) for name in ATTRIBUTION_COLUMNS]
    )


def rank_attributions(attributions: Column, signature: ModelSignature) -> Column:
    """Return an array of ``feature``/``attribution`` structs, sorted by descending magnitude, then feature order."""
    feature_names = F.lit(list(signature.features))

    def to_sortable_struct(value: Column, index: Column) -> Column:
        return make_struct(
            weakness=-F.abs(value),
            number=index,
            feature=feature_names[index],
            attribution=value,
        )

    return F.sort_array(F.transform(attributions, to_sortable_struct))


def build_waterfalls(df: DataFrame, model: Ensemble, key: str) -> DataFrame:
    """Build each row's waterfall from the base value to the predicted class's margin, largest magnitude first."""
    predicted = F.col("prediction")
    rank = F.col("index") + 1
    attributions = class_attributions(
        model, feature_vector(df, model.signature), predicted
    )
    running_margin = F.aggregate(
        F.slice("steps.attribution", 1, rank),
        class_base_value(model, predicted),
        lambda acc, x: acc + x,
    )
    return (
        with_prediction(df, model)
        .select(key, predicted, attributions.alias("shares"))
        .withColumn(
            "steps", evaluate_once(rank_attributions(F.col("shares"), model.signature))
        )
        .select(key, predicted, "steps", F.posexplode("steps").alias("index", "step"))
        .select(
            key,
            "step.feature",
            predicted,
            "step.attribution",
            rank.alias("place"),
            running_margin.alias("running_margin"),
        )
    )


def get_top_reasons(
    explained_df: DataFrame, signature: ModelSignature, tags_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each prediction's top features by absolute attribution, with their direction's ``tag_text``, if any."""
    top_features = F.posexplode(
        F.slice(rank_attributions(predicted_attributions(), signature), 1, top_n)
    ).alias("index", "step")
    direction = F.when(F.col("step.attribution") < 0, "down").otherwise("up")
    reasons_df = explained_df.select("request_id", "prediction", top_features).select(
        "request_id",
        (F.col("index") + 1).alias("place"),
        "prediction",
        "step.feature",
        direction.alias("direction"),
    )
    lookup_df = tags_df.select("feature", "direction", "tag_text")
    return lookup_join(
        reasons_df, lookup_df, ["feature", "direction"], "request_id"
    ).select(*reasons_df.columns, "tag_text")


def summarize_attributions(df: DataFrame, model: Ensemble, label: str) -> DataFrame:
    """Summarize attributions per feature: mean magnitude, exact quantiles and correlation with the feature value."""
    signature = model.signature
    inputs_col = F.col("inputs")
    attributions_col = F.col("shares")
    vectors_df = df.select(feature_vector(df, signature).alias("inputs"))
    attributions = class_attributions(model.only(label), inputs_col, F.lit(label))
    explained_df = stage(vectors_df.withColumn("shares", attributions))
    stats_df = (
        explained_df.select(
            explode_by_feature(
                signature, value=inputs_col, attribution=attributions_col
            )
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("match_count"),
            F.avg(F.abs("attribution")).alias("mean_abs"),
            _correlation(F.col("value"), F.col("attribution")).alias("value_corr"),
        )
    )
    wide_df = explained_df.select(
        *(attributions_col[i].alias(name) for i, name in enumerate(signature.features))
    )
    return (
        create_label_df(df.sparkSession, "feature", signature.features)
        .join(stats_df, "feature", "left")
        .join(
            exact_quantiles(
                wide_df, signature.features, ATTRIBUTION_QUANTILES, "feature"
            ),
            "feature",
            "left",
        )
        .fillna(0, ["match_count"])
        .select(
            "feature", "match_count", "mean_abs", *ATTRIBUTION_QUANTILES, "value_corr"
        )
    )


def _correlation(value: Column, attribution: Column) -> Column:
    """Compute the Pearson correlation over finite values, or null if either variable is constant."""
    x = finite_or_null(value)
    y = F.when(is_finite(value), attribution)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
