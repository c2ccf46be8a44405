"""Training configuration for each model: features, target classes and hyperparameters."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.features.datasets import FORM_FEATURES
from formbook.models.boosting import BoostingParams
from formbook.models.ensemble import (
    MATCH_MODEL,
    NO_ODDS_MODEL,
    TEAM_MODEL,
    ModelSignature,
)
from formbook.schemas import COUNTERS, RESULTS


@dataclass(frozen=True)
class Recipe:
    """A model signature and the boosting hyperparameters used to train it."""

    signature: ModelSignature
    boosting: BoostingParams

    def label(self) -> Column:
        """Return the target column: ``result``, or a binary model's positive class name where ``label`` is 1."""
        if len(self.signature.classes) > 1:
            return F.col("result")
        return F.when(F.col("label") == 1, self.signature.classes[0]).otherwise("")

    def with_settings(self, **overrides: int | float | None) -> "Recipe":
        """Return a copy with the given boosting hyperparameters overridden. ``None`` values are ignored."""
        updates = {
            name: value for name, value in overrides.items() if value is not None
        }
        return replace(self, boosting=replace(self.boosting, **updates))


# Each min_leaf_rows value minimized loss on a 20% validation split of the training data; test data was not used.
TEAM_RECIPE = Recipe(
    TEAM_MODEL, BoostingParams(rounds=50, depth=3, rate=0.1, min_leaf_rows=20)
)
FUTURE_PERFORMANCE_RECIPE = Recipe(
    ModelSignature("future_performance", COUNTERS, ("high",)),
    BoostingParams(rounds=50, depth=3, rate=0.1, min_leaf_rows=400),
)
MATCH_RECIPE = Recipe(
    MATCH_MODEL, BoostingParams(rounds=100, depth=4, rate=0.1, min_leaf_rows=400)
)
NO_ODDS_RECIPE = Recipe(NO_ODDS_MODEL, MATCH_RECIPE.boosting)
FORM_RECIPE = Recipe(
    ModelSignature("form", FORM_FEATURES, RESULTS),
    BoostingParams(
        rounds=300,
        depth=4,
        rate=0.05,
        row_share=0.8,
        column_share=0.8,
        min_leaf_rows=400,
    ),
)
