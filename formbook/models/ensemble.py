"""Model persistence. Models are stored as Parquet tables with one row per tree, so they can be queried directly."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from formbook.features.views import SchemaMismatch
from formbook.models.trees import Node
from formbook.schemas import (
    COUNTERS,
    MATCH_FEATURES,
    MODEL_TREES_SCHEMA,
    NO_ODDS_FEATURES,
    RESULTS,
)
from formbook.sources.tables import open_table, write_table

# Link functions from margins to probabilities: softmax over all classes, or per-class logistic normalized to sum to 1.
SOFTMAX, LOGISTIC = "softmax", "logistic"

# Every task gets a copy of the model, so its size is checked before it is loaded.
MAX_NODES = 500_000


@dataclass(frozen=True)
class ModelSignature:
    """A model's input features and output classes. A binary model lists only its positive class."""

    name: str
    features: tuple[str, ...]
    classes: tuple[str, ...]
    link: str = LOGISTIC

    @property
    def fingerprint(self) -> str:
        """A hash of the ordered feature names and types, used to detect feature schema changes."""
        return hashlib.sha256(
            json.dumps([[name, "double"] for name in self.features]).encode()
        ).hexdigest()


TEAM_MODEL = ModelSignature("team", COUNTERS, ("high",))
MATCH_MODEL = ModelSignature("match", MATCH_FEATURES, RESULTS, SOFTMAX)
NO_ODDS_MODEL = ModelSignature("no_odds", NO_ODDS_FEATURES, RESULTS, SOFTMAX)


@dataclass(frozen=True)
class Ensemble:
    """An in-memory model: its signature and its tree table rows, ordered by ``tree_id``."""

    signature: ModelSignature
    rows: tuple[dict, ...]

    @classmethod
    def from_table(cls, trees_df: DataFrame, signature: ModelSignature) -> Ensemble:
        node_count = trees_df.agg(F.sum(F.size("nodes"))).first()[0]
        if not node_count:
            raise LookupError(f"there are no trees for the model {signature.name!r}")
        if node_count > MAX_NODES:
            raise ValueError(
                f"the model {signature.name!r} has {node_count} nodes; the limit is {MAX_NODES}"
            )
        rows = (
            trees_df.select(*MODEL_TREES_SCHEMA.names)
            .toArrow()
            .sort_by("tree_id")
            .to_pylist()
        )
        used_features = {node["feature"] for row in rows for node in row["nodes"]} - {
            None
        }
        if undeclared_features := used_features - set(signature.features):
            raise SchemaMismatch(
                f"the model {signature.name!r} splits on undeclared {sorted(undeclared_features)}"
            )
        return cls(signature, tuple(rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        arrow_table = pa.Table.from_pylist(
            list(self.rows), to_arrow_schema(MODEL_TREES_SCHEMA)
        )
        return spark.createDataFrame(arrow_table, MODEL_TREES_SCHEMA)

    @property
    def boost_rounds(self) -> list[int]:
        return sorted({row["boost_round"] for row in self.rows})

    def up_to(self, boost_round: int) -> Ensemble:
        """Return the model truncated after the given boosting round."""
        return replace(
            self,
            rows=tuple(row for row in self.rows if row["boost_round"] <= boost_round),
        )

    def only(self, label: str) -> Ensemble:
        """Return a model containing only the trees for the given class."""
        rows = tuple(row for row in self.rows if row["class_label"] == label)
        return Ensemble(replace(self.signature, classes=(label,)), rows)

    def forests(self, boost_round: int | None = None) -> list[list[Node]]:
        """Return the tree roots for each class in signature order, optionally for a single boosting round."""
        return [
            [
                root
                for row, root in zip(self.rows, self._roots, strict=True)
                if row["class_label"] == label
                and boost_round in (None, row["boost_round"])
            ]
            for label in self.signature.classes
        ]

    @cached_property
    def _roots(self) -> list[Node]:
        return [
            Node.from_rows(row["nodes"], self.signature.features) for row in self.rows
        ]


def save_model(
    spark: SparkSession, model: Ensemble, path: str, settings: Mapping | None = None
) -> None:
    """Write the tree table, with the signature, its fingerprint and the training ``settings`` in every row."""
    signature = model.signature
    metadata_columns = {
        "features": F.lit(list(signature.features)),
        "classes": F.lit(list(signature.classes)),
        "link": F.lit(signature.link),
        "fingerprint": F.lit(signature.fingerprint),
        "settings": F.lit(json.dumps(settings or {})),
    }
    write_table(model.to_table(spark).withColumns(metadata_columns).coalesce(1), path)


def load_model(spark: SparkSession, path: str, expected: ModelSignature) -> Ensemble:
    """Load the model named in ``expected``, raising if its saved features or classes do not match.

    A tree table without metadata, such as an export from another trainer, is assumed to have the expected signature.
    """
    trees_df = open_table(spark, path).where(F.col("model_name") == expected.name)
    if "fingerprint" in trees_df.columns and (
        metadata := trees_df.drop("nodes").first()
    ):
        if (
            metadata.fingerprint != expected.fingerprint
            or tuple(metadata.classes) != expected.classes
        ):
            raise SchemaMismatch(
                f"the model at {path} maps {metadata.features} to {metadata.classes}, "
                f"not {list(expected.features)} to {list(expected.classes)}"
            )
        expected = replace(expected, link=metadata.link)
    return Ensemble.from_table(trees_df, expected)
