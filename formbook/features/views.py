"""Feature views: the declared entity key, timestamp and features of a table, with schema validation on read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

from formbook.schemas import COUNTERS, FORM_COUNTERS


class SchemaMismatch(ValueError):
    """Raised when a table or model does not match its declared features."""


@dataclass(frozen=True)
class Feature:
    """A typed feature. If it has a ``default``, it may be missing from tables written before it was added."""

    name: str
    data_type: DataType
    default: int | float | str | None = None


@dataclass(frozen=True)
class FeatureView:
    """Time-series features per entity key. If ``ttl`` is set, lookups ignore values older than the TTL."""

    name: str
    key: str
    time: str
    features: tuple[Feature, ...]
    ttl: timedelta | None = None

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def select(self, feature_refs: Sequence[str]) -> FeatureView:
        """Return a view containing only the given features, referenced as ``view:feature``."""
        features_by_ref = {
            f"{self.name}:{feature.name}": feature for feature in self.features
        }
        if unknown_refs := [ref for ref in feature_refs if ref not in features_by_ref]:
            raise SchemaMismatch(
                f"unknown features {unknown_refs}; the view declares {list(features_by_ref)}"
            )
        return replace(
            self, features=tuple(features_by_ref[ref] for ref in feature_refs)
        )

    def check(self, schema: StructType) -> None:
        """Raise ``SchemaMismatch`` if a required column is missing or a declared column has the wrong type."""
        actual_types = {field.name: field.dataType for field in schema}
        errors = []
        for column in (
            Feature(self.key, StringType()),
            Feature(self.time, TimestampType()),
            *self.features,
        ):
            actual_type = actual_types.get(column.name)
            if actual_type is None and column.default is None:
                errors.append(f"{column.name} is missing")
            elif actual_type not in (None, column.data_type):
                expected_type = column.data_type.simpleString()
                errors.append(
                    f"{column.name} is {actual_type.simpleString()}, not {expected_type}"
                )
        if errors:
            raise SchemaMismatch(
                f"the table does not fit the view {self.name}: {'; '.join(errors)}"
            )

    def scan(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the key, timestamp and features. A null key or timestamp fails the job."""
        self.check(df.schema)
        has_key_and_time = F.col(self.key).isNotNull() & F.col(self.time).isNotNull()
        null_check = F.assert_true(
            has_key_and_time,
            f"{self.name} has a row with a null {self.key} or {self.time}",
        )
        feature_cols = [
            (
                F.col(f.name)
                if f.name in df.columns
                else F.lit(f.default).cast(f.data_type).alias(f.name)
            )
            for f in self.features
        ]
        return df.filter(null_check.isNull()).select(self.key, self.time, *feature_cols)


TEAM_FEATURES = FeatureView(
    name="team_stats",
    key="team_name",
    time="event_timestamp",
    features=(
        *(Feature(name, IntegerType()) for name in COUNTERS),
        *(Feature(name, IntegerType(), default=0) for name in FORM_COUNTERS),
    ),
)
TEAM_TOTALS = TEAM_FEATURES.select([f"team_stats:{name}" for name in COUNTERS])
