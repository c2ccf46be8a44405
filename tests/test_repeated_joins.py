"""Steps that run once per batch or period must not collect anything that grows with the data."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formbook.features.glicko import compute_glicko_ratings
from formbook.plans import live
from formbook.schemas import MATCH_EVENTS_SCHEMA
from tests.builders import make_event, frame


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def test_outcome_feedback_reads_each_batch_once_without_broadcast(
    spark, awkward_dir, written_plans
):
    assert live.stream_outcome_feedback(spark, awkward_dir).count() > 0
    assert sum("ExistingRDD" in plan for plan in written_plans) == 2
    assert not any(
        "Broadcast" in plan or "InMemoryTableScan" in plan for plan in written_plans
    )


def test_glicko_does_not_broadcast_ratings(spark, written_plans):
    events_df = frame(spark, [make_event(seq) for seq in range(6)], MATCH_EVENTS_SCHEMA)
    assert (
        compute_glicko_ratings(
            events_df.withColumn(
                "match_date", F.expr("make_date(2020 + seq % 3, 5, 1)")
            )
        ).count()
        == 6
    )
    assert any("Join" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)
