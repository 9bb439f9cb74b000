"""Tests for the physical plans of the main jobs, with automatic broadcasting disabled."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from parcelweave.plans import (
    geometry,
    labelling,
    loading,
    preparing,
    properties,
    valuation,
)
from tests.support import assert_same_rows, connect, run_reference_query

NON_SCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch, no_broadcast) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write.fget

    def spy_write(df: DataFrame):
        plans.append(get_executed_plan(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    return plans


@pytest.mark.parametrize(
    "job",
    [
        properties.property_table,
        preparing.number_tax_records,
        valuation.neighborhood_values,
        geometry.nearest_address,
        labelling.review_queue,
    ],
)
def test_large_table_plans_are_scalable_and_match_reference_results(
    spark, tiny_dir, written_plans, job
):
    result_df = job(spark, tiny_dir)
    plans = "".join([*written_plans, get_executed_plan(result_df)])
    assert [pattern for pattern in NON_SCALABLE_PLAN_PATTERNS if pattern in plans] == []
    assert "Python" not in plans
    assert_same_rows(result_df, run_reference_query(connect(tiny_dir), job.__name__))


def test_load_pushes_dataset_filter_down_to_archive_scan(
    spark, tiny_dir, written_plans
):
    loading.load_taxes(spark, tiny_dir)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "zip_bytes:" in line
    ]
    assert len(scans) == 1
    assert "EqualTo(dataset,taxes)" in scans[0]


def test_parcel_summary_prunes_unused_columns(spark, tiny_dir, written_plans):
    plans = "".join(
        [get_executed_plan(valuation.parcel_summary(spark, tiny_dir)), *written_plans]
    )
    assert "FileScan" in plans
    assert not re.search(r"geom#|mailing_address#", plans)
