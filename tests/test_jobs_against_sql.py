"""Check each job expressible in plain SQL against its reference query, including edge-case rows."""

import pytest

from parcelweave.plans import (
    blocks,
    evaluation,
    geometry,
    labelling,
    learning,
    linking,
    preparing,
    profiling,
    properties,
    scoring,
    updates,
    valuation,
)
from tests.support import assert_same_rows, run_reference_query

JOBS = [
    preparing.prepare_buildings,
    preparing.prepare_addresses,
    preparing.link_records,
    preparing.standardize_addresses,
    preparing.number_tax_records,
    blocks.block_maps,
    blocks.building_block_keys,
    blocks.block_representatives,
    blocks.block_size_profile,
    blocks.candidate_pairs,
    blocks.candidate_lists,
    scoring.score_pairs,
    scoring.confident_pairs,
    scoring.top_matches,
    linking.write_back_links,
    linking.link_with_block_cap,
    linking.fill_missing_positions,
    linking.buildings_per_address,
    labelling.merge_labels,
    labelling.review_queue,
    learning.rule_coverage,
    evaluation.link_outcomes,
    evaluation.threshold_sweep,
    evaluation.confidence_calibration,
    evaluation.label_disagreements,
    evaluation.ambiguous_links,
    properties.property_table,
    properties.addressed_footprints,
    properties.address_assessments,
    valuation.latest_assessments,
    valuation.parcel_summary,
    valuation.building_age_conflicts,
    valuation.building_stock,
    valuation.neighborhood_values,
    valuation.value_grid,
    geometry.nearest_address,
    profiling.source_profile,
    profiling.check_widths,
    profiling.pin_reconciliation,
    profiling.frequent_join_keys,
    profiling.similar_street_names,
    updates.merge_building_edits,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_query(spark, data_dir, duck, job):
    expected = run_reference_query(duck, job.__name__)
    assert expected
    assert_same_rows(job(spark, data_dir), expected)
