"""Test that jobs return the same rows when shuffle outputs are repeatedly lost, as happens on executor failure."""

import pytest

from shelfwise.llm import jobs
from tests.llm.corpus import rows_equal
from tests.test_lost_work import losing_shuffle_outputs


@pytest.mark.slow
@pytest.mark.parametrize(
    "job", [jobs.duplicate_groups, jobs.repeated_span_report, jobs.packed_pieces]
)
def test_results_are_unchanged_by_stage_recomputation(spark, sample_dir, job):
    with losing_shuffle_outputs(spark, every_seconds=1.5):
        recomputed_rows = job(spark, sample_dir("sf0.01")).collect()
    assert rows_equal(recomputed_rows, job(spark, sample_dir("sf0.01")).collect())
